"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    drop_duplicate_rows,
)
from stridewatch.llm.edit_join import line_digest, find_similar_lines
from stridewatch.operators.joins import lookup_join
from stridewatch.sources.scratch import stage

MAX_EDITS = 2
MIN_FUZZY_CHARS = 20


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_fuzzy_chars: int = MIN_FUZZY_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the ``removed`` lines and the deduplicated ``text`` for every document.

    Lines are split on line feeds and ordered by id and position. A line is removed if it equals an earlier
    line, or if both have at least ``min_fuzzy_chars`` characters and are within ``max_edits`` of each other;
    in shorter lines a few edits change the meaning. Blank lines are kept. Each entry of ``removed`` holds the
    zero-based ``line_no``, the ``like_doc_id`` and ``like_line_no`` of the matched line, and their ``distance``.
    An exact duplicate references the first occurrence, which in turn references its earliest near duplicate.
    ``row`` holds the input row.

    Null text is treated as one blank line, and long texts and lines are not truncated. Duplicate rows count as
    one document. Null ids sort last, and ties on id are broken by text hash. Empty input produces no rows, and
    other columns have no effect.
    """
    docs = select_keyed_text(drop_duplicate_rows(docs), F.struct("*").alias("row"))
    lines = docs.select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    duplicates = _find_duplicate_lines(
        lines.where(_has_content(F.col("line"))), max_edits, min_fuzzy_chars
    )
    entry = F.struct(
        "place.line_no",
        F.col("like.doc_id").alias("like_doc_id"),
        F.col("like.line_no").alias("like_line_no"),
        "distance",
    )
    removed = duplicates.groupBy(
        *(F.col("place")[name].alias(name) for name in DOC_KEY_COLUMNS)
    ).agg(F.array_sort(F.collect_list(entry)).alias("removed"))
    annotated = lookup_join(docs, removed, *DOC_KEY_COLUMNS, how="left").select(
        "doc_id",
        "row",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed.line_no"
    )
    text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return annotated.select(
        "doc_id", F.size("lines").alias("n_lines"), "removed", text.alias("text"), "row"
    )


def drop_duplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Apply ``dedup_lines`` to the documents, preserving all input columns.

    Documents with no removed lines are unchanged, and those that lose all their content are dropped. In the
    rest, ``text`` is updated, as is ``n_chars`` if that column exists.
    """
    deduped = dedup_lines(docs, max_edits)
    is_changed = F.size("removed") > 0
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text")}

    def resolve_column(name: str) -> Column:
        original = F.col("row")[name]
        return (
            F.when(is_changed, updated_columns[name]).otherwise(original)
            if name in updated_columns
            else original
        )

    return deduped.where(~is_changed | _has_content(F.col("text"))).select(
        *(resolve_column(name).alias(name) for name in docs.columns)
    )


def _find_duplicate_lines(
    lines: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return each duplicate's position (``place``), its match's position (``like``) and their ``distance``."""
    position = F.struct(*DOC_KEY_COLUMNS, "line_no", "doc_id").alias("place")
    occurrences = stage(
        lines.select(line_digest(F.col("line")).alias("digest"), position)
    )
    first_seen = stage(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("first"), F.count("*").alias("copies")
        )
    )

    duplicates = lookup_join(
        occurrences, first_seen.where("copies > 1").drop("copies"), "digest"
    ).where("place != first")
    exact_matches = duplicates.select(
        "place", F.col("first").alias("like"), F.lit(0).alias("distance")
    )

    pairs = stage(
        find_similar_lines(lines.where(F.length("line") >= min_fuzzy_chars), max_edits)
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            first_seen.drop("copies").toDF(side, f"{side}_place"), pairs, side
        )
    earlier_match = F.struct(F.least("a_place", "b_place").alias("like"), "distance")
    fuzzy_matches = pairs.groupBy(F.greatest("a_place", "b_place").alias("place")).agg(
        F.min(earlier_match).alias("earlier")
    )
    return exact_matches.unionByName(fuzzy_matches.select("place", "earlier.*"))


def _has_content(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\v\f\r")) != ""
