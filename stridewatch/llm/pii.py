"""Detect PII using weak supervision, without labelled examples.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on them
(``pii_kinds``). Expectation-maximisation estimates each labeler's reliability from the corpus-wide votes.
The resulting soft labels train the final classifier, which also uses features that no labeler sees
(``label_model``).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewatch.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    drop_duplicate_rows,
)
from stridewatch.llm.label_model import estimate_reliabilities, fit_logistic
from stridewatch.llm.pii_kinds import RECOGNIZERS
from stridewatch.operators.joins import lookup_join
from stridewatch.sources.scratch import stage

CONTEXT_CHARS = 40
LABELERS = tuple(RECOGNIZERS[0].labelers())
SPAN_FEATURES = {
    "long": "length(value) >= 14",
    "grouped": "value RLIKE '[ .-]'",
    "introduced": r"before RLIKE r'[:=]\W*\z'",
    "starts_sentence": r"before RLIKE r'(^|\n|[.!?] )\z'",
}

_ENTITY_TYPE_NAMES = list(dict.fromkeys(recognizer.name for recognizer in RECOGNIZERS))


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights (intercept, votes, span features) for one recognizer."""

    reliabilities: dict[str, float]
    weights: list[float]


def detect_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and PII ``spans``, with spans ordered by kind, then start.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the classifier's ``score``, and
    a ``certain`` flag for well-formed emails, IP addresses, cards and international phone numbers. Certain
    spans are always reported. Other spans must reach ``min_score`` and must not overlap a certain span.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows count as one
    document. Ids only label the output, so they may be null or duplicated. Empty input gives empty output,
    and other columns are ignored.
    """
    docs = drop_duplicate_rows(docs)
    candidates = stage(label_candidate_spans(docs))
    scored = candidates.withColumn("score", _span_score(fit_span_models(candidates)))

    by_start = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    max_certain_end = F.max(F.when(F.col("certain"), F.col("end"))).over(by_start)
    by_start_desc = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(F.desc("start"))
    next_certain_start = F.min(F.when(F.col("certain"), F.col("start"))).over(
        by_start_desc
    )
    overlaps = (
        (max_certain_end > F.col("start")) | (next_certain_start < F.col("end"))
    ).eqNullSafe(True)
    accepted = scored.withColumn("overlaps", overlaps).where(
        F.col("certain") | ((F.col("score") >= min_score) & ~F.col("overlaps"))
    )

    type_idx = F.lit(
        [_ENTITY_TYPE_NAMES.index(recognizer.name) for recognizer in RECOGNIZERS]
    )[F.col("kind_no")]
    span = F.struct(
        F.lit(_ENTITY_TYPE_NAMES)[type_idx].alias("kind"),
        "start",
        "end",
        "score",
        "certain",
    )
    sorted_spans = F.array_sort(F.collect_list(F.struct(type_idx, span.alias("span"))))[
        "span"
    ]
    spans = accepted.groupBy(*DOC_KEY_COLUMNS).agg(sorted_spans.alias("spans"))
    return lookup_join(
        select_keyed_text(docs), spans, *DOC_KEY_COLUMNS, how="left"
    ).select("doc_id", "text", F.coalesce("spans", F.array()).alias("spans"))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its entity type, such as ``[email]``. Spans may overlap."""
    sorted_spans = F.array_sort(
        F.transform(spans, lambda span: F.struct(span.start, span.end, span.kind))
    )

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc.end + 1, span.start - acc.end)
        placeholder = F.when(
            span.end > acc.end, F.format_string("[%s]", span.kind)
        ).otherwise("")
        return F.struct(
            F.concat(acc.text, gap, placeholder).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )


def label_candidate_spans(docs: DataFrame) -> DataFrame:
    """Extract candidate spans from distinct documents, with ``kind_no``, offsets, ``votes`` and ``traits``.

    Each pattern splits the text into matches and gaps, whose cumulative lengths give the offsets.
    Labelers run before the shuffle, so only numeric columns are shuffled.
    """
    hints = list(dict.fromkeys(recognizer.hint for recognizer in RECOGNIZERS))
    with_hints = select_keyed_text(docs).withColumn(
        "hinted", F.array(*(F.col("text").rlike(hint) for hint in hints))
    )
    match_exprs = (
        F.when(
            F.col("hinted")[hints.index(recognizer.hint)],
            F.regexp_extract_all("text", F.lit(recognizer.pattern), 0),
        )
        for recognizer in RECOGNIZERS
    )
    matches = with_hints.select(
        *DOC_KEY_COLUMNS,
        "text",
        F.posexplode(F.array(*match_exprs)).alias("kind_no", "values"),
    )
    matches = matches.where(F.size("values") > 0)
    matches = matches.withColumn(
        "gaps",
        _select_by_recognizer(
            [F.split("text", recognizer.pattern) for recognizer in RECOGNIZERS]
        ),
    )
    spans = matches.select(
        *DOC_KEY_COLUMNS,
        "kind_no",
        "gaps",
        F.posexplode("values").alias("match_no", "value"),
    )

    gap = F.get("gaps", "match_no")
    next_gap = F.get("gaps", F.col("match_no") + 1)
    context = {
        "before": F.right(gap, F.lit(CONTEXT_CHARS)),
        "after": F.left(next_gap, F.lit(CONTEXT_CHARS)),
    }
    votes = (
        _select_by_recognizer(
            [F.expr(recognizer.labelers()[name]) for recognizer in RECOGNIZERS]
        )
        for name in LABELERS
    )
    candidates = spans.withColumns(context).select(
        *DOC_KEY_COLUMNS,
        "kind_no",
        "match_no",
        F.length(gap).alias("gap"),
        F.length("value").alias("length"),
        F.array(
            *(F.coalesce(2 * vote.cast("int") - 1, F.lit(0)) for vote in votes)
        ).alias("votes"),
        F.array(
            *(F.expr(feature).cast("int") for feature in SPAN_FEATURES.values())
        ).alias("traits"),
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "kind_no").orderBy("match_no")
    )
    is_strict = F.lit([recognizer.certain for recognizer in RECOGNIZERS])[
        F.col("kind_no")
    ]
    return candidates.withColumn("end", end).select(
        *DOC_KEY_COLUMNS,
        "kind_no",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        "votes",
        "traits",
        (is_strict & (F.col("votes")[LABELERS.index("shape")] > 0)).alias("certain"),
    )


def fit_span_models(candidates: DataFrame) -> dict[int, SpanModel]:
    """Fit a model per ``kind_no`` with spans. Each has at most 3^4 * 2^4 vote and feature combinations."""
    pattern_counts = sorted(
        candidates.groupBy("kind_no", "votes", "traits", "certain").count().collect()
    )
    models = {}
    for recognizer_idx in {row.kind_no for row in pattern_counts}:
        recognizer_rows = (
            row[1:] for row in pattern_counts if row.kind_no == recognizer_idx
        )
        votes, features, certain, counts = map(np.array, zip(*recognizer_rows))
        reliabilities, soft_labels = estimate_reliabilities(votes, counts, certain)
        weights = fit_logistic(
            np.column_stack([np.ones(len(counts)), votes, features]),
            counts,
            soft_labels,
        )
        models[recognizer_idx] = SpanModel(
            dict(zip(LABELERS, reliabilities.tolist())), weights.tolist()
        )
    return models


def _span_score(models: dict[int, SpanModel]) -> Column:
    zero_weights = [0.0] * (1 + len(LABELERS) + len(SPAN_FEATURES))
    weights = F.lit(
        [
            models[i].weights if i in models else zero_weights
            for i in range(len(RECOGNIZERS))
        ]
    )
    features = F.concat(F.array(F.lit(1)), "votes", "traits")
    terms = F.zip_with(
        weights[F.col("kind_no")], features, lambda weight, feature: weight * feature
    )
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
    )


def _select_by_recognizer(values: list[Column]) -> Column:
    """Select the entry of ``values`` indexed by the row's ``kind_no``, without evaluating the others."""
    return F.coalesce(
        *(F.when(F.col("kind_no") == i, value) for i, value in enumerate(values))
    )
