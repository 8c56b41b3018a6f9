"""Pack documents into training sequences so that every window matches the target source mixture."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewatch.llm.batches import (
    to_binary_array,
    to_ragged_bytes,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    slices,
)
from stridewatch.llm.round_robin import RoundRobin
from stridewatch.llm.sharding import with_prefix_sums
from stridewatch.llm.tokens import default_tokenizer_path, tokenize
from stridewatch.operators.joins import lookup_join
from stridewatch.sources.scratch import stage

MAX_NATURAL_QUEUES = 64

_PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = 1024,
    mixture: Mapping[str | None, float] | None = None,
    sequences_per_window: int = 1,
    tokenizer_file: str | None = None,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append a separator to each, and split them into pieces of densely packed sequences.

    Each ``source`` is a queue of shuffled documents, and deficit round-robin fills each window from all
    queues. Only the last sequence can be partial. Larger windows give longer pieces but coarser mixing.
    ``mixture`` maps sources to weights; unlisted sources share one queue under the key None. An exhausted
    queue's share is redistributed to the others, so every token is used exactly once. By default, weights
    are the token counts, and sources beyond the ``MAX_NATURAL_QUEUES`` largest share a queue.

    Each piece has ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the document, its ``length``, its
    ``sequence_id``, its ``offset`` in that sequence, and its token ``ids`` as little-endian 32-bit integers.
    Tasks seek to their documents in a single global schedule, so the result is independent of partitioning.

    A null or empty text yields only the separator, and a long text spans multiple sequences. A null source
    counts as unlisted. Null ids, duplicate ids and duplicate rows are packed like any other row. Empty input
    gives empty output, and other columns are ignored.
    """
    tokens = tokenize(docs, tokenizer_file or default_tokenizer_path(), separator_id)
    tokens = stage(
        tokens.withColumns(
            {
                "serial": F.monotonically_increasing_id(),
                "draw": F.xxhash64("doc_id", "ids"),
            }
        )
    )
    named_sources = (
        _get_largest_sources(tokens)
        if mixture is None
        else sorted(mixture.keys() - {None})
    )
    queue = F.array_position(
        F.lit(named_sources).cast("array<string>"), F.col("source")
    )
    queued_docs = tokens.select(
        "serial",
        "draw",
        F.zeroifnull(queue).alias("queue"),
        F.col("doc_tokens").alias("size"),
    )
    tokens_per_queue = dict(queued_docs.groupBy("queue").sum("size").collect())
    if not tokens_per_queue:
        return docs.sparkSession.createDataFrame([], _PIECE_SCHEMA)

    lengths = [
        tokens_per_queue.get(queue_id, 0) for queue_id in range(len(named_sources) + 1)
    ]
    weights = (
        lengths
        if mixture is None
        else [mixture.get(source, 0) for source in (None, *named_sources)]
    )
    if any(length and weight <= 0 for length, weight in zip(lengths, weights)):
        raise ValueError(
            "Every source needs a positive weight; the key None covers the unnamed ones."
        )
    schedule = RoundRobin.plan(lengths, weights, sequence_tokens * sequences_per_window)

    @releasing_memory
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["ids"]):
                yield _split_into_pieces(batch[row_slice], schedule, sequence_tokens)

    doc_offsets = with_prefix_sums(queued_docs, ["queue", "draw"]).select(
        "serial", "queue", "size_before"
    )
    return lookup_join(tokens, doc_offsets, "serial").mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return the padded ``ids`` and the ``piece_lengths`` (for the attention mask) of each ``sequence_id``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                token_ids, 4 * sequence_tokens, F.lit(padding_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def _get_largest_sources(tokens: DataFrame) -> list[str]:
    sizes = (
        tokens.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return sorted(
        row.source
        for row in sizes.orderBy(F.desc("tokens"), "source").take(MAX_NATURAL_QUEUES)
    )


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: RoundRobin, sequence_tokens: int
) -> pa.RecordBatch:
    """Split documents at round-robin turn boundaries and sequence boundaries."""
    queues = docs["queue"].to_numpy()
    doc_tokens = docs["doc_tokens"].to_numpy()
    doc_starts = (
        docs["size_before"].to_numpy() - lengths_to_offsets(schedule.lengths)[queues]
    )
    doc_idx, queue_offset, length, position = schedule.turns(
        queues, doc_starts, doc_starts + doc_tokens
    )

    sequences_per_turn = (
        (position + length - 1) // sequence_tokens - position // sequence_tokens + 1
    )
    turn_idx = np.repeat(np.arange(len(doc_idx)), sequences_per_turn)
    sequence_ids = concat_ranges(position // sequence_tokens, sequences_per_turn)
    start = np.maximum(position[turn_idx], sequence_ids * sequence_tokens)
    end = np.minimum(
        (position + length)[turn_idx], (sequence_ids + 1) * sequence_tokens
    )

    token_bytes, _ = to_ragged_bytes(docs["ids"])
    token_ids = token_bytes.view(f"<u{len(token_bytes) // doc_tokens.sum()}").astype(
        "<u4"
    )
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_idx[turn_idx])
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": (queue_offset - doc_starts[doc_idx] - position)[turn_idx] + start,
            "length": end - start,
            "sequence_id": sequence_ids,
            "offset": start % sequence_tokens,
            "ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
        }
    )
