"""Split documents into contiguous, size-balanced shards using global prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewatch.llm.corpus import text_or_empty
from stridewatch.session import get_shuffle_partitions
from stridewatch.sources.scratch import stage

RECORD_OVERHEAD_BYTES = 8


def stored_size() -> Column:
    """Return a document's serialized size in bytes: its UTF-8 text plus a length prefix."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based ``slot`` within that shard.

    Rows are ordered by ``doc_id`` and split into equal ranges of cumulative size. Each row is assigned by
    its midpoint, so a shard deviates from the target size by at most the largest row, and a row larger
    than the target may leave a shard empty. ``size`` must be positive and defaults to ``stored_size``,
    which treats null text as empty.

    Null ids sort last, ties are broken by content hash, and each duplicate row gets its own slot. Empty
    input produces no shards. Other columns are preserved unless they share a name with a new column.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    sized_df = docs.select(
        F.struct("*").alias("row"),
        (stored_size() if size is None else size).cast("long").alias("size"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(F.struct("*").cast("string")).alias("content"),
    )
    twice_midpoint_sql = "CAST(2 * size_before + size AS DECIMAL(20))"
    sharded_df = with_prefix_sums(
        sized_df, ["unnamed", "doc_id", "content"]
    ).withColumn(
        "shard",
        F.expr(f"INT({twice_midpoint_sql} * {num_shards} DIV (2 * total_size))"),
    )
    shard_offsets_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    passthrough_columns = docs.drop("size", "shard", "slot").columns
    return sharded_df.join(F.broadcast(shard_offsets_df), "shard").select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "size",
        "shard",
        (F.col("rows_before") - F.col("first_row")).alias("slot"),
    )


def write_shards(docs: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Multiple tasks can write to the same shard, each producing a file of consecutive slots.
    """
    sharded_df = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(output_dir)


def with_prefix_sums(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``rows_before``, ``size_before`` and ``total_size`` to a DataFrame with a ``size`` column.

    Rows are range-partitioned and materialized so that retries cannot change the sampled boundaries. Only
    the partition totals, one row each, are shuffled to a single task and then broadcast. Ties are broken
    by source partition id, so even duplicates of a single row are spread across the ranges.
    """
    order_by = [*order_by, "origin"]
    partitioned_df = stage(
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *order_by)
        .withColumn("part", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = totals_df.select(
        "part",
        F.zeroifnull(F.sum("rows").over(preceding_partitions)).alias("rows_before"),
        F.zeroifnull(F.sum("size").over(preceding_partitions)).alias("size_before"),
        F.sum("size").over(Window.partitionBy()).alias("total_size"),
    )
    preceding_rows = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        "rows_before": F.col("rows_before") + F.count("*").over(preceding_rows),
        "size_before": F.col("size_before")
        + F.coalesce(F.sum("size").over(preceding_rows), F.lit(0)),
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), "part")
        .withColumns(prefix_sums)
        .drop("part", "origin")
    )
