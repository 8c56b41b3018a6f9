"""Select the latest or top N rows per key. Both operators reduce rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, with ``aggregates`` computed over all of the key's rows."""
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_cols, *aggregates)
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*order_cols, *other_cols)).alias("_last"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_last.*", *aggregates)
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``place``.

    When ``n`` is below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each input
    partition shuffles only its local top ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).where(F.col("place") <= n)
