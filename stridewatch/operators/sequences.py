"""Window functions that scale to skewed keys.

A standard window sorts all rows of a key in a single task. This module samples the data to detect hot
keys and range-partitions each into slices of consecutive rows. Windows are evaluated within each slice,
and values needed from other slices come from a summary with one row per slice. Sampling affects only
load balancing, never the result.

The slice boundaries are broadcast. Their number stays near or below ``MAX_SLICES``, and wide boundary
rows are downsampled until they fit within the broadcast limit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stridewatch.operators.sizes import fits_in_broadcast
from stridewatch.session import get_shuffle_partitions
from stridewatch.sources.scratch import stage

MIN_SLICE_ROWS_SETTING = "spark.stridewatch.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000
MIN_SLICES = 8
MAX_SLICES = 50_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by key and sorted ascending by the order columns. Create with ``Sequences.of``."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _has_cuts: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "Sequences":
        """Partition ``df`` by ``keys`` and order it by ``order_cols``. These columns must not contain nulls.

        The input is scanned several times, so stage it first if it is expensive to compute.
        """
        return cls(df, tuple(keys), tuple(order_cols))._cut_at(
            _choose_slice_boundaries(df, keys, order_cols)
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop("_is_cut", "_slice")

    def where(self, condition: Column) -> "Sequences":
        """Filter rows without recomputing the slices or shuffling again."""
        return replace(self, _rows=self._rows.where(condition))

    def running(
        self,
        *,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        inclusive: bool = True,
        backwards: bool = False,
    ) -> "Sequences":
        """Add running sums and maxima over the preceding rows, or the following rows if ``backwards``.

        ``inclusive`` includes the current row in the frame. Nulls are ignored. With no values in the
        frame, the sum is 0 and the maximum is null.
        """
        sums, maxima = sums or {}, maxima or {}
        values = {**sums, **maxima}
        agg_funcs = {name: F.sum if name in sums else F.max for name in values}
        frame = self._window(backwards).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        df = self._rows.withColumns(
            {
                name: agg_func(values[name]).over(frame)
                for name, agg_func in agg_funcs.items()
            }
        ).withColumns({name: F.zeroifnull(name) for name in sums})
        if not self._has_cuts:
            return replace(self, _rows=df)

        preceding_slices = self._across_slices(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_aggregates = (
            self._rows.where("_is_cut")
            .groupBy(*self._slice_keys)
            .agg(
                *(
                    agg_func(values[name]).alias(name)
                    for name, agg_func in agg_funcs.items()
                )
            )
        )
        carry = F.struct(
            *(
                agg_func(name).over(preceding_slices).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )
        df = self._with_carry(df, slice_aggregates, carry).withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carry.{name}") for name in sums}
            | {name: F.greatest(name, f"_carry.{name}") for name in maxima}
        )
        return replace(self, _rows=df.drop("_carry"))

    def numbered(self, output_col: str) -> "Sequences":
        """Add a 0-based row number within each key."""
        return self.running(sums={output_col: F.lit(1)}, inclusive=False)

    def neighbours(
        self, value: Column, *output_cols: str, backwards: bool = False
    ) -> "Sequences":
        """Add lag columns of ``value`` at offsets 1, 2, ..., or lead columns if ``backwards``."""
        window = self._window(backwards)
        lags = {
            name: F.lag(value, offset).over(window)
            for offset, name in enumerate(output_cols, 1)
        }
        if not self._has_cuts:
            return replace(self, _rows=self._rows.withColumns(lags))

        slice_tails = (
            self._rows.where("_is_cut")
            .withColumn("_place", F.row_number().over(self._window(not backwards)))
            .where(F.col("_place") <= len(output_cols))
            .groupBy(*self._slice_keys)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("_place", value.alias("value")))
                ).alias("end")
            )
        )
        preceding_slices = self._across_slices(backwards).rowsBetween(
            -len(output_cols), -1
        )
        values_nearest_first = F.flatten(
            F.reverse(F.collect_list("end.value").over(preceding_slices))
        )
        df = self._rows.withColumns({**lags, "_place": F.row_number().over(window)})
        df = self._with_carry(df, slice_tails, values_nearest_first).withColumns(
            {
                name: F.coalesce(name, F.get("_carry", offset - F.col("_place")))
                for offset, name in enumerate(output_cols, 1)
            }
        )
        return replace(self, _rows=df.drop("_carry", "_place"))

    @classmethod
    def number_distinct(
        cls, df: DataFrame, key: str, time_col: str, id_col: str, output_col: str
    ) -> DataFrame:
        """Deduplicate each key's rows by ID and add a 0-based row number ordered by time and ID.

        Deduplication and numbering share the same sort, which saves a shuffle.
        """
        keys, order_cols = (key,), (time_col, id_col)
        df = df.select(key, time_col, id_col)
        boundaries = _choose_slice_boundaries(df, keys, order_cols)
        if (
            boundaries is not None
            and boundaries.distinct().count() < boundaries.count()
        ):
            # A row has more duplicates than fit in a slice. No boundary can split them, so deduplicate first.
            return (
                cls.of(stage(df.distinct()), keys, order_cols)
                .numbered(output_col)
                .rows()
            )

        sequences = cls(df, keys, order_cols)._cut_at(boundaries)
        window = sequences._window()
        numbered = sequences._rows.withColumns(
            {
                output_col: F.dense_rank().over(window).cast("long") - 1,
                "_id_before": F.lag(id_col).over(window),
            }
        ).where(~F.col(id_col).eqNullSafe(F.col("_id_before")))
        if sequences._has_cuts:
            preceding_slices = sequences._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            slice_counts = sequences._distinct_ids_per_slice(id_col)
            numbered = sequences._with_carry(
                numbered, slice_counts, F.sum("ids").over(preceding_slices)
            )
            numbered = numbered.withColumn(
                output_col, F.col(output_col) + F.zeroifnull("_carry")
            )
        return numbered.select(key, time_col, id_col, output_col)

    def _distinct_ids_per_slice(self, id_col: str) -> DataFrame:
        """Return the exact number of distinct IDs in each slice.

        IDs are packed into 64-bit bitmaps, which reduces the shuffle size for consecutive IDs.
        """
        bitmask = F.expr(f"shiftleft(1L, int(`{id_col}` & 63))")
        return (
            self._rows.where("_is_cut")
            .groupBy(*self._slice_keys, F.shiftright(id_col, 6))
            .agg(F.bit_or(bitmask).alias("bits"))
            .groupBy(*self._slice_keys)
            .agg(F.sum(F.bit_count("bits")).alias("ids"))
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self._keys, "_is_cut", "_slice"] if self._has_cuts else [*self._keys]

    def _window(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self._slice_keys).orderBy(
            *map(direction, self._order)
        )

    def _across_slices(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self._keys, "_is_cut").orderBy(direction("_slice"))

    def _with_carry(
        self, df: DataFrame, slice_summaries: DataFrame, carry: Column
    ) -> DataFrame:
        carry_per_slice = slice_summaries.select(
            *self._slice_keys, carry.alias("_carry")
        )
        return df.join(carry_per_slice, self._slice_keys, "left")

    def _cut_at(self, boundaries: DataFrame | None) -> "Sequences":
        """Assign each row a ``_slice`` index: the number of its key's boundaries at or before it."""
        if boundaries is None:
            return self
        sort_key = F.struct(*self._order)
        boundaries_per_key = boundaries.groupBy(*self._keys).agg(
            F.sort_array(F.collect_list(sort_key)).alias("_cuts")
        )
        if self._keys:
            df = self._rows.join(
                F.broadcast(boundaries_per_key), list(self._keys), "left"
            )
        else:
            df = self._rows.withColumn("_cuts", boundaries_per_key.scalar())
        df = df.withColumns({"_is_cut": F.col("_cuts").isNotNull(), "_slice": F.lit(0)})
        # Unroll the binary search so that it stays within whole-stage codegen.
        for bit in reversed(range(boundaries.count().bit_length())):
            candidate_slice = F.col("_slice") + (1 << bit)
            boundary_reached = F.try_element_at("_cuts", candidate_slice) <= sort_key
            df = df.withColumn(
                "_slice",
                F.when(boundary_reached, candidate_slice).otherwise(F.col("_slice")),
            )
        return replace(self, _rows=df.drop("_cuts"), _has_cuts=True)


def _choose_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame | None:
    """Return the sampled rows at which new slices begin, or None if no key is large enough to split."""
    spark = df.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    num_rows = df.count()
    num_slices = min(
        num_rows // min_slice_rows,
        get_shuffle_partitions(spark) * SLICES_PER_PARTITION,
        MAX_SLICES,
    )
    if num_slices < MIN_SLICES:
        return None
    stride = min(SAMPLES_PER_SLICE, num_rows // num_slices)
    sample = df.select(*keys, *order_cols).sample(
        fraction=stride * num_slices / num_rows, seed=0
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    boundaries = stage(
        sample.withColumn("_place", row_number)
        .where(F.col("_place") % stride == 0)
        .drop("_place")
    )
    while not fits_in_broadcast(boundaries):
        boundaries = stage(boundaries.sample(fraction=0.5))
    return None if boundaries.isEmpty() else boundaries
