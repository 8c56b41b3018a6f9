"""Parquet tables that support safe updates without transactions.

Data is never overwritten in place. Each write goes to a new subfolder and is committed by Spark's
``_SUCCESS`` marker, so readers never see a partial write. Each table supports a single writer.
"""

import itertools
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stridewatch.functions.times import date_literal
from stridewatch.operators.joins import lookup_join
from stridewatch.sources.files import Folder, OwnFolder

FOLD_EVERY = 16
# Above this many keys, point lookups touch so many pages that the batch falls back to a scan.
MAX_SOUGHT_KEYS = 2_000
ROWS_PER_PAGE = 256

# Spark pushes IN lists up to this size down to Parquet as equality filters, allowing exact page skipping.
_VALUES_PER_LIST = 10
_BUCKET = StructField("_bucket", IntegerType())


class _BatchRange(NamedTuple):
    """Identifies a segment: the subfolder holding the changes from batches ``first`` to ``last``."""

    first: int
    last: int
    attempt: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}-{self.attempt}"


class MergeOnReadTable:
    """A table that implements upserts by writing only each batch's changes and merging them on read.

    ``merge`` reduces rows from multiple batches to one row per key and must be associative. Every 16
    batches are compacted into one segment, every 16 such segments into one, and so on, which limits
    segment count and write amplification. A batch retried after a failure replaces its earlier attempt.
    Superseded segments may remain in the folder, so always read the table through this class.

    If ``key`` is set, segments are sorted by key hash and written in small pages, so point lookups read
    only the relevant pages. If the date column ``day`` is also set, they are sorted by month first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        key: str | None = None,
        day: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._key = key
        self._day = day
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._own_pieces: dict[_BatchRange, OwnFolder] = {}

    def next_batch_id(self) -> int:
        return max((segment.last + 1 for segment in self._live_pieces()), default=0)

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ID ``before``.

        The ``where`` predicate and the keys in ``matching`` filter the stored changes before the
        merge, so that fewer rows need merging.
        """
        segments = [
            segment
            for segment in self._live_pieces()
            if before is None or segment.last < before
        ]
        changes = self._changes_in(segments)
        if where is not None:
            changes = changes.where(where)
        if matching is not None and segments:
            changes = changes.where(self.near(matching))
            changes = lookup_join(
                changes, matching.distinct(), *matching.columns, how="left_semi"
            )
        return (
            self._merged(changes)
            if len(segments) > 1
            else changes.select(*self._schema.names)
        )

    def near(self, keys_df: DataFrame) -> Column:
        """Build a pushdown predicate for ``read`` that skips Parquet pages without the given keys.

        If ``keys_df`` has the ``day`` column, data before each key's earliest date is also skipped.
        """
        if self._key is None:
            return F.lit(True)
        min_date = F.min(self._day) if self._day in keys_df.columns else F.lit(None)
        lookup_keys = (
            keys_df.groupBy(F.hash(self._key))
            .agg(min_date.cast("string"))
            .take(MAX_SOUGHT_KEYS + 1)
        )

        def build_date_predicate(day: str | None) -> str:
            return f"{self._day} >= DATE '{day}'" if day else "true"

        if len(lookup_keys) > MAX_SOUGHT_KEYS:
            return F.expr(
                build_date_predicate(keys_df.agg(min_date.cast("string")).first()[0])
            )
        predicates = [
            f"{build_date_predicate(day)} AND {_BUCKET.name} IN ({', '.join(str(bucket) for bucket, _ in chunk)})"
            for day, day_keys in itertools.groupby(
                sorted(lookup_keys, key=lambda row: row[::-1]), lambda row: row[1]
            )
            for chunk in itertools.batched(day_keys, _VALUES_PER_LIST)
        ]
        return F.expr(_any_of(predicates))

    def write(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes and return them. They must already be merged within the batch."""
        if self.next_batch_id() not in (batch_id, batch_id + 1):
            raise ValueError(
                f"{self._folder.path} cannot take batch {batch_id}: "
                "the table and its checkpoint are out of step."
            )
        self._fold_before(batch_id)
        return self._write_piece(changes, batch_id, batch_id)

    def write_unseen(self, df: DataFrame, batch_id: int, day: str) -> DataFrame:
        """Deduplicate within the batch and against earlier batches, then append and return the new rows.

        Only stored rows whose date column ``day`` matches a date in the batch are scanned, and only the
        duplicates are shuffled. Spark can skip Parquet pages on DATE columns, but not on TIMESTAMP_NTZ.
        """
        new_df = df.distinct()
        if batch_id > 0:
            batch_dates = [
                date_literal(value) for value in df.agg(F.collect_set(day)).first()[0]
            ]
            duplicates_df = self.read(
                before=batch_id, where=F.col(day).isin(batch_dates), matching=df
            )
            new_df = new_df.join(duplicates_df, df.columns, "left_anti")
        return self.write(new_df, batch_id)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the entire table with ``df`` and return the written rows."""
        return self._write_piece(df, 0, self.next_batch_id())

    def _live_pieces(self) -> list[_BatchRange]:
        return _drop_superseded_ranges(_list_committed_ranges(self._folder))

    def _changes_in(self, segments: Sequence[_BatchRange]) -> DataFrame:
        storage_schema = (
            StructType([*self._schema, _BUCKET]) if self._key else self._schema
        )
        if not segments:
            return _create_empty_df(self._spark, storage_schema)
        paths = [f"{self._folder.path}/{segment.name}" for segment in segments]
        return self._spark.read.schema(storage_schema).parquet(*paths)

    def _merged(self, changes: DataFrame) -> DataFrame:
        changes = changes.drop(_BUCKET.name)
        return (self._merge(changes) if self._merge else changes).select(
            *self._schema.names
        )

    def _write_piece(self, df: DataFrame, first: int, last: int) -> DataFrame:
        segment = _BatchRange(
            first, last, attempt=len(self._folder.find(f"batches-{first}-{last}-*"))
        )
        df, options = df.select(*self._schema.names), {}
        if self._key:
            sort_cols = (
                [F.trunc(self._day, "month"), _BUCKET.name, self._day]
                if self._day
                else [_BUCKET.name]
            )
            df = df.withColumn(_BUCKET.name, F.hash(self._key))
            if first < last:
                # Range-partition so that a key lookup reads one file instead of all of them.
                df = df.repartitionByRange(*sort_cols, F.hash(*self._schema.names))
            df = df.sortWithinPartitions(*sort_cols)
            options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
        self._own_pieces[segment] = _write(df, self._folder / segment.name, **options)
        return self._changes_in([segment]).drop(_BUCKET.name)

    def _fold_before(self, batch_id: int) -> None:
        span = 1
        while batch_id > 0 and batch_id % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        if span == 1:
            return
        live_segments = self._live_pieces()
        # Readers have had time to finish with segments superseded by the previous compaction. Segments
        # from earlier runs are not owned by this process, so they are left in place and ignored.
        for segment in self._own_pieces.keys() - live_segments:
            self._own_pieces.pop(segment).remove()
        to_compact = [
            segment
            for segment in live_segments
            if batch_id - span <= segment.first < batch_id
        ]
        if len(to_compact) > 1:
            self._write_piece(
                self._merged(self._changes_in(to_compact)),
                to_compact[0].first,
                to_compact[-1].last,
            )


class AppendOnlyFolder:
    """A plain Parquet folder where batch and streaming readers see each appended row exactly once.

    Rows are written to a hidden staging folder, and the files are moved into place after it commits.
    A retried micro-batch reuses its committed staging folder and moves only the remaining files.
    """

    def __init__(self, path: str, schema: StructType | str):
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own_drafts: list[OwnFolder] = []

    def read(self, spark: SparkSession) -> DataFrame:
        if not Folder(spark, self.path).exists():
            return _create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(self.path)

    def next_number(self, spark: SparkSession) -> int:
        """Return the next sequence number, which increases with every append."""
        staging_paths = Folder(spark, self.path).find("_drafts/*")
        return max(
            (int(path.split("/")[1].partition("_")[0]) + 1 for path in staging_paths),
            default=0,
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        spark = df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_id = uuid.uuid4().hex if batch_id is None else f"{query_id}-{batch_id}"
        folder = Folder(spark, self.path)
        staging_root = folder / "_drafts"
        if _list_committed_folders(staging_root, f"*_{write_id}"):
            # A stateful query only commits its state when the batch is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            staging_folder = staging_root / f"{self.next_number(spark)}_{write_id}"
            self._own_drafts.append(
                _write(df.select(*self._schema.names), staging_folder)
            )
        staging_folder = (
            staging_root / _list_committed_folders(staging_root, f"*_{write_id}")[0]
        )
        for name in staging_folder.find("part-*"):
            (staging_folder / name).move_into(folder)
        while len(self._own_drafts) > 1:
            self._own_drafts.pop(0).remove()


class DatePartitionedTable:
    """A table partitioned by a date column, in which each run replaces a date range.

    Each date is read from the latest run whose range covers it, even if that run wrote no rows for it.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, date_column: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._date_column = date_column

    def replace(
        self, df: DataFrame, first: date = date.min, last: date = date.max
    ) -> None:
        """Replace the partitions from ``first`` to ``last`` (inclusive) with ``df``."""
        previous_run_ids = (
            name.removeprefix("run=").partition("_")[0]
            for name in self._folder.find("run=*")
        )
        run_id = max(map(int, previous_run_ids), default=0) + 1
        run_folder = self._folder / f"run={run_id:08}_{first}_{last}"
        _write(
            df.hint("rebalance", self._date_column),
            run_folder,
            partition_by=[self._date_column],
        )

    def read(self) -> DataFrame:
        live_partitions, _ = _classify_date_partitions(self._folder)
        paths = [f"{self._folder.path}/{partition}" for partition in live_partitions]
        if not paths:
            return _create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*self._schema.names)


def append_new_rows(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    overlap_filter: Column | None = None,
) -> DataFrame:
    """Append rows whose keys are not yet in a plain Parquet folder, and return its full contents.

    ``overlap_filter`` limits the existing rows that are checked for matching keys.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if Folder(df.sparkSession, folder).has_contents():
        existing_df = reader.parquet(folder).where(
            F.lit(True) if overlap_filter is None else overlap_filter
        )
        df = df.join(existing_df, list(keys), "left_anti")
    df.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return reader.parquet(folder)


def find_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the subfolders of a table, or of a job's tables, that will never be read again."""
    root = Folder(spark, folder)
    table_names = sorted({path.partition("/")[0] for path in root.find("*/batches-*")})
    superseded_paths = [
        f"{root.path}/{partition}" for partition in _classify_date_partitions(root)[1]
    ]
    for table in (root, *(root / name for name in table_names)):
        committed = _list_committed_ranges(table)
        live_segments = _drop_superseded_ranges(committed)
        superseded_paths += [
            f"{table.path}/{segment.name}"
            for segment in committed
            if segment not in live_segments
        ]
    return superseded_paths


def _classify_date_partitions(table: Folder) -> tuple[list[str], list[str]]:
    """Split a table's date partitions into live ones and those superseded by a later run."""
    live, superseded, later_ranges = [], [], []
    for run in reversed(_list_committed_folders(table, "run=*")):
        for partition in table.find(f"{run}/*=*"):
            partition_date = partition.rpartition("=")[2]
            is_superseded = any(
                first <= partition_date <= last for first, last in later_ranges
            )
            (superseded if is_superseded else live).append(partition)
        later_ranges.append(run.split("_")[1:])
    return live, superseded


def _any_of(predicates: Sequence[str]) -> str:
    """Combine SQL predicates with OR, using a balanced tree to limit expression depth."""
    if len(predicates) < 2:
        return predicates[0] if predicates else "false"
    mid = len(predicates) // 2
    return f"({_any_of(predicates[:mid])} OR {_any_of(predicates[mid:])})"


def _list_committed_ranges(table: Folder) -> list[_BatchRange]:
    return [
        _BatchRange(*map(int, name.split("-")[1:]))
        for name in _list_committed_folders(table, "batches-*")
    ]


def _drop_superseded_ranges(segments: Sequence[_BatchRange]) -> list[_BatchRange]:
    """Return the segments not superseded by a wider batch range or a later attempt, in batch order."""
    live_segments: list[_BatchRange] = []
    for segment in sorted(
        segments, key=lambda segment: (segment.first, -segment.last, -segment.attempt)
    ):
        if not live_segments or segment.first > live_segments[-1].last:
            live_segments.append(segment)
    return live_segments


def _write(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = (), **options: int
) -> OwnFolder:
    output_folder = folder.create()
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.options(**options).mode("append").partitionBy(*partition_by).parquet(
        output_folder.path
    )
    return output_folder


def _list_committed_folders(folder: Folder, pattern: str) -> list[str]:
    return [marker.partition("/")[0] for marker in folder.find(f"{pattern}/_SUCCESS")]


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).where(F.lit(False))
