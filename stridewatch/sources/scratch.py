"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Results that are read more than once are written there, so they outlive any executor. Every scratch
folder has a new random name and is removed when its scope or the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stridewatch.session import is_local
from stridewatch.sources.files import Folder, OwnFolder

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder and return its path."""
    folder = Folder(
        spark, f"{_get_scratch_root(spark)}/stridewatch-{uuid.uuid4().hex}"
    ).create()
    folder.remove_at_exit()
    if (scoped_folders := _scoped_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back, so that it is cheap to reuse."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they don't accumulate in long-running jobs."""
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stridewatch-"))
    return sc.getCheckpointDir()
