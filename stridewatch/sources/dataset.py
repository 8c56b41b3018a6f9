"""Input dataset layout for the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridewatch import schemas
from stridewatch.sources.topics import FolderTopic, ParquetSource


class Dataset:
    """A folder with one ``<table>.parquet`` file or folder for each input table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.change_topic = FolderTopic(self._path("change_topic"))
        self.risk_topic = FolderTopic(self._path("risk_topic"))
        self.feed_topic = FolderTopic(self._path("feed_topic"))
        self.step_source = ParquetSource(self._path("step_events"), schemas.STEP)

    def change_records(self) -> DataFrame:
        return self.change_topic.read(self._spark)

    def risk_records(self) -> DataFrame:
        return self.risk_topic.read(self._spark)

    def feed_records(self) -> DataFrame:
        return self.feed_topic.read(self._spark)

    def step_events(self) -> DataFrame:
        return self.step_source.read(self._spark)

    def set_dump(self) -> DataFrame:
        return self._read("set_dump", schemas.SET_MEMBER)

    def set_writes(self) -> DataFrame:
        return self._read("set_writes", schemas.SET_WRITE)

    def range_requests(self) -> DataFrame:
        return self._read("range_requests", schemas.RANGE_REQUEST)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return ParquetSource(self._path(table), schema).read(self._spark)

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"
