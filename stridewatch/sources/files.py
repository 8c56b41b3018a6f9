"""Folder operations on any file system that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def has_contents(self) -> bool:
        return self.exists() and len(self._file_system.listStatus(self._location)) > 0

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._location) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def move_into(self, destination: "Folder") -> None:
        """Atomically move this file into the destination folder."""
        if not self._file_system.rename(
            self._location, (destination / self._location.getName())._location
        ):
            raise OSError(f"Could not move {self.path} into {destination.path}.")

    def create(self) -> "OwnFolder":
        """Create the folder, failing if it exists. Only folders created this way can be removed."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        return OwnFolder(self.spark, self.path)


class OwnFolder(Folder):
    """A folder created by this process."""

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
