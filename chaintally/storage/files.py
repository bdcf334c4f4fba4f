"""File operations not offered by DataFrame writers, using the session's Hadoop FileSystem API."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A local, HDFS or object store path."""

    spark: SparkSession = field(repr=False, compare=False)
    location: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.location.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self.spark, self.location.rstrip("/").rpartition("/")[0] or "."
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def files(self) -> list[tuple[str, int, int]]:
        """Return sorted (path, size in bytes, modification time in epoch ms) for all files at or under this path."""
        entries = []
        file_iterator = self._file_system.listFiles(self._path, True)
        while file_iterator.hasNext():
            status = file_iterator.next()
            entries.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return sorted(entries)

    def matches(self) -> list[HadoopPath]:
        """Expand this path as a glob pattern and return the matching paths, sorted."""
        statuses = self._file_system.globStatus(self._path) or []
        return [
            HadoopPath(self.spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: HadoopPath) -> None:
        """Rename this fully written file to ``target``, overwriting any existing file."""
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop("FileUtil").rename(
            self._file_system, self._path, target._path, options
        )

    def create_temporary(self) -> None:
        """Create a new directory that Hadoop deletes when the application exits."""
        if self.exists():
            raise FileExistsError(self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. The library only calls this on uniquely named directories it created."""
        self._file_system.delete(self._path, True)

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _path(self):
        return self._hadoop("Path")(self.location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )
