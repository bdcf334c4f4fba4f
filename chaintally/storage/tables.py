"""Versioned output directories with atomic updates.

Each write goes to a new subdirectory named after its version range, and is committed once Spark writes the
``_SUCCESS`` marker. An interrupted job therefore leaves the previous snapshot readable. This module never deletes
data; :meth:`VersionedFolder.superseded` lists what a retention policy may delete.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from chaintally.storage.files import HadoopPath

_PART_NAME_PATTERN = re.compile(r"v(\d+)-(\d+)-[0-9a-f]+")
_VERSION_COLUMN = "_version"

# Columns with a leading underscore are internal job metadata. This one flags auxiliary rows that aren't part of the
# table but must be written together with it, such as quarantined lines.
AUXILIARY_COLUMN = "_aside"


class Part(NamedTuple):
    """The output of a single write, covering versions ``first`` to ``last`` inclusive."""

    first: int
    last: int
    location: str

    @property
    def span(self) -> int:
        return self.last - self.first + 1

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    def supersedes(self, other: "Part") -> bool:
        return (
            self.name != other.name
            and self.first <= other.first
            and other.last <= self.last
        )


class VersionedFolder:
    """A directory of committed writes, in any file format."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = HadoopPath(spark, location)
        self._recent = self._folder / "_recent"

    def parts(self) -> list[Part]:
        """Return the committed parts in the current snapshot, oldest first."""
        active_parts: list[Part] = []
        for part in sorted(
            self._recent_attempts(), key=lambda part: (-part.last, part.first)
        ):
            is_needed = not active_parts or part.last < active_parts[-1].first
            if (
                is_needed
                and (HadoopPath(self.spark, part.location) / "_SUCCESS").exists()
            ):
                active_parts.append(part)
        return active_parts[::-1]

    def version(self) -> int:
        """Return the current version, counting from 0, or -1 if nothing has been committed."""
        return max((part.last for part in self.parts()), default=-1)

    def superseded(self) -> list[str]:
        """Return the paths of old parts and interrupted writes that the current snapshot supersedes."""
        active_parts = self.parts()
        return [
            part.location
            for part in self._attempts()
            if any(active.supersedes(part) for active in active_parts)
        ]

    def publish(self, writer: DataFrameWriter) -> None:
        """Replace the current snapshot with the writer's output."""
        self.write(writer, first=0, last=self.version() + 1)

    def write(self, writer: DataFrameWriter, first: int, last: int) -> str:
        """Write a part for the given version range and return its location. ``first=0`` replaces all earlier parts."""
        part_dir = self._folder / f"v{first:08d}-{last:08d}-{uuid4().hex[:12]}"
        staged_manifest = self._folder / f"_{part_dir.name}"
        staged_manifest.write_text(
            "\n".join(part.name for part in [*self.parts(), part_dir])
        )
        staged_manifest.publish_as(self._recent)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            part_dir.location
        )
        return part_dir.location

    def _attempts(self) -> list[Part]:
        return _parse_parts((self._folder / "v*").matches())

    def _recent_attempts(self) -> list[Part]:
        """Return the latest write attempt and the snapshot before it, using the manifest to avoid a full listing."""
        if not self._recent.exists():
            return self._attempts()
        return _parse_parts(
            [self._folder / name for name in self._recent.read_text().split()]
        )


def _parse_parts(paths: Sequence[HadoopPath]) -> list[Part]:
    matches = (
        (_PART_NAME_PATTERN.fullmatch(path.name), path.location) for path in paths
    )
    return [
        Part(int(match[1]), int(match[2]), location)
        for match, location in matches
        if match
    ]


def resolve_current_paths(spark: SparkSession, location: str) -> list[str]:
    """Return the paths to read: the current parts of a versioned directory, otherwise ``location`` itself."""
    return [part.location for part in VersionedFolder(spark, location).parts()] or [
        location
    ]


def read_table(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read plain Parquet, or the current snapshot of a non-upserted stored table without its auxiliary data.

    Columns in ``schema`` that are missing from the table are null.
    """
    parts = VersionedFolder(spark, location).parts()
    if not parts:
        return (spark.read.schema(schema) if schema else spark.read).parquet(location)
    reader = (
        spark.read.schema(f"{schema}, {AUXILIARY_COLUMN} string")
        if schema
        else spark.read
    )
    rows = reduce(DataFrame.union, (reader.parquet(part.location) for part in parts))
    return drop_auxiliary_data(rows)


def drop_auxiliary_data(rows: DataFrame) -> DataFrame:
    """Drop auxiliary rows and underscore-prefixed metadata columns."""
    if AUXILIARY_COLUMN in rows.columns:
        rows = rows.filter(~col(AUXILIARY_COLUMN).cast("boolean").eqNullSafe(True))
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))


class StoredTable(VersionedFolder):
    """A versioned Parquet table that supports overwrite and append.

    A write is a no-op if the table has already reached the given ``version``. Streams pass their batch ID,
    which makes writes idempotent when a batch is replayed after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._combine(self._scan(self.parts()))

    def last_write(self) -> DataFrame:
        """Return only the rows from the latest write."""
        return self._scan(self.parts()[-1:]).drop(_VERSION_COLUMN)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if (version := self._due(version)) is not None:
            self._save(rows, 0, version)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to the table."""
        if (version := self._due(version)) is not None:
            self._fold_small_parts()
            self._save(rows, version, version)

    def _due(self, version: int | None) -> int | None:
        current_version = self.version()
        if version is None:
            return current_version + 1
        return version if version > current_version else None

    def _save(self, rows: DataFrame, first: int, last: int) -> None:
        typed_df = rows.select(
            *(
                col(field.name).cast(field.dataType.simpleString())
                for field in self.schema
            )
        )
        self.write(
            typed_df.write.format("parquet").partitionBy(*self._partition_by),
            first,
            last,
        )

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        part_dfs = [
            reader.parquet(part.location).withColumn(_VERSION_COLUMN, lit(part.last))
            for part in parts
        ]
        if not part_dfs:
            return reader.parquet().withColumn(_VERSION_COLUMN, lit(-1))
        return reduce(DataFrame.union, part_dfs)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.drop(_VERSION_COLUMN)

    def _fold_small_parts(self, fan_in: int = 8) -> None:
        """Compact the latest parts when their version spans are similar, so a row is rewritten only log(n) times."""
        while (
            len(latest := self.parts()[-fan_in:]) == fan_in
            and latest[0].span < fan_in * latest[-1].span
        ):
            self._save(
                self._combine(self._scan(latest)), latest[0].first, latest[-1].last
            )


def store(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, location, rows.schema, partition_by)
    table.replace(rows)
    return table.read()


MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def keep_max_by(*order_cols: str) -> MergeFunction:
    """Build a merge function that keeps each key's highest row by ``order_cols``, breaking ties by latest version."""

    def merge(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*key).orderBy(*map(desc, (*order_cols, _VERSION_COLUMN)))
        )
        return (
            rows.withColumn("_place", row_num)
            .filter("_place = 1")
            .drop("_place", _VERSION_COLUMN)
        )

    return merge


def add_up(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum each measure column."""
    measure_cols = [
        name for name in rows.columns if name not in (*key, _VERSION_COLUMN)
    ]
    return rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in measure_cols))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows, so its cost scales with the batch size rather than the table size.
    Reads merge those rows with earlier versions. Keys must be unique within each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: Sequence[str],
        merge: MergeFunction | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, schema, partition_by)
        self.key = key
        self._merge = merge or keep_max_by()

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current snapshot, merged by key.

        ``prefilter`` filters stored rows before the merge. If it keeps a row, it must keep all later rows for that key.
        """
        parts = self.parts()
        rows = prefilter(self._scan(parts)) if prefilter else self._scan(parts)
        return self._combine(rows) if len(parts) > 1 else rows.drop(_VERSION_COLUMN)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert rows with new keys and merge the rest into the existing rows with matching keys."""
        self.append(rows, version)

    def compact(self) -> None:
        """Rewrite the table as a single part, so reads need no shuffle until the next upsert."""
        if len(parts := self.parts()) > 1:
            self._save(self._combine(self._scan(parts)), 0, parts[-1].last)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return self._merge(rows, self.key)
