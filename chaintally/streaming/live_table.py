"""Base class for streaming tables, providing checkpointing, storage and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chaintally.sources.ledger import Ledger
from chaintally.storage.files import HadoopPath
from chaintally.storage.tables import StoredTable
from chaintally.streaming.sources import replay

# Without a watermark the state grows with the ledger, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 128 * 2**20

_startup_lock = Lock()


class LiveTable(ABC):
    """A stored table under ``location``, updated by a streaming query. Table versions are the query's batch IDs."""

    # The source ledger tables with their required columns, and the stream's output mode.
    sources: ClassVar[Mapping[str, Sequence[str]]]
    mode: ClassVar[str]

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.table = self._open(f"{location}/table")

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with one stream per entry in ``sources``, resuming from the last checkpoint.

        The query stops after processing all available data, unless ``every`` sets a trigger interval such as
        ``"1 minute"``. The first run permanently fixes the number of state ``partitions``, which defaults to the
        session's shuffle partition count.
        """
        checkpoint = HadoopPath(self.spark, self.location) / "checkpoint"
        if self.table.parts() and not checkpoint.exists():
            raise FileNotFoundError(
                f"the table in {self.location} has lost its checkpoint and can't be continued"
            )
        inputs = (
            stream.select(*columns)
            for stream, columns in zip(streams, self.sources.values(), strict=True)
        )
        writer = (
            self._transform(*inputs)
            .writeStream.outputMode(self.mode)
            .foreachBatch(self._store_once)
            .option("checkpointLocation", checkpoint.location)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with _override_startup_conf(
            self.spark,
            _ROCKSDB_STATE_CONF,
            fixed={_SHUFFLE_PARTITIONS_KEY: partitions} if partitions else {},
        ):
            return writer.start()

    def backfill(self, ledger: Ledger) -> DataFrame:
        """Populate a new table by replaying the full ledger in several batches, and return the result."""
        # Every partition commits its state in every batch, so limit a small ledger to one partition per core.
        input_bytes = sum(
            HadoopPath(self.spark, ledger.location(name)).size()
            for name in self.sources
        )
        max_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            input_bytes // _INPUT_BYTES_PER_PARTITION,
        )
        streams = [
            replay(ledger, name, columns) for name, columns in self.sources.items()
        ]
        self.start(
            *streams,
            partitions=min(
                max_partitions, int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            ),
        ).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    @abstractmethod
    def _open(self, location: str) -> StoredTable:
        """Return the output table at ``location``."""

    @abstractmethod
    def _transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream written to the table."""

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        write = self.table.replace if self.mode == "complete" else self.table.append
        write(batch_df, batch_id)

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.version():
            self._store(batch_df, batch_id)
        else:
            # The query stopped between writing and checkpointing. Spark must still run the batch to commit its state.
            batch_df.write.format("noop").mode("append").save()


@contextmanager
def _override_startup_conf(
    spark: SparkSession, defaults: Mapping[str, str], fixed: Mapping[str, int]
) -> Iterator[None]:
    """Override the session config while a query starts and copies it. ``defaults`` apply only to unset keys."""
    with _startup_lock:
        original_conf = {key: spark.conf.get(key, None) for key in (*defaults, *fixed)}
        overrides = {
            key: value for key, value in defaults.items() if original_conf[key] is None
        } | dict(fixed)
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in overrides:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
