"""Totals per recipient and month, updated incrementally as transaction export files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from chaintally.analyses.transactions import MEASURES, GAS_COLUMNS, select_valid_txns
from chaintally.operators.periods import aggregate_by_month
from chaintally.sources.exports import list_file_names, parse_lines, read_lines
from chaintally.sources.layouts import TRANSACTIONS
from chaintally.storage.tables import KeyedTable, add_up

FILES_PER_UPDATE = 1_000

_SCHEMA = (
    "to_address string, month string, file_name string, "
    "txn_count bigint, total_value decimal(38,0), total_gas bigint, total_gas_price decimal(38,0)"
)


class RecipientRollup:
    """An incremental rollup that stores the totals along with the names of the processed files.

    Both are rows of one table and are committed atomically, so an interruption can't double-count or lose a file.
    Files are identified by name and must not change after delivery.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._table = KeyedTable(
            spark,
            location,
            _SCHEMA,
            key=["to_address", "month", "file_name"],
            merge=add_up,
        )

    def totals(self) -> DataFrame:
        """Return the count and sums per ``to_address`` and ``month`` over all processed files, without deduplication."""
        return self._table.read().filter(col("file_name").isNull()).drop("file_name")

    def added_files(self) -> DataFrame:
        """Return the ``file_name`` of each file included in the totals."""
        return (
            self._table.read().filter(col("file_name").isNotNull()).select("file_name")
        )

    def new_files(self, export_location: str) -> DataFrame:
        """Return the files at ``export_location`` that have not been processed yet."""
        return list_file_names(self._spark, export_location).join(
            self.added_files(), "file_name", "left_anti"
        )

    def update(self, export_location: str, max_files: int = FILES_PER_UPDATE) -> int:
        """Process the first ``max_files`` new files of an export in a single write, and return the number processed."""
        file_names = [
            name
            for (name,) in self.new_files(export_location)
            .orderBy("file_name")
            .take(max_files)
        ]
        if file_names:
            # A filter on literal file names is pushed down to the scan, which then skips already processed files.
            lines = (
                read_lines(self._spark, export_location)
                .select("file_name", "line")
                .filter(col("file_name").isin(file_names))
            )
            file_markers = self._spark.range(1).select(
                explode(lit(file_names)).alias("file_name")
            )
            self._table.upsert(
                _aggregate_totals(lines).unionByName(
                    file_markers, allowMissingColumns=True
                )
            )
        return len(file_names)

    def catch_up(
        self, export_location: str, files_per_update: int = FILES_PER_UPDATE
    ) -> None:
        """Run updates until every file of the export has been processed."""
        while self.update(export_location, files_per_update) == files_per_update:
            pass


def _aggregate_totals(lines: DataFrame) -> DataFrame:
    txns = select_valid_txns(
        parse_lines(lines, TRANSACTIONS, "to_address", *GAS_COLUMNS), GAS_COLUMNS
    )
    sums = [F.sum(name).alias(f"total_{name}") for name in MEASURES]
    return aggregate_by_month(
        txns, count("*").alias("txn_count"), *sums, by=["to_address"]
    )
