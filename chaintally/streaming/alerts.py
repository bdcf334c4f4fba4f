"""Alerts on payments to listed scam addresses."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, sort_array

from chaintally.analyses.transactions import TIME
from chaintally.operators.joins import fits_broadcast, lookup_join
from chaintally.operators.key_filter import KeyFilter
from chaintally.storage.scratch import drop_materialized, materialize
from chaintally.storage.tables import StoredTable
from chaintally.streaming.live_table import LiveTable
from chaintally.streaming.repeats import deduplicate_stream


class ScamAlerts(LiveTable):
    """Emit exactly one alert per payment to a listed address, with the matching scam IDs and categories."""

    sources = {"ledger_txns": ("hash", "from_address", "to_address", "value", TIME)}
    mode = "append"

    def __init__(self, scams: DataFrame, location: str):
        super().__init__(scams.sparkSession, location)
        self._scams = scams

    @cached_property
    def _watch_list(self) -> DataFrame:
        """Scam IDs and categories per address, materialized once when the stream first starts."""
        return materialize(
            self._scams.groupBy(col("address").alias("to_address")).agg(
                sort_array(collect_set("id")).alias("scam_ids"),
                sort_array(collect_set("category")).alias("categories"),
            )
        )

    @cached_property
    def _is_short(self) -> bool:
        return fits_broadcast(self._watch_list)

    def _open(self, location: str) -> StoredTable:
        schema = (
            "hash string, from_address string, to_address string, value decimal(38,0), block_timestamp bigint, "
            "scam_ids array<string>, categories array<string>"
        )
        return StoredTable(self.spark, location, schema)

    def _transform(self, txns: DataFrame) -> DataFrame:
        # Filter before deduplicating to keep unrelated hashes out of the state store.
        candidates = KeyFilter(self._watch_list, "to_address").possible(
            txns.filter(col("value") > 0)
        )
        return deduplicate_stream(candidates, "hash")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._is_short:
            self.table.append(
                batch_df.join(broadcast(self._watch_list), "to_address"), batch_id
            )
        else:
            # Splitting skewed join keys scans the candidates twice, but a stateful batch can only be read once.
            candidates = materialize(batch_df)
            self.table.append(
                lookup_join(candidates, self._watch_list, "to_address"), batch_id
            )
            drop_materialized(candidates)
