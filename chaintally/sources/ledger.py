"""The typed ledger: a folder of uncleaned Parquet tables that may contain nulls and duplicate rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chaintally.sources.exports import LINE_SCHEMA
from chaintally.sources.feeds import FEED_SCHEMA
from chaintally.storage.tables import read_table

SCHEMAS = {
    "ledger_txns": (
        "hash string, nonce bigint, block_hash string, block_number bigint, transaction_index bigint, "
        "from_address string, to_address string, value decimal(38,0), gas bigint, gas_price decimal(38,0), "
        "input string, block_timestamp bigint"
    ),
    "ledger_blocks": (
        "number bigint, hash string, parent_hash string, nonce string, sha3_uncles string, logs_bloom string, "
        "transactions_root string, state_root string, receipts_root string, miner string, "
        "difficulty decimal(38,0), total_difficulty decimal(38,0), size bigint, extra_data string, "
        "gas_limit bigint, gas_used bigint, timestamp bigint, transaction_count bigint"
    ),
    "block_headers": (
        "hash string, number bigint, parent_hash string, miner string, size bigint, timestamp bigint, "
        "transaction_count bigint"
    ),
    "ledger_contracts": (
        "address string, bytecode string, function_sighashes array<string>, is_erc20 boolean, "
        "is_erc721 boolean, block_number bigint"
    ),
    "scam_listings": "address string, id string, category string, status string",
    "scam_feeds": FEED_SCHEMA,
    "block_lines": LINE_SCHEMA,
    "txn_lines": LINE_SCHEMA,
    "contract_lines": LINE_SCHEMA,
    "scam_lines": LINE_SCHEMA,
}


@dataclass(frozen=True)
class Ledger:
    """Reads the ``<name>.parquet`` tables in a folder. Each is a file, a folder of files, or the output of a load.

    Transactions or block headers with the same hash are exact duplicates, as are blocks with the same number.
    """

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location(name), SCHEMAS[name])

    @property
    def txns(self) -> DataFrame:
        return self.table("ledger_txns")

    @property
    def blocks(self) -> DataFrame:
        return self.table("ledger_blocks")

    @property
    def contracts(self) -> DataFrame:
        return self.table("ledger_contracts")

    @property
    def scams(self) -> DataFrame:
        return self.table("scam_listings")

    @property
    def feeds(self) -> DataFrame:
        return self.table("scam_feeds")
