"""Load raw exports into typed tables so that downstream analyses don't have to re-parse the text."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from chaintally.functions.calendar import month_label, utc_day
from chaintally.sources.exports import HEADER, MALFORMED, inspect_lines
from chaintally.sources.layouts import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS, Layout
from chaintally.storage.tables import AUXILIARY_COLUMN, store, drop_auxiliary_data


class LoadResult(NamedTuple):
    """The typed rows and quarantined lines of a load. Together with the headers, they account for every input line."""

    rows: DataFrame
    quarantine: DataFrame


def load_blocks(lines: DataFrame, output: str) -> LoadResult:
    """Load the block export, adding each block's month."""
    return _load(lines, BLOCKS, output, time="timestamp")


def load_transactions(lines: DataFrame, output: str) -> LoadResult:
    """Load the transaction export, partitioned by month to allow partition pruning."""
    return _load(lines, TRANSACTIONS, output, time="block_timestamp", by_month=True)


def load_contracts(lines: DataFrame, output: str) -> LoadResult:
    """Load the contract export. Lines with commas in their quoted selector list are quarantined."""
    return _load(lines, CONTRACTS, output)


def load_scams(lines: DataFrame, output: str) -> LoadResult:
    """Load the scam CSV, keeping its four fields unchanged."""
    return _load(lines, SCAMS, output)


def _load(
    lines: DataFrame,
    layout: Layout,
    output: str,
    time: str | None = None,
    by_month: bool = False,
) -> LoadResult:
    """Write valid and quarantined rows as two partitions of one table, in a single scan and an atomic commit.

    Quarantined rows are flagged as auxiliary, so readers of the table see only the typed rows.
    """
    is_malformed = col("shape") == MALFORMED
    month_columns = [month_label(utc_day(time)).alias("month")] if time else []
    raw_line = when(is_malformed, struct(*lines.columns)).alias("_line")
    rows = (
        inspect_lines(lines, layout)
        .filter(col("shape") != HEADER)
        .select(
            "line_id",
            *layout.columns,
            *month_columns,
            raw_line,
            is_malformed.alias(AUXILIARY_COLUMN)
        )
    )
    partition_columns = [AUXILIARY_COLUMN, "month"] if by_month else [AUXILIARY_COLUMN]
    if by_month:
        # Rebalance so that late-arriving lines don't produce a small file per task and month. It also splits large months.
        rows = rows.hint("rebalance", *partition_columns)

    stored = store(rows, output, partition_columns)
    return LoadResult(
        rows=drop_auxiliary_data(stored),
        quarantine=stored.filter(AUXILIARY_COLUMN).select("_line.*"),
    )
