"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
from itertools import count
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chaintally.catalog import load_sql_definitions
from chaintally.sources.layouts import TRANSACTIONS
from chaintally.sources.ledger import SCHEMAS, Ledger
from chaintally.streaming.alerts import ScamAlerts
from chaintally.streaming.block_completion import BlockCompletion
from chaintally.streaming.ingest import TransactionIngest
from chaintally.streaming.sessions import SenderSessions
from chaintally.streaming.sources import stream_lines, stream_table
from chaintally.streaming.totals import (
    GasPriceWindows,
    MinerTotals,
    MonthlyAvgValue,
    TopContracts,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.ledgers import make_arrow_table, make_df, line, make_txn

# Maps each stream name to its table class and the static lookup table it requires, if any.
STREAMS = {
    "stream_transaction_ingest": (TransactionIngest, None),
    "stream_monthly_avg_value": (MonthlyAvgValue, None),
    "stream_top_contracts": (TopContracts, "ledger_contracts"),
    "stream_miner_totals": (MinerTotals, None),
    "stream_scam_alerts": (ScamAlerts, "scam_listings"),
    "stream_gas_price_windows": (GasPriceWindows, None),
    "stream_block_completion": (BlockCompletion, None),
    "stream_sender_sessions": (SenderSessions, None),
}


class StreamInputDirs:
    """Input directories for file-based streaming sources, one per ledger table."""

    def __init__(self, base_dir: Path, *tables: str):
        self._folders = {table: base_dir / table for table in tables}
        self._numbers = count()
        for input_dir in self._folders.values():
            input_dir.mkdir()

    def deliver(self, table, rows):
        staging_file = self._folders[table] / "_unfinished"
        pq.write_table(make_arrow_table(table, rows), staging_file)
        staging_file.rename(staging_file.with_name(f"{next(self._numbers)}.parquet"))

    def catch_up(self, job):
        streams = [
            stream_table(job.spark, str(input_dir), SCHEMAS[table])
            for table, input_dir in self._folders.items()
        ]
        job.start(*streams).awaitTermination()
        return job.read()


def fail_before_checkpoint_commit(job):
    """Patch the job to fail after writing a micro-batch to its table but before committing the checkpoint."""

    def store_then_fail(batch_df, batch_id, original=job._store):
        original(batch_df, batch_id)
        raise InterruptedError("stopped")

    job._store = store_then_fail
    return job


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_processes_rows_exactly_once(
    wide_spark, odd, odd_folder, tmp_path, name
):
    job_cls, lookup_table = STREAMS[name]
    inputs = StreamInputDirs(tmp_path, *job_cls.sources)

    def create_job():
        return job_cls(
            (
                Ledger(wide_spark, odd_folder).table(lookup_table)
                if lookup_table
                else wide_spark
            ),
            str(tmp_path / "live"),
        )

    def write_input_slice(offset):
        for source in job_cls.sources:
            inputs.deliver(source, odd[source][offset::3])

    write_input_slice(2)
    inputs.catch_up(create_job())
    write_input_slice(0)
    with pytest.raises(StreamingQueryException, match="stopped"):
        inputs.catch_up(fail_before_checkpoint_commit(create_job()))
    write_input_slice(1)
    assert_matches_sql(
        inputs.catch_up(create_job()), load_sql_definitions()[name], odd_folder
    )


@pytest.mark.parametrize("period", [10**6, 3800], ids=["one period", "across periods"])
def test_late_rows_merge_and_extend_sessions(spark, tmp_path, period):
    inputs = StreamInputDirs(tmp_path, "ledger_txns")
    job = SenderSessions(spark, str(tmp_path / "live"), period=period)

    def ingest_and_get_sessions(*timestamps):
        inputs.deliver(
            "ledger_txns",
            [make_txn("a", "b", time=timestamp) for timestamp in timestamps],
        )
        return sorted(
            collect_rows(
                inputs.catch_up(job).select(
                    "first_timestamp", "last_timestamp", "txn_count"
                )
            )
        )

    assert ingest_and_get_sessions(2000, 5600, 7401) == [
        (2000, 2000, 1),
        (5600, 5600, 1),
        (7401, 7401, 1),
    ]
    assert ingest_and_get_sessions(3800) == [(2000, 5600, 3), (7401, 7401, 1)]
    assert ingest_and_get_sessions(None) == [(2000, 5600, 3), (7401, 7401, 1)]
    assert ingest_and_get_sessions(200, 5600) == [(200, 5600, 5), (7401, 7401, 1)]
    assert ingest_and_get_sessions(7400) == [(200, 7401, 7)]


def test_block_is_emitted_when_complete_and_retracted_on_excess_transactions(
    spark, tmp_path
):
    inputs = StreamInputDirs(tmp_path, "ledger_blocks", "ledger_txns")
    job = BlockCompletion(spark, str(tmp_path / "live"))
    first_txn, second_txn, third_txn = (
        make_txn("a", "b", 5, block_number=1) for _ in range(3)
    )

    inputs.deliver("ledger_txns", [first_txn])
    inputs.deliver(
        "ledger_blocks",
        [{"number": 1, "transaction_count": 2}, {"number": 2, "transaction_count": 0}],
    )
    assert_rows(inputs.catch_up(job), [(2, None, 0, 0, 0)])
    inputs.deliver("ledger_txns", [first_txn, second_txn])
    assert_rows(inputs.catch_up(job), [(1, None, 2, 10, 42_000), (2, None, 0, 0, 0)])
    inputs.deliver("ledger_txns", [third_txn])
    assert_rows(inputs.catch_up(job), [(2, None, 0, 0, 0)])


def test_ingest_reads_text_files_and_quarantines_invalid_lines_with_reason(
    spark, tmp_path
):
    # The corrupt lines are synthetic.
    invalid_lines = {
        "0x1,cut": "wrong_field_count",
        line(TRANSACTIONS, value=1, block_timestamp=1): "no_hash",
        line(TRANSACTIONS, hash="0x1", value="nan", block_timestamp=1): "bad_number",
    }
    valid_lines = [
        line(TRANSACTIONS, hash="0x1", value=value, gas="bad", block_timestamp=1)
        for value in (9, 2)
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        "\n".join([TRANSACTIONS.header, *valid_lines, *invalid_lines])
    )

    job = TransactionIngest(spark, str(tmp_path / "live"))
    job.start(stream_lines(spark, str(tmp_path / "inbox"))).awaitTermination()

    assert collect_rows(job.read().drop("line_id")) == [
        ("0x1", "", "", 2, None, None, 1)
    ]
    assert_rows(job.quarantine.read().select("line", "reason"), invalid_lines.items())


def test_stream_picks_up_new_files_and_fails_on_missing_checkpoint(spark, tmp_path):
    inputs = StreamInputDirs(tmp_path, "ledger_blocks")
    job = MinerTotals(spark, str(tmp_path / "live"))
    query = job.start(
        stream_table(spark, str(tmp_path / "ledger_blocks"), SCHEMAS["ledger_blocks"]),
        every="1 second",
    )
    try:
        for block_number in (1, 2):
            inputs.deliver(
                "ledger_blocks",
                [{"number": block_number, "miner": "m", "size": 10}] * 3,
            )
            while job.table.version() < block_number - 1:
                query.processAllAvailable()
            assert collect_rows(job.read()) == [
                ("m", block_number, 10 * block_number, None)
            ]
    finally:
        query.stop()

    copytree(tmp_path / "live" / "table", tmp_path / "copy" / "table")
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        inputs.catch_up(MinerTotals(spark, str(tmp_path / "copy")))


def test_backfill_runs_multiple_batches_and_preserves_session_conf(
    spark, odd_folder, tmp_path
):
    original_conf = spark.conf.getAll
    job = MinerTotals(spark, str(tmp_path))
    job.backfill(Ledger(spark, odd_folder))
    assert job.table.version() == 2
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_files_with_same_mtime_are_ordered_by_path_for_any_batch_size(
    spark, tmp_path, files_per_batch
):
    (tmp_path / "inbox").mkdir()
    for name, values in {"a.csv": [1], "b.csv": [3, 3, 2]}.items():
        lines = (
            line(TRANSACTIONS, hash="0x1", value=value, block_timestamp=1)
            for value in values
        )
        (tmp_path / "inbox" / name).write_text("\n".join(lines))
        os.utime(tmp_path / "inbox" / name, (10**9, 10**9))
    job = TransactionIngest(spark, str(tmp_path / "live"))
    job.start(
        stream_lines(spark, str(tmp_path / "inbox"), files_per_batch)
    ).awaitTermination()
    assert collect_rows(job.read().select("line_id", "value")) == [(None, 2)]


def test_late_rows_scan_only_affected_session_partitions(spark, tmp_path):
    inputs = StreamInputDirs(tmp_path, "ledger_txns")
    job = SenderSessions(spark, str(tmp_path / "live"), period=10_000)
    inputs.deliver(
        "ledger_txns",
        [make_txn("a", "b", time=timestamp) for timestamp in (5000, 15_000, 25_000)],
    )
    inputs.catch_up(job)
    (unaffected_file,) = tmp_path.glob("live/table/*/period=1/*.parquet")
    original_bytes = unaffected_file.read_bytes()

    unaffected_file.write_bytes(b"unreadable")
    inputs.deliver(
        "ledger_txns",
        [make_txn("a", "b", time=timestamp) for timestamp in (5001, 25_001)],
    )
    inputs.catch_up(job)

    unaffected_file.write_bytes(original_bytes)
    assert_rows(
        job.read().select("first_timestamp", "txn_count"),
        [(5000, 2), (15_000, 1), (25_000, 2)],
    )


def test_alerts_read_scam_list_once_and_keep_state_only_for_candidates(
    wide_spark, tmp_path
):
    make_df(wide_spark, "scam_listings", [("s", "1")]).coalesce(1).write.parquet(
        str(tmp_path / "scams")
    )
    inputs = StreamInputDirs(tmp_path, "ledger_txns")
    job = ScamAlerts(
        wide_spark.read.parquet(str(tmp_path / "scams")), str(tmp_path / "live")
    )
    inputs.catch_up(job)
    (listings_file,) = tmp_path.glob("scams/*.parquet")
    listings_file.write_bytes(b"unreadable")

    inputs.deliver(
        "ledger_txns",
        [make_txn("a", "s"), *(make_txn("a", f"other {i}") for i in range(500))],
    )
    query = job.start(
        stream_table(wide_spark, str(tmp_path / "ledger_txns"), SCHEMAS["ledger_txns"])
    )
    query.awaitTermination()
    assert (
        job.read().count(),
        query.recentProgress[0].stateOperators[0].numRowsUpdated,
    ) == (1, 1)
