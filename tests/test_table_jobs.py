"""Tests for the jobs that load and maintain stored tables. The malformed lines and scam reports are synthetic."""

from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest

from chaintally.analyses.queries import top_miners_by_size
from chaintally.cli import main
from chaintally.plans import derived_tables, loads, scam_list
from chaintally.plans.queries import top_miners_job
from chaintally.plans.recipient_rollup import RecipientRollup
from chaintally.plans.transaction_merge import (
    upsert_transactions,
    open_transaction_table,
)
from chaintally.sources.layouts import (
    BLOCKS,
    CONTRACTS,
    HEX_COLUMNS,
    SCAMS,
    TRANSACTIONS,
)
from chaintally.sources.ledger import Ledger
from chaintally.storage.tables import VersionedFolder, resolve_current_paths, read_table
from tests.comparison import assert_rows, collect_rows
from tests.ledgers import (
    SEPTEMBER_2015,
    at,
    make_line_rows,
    feed,
    make_df,
    line,
    make_txn,
)


def read_stored_table(spark, path):
    return read_table(spark, str(path))


@contextmanager
def stopped_while_writing():
    """Simulate an interrupted write that leaves its data files without a ``_SUCCESS`` marker."""

    def write_then_fail(folder, *args, original=VersionedFolder.write, **kwargs):
        (Path(original(folder, *args, **kwargs)) / "_SUCCESS").unlink()
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "write", write_then_fail)
        yield


@pytest.mark.parametrize(
    ("load", "table", "layout"),
    [
        (loads.load_blocks, "block_lines", BLOCKS),
        (loads.load_transactions, "txn_lines", TRANSACTIONS),
        (loads.load_contracts, "contract_lines", CONTRACTS),
        (loads.load_scams, "scam_lines", SCAMS),
    ],
)
def test_every_non_header_line_is_loaded_or_quarantined(
    spark, odd, tmp_path, load, table, layout
):
    load_result = load(make_df(spark, table, odd[table]), str(tmp_path))
    malformed_rows = [
        row for row in odd[table] if row["line"].count(",") != len(layout.fields) - 1
    ]
    header_rows = [row for row in odd[table] if row["line"] == layout.header]
    assert_rows(
        load_result.quarantine.select("line_id", "file_name", "line"),
        [(row["line_id"], row["file_name"], row["line"]) for row in malformed_rows],
    )
    assert load_result.rows.count() + len(malformed_rows) + len(header_rows) == len(
        odd[table]
    )


def test_transactions_are_partitioned_by_month(spark, tmp_path):
    timestamps = [SEPTEMBER_2015 - 1, SEPTEMBER_2015, "bad"]
    lines = make_line_rows(
        line(TRANSACTIONS, value=10**37 + 1, block_timestamp=timestamp)
        for timestamp in timestamps
    )
    loads.load_transactions(make_df(spark, "txn_lines", lines), str(tmp_path))
    (partition_dir,) = tmp_path.rglob("month=2015-09")
    assert collect_rows(
        spark.read.parquet(str(partition_dir)).select("line_id", "value")
    ) == [(1, 10**37 + 1)]


def test_scam_csv_uses_minimal_quoting_and_replaces_previous_version(spark, tmp_path):
    record = {
        "id": 7,
        "addresses": [" 0xa ", None],
        "category": "Fake, ICO",
        "status": 'so-called "é"',
    }
    feeds = [
        feed(1, 0, record, {"id": "8", "addresses": ["0xb"], "status": ""}),
        (2, at(0), "{"),
    ]
    scam_list.convert_feeds(
        make_df(spark, "scam_feeds", [feed(0, 0, {"addresses": ["old"]})]),
        str(tmp_path),
    )
    scam_list.convert_feeds(
        make_df(spark, "scam_feeds", feeds).coalesce(1), str(tmp_path)
    )

    (version_dir,) = resolve_current_paths(spark, str(tmp_path / "scams.csv"))
    (csv_file,) = Path(urlparse(version_dir).path).glob("*.csv")
    assert csv_file.read_text(encoding="utf-8").splitlines() == [
        "Address,Id,Cat,Status",
        ' 0xa ,7,"Fake, ICO","so-called ""é"""',
        ',7,"Fake, ICO","so-called ""é"""',
        "0xb,8,,",
    ]
    assert collect_rows(
        read_stored_table(spark, tmp_path / "unreadable").select("feed_id", "problem")
    ) == [(2, "invalid_json")]


def test_merge_feeds_inserts_updates_deletes_and_recovers_from_interruption(
    spark, tmp_path
):
    def merge(*feeds):
        return scam_list.merge_feeds(
            make_df(spark, "scam_feeds", feeds), str(tmp_path), initial_df
        )

    initial_df = make_df(
        spark,
        "scam_listings",
        [("0xa", scam_id, "Phishing", "Active") for scam_id in "1123"],
    )
    first_feed = feed(
        1,
        10,
        {"id": 2, "addresses": ["0xb", "0xb", None], "status": "Offline"},
        {"id": 3, "addresses": []},
    )
    second_feed = feed(2, 20, {"id": 4, "addresses": ["0xc"]}, {"id": 1})
    expected_after_first = [
        ("1", "0xa", "Phishing", "Active", "list"),
        ("2", "0xb", None, "Offline", "feed"),
    ]

    assert_rows(merge(first_feed), expected_after_first)
    assert_rows(merge(first_feed), expected_after_first)
    with stopped_while_writing():
        merge(second_feed)
    assert_rows(merge(), expected_after_first)
    assert_rows(
        merge(second_feed), [*expected_after_first, ("4", "0xc", None, None, "feed")]
    )


def test_upsert_transactions_is_atomic_and_idempotent(spark, tmp_path):
    initial_df = make_df(
        spark,
        "ledger_txns",
        [make_txn("a", None, 1, hash="kept"), make_txn("a", "b", 2, hash="changed")]
        * 2,
    )
    lines = [
        *make_line_rows(
            [
                line(TRANSACTIONS, **make_txn("a", "b", value, hash="changed"))
                for value in (3, 4, "nan")
            ],
            received=9,
        ),
        *make_line_rows(
            [
                line(TRANSACTIONS, **make_txn("a", "b", 5, hash=txn_hash))
                for txn_hash in ("changed", "new", "")
            ],
            first_id=9,
        ),
    ]
    args = make_df(spark, "txn_lines", lines), str(tmp_path), initial_df
    table = open_transaction_table(spark, str(tmp_path))

    upsert_transactions(make_df(spark, "txn_lines", []), str(tmp_path), initial_df)
    with stopped_while_writing():
        upsert_transactions(*args)
    assert_rows(table.read().select("hash", "value"), [("kept", 1), ("changed", 2)])

    merged_df = upsert_transactions(*args)
    expected = [("kept", 1, "kept"), ("changed", 4, "replaced"), ("new", 5, "inserted")]
    assert_rows(merged_df.select("hash", "value", "action"), expected)
    upsert_transactions(*args)
    assert_rows(table.read(), collect_rows(merged_df.drop("action")))


def test_rollup_processes_each_file_exactly_once(spark, tmp_path):
    def write_export_file(file_name, *payments):
        raw_lines = [
            line(TRANSACTIONS, **make_txn("a", "0xb", value, timestamp))
            for value, timestamp in payments
        ]
        (export_dir / file_name).write_text(
            "\n".join([TRANSACTIONS.header, *raw_lines])
        )

    export_dir = tmp_path / "export"
    export_dir.mkdir()
    rollup = RecipientRollup(spark, str(tmp_path / "rollup"))

    write_export_file(
        "1.csv", (1, SEPTEMBER_2015 - 1), (2, SEPTEMBER_2015), (2, SEPTEMBER_2015)
    )
    write_export_file("2.csv", ("nan", SEPTEMBER_2015))
    assert [rollup.update(str(export_dir)) for _ in range(2)] == [2, 0]

    write_export_file("0.csv", (10, SEPTEMBER_2015 - 1))
    write_export_file("with space é.csv", (100, SEPTEMBER_2015))
    with stopped_while_writing():
        rollup.update(str(export_dir))
    rollup.catch_up(str(export_dir), files_per_update=1)

    assert rollup.added_files().count() == 4
    assert_rows(
        rollup.totals(),
        [("0xb", "2015-08", 2, 11, 42_000, 20), ("0xb", "2015-09", 3, 104, 63_000, 30)],
    )


def test_slim_blocks_are_deduplicated_and_exclude_hex_columns(
    spark, odd_folder, tmp_path
):
    blocks_df = Ledger(spark, odd_folder).blocks
    derived_tables.export_slim_blocks(blocks_df, str(tmp_path))
    expected_columns = [name for name in blocks_df.columns if name not in HEX_COLUMNS]
    assert read_stored_table(spark, tmp_path).columns == expected_columns
    assert_rows(
        read_stored_table(spark, tmp_path),
        set(collect_rows(blocks_df.select(expected_columns))),
    )


def test_rollup_counts_same_named_files_in_different_directories(spark, tmp_path):
    rollup = RecipientRollup(spark, str(tmp_path / "rollup"))
    for day, value in (("d1", 1), ("d2", 10)):
        (tmp_path / day).mkdir()
        (tmp_path / day / "transactions.csv").write_text(
            line(TRANSACTIONS, **make_txn("a", "b", value))
        )
        rollup.catch_up(f"{tmp_path}/d*/transactions.csv")
    assert collect_rows(rollup.totals().select("total_value")) == [(11,)]


def test_stale_feed_does_not_revert_updates_or_deletes(spark, tmp_path):
    old_feed = feed(
        1,
        10,
        {"id": 1, "addresses": ["0xa"], "status": "Active"},
        {"id": 2, "addresses": ["0xc"]},
    )
    new_feed = feed(
        2,
        20,
        {"id": 1, "addresses": ["0xb"], "status": "Offline"},
        {"id": 2, "addresses": []},
    )
    for feed_row in (old_feed, new_feed, old_feed):
        scam_list.merge_feeds(make_df(spark, "scam_feeds", [feed_row]), str(tmp_path))
    assert collect_rows(read_stored_table(spark, tmp_path / "list")) == [
        ("1", "0xb", None, "Offline", "feed")
    ]


def test_stale_record_does_not_overwrite_newer_transaction(spark, tmp_path):
    def upsert(value):
        lines = make_line_rows(
            [line(TRANSACTIONS, **make_txn("a", "b", value, hash="0x1"))],
            received=value,
        )
        return collect_rows(
            upsert_transactions(
                make_df(spark, "txn_lines", lines), str(tmp_path)
            ).select("value", "action")
        )

    assert [upsert(value) for value in (1, 2, 1)] == [
        [(1, "inserted")],
        [(2, "replaced")],
        [(2, "kept")],
    ]
    assert collect_rows(
        open_transaction_table(spark, str(tmp_path)).read().select("value")
    ) == [(2,)]


def test_downstream_jobs_read_loaded_tables_without_quarantined_rows(
    spark, odd, odd_folder, tmp_path
):
    def run_cli(command):
        main(command.format(odd=odd_folder, out=tmp_path).split(), spark)

    for _ in range(2):
        run_cli(
            "load blocks --input {odd}/block_lines.parquet --output {out}/ledger_blocks.parquet"
        )
        run_cli(
            "load scams --input {odd}/scam_lines.parquet --output {out}/scam_listings.parquet"
        )
    run_cli("slim-blocks --input {out}/ledger_blocks.parquet --output {out}/slim")
    run_cli(
        "merge-scams --input {odd}/scam_feeds.parquet --initial {out}/scam_listings.parquet --output {out}/merged"
    )

    ledger = Ledger(spark, str(tmp_path))
    assert_rows(
        top_miners_by_size(spark, str(tmp_path)),
        collect_rows(top_miners_job(spark, odd_folder).drop("position")),
    )
    valid_lines = [
        row["line"]
        for row in odd["scam_lines"]
        if row["line"].count(",") == 3 and row["line"] != SCAMS.header
    ]
    assert_rows(ledger.scams, [raw_line.split(",") for raw_line in valid_lines])
    block_numbers_df = ledger.blocks.select("number").dropna().distinct()
    assert_rows(
        read_stored_table(spark, tmp_path / "slim").select("number"),
        collect_rows(block_numbers_df),
    )
    assert (
        read_stored_table(spark, tmp_path / "merged" / "list")
        .filter("id IS NULL OR address IS NULL")
        .isEmpty()
    )
