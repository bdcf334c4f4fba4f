"""End-to-end tests for each CLI command, from argument parsing to written output."""

import json
import shutil

import pytest

from chaintally.catalog import discover_queries, load_sql_definitions
from chaintally.cli import main
from chaintally.plans.recipient_rollup import RecipientRollup
from chaintally.plans.transaction_merge import open_transaction_table
from chaintally.storage.tables import read_table
from tests.comparison import assert_matches_sql, create_ledger_database

DEFINITIONS = load_sql_definitions()


@pytest.fixture
def run(spark, odd_folder, tmp_path):
    """Return a CLI runner that expands ``@name`` to an edge-case ledger table path and uses a fresh output directory."""

    def run_command(command: str) -> None:
        args = [
            f"{odd_folder}/{arg[1:]}.parquet" if arg[0] == "@" else arg
            for arg in command.split()
        ]
        main([*args, "--output", str(tmp_path / "out")], spark)

    return run_command


@pytest.mark.parametrize(
    ("command", "table", "query"),
    [
        (
            "merge-scams --input @scam_feeds --initial @scam_listings",
            "list",
            "merge_scam_feed",
        ),
        ("status-history --input @scam_feeds", "", "scam_status_history"),
        ("query contract_value_ranking --input {ledger}", "", "contract_value_ranking"),
        (
            "stream scam-alerts --txns {inbox} --scams @scam_listings",
            "table",
            "stream_scam_alerts",
        ),
    ],
)
def test_command_writes_output_table(
    spark, run, odd_folder, tmp_path, command, table, query
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_folder}/ledger_txns.parquet", tmp_path / "inbox")
    run(command.format(ledger=odd_folder, inbox=tmp_path / "inbox"))
    output_df = read_table(spark, str(tmp_path / "out" / table))
    assert_matches_sql(output_df, DEFINITIONS[query], odd_folder)


def test_query_supports_json_lines_output(run, odd_folder, tmp_path):
    run(f"query scam_value_by_category --input {odd_folder} --format json")
    rows = [
        json.loads(line)
        for file in tmp_path.glob("out/*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    expected = (
        create_ledger_database(odd_folder)
        .sql(DEFINITIONS["scam_value_by_category"])
        .fetchall()
    )
    assert {row["category"]: row["total_value"] for row in rows} == dict(expected)


def test_merge_transactions(spark, run, odd_folder, tmp_path):
    run("merge-transactions --input @txn_lines --initial @ledger_txns")
    expected_sql = (
        f"SELECT * EXCLUDE (action) FROM ({DEFINITIONS['merge_transactions']})"
    )
    assert_matches_sql(
        open_transaction_table(spark, str(tmp_path / "out")).read(),
        expected_sql,
        odd_folder,
    )


def test_roll_up(spark, run, odd_folder, tmp_path):
    run("roll-up --input @txn_lines")
    totals_df = RecipientRollup(spark, str(tmp_path / "out")).totals()
    assert_matches_sql(
        totals_df, DEFINITIONS["incremental_recipient_rollup"], odd_folder
    )


def test_load_and_slim_blocks_print_summaries(run, odd, capsys):
    run("load scams --input @scam_lines")
    malformed_count = sum(row["line"].count(",") != 3 for row in odd["scam_lines"])
    assert f"set {malformed_count} aside" in capsys.readouterr().out
    run("slim-blocks --input @ledger_blocks")
    assert "logs_bloom" in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }


def test_readme_lists_every_query(request):
    readme = (request.config.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"- `{name}`: " not in readme] == []


def test_reports_command_requires_output_path(spark, odd_folder, monkeypatch):
    for env_var in ("CHAINTALLY_OUTPUT", "S3_ENDPOINT_URL"):
        monkeypatch.delenv(env_var, raising=False)
    with pytest.raises(SystemExit, match="--output"):
        main(["reports", "--input", odd_folder], spark)
