"""Test physical plan properties that can't be verified from query results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chaintally.analyses import queries
from chaintally.analyses.transactions import (
    GAS_COLUMNS,
    filter_sent_to,
    select_valid_txns,
)
from chaintally.sources.exports import parse_lines, read_lines
from chaintally.sources.layouts import TRANSACTIONS
from chaintally.sources.ledger import Ledger
from tests.ledgers import make_txn, write_ledger

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scratch_plans(monkeypatch, plan_of):
    """Capture the query plan of every subsequent Parquet write."""
    plans = []

    def parquet_spy(writer, path, original=DataFrameWriter.parquet):
        plans.append(plan_of(writer._df))
        original(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.mark.parametrize(
    "report", [queries.scam_status_timeline, queries.scam_status_summary]
)
def test_small_reports_assign_row_numbers_without_scratch_table(
    spark, odd_folder, scratch_plans, report
):
    report(spark, odd_folder)
    assert scratch_plans == []


def test_overpayments_scan_ledger_twice(wide_spark, odd_folder, scratch_plans, plan_of):
    final_plan = plan_of(queries.gas_price_overpayments(wide_spark, odd_folder))
    assert (
        sum(plan.count("ledger_txns.parquet") for plan in [*scratch_plans, final_plan])
        == 2
    )


def test_top_k_prunes_columns_and_avoids_full_sort(spark, odd_folder, plan_of):
    plan = plan_of(queries.top_contracts_by_value(spark, odd_folder))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "to_address:string,value:decimal(38,0)",
        "address:string",
    }
    assert "PushedFilters: [IsNotNull(value)" in plan
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan
    assert "Sort " not in plan


def test_large_lookup_joins_preaggregated_transactions_without_broadcast(
    wide_spark, odd_folder, plan_of
):
    plan = plan_of(queries.contract_monthly_gas(wide_spark, odd_folder), "simple")
    assert "Broadcast" not in plan
    assert "partial_sum(gas" in plan.partition("SortMergeJoin")[2]


def test_broadcast_lookup_filters_transactions_before_deduplication(
    spark, odd_folder, plan_of
):
    ledger = Ledger(spark, odd_folder)
    plan = plan_of(
        filter_sent_to(ledger.txns, ledger.scams, "from_address", "value"), "simple"
    )
    assert plan.index("Exchange hashpartitioning(hash") < plan.index(
        "BroadcastHashJoin"
    )
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    "report",
    [
        queries.address_flow_profiles,
        queries.address_running_balance,
        queries.monthly_traffic_mix,
    ],
)
def test_only_duplicate_transactions_are_shuffled_with_hash_column(
    wide_spark, tmp_path, plan_of, report
):
    txns = [make_txn("a", "b") for _ in range(500)]
    result = report(wide_spark, write_ledger(tmp_path, ledger_txns=txns + txns[:7]))
    result.collect()
    plan = plan_of(result)
    (stage,) = re.findall(r"\((\d+)\) ShuffleQueryStage\nOutput .*\bhash#", plan)
    assert (
        re.search(rf"ShuffleQueryStage \({stage}\), .*rowCount=(\d+)\)", plan)[1] == "7"
    )


def test_line_parsing_splits_once_and_stays_below_jit_limit(spark, odd_folder, plan_of):
    txns_df = select_valid_txns(
        parse_lines(Ledger(spark, odd_folder).table("txn_lines"), TRANSACTIONS),
        GAS_COLUMNS,
    )
    plan = plan_of(txns_df)
    assert plan.count("split(") == 1
    assert not re.search("Condition : .*RLIKE", plan)
    assert (
        max(
            map(
                int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(txns_df, "codegen"))
            )
        )
        < JIT_LIMIT
    )


def test_file_name_filter_is_pushed_down_to_text_scan(spark, tmp_path, plan_of):
    (tmp_path / "a.csv").write_text("line")
    lines_df = (
        read_lines(spark, str(tmp_path))
        .select("file_name", "line")
        .filter("file_name IN ('a.csv', 'b.csv')")
    )
    assert re.search(r"DataFilters: \[[^\]]*file_path", plan_of(lines_df, "simple"))
