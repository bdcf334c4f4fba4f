"""Tests that every query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from chaintally.catalog import discover_queries, load_sql_definitions
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def comparisons(
    request, spark, wide_spark, data_dir, odd_folder, empty_folder
) -> dict[tuple[str, str], Future]:
    """Return a future per selected comparison. They run concurrently because planning time dominates small queries."""
    ledgers = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "odd": (wide_spark, odd_folder),
        "empty": (spark, empty_folder),
    }

    def compare_with_sql(name: str, ledger: str) -> None:
        session, ledger_dir = ledgers[ledger]
        row_count = assert_matches_sql(
            QUERIES[name](session, ledger_dir), DEFINITIONS[name], ledger_dir
        )
        assert (
            row_count or ledger == "empty"
        ), "the ledger gives this query nothing to find"

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["ledger"]): pool.submit(compare_with_sql, **case)
            for case in cases
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_queries_without_sql_definition_return_no_rows_on_empty_ledger(
    spark, empty_folder, name
):
    assert QUERIES[name](spark, empty_folder).collect() == []
