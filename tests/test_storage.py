"""Tests for key-value JSON documents, stored tables and scratch tables."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from chaintally.storage import scratch
from chaintally.storage.files import HadoopPath
from chaintally.storage.pairs import PairLayout, load_pairs, save_pairs
from chaintally.storage.tables import KeyedTable, StoredTable, add_up, keep_max_by
from tests.comparison import assert_rows, collect_rows
from tests.ledgers import make_df

NESTED_LAYOUT = PairLayout(
    {"a": "string", "b": "string"},
    {"total": "decimal(38,0)", "mean": "double"},
    ranked=True,
)
FLAT_LAYOUT = PairLayout({"key": "string"}, {"amount": "bigint"})
SCHEMA = "key string, amount bigint"


def create_failing_df(spark):
    """Return a DataFrame that raises on its last row, so a write fails partway through."""
    amount = when(col("id") < 99, col("id")).otherwise(raise_error("stopped"))
    return spark.range(100).select(
        col("id").cast("string").alias("key"), amount.alias("amount")
    )


def test_nested_pairs_round_trip_losslessly(spark, tmp_path):
    rows = [
        ('x,"y"\n\\', None, 10**38 - 1, 0.1 + 0.2),
        ("é😀", "null", 10**30, 1e21),
        ("", "[1]", 0, None),
    ]
    path = tmp_path / "report.json"
    save_pairs(
        make_df(
            spark, "a string, b string, total decimal(38,0), mean double", rows[::-1]
        ),
        str(path),
        NESTED_LAYOUT,
    )

    assert json.loads(path.read_bytes()) == [
        [[a, b], [total, mean]] for a, b, total, mean in rows
    ]
    assert collect_rows(load_pairs(spark, str(path), NESTED_LAYOUT)) == [
        (n, *row) for n, row in enumerate(rows, start=1)
    ]


def test_document_is_replaced_only_after_successful_write(spark, tmp_path):
    path = tmp_path / "report.json"
    save_pairs(make_df(spark, SCHEMA, [("b", 1), (None, 2)]), str(path), FLAT_LAYOUT)
    with pytest.raises(Exception, match="stopped"):
        save_pairs(create_failing_df(spark), str(path), FLAT_LAYOUT)
    assert json.loads(path.read_text()) == [[None, 2], ["b", 1]]

    save_pairs(make_df(spark, SCHEMA, []), str(path), FLAT_LAYOUT)
    assert json.loads(path.read_text()) == []
    assert load_pairs(spark, str(path), FLAT_LAYOUT).isEmpty()
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["report.json"]


def test_external_documents_are_parsed_without_evaluating_code(spark, tmp_path):
    (tmp_path / "floats.json").write_text('[["a", 1500.0], ["b", 2.5e+18]]')
    (tmp_path / "code.json").write_text('[["a", 1 + 1]]')
    assert collect_rows(
        load_pairs(spark, str(tmp_path / "floats.json"), FLAT_LAYOUT)
    ) == [(1, "a", 1500), (2, "b", 25 * 10**17)]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_pairs(spark, str(tmp_path / "code.json"), FLAT_LAYOUT).collect()


def test_replace_is_atomic_and_deletes_no_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()

    table.replace(make_df(spark, SCHEMA, [("old", 1)]))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(create_failing_df(spark))
    assert collect_rows(table.read()) == [("old", 1)]

    table.replace(make_df(spark, SCHEMA, [("new", 2)]))
    assert (collect_rows(table.read()), collect_rows(snapshot_df)) == (
        [("new", 2)],
        [("old", 1)],
    )
    assert len(table.superseded()) == len(list(tmp_path.glob("v*"))) - 1
    assert table.parts()[0].location not in table.superseded()
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_current_version_is_resolved_without_listing_history(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, SCHEMA, [("old", 1)]))
    with monkeypatch.context() as patch:
        patch.delattr(HadoopPath, "matches")
        table.append(make_df(spark, SCHEMA, [("new", 2)]))
        assert (table.version(), table.read().count()) == (1, 2)
    (tmp_path / "_recent").unlink()
    assert (table.version(), table.read().count()) == (1, 2)


def test_append_skips_duplicate_and_stale_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 0, 2, 1, 2):
        table.append(make_df(spark, SCHEMA, [("a", version)]), version)
    assert_rows(table.read(), [("a", 0), ("a", 2)])


@pytest.mark.parametrize(
    ("merge", "combine"),
    [(None, lambda amounts: amounts[-1]), (keep_max_by("amount"), max), (add_up, sum)],
    ids=["newest", "greatest", "sum"],
)
def test_upserts_merge_by_key_and_compact_small_parts(spark, tmp_path, merge, combine):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"], merge=merge)
    rows = [(f"k{i % 3}", i * 7 % 10) for i in range(10)]
    for row in rows:
        table.upsert(make_df(spark, SCHEMA, [row]))

    expected = [
        (key, combine([amount for k, amount in rows if k == key])) for key in dict(rows)
    ]
    assert len(table.parts()) == 3
    assert_rows(table.read(), expected)
    assert collect_rows(table.last_write()) == rows[-1:]
    table.compact()
    assert len(table.parts()) == 1
    assert_rows(table.read(), expected)


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_data(
    spark, tmp_path
):
    scratch.release_scratch(spark)
    session = spark.newSession()
    session.range(3).write.parquet(str(tmp_path / "input"))
    source_df = session.read.parquet(str(tmp_path / "input"))
    first_df = scratch.materialize(source_df)
    second_df = scratch.materialize(source_df)
    first_file, second_file = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
    )
    checkpoint_dir = Path(session.conf.get("spark.checkpoint.dir"))
    assert first_file.is_relative_to(checkpoint_dir)

    scratch.drop_materialized(first_df, source_df)
    assert (first_file.exists(), second_file.exists(), source_df.count()) == (
        False,
        True,
        3,
    )
    scratch.release_scratch(session)
    assert (second_file.exists(), checkpoint_dir.exists()) == (False, True)


def test_materialize_result_drops_only_its_intermediate_tables(spark):
    existing_df = scratch.materialize(spark.range(3))
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(scratch.materialize(existing_df))
        return intermediate_dfs[0]

    result_df = scratch.materialize_result(compute)
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()
    assert existing_df.count() == result_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    class FakeSession:
        conf = {}
        sparkContext = SimpleNamespace(
            master=master, applicationId="other", getCheckpointDir=lambda: None
        )

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(FakeSession(), "table")
