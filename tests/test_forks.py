"""Test fork resolution against a sequential chain traversal, using synthetic block headers."""

from random import Random

import pytest

from chaintally.analyses import forks
from chaintally.analyses.queries import monthly_transaction_count
from chaintally.plans.queries import main_chain_job
from chaintally.sources.ledger import Ledger
from tests.comparison import assert_rows
from tests.ledgers import make_df, read_table

LINK_SCHEMA = "hash string, number long, parent_hash string"


@pytest.mark.parametrize("ledger", ["odd", "sample"])
def test_longest_chain_is_selected_and_written_for_block_analyses(
    spark, wide_spark, odd_folder, data_dir, tmp_path, ledger
):
    session, ledger_dir = (
        (wide_spark, odd_folder)
        if ledger == "odd"
        else (spark, str(data_dir / "sf0.01"))
    )
    blocks = {
        (row["number"], row["hash"]): row
        for row in read_table(ledger_dir, "block_headers")
    }
    tips = {
        (number, block_hash): (-number, block_hash) for number, block_hash in blocks
    }
    best_tips = {}
    for key in sorted(blocks, reverse=True):
        best_tips[key[0]] = min(best_tips.get(key[0], tips[key]), tips[key])
        if (parent_key := (key[0] - 1, blocks[key]["parent_hash"])) in tips:
            tips[parent_key] = min(tips[parent_key], tips[key])
    main_chain = [key for key in blocks if tips[key] == best_tips[key[0]]]

    result_df = main_chain_job(
        session, ledger_dir, str(tmp_path / "ledger_blocks.parquet")
    )

    assert len(best_tips) == len(main_chain) < len(blocks)
    assert_rows(
        result_df,
        [
            (
                block_hash,
                number,
                blocks[number, block_hash]["miner"],
                tip_hash,
                -neg_tip_number - number,
                (number, block_hash) in main_chain,
            )
            for (number, block_hash), (neg_tip_number, tip_hash) in tips.items()
        ],
    )
    assert_rows(
        Ledger(spark, str(tmp_path)).blocks.select("number", "hash"), main_chain
    )
    expected_count = sum(
        blocks[key]["transaction_count"] or 0
        for key in main_chain
        if blocks[key]["timestamp"] is not None
    )
    assert (
        sum(
            count
            for _, count in monthly_transaction_count(spark, str(tmp_path)).collect()
        )
        == expected_count
    )


def test_long_chain_links_only_boundary_blocks_across_tasks(spark, monkeypatch):
    node_counts = []

    def spy_subtree_minima(nodes, original=forks.subtree_minima):
        node_counts.append(nodes.count())
        return original(nodes)

    monkeypatch.setattr(forks, "subtree_minima", spy_subtree_minima)
    main_chain = [(f"m{number}", number, f"m{number - 1}") for number in range(5000)]
    stale = [(f"a{number}", number, f"m{number - 1}") for number in range(1, 4999, 7)]
    assert_rows(
        forks.resolve_forks(make_df(spark, LINK_SCHEMA, main_chain + stale * 2)),
        [
            *((*row, "m4999", 4999 - row[1], True) for row in main_chain),
            *((*row, row[0], 0, False) for row in stale),
        ],
    )
    assert node_counts[0] < 100


def test_resolves_highly_branched_forks_across_small_arrow_batches(spark):
    session, rng = spark.newSession(), Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    rows = [
        (
            f"{index}-{number}",
            number,
            f"{rng.randrange(3)}-{number - rng.choice([1] * 30 + [0, 2])}",
        )
        for number in range(120)
        for index in range(70 if number == 60 else 3)
    ]
    tips = {
        (number, block_hash): (-number, block_hash) for block_hash, number, _ in rows
    }
    best_tips = {}
    for block_hash, number, parent_hash in reversed(rows):
        best_tips[number] = min(
            best_tips.get(number, tips[number, block_hash]), tips[number, block_hash]
        )
        if (number - 1, parent_hash) in tips:
            tips[number - 1, parent_hash] = min(
                tips[number - 1, parent_hash], tips[number, block_hash]
            )
    assert_rows(
        forks.resolve_forks(make_df(session, LINK_SCHEMA, rows)).drop("parent_hash"),
        [
            (block_hash, number, tip[1], -tip[0] - number, tip == best_tips[number])
            for (number, block_hash), tip in tips.items()
        ],
    )
