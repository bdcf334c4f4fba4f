"""Test the generic operators against brute-force results, using a session that forces the large-data code paths."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)

from chaintally.operators import set_similarity, set_unions
from chaintally.operators.as_of import with_latest_event, with_next_event
from chaintally.operators.joins import (
    RepeatedLookupJoin,
    fan_out,
    fits_broadcast,
    lookup_join,
)
from chaintally.operators.key_filter import KeyFilter
from chaintally.operators.quantiles import lower_median, lower_quantile, rank_histogram
from chaintally.operators.ranking import rank_top_k
from chaintally.operators.running import (
    preceding_max,
    group_sum,
    preceding_min,
    running_row_number,
    running_sum,
    with_running_aggregates,
)
from chaintally.operators.set_similarity import find_similar_sets
from chaintally.operators.set_unions import compute_union_sizes
from tests.comparison import assert_rows, collect_rows
from tests.ledgers import make_df


def make_skewed_keys(count, seed=0):
    """Generate random keys that include one hot key and some nulls."""
    rng = Random(seed)
    return [
        rng.choice([7, 7, None, rng.randrange(30), rng.randrange(30)])
        for _ in range(count)
    ]


def max_partition_fraction(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("session", ["spark", "wide_spark"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins_match_plain_join_with_mixed_key_types(request, session, how):
    spark = request.getfixturevalue(session)
    facts_df = make_df(
        spark,
        "key int, fact int",
        [(key, n % 50) for n, key in enumerate(make_skewed_keys(400))],
    )
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(7, "again"), (None, "null"), *((n, "x") for n in range(5, 40))],
    )
    expected = collect_rows(facts_df.join(lookup_df, "key", how))

    assert fits_broadcast(lookup_df) == (session == "spark")
    assert_rows(lookup_join(facts_df, lookup_df, "key", how), expected)
    with RepeatedLookupJoin(facts_df, "key") as prepared:
        assert_rows(prepared.join(lookup_df, how), expected)
    if how == "inner":
        assert_rows(fan_out(facts_df, lookup_df, "key"), expected)
        assert_rows(
            fan_out(lookup_df, facts_df, "key").select("key", "fact", "label"), expected
        )


@pytest.mark.parametrize("busy_key", [7, None])
def test_skewed_join_key_is_spread_across_partitions(wide_spark, busy_key):
    session = wide_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    key = when(col("id") % 3 == 0, lit(busy_key)).otherwise(col("id")).alias("key")
    facts_df = session.range(30_000).select(key, "id")
    lookup_df = session.range(30_000).toDF("key")

    assert max_partition_fraction(facts_df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(facts_df, lookup_df, "key", "left")) < 0.1
    assert max_partition_fraction(fan_out(facts_df, lookup_df, "key")) < 0.1
    assert max_partition_fraction(fan_out(lookup_df, facts_df, "key")) < 0.1


def test_running_aggregates_carry_across_partitions(wide_spark):
    rng = Random(1)
    rows = [
        (key, step, rng.choice([None, -3, 0, 5, step]))
        for step, key in enumerate(make_skewed_keys(300))
    ]
    result = with_running_aggregates(
        make_df(wide_spark, "key int, step int, x bigint", rows),
        by=["key"],
        order=[desc("step")],
        position=running_row_number(),
        so_far=running_sum("x"),
        total=group_sum("x"),
        high=preceding_max("x"),
        low=preceding_min("x"),
    )

    def compute_expected_row(key, step, x):
        group = [row for row in rows if row[0] == key]
        preceding_values, running_values, group_values = (
            [
                value
                for _, other_step, value in group
                if other_step >= min_step and value is not None
            ]
            for min_step in (step + 1, step, 0)
        )
        position = sum(other_step >= step for _, other_step, _ in group)
        sums = (
            sum(values) if values else None for values in (running_values, group_values)
        )
        return (
            key,
            step,
            x,
            position,
            *sums,
            max(preceding_values, default=None),
            min(preceding_values, default=None),
        )

    assert_rows(result, [compute_expected_row(*row) for row in rows])


def test_running_aggregates_spread_single_group_across_partitions(wide_spark):
    numbered_df = with_running_aggregates(
        wide_spark.range(4000), order=["id"], position=running_row_number()
    )
    assert numbered_df.filter("position != id + 1").isEmpty()
    assert max_partition_fraction(numbered_df.filter("position > 0")) < 0.35


def test_quantiles_are_exact(wide_spark):
    rng = Random(2)
    rows = [(key, rng.randrange(40)) for key in make_skewed_keys(500)]
    histogram_df = (
        make_df(wide_spark, "key int, x int", rows).groupBy("key", "x").count()
    )
    result = rank_histogram(histogram_df, ["key"], "x", "count").groupBy("key")

    groups = {
        key: sorted(x for other_key, x in rows if other_key == key) for key, _ in rows
    }
    assert_rows(
        result.agg(lower_median("x"), lower_quantile("x", Fraction(9, 10))),
        [
            (key, xs[ceil(len(xs) / 2) - 1], xs[ceil(len(xs) * Fraction(9, 10)) - 1])
            for key, xs in groups.items()
        ],
    )


@pytest.mark.parametrize(
    ("join", "nearest"),
    [
        (
            with_latest_event,
            lambda events, time: max(
                (e for e in events if e[0] <= time), default=(None, None)
            ),
        ),
        (
            with_next_event,
            lambda events, time: min(
                (e for e in events if e[0] >= time), default=(None, None)
            ),
        ),
    ],
)
def test_as_of_joins_match_nearest_event(wide_spark, join, nearest):
    rng = Random(3)
    rows = [
        (key, rng.choice([20, rng.randrange(40)]), n)
        for n, key in enumerate(make_skewed_keys(300))
    ]
    events = [
        (key, rng.randrange(5, 35), rng.choice("abc"))
        for key in make_skewed_keys(60, seed=4)
    ]
    result = join(
        make_df(wide_spark, "key int, time int, n int", rows),
        make_df(wide_spark, "key int, time int, label string", events),
        ["key"],
        "time",
    )
    expected = [
        (key, time, n, *nearest([e[1:] for e in events if e[0] == key], time))
        for key, time, n in rows
    ]
    assert_rows(result.select("key", "time", "n", "event.*"), expected)


def test_top_k_breaks_ties_by_key(spark):
    totals_df = make_df(
        spark,
        "name string, total int",
        [("b", 5), ("c", 5), ("z", 9), ("a", 5), ("d", 1)],
    )
    assert collect_rows(rank_top_k(totals_df, "total", "name", 3)) == [
        (1, "z", 9),
        (2, "a", 5),
        (3, "b", 5),
    ]


@pytest.mark.parametrize("few", [3, 100], ids=["busy sets", "no busy sets"])
def test_union_sizes_are_exact(wide_spark, few):
    rng = Random(5)
    sets = {
        set_id: set(rng.sample(range(60), rng.choice([0, 1, 4, 4, 50])))
        for set_id in range(15)
    }
    set_ids_by_owner = {
        owner: rng.sample(list(sets), rng.randint(1, 4)) for owner in range(40)
    }
    result = compute_union_sizes(
        make_df(
            wide_spark,
            "owner int, name int",
            [
                (owner, set_id)
                for owner in set_ids_by_owner
                for set_id in set_ids_by_owner[owner]
            ],
        ),
        make_df(
            wide_spark,
            "name int, member int",
            [(set_id, member) for set_id in sets for member in sets[set_id]],
        ),
        "owner",
        "name",
        "member",
        few,
    )
    sizes = {
        owner: len(set().union(*map(sets.get, set_ids)))
        for owner, set_ids in set_ids_by_owner.items()
    }
    assert_rows(result, [(owner, size) for owner, size in sizes.items() if size])


@pytest.mark.parametrize(
    "pairs_per_set", [0, 1000], ids=["long signatures", "short signatures"]
)
@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similarity_join_finds_all_matching_pairs(wide_spark, threshold, pairs_per_set):
    rng = Random(6)
    templates = [set(rng.sample(range(50), size)) for size in (1, 4, 5, 9, 20, 33)]
    variants = {
        frozenset(
            rng.choice(templates) ^ set(rng.sample(range(200), rng.randint(0, 3)))
        )
        for _ in range(200)
    }
    sets = list(enumerate(variants - {frozenset()}))
    sets_df = make_df(
        wide_spark,
        "id int, items array<int>",
        [(set_id, list(items)) for set_id, items in sets],
    )
    pairs_df = find_similar_sets(sets_df, threshold, pairs_per_set)

    similarities = [
        (m, n, Fraction(len(a & b), len(a | b)))
        for (m, a), (n, b) in combinations(sets, 2)
    ]
    assert_rows(
        pairs_df.select(least("src", "dst"), greatest("src", "dst"), "jaccard"),
        [
            (m, n, float(jaccard))
            for m, n, jaccard in similarities
            if jaccard >= threshold
        ],
    )


def spy_on_row_counts(monkeypatch, module, function_name):
    """Patch a module's function and return a list that records the row count of each call's result."""
    counts = []
    original = getattr(module, function_name)

    def spy(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, function_name, spy)
    return counts


def test_union_is_computed_once_for_owners_of_same_large_sets(spark, monkeypatch):
    join_row_counts = spy_on_row_counts(monkeypatch, set_unions, "fan_out")
    members = [(-1, n) for n in range(10_000)] + [(-2, n) for n in range(5000, 15_000)]
    members += [(owner, member) for owner in range(300) for member in (0, 14_999, -5)]
    owner_sets_df = make_df(
        spark,
        "owner int, name int",
        [(owner, set_id) for owner in range(300) for set_id in (-1, -2, owner)],
    )
    result = compute_union_sizes(
        owner_sets_df,
        make_df(spark, "name int, member int", members),
        "owner",
        "name",
        "member",
    )
    assert_rows(result, [(owner, 15_001) for owner in range(300)])
    assert sum(join_row_counts) <= len(members)


def test_large_near_duplicates_keep_one_signature_per_prefix_item(spark, monkeypatch):
    signature_counts = spy_on_row_counts(monkeypatch, set_similarity, "_lengthen")
    near_duplicates = [
        (set_id, [item for item in range(101) if item != set_id])
        for set_id in range(60)
    ]
    assert (
        find_similar_sets(
            make_df(spark, "id int, items array<int>", near_duplicates), Fraction(4, 5)
        ).count()
        == 60 * 59 / 2
    )
    assert sum(signature_counts) <= 60 * 21


def test_signatures_are_extended_to_reduce_candidate_pairs(spark, monkeypatch):
    candidate_counts = spy_on_row_counts(monkeypatch, set_similarity, "fan_out")
    sets = {frozenset(Random(i).sample(range(30), 10 + i % 3)) for i in range(1000)}
    sets_df = make_df(spark, "id int, items array<int>", enumerate(map(list, sets)))
    expected = sum(5 * len(a & b) >= 4 * len(a | b) for a, b in combinations(sets, 2))
    assert [
        find_similar_sets(sets_df, Fraction(4, 5), limit).count()
        for limit in (10**6, 4)
    ] == [expected] * 2
    assert candidate_counts[1] < candidate_counts[0] / 2


def test_key_filter_has_no_false_negatives_even_when_saturated(spark):
    keys_df = spark.range(0, 3000, 3)
    probe_df = make_df(spark, "id int", [(None,), *((n,) for n in range(3000))])
    sparse_filter = KeyFilter(keys_df, "id")
    saturated_filter = KeyFilter(keys_df, "id", words=2)
    assert_rows(sparse_filter.possible(probe_df), collect_rows(keys_df))
    assert (
        sparse_filter.excluded(probe_df).count(),
        saturated_filter.possible(probe_df).count(),
    ) == (2001, 3000)


def test_many_rows_in_small_files_are_not_broadcast(spark, tmp_path):
    spark.range(4_000_000, numPartitions=1).select(col("id") % 1000).write.parquet(
        str(tmp_path / "many")
    )
    assert not fits_broadcast(spark.read.parquet(str(tmp_path / "many")))
