"""Test the graph analyses against brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from chaintally.graph import groups, queries, scam_flows
from chaintally.operators import modularity as modularity_module
from chaintally.operators import strong_components as strong
from chaintally.operators.components import connected_components
from chaintally.operators.modularity import louvain
from chaintally.operators.strong_components import strongly_connected_components
from tests.comparison import assert_rows
from tests.ledgers import deduplicate_by_hash, make_df, read_table, make_txn


@pytest.fixture(params=["odd", "sample"])
def ledger(request, spark, wide_spark, odd_folder, data_dir):
    return (
        (wide_spark, odd_folder)
        if request.param == "odd"
        else (spark, str(data_dir / "sf0.01"))
    )


def transfers(folder):
    rows = (
        (t["from_address"], t["to_address"], t["value"])
        for t in deduplicate_by_hash(read_table(folder, "ledger_txns"))
    )
    return [
        (src, dst, int(value))
        for src, dst, value in rows
        if src and dst and value and src != dst
    ]


def addresses(folder, table):
    return {row["address"] for row in read_table(folder, table)}


def find_reachable_nodes(edges):
    """Map each node to the set of nodes reachable from it, including itself."""
    successors = {node: set() for edge in edges for node in edge}
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for start in successors:
        visited = frontier = {start}
        while frontier := set().union(*map(successors.get, frontier)) - visited:
            visited = visited | frontier
        reachable[start] = visited
    return reachable


def reference_connected_components(edges):
    return find_reachable_nodes([*edges, *((dst, src) for src, dst in edges)])


def reference_strong_components(edges):
    reachable = find_reachable_nodes(edges)
    components = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    return {
        node: component for node, component in components.items() if len(component) > 1
    }


def test_pagerank(ledger):
    edges = transfers(ledger[1])
    nodes = {node for edge in edges for node in edge[:2]}
    sent = Counter()
    for src, _, value in edges:
        sent[src] += value
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        inflow = dict.fromkeys(
            nodes, sum(score[node] for node in nodes if node not in sent) / len(nodes)
        )
        for src, dst, value in edges:
            inflow[dst] += score[src] * value / sent[src]
        score = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    assert_rows(queries.address_pagerank(*ledger), score.items())


def test_exposure_scores(ledger):
    listed = dict.fromkeys(addresses(ledger[1], "scam_listings"), 1.0)
    incoming = defaultdict(list)
    for src, dst, value in transfers(ledger[1]):
        incoming[dst].append((src, value))
    received = {
        dst: sum(value for _, value in in_edges) for dst, in_edges in incoming.items()
    }
    exposure = listed
    for _ in range(5):
        tainted = {
            dst: sum(value * exposure.get(src, 0) for src, value in in_edges)
            for dst, in_edges in incoming.items()
        }
        exposure = {dst: tainted[dst] / received[dst] for dst in incoming} | listed
    expected = [
        (dst, received[dst], exposure[dst])
        for dst in incoming
        if dst not in listed and exposure[dst] > 0
    ]
    assert_rows(queries.scam_exposure_scores(*ledger), expected)


def test_wallet_components(ledger):
    contracts = addresses(ledger[1], "ledger_contracts")
    edges = [edge for edge in transfers(ledger[1]) if not contracts & set(edge[:2])]
    components = reference_connected_components([edge[:2] for edge in edges])
    component_ids = {node: min(members) for node, members in components.items()}
    internal_value = Counter()
    for src, _, value in edges:
        internal_value[component_ids[src]] += value
    expected = [
        (node, component_ids[node], len(members), internal_value[component_ids[node]])
        for node, members in components.items()
    ]
    assert_rows(queries.wallet_components(*ledger), expected)


def test_scam_campaigns(ledger):
    listings = {
        (row["id"], row["address"]) for row in read_table(ledger[1], "scam_listings")
    }
    txns = deduplicate_by_hash(read_table(ledger[1], "ledger_txns"))
    expected = []
    for scam_id, campaign in reference_connected_components(
        [(a, b) for a, addr_a in listings for b, addr_b in listings if addr_a == addr_b]
    ).items():
        campaign_addresses = {
            address for listing_id, address in listings if listing_id in campaign
        }
        value = sum(
            int(t["value"] or 0) for t in txns if t["to_address"] in campaign_addresses
        )
        expected.append(
            (scam_id, min(campaign), len(campaign), len(campaign_addresses), value)
        )
    assert_rows(queries.scam_campaign_clusters(*ledger), expected)


def test_circular_flows(ledger):
    edges_by_amount = defaultdict(list)
    for src, dst, value in transfers(ledger[1]):
        edges_by_amount[value].append((src, dst))
    expected = [
        (
            amount,
            node,
            min(component),
            len(component),
            sum(src in component and dst in component for src, dst in edges),
        )
        for amount, edges in edges_by_amount.items()
        for node, component in reference_strong_components(edges).items()
    ]
    assert expected
    assert_rows(queries.circular_flow_groups(*ledger), expected)


def test_connected_components_merge_long_chain_across_partitions(spark):
    rng = Random(0)
    chain = pairwise(f"n{i}" for i in rng.sample(range(300), 300))
    edges = [
        *chain,
        *(("hub", f"leaf{i}") for i in range(150)),
        ("x", "y"),
        ("y", "x"),
        ("loop", "loop"),
    ]
    rng.shuffle(edges)
    result = connected_components(
        make_df(spark, "src string, dst string", edges), edges_in_memory=20
    )
    assert_rows(
        result,
        [
            (node, min(component))
            for node, component in reference_connected_components(edges).items()
        ],
    )


def test_strongly_connected_components_split_oversized_subgraph(spark):
    rng = Random(1)
    long_cycle = [(f"r{i}", f"r{(i + 1) % 40}") for i in range(40)]
    linked_pairs = [
        edge
        for n in range(4)
        for edge in [(f"a{n}", f"b{n}"), (f"b{n}", f"a{n}"), (f"b{n}", f"a{n + 1}")]
    ]
    random_edges = [
        (f"t{rng.randrange(15)}", f"t{rng.randrange(15)}") for _ in range(22)
    ]
    subgraphs = {
        "large": [
            *long_cycle,
            *linked_pairs,
            *random_edges,
            ("r0", "between"),
            ("between", "a0"),
            ("t0", "r5"),
        ],
        "small": [("p", "q"), ("q", "p"), ("q", "s"), ("s", "s")],
    }
    edges_df = make_df(
        spark,
        "part string, src string, dst string",
        [(name, *e) for name in subgraphs for e in subgraphs[name]],
    )
    expected = [
        (node, min(component))
        for subgraph in subgraphs.values()
        for node, component in reference_strong_components(subgraph).items()
    ]
    assert_rows(strongly_connected_components(edges_df, edges_in_memory=8), expected)


def test_trace_funds_respects_time_order_and_six_hop_limit(spark):
    txns = [
        *(make_txn(f"c{hop}", f"c{hop + 1}", time=10) for hop in range(7)),
        make_txn("c0", "late", time=90),
        make_txn("c2", "late", time=20),
        make_txn("late", "beyond", time=30),
        make_txn("c1", "too early", time=9),
        make_txn("c0", "unpaid", value=0),
    ]
    scams_df = make_df(spark, "scam_listings", [("c0", "1")])
    assert_rows(
        scam_flows.trace_funds(make_df(spark, "ledger_txns", txns), scams_df),
        [
            *((f"c{hop}", hop, 10) for hop in range(1, 7)),
            ("late", 1, 20),
            ("beyond", 4, 30),
        ],
    )


def test_communities_recover_cliques_connected_by_hub(wide_spark):
    cliques = [[f"{letter}{i}" for i in range(7)] for letter in "abcd"]
    txns = [
        make_txn(src, dst) for clique in cliques for src, dst in combinations(clique, 2)
    ]
    txns += [make_txn(member, "hub") for clique in cliques for member in clique[:2]] + [
        make_txn("a0", None),
        make_txn("a1", "a1"),
    ]
    scams_df = make_df(
        wide_spark,
        "scam_listings",
        [("b3", "1"), ("b3", "2"), ("b4", "1"), ("absent", "3")],
    )

    result = groups.address_communities(
        make_df(wide_spark, "ledger_txns", txns * 2), scams_df
    ).collect()

    members = [row for row in result if row.address != "hub"]
    assert sorted((row.address, row.community) for row in members) == [
        (m, c[0]) for c in cliques for m in c
    ]
    assert {row.community: row.listed_count for row in result} == {
        "a0": 0,
        "b0": 2,
        "c0": 0,
        "d0": 0,
    }
    assert {row.address for row in result if row.listed} == {"b3", "b4"}
    assert {(row.member_count, row.inner_share) for row in result} == {
        (7, 42 / 44),
        (8, 46 / 52),
    }


def test_sample_communities_have_high_modularity(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    community = {
        row.address: row.community
        for row in queries.address_communities(spark, folder).collect()
    }
    edges = [(community[src], community[dst]) for src, dst, _ in transfers(folder)]
    degrees = Counter(endpoint for edge in edges for endpoint in edge)
    expected_internal_fraction = sum(
        (degree / degrees.total()) ** 2 for degree in degrees.values()
    )
    assert (
        sum(src == dst for src, dst in edges) / len(edges) - expected_internal_fraction
        > 0.3
    )


def test_louvain_recovers_large_planted_communities(spark):
    rng, size = Random(2), 1000
    edges = [
        (
            node,
            (
                rng.randrange(8 * size)
                if rng.random() < 0.01
                else node - node % size + rng.randrange(size)
            ),
            1,
        )
        for node in range(8 * size)
        for _ in range(5)
    ]

    def compute_modularity(get_community):
        degrees = Counter(
            get_community(endpoint) for edge in edges for endpoint in edge[:2]
        )
        internal_fraction = sum(
            get_community(src) == get_community(dst) for src, dst, _ in edges
        ) / len(edges)
        return internal_fraction - sum(
            (degree / degrees.total()) ** 2 for degree in degrees.values()
        )

    assignments = dict(
        louvain(make_df(spark, "src long, dst long, weight long", edges))[0].collect()
    )

    assert (
        compute_modularity(assignments.get)
        > compute_modularity(lambda node: node // size) - 0.03
    )
    assert (
        sum(
            member_count > size / 2
            for member_count in Counter(assignments.values()).values()
        )
        == 8
    )


def test_louvain_is_independent_of_partitioning_and_hub_splitting(spark):
    rng = Random(3)
    edges = [
        (node, node - node % 10 + rng.randrange(10), 2)
        for node in range(60)
        for _ in range(3)
    ]
    edges += [(hub, node, 1) for hub in (60, 61) for node in range(62)]
    edges_df = make_df(spark, "src long, dst long, weight long", edges)
    for split_df, unsplit_df in zip(
        louvain(edges_df, ties_in_memory=60), louvain(edges_df)
    ):
        assert sorted(split_df.collect()) == sorted(unsplit_df.collect())


def test_louvain_sweeps_shuffle_only_partition_messages_and_community_totals(
    spark, monkeypatch, capsys
):
    def sweep_spy(*args, original=modularity_module._sweep):
        (updated_df := original(*args)).explain("formatted")
        shuffled_columns.update(
            re.findall(r"\) Exchange\nInput \[\d+\]: \[(\w+)", capsys.readouterr().out)
        )
        return updated_df

    shuffled_columns = set()
    monkeypatch.setattr(modularity_module, "_sweep", sweep_spy)
    edges = [
        (*pair, 1)
        for start in (0, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    assert (
        louvain(make_df(spark, "src long, dst long, weight long", edges))[1].count()
        == 2
    )
    assert shuffled_columns == {"community", "part"}


def test_circular_flows_prune_acyclic_edges_before_python_search(spark, monkeypatch):
    solver_inputs = []

    def solve_spy(edges, limit, original=strong._solve_small_parts):
        solver_inputs.append((edges.count(), dict(edges.dtypes)["src"]))
        return original(edges, limit)

    monkeypatch.setattr(strong, "_solve_small_parts", solve_spy)
    chains = [
        make_txn(f"{chain}-{step}", f"{chain}-{step + 1}")
        for chain in range(50)
        for step in range(4)
    ]
    result = groups.find_circular_flows(
        make_df(
            spark,
            "ledger_txns",
            [*chains, make_txn("b", "a"), make_txn("a", "b"), make_txn("a", "b")],
        )
    )
    assert_rows(result, [(1, "a", "a", 2, 3), (1, "b", "a", 2, 3)])
    assert solver_inputs == [(2, "bigint")]
