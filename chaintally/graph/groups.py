"""Graph clustering of addresses and scams. Each cluster is labeled with its minimum address or ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from chaintally.analyses.transactions import (
    distinct_addresses,
    once,
    aggregate_received,
)
from chaintally.functions.amounts import AMOUNT, ratio, sum_or_zero
from chaintally.graph.flows import build_flow_edges, filter_transfers, transfers
from chaintally.operators.components import connected_components
from chaintally.operators.joins import lookup_join, join_edge_endpoints
from chaintally.operators.modularity import louvain
from chaintally.operators.running import running_row_number, with_running_aggregates
from chaintally.operators.strong_components import strongly_connected_components
from chaintally.storage.scratch import drop_materialized, materialize


def wallet_components(txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find connected components of non-contract addresses. Small ones are closed groups that pay only each other."""
    edges = build_flow_edges(txns)
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            distinct_addresses(contracts, endpoint),
            endpoint,
            "left_anti",
            like=filter_transfers(txns),
        )
    edges = materialize(edges)
    sent_totals = edges.groupBy(col("src").alias("node")).agg(
        F.sum("value").alias("sent")
    )
    members = materialize(connected_components(edges).join(sent_totals, "node", "left"))
    totals = members.groupBy("component").agg(
        count("*").alias("member_count"), F.sum("sent").alias("inner_value")
    )
    return lookup_join(members, totals, "component").select(
        col("node").alias("address"), "component", "member_count", "inner_value"
    )


def scam_campaigns(txns: DataFrame, scams: DataFrame) -> DataFrame:
    """Cluster scams that share addresses into campaigns and total the value received, counting each payment once."""
    # Link each scam to the minimum scam ID for its address instead of generating all pairs.
    min_ids = scams.groupBy("address").agg(F.min("id").alias("node"))
    edges = (
        lookup_join(scams.select("address", "id").distinct(), min_ids, "address")
        .select("id", "node")
        .distinct()
    )
    received_totals = aggregate_received(
        txns, scams, ["value"], F.sum("value").alias("value")
    )
    node_totals = (
        min_ids.join(received_totals, "address")
        .groupBy("node")
        .agg(count("*").alias("addresses"), F.sum("value").alias("value"))
    )
    members = materialize(
        connected_components(edges.toDF("src", "dst")).join(node_totals, "node", "left")
    )
    totals = members.groupBy("component").agg(
        count("*").alias("scam_count"),
        F.sum("addresses").alias("address_count"),
        sum_or_zero("value").alias("campaign_value"),
    )
    return lookup_join(members, totals, "component").select(
        col("node").alias("id"),
        col("component").alias("campaign"),
        "scam_count",
        "address_count",
        "campaign_value",
    )


def find_circular_flows(txns: DataFrame) -> DataFrame:
    """Find rings: strongly connected components of addresses linked by transfers of the same amount."""
    # Each amount forms a separate subgraph, whose nodes are the addresses that both receive and send that amount.
    endpoints = [
        struct("value", col(endpoint).alias("address")).alias(endpoint)
        for endpoint in ("src", "dst")
    ]
    amount_edges = materialize(
        transfers(txns)
        .groupBy("value", "src", "dst")
        .count()
        .select(*endpoints, "count")
    )
    candidate_nodes = amount_edges.select(col("src").alias("node")).intersect(
        amount_edges.select("dst")
    )
    nodes = materialize(
        candidate_nodes.withColumn("number", monotonically_increasing_id())
    )
    indexed_edges = join_edge_endpoints(amount_edges, nodes).select(
        xxhash64("src.value"), "src_number", "dst_number", "count"
    )
    edges = materialize(indexed_edges.toDF("part", "src", "dst", "count"))
    drop_materialized(amount_edges)
    components = materialize(strongly_connected_components(edges))
    members = components.join(
        nodes.select("node.*", col("number").alias("node")), "node"
    )

    internal_edges = join_edge_endpoints(edges, components).filter(
        "src_component = dst_component"
    )
    transfer_counts = internal_edges.groupBy(
        col("src_component").alias("component")
    ).agg(F.sum("count").alias("transfer_count"))
    sizes = members.groupBy("component").agg(
        F.min("address").alias("ring"), count("*").alias("member_count")
    )
    totals = materialize(sizes.join(transfer_counts, "component"))
    drop_materialized(edges)
    return lookup_join(members, totals, "component", like=components).select(
        col("value").cast(AMOUNT).alias("amount"),
        "address",
        "ring",
        "member_count",
        "transfer_count",
    )


def address_communities(txns: DataFrame, scams: DataFrame) -> DataFrame:
    """Assign every address in the transfer graph to a community using the Louvain method.

    ``listed_count`` is the number of listed scam addresses in the community, and ``inner_share`` is the fraction of its
    members' transfers that stay within it.
    """
    transfer_txns = filter_transfers(txns)
    addresses = transfer_txns.select(
        explode(array("src", "dst")).alias("node")
    ).distinct()
    # Assign node IDs in address order so the communities don't depend on how the ledger is partitioned.
    nodes = materialize(
        with_running_aggregates(addresses, order=["node"], number=running_row_number())
    )
    edges = materialize(once(transfer_txns, "src", "dst").groupBy("src", "dst").count())
    indexed_edges = materialize(
        join_edge_endpoints(edges, nodes).select("src_number", "dst_number", "count")
    )
    assignments, communities = louvain(indexed_edges.toDF("src", "dst", "weight"))

    members = materialize(
        nodes.toDF("address", "node")
        .join(
            distinct_addresses(scams).withColumn("listed", lit(True)), "address", "left"
        )
        .join(assignments, "node")
        .select("address", col("listed").isNotNull().alias("listed"), "community")
    )
    drop_materialized(nodes, edges, indexed_edges)
    totals = members.groupBy("community").agg(
        F.min("address").alias("name"),
        count("*").alias("member_count"),
        count_if("listed").alias("listed_count"),
    )
    return lookup_join(
        members, materialize(totals.join(communities, "community")), "community"
    ).select(
        "address",
        "listed",
        col("name").alias("community"),
        "member_count",
        "listed_count",
        ratio("inner", "degree").alias("inner_share"),
    )
