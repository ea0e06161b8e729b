"""Connected components by local contraction.

See Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import skew_aware_lookup_join, union_by_name
from shopsignal.storage import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, the ID of an arbitrary member.

    Each iteration merges every node into a pseudorandomly elected leader within two hops. A star
    contracts in one iteration, and any graph loses a constant fraction of its nodes, so even a
    long chain takes O(log n) iterations. Edges are treated as undirected.
    """
    with Workspace(edges.sparkSession, "component-passes") as workspace:
        edges = workspace.table(_simplify_edges(edges))
        leader_history = []
        while not edges.isEmpty():
            leaders = workspace.table(_elect_leaders(edges, draw=len(leader_history)))
            leader_history.append(leaders)
            contracted = workspace.table(
                _simplify_edges(_contract_edges(edges, leaders))
            )
            workspace.release(edges)
            edges = contracted

        components = (leader_history.pop() if leader_history else edges).toDF(
            "node", "component"
        )
        for leaders in reversed(leader_history):
            joined = skew_aware_lookup_join(
                leaders, components.withColumnRenamed("node", "leader"), ["leader"]
            )
            components = joined.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return materialize(components, "components")


def components_by_min_node(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, but label each component with its minimum node ID."""
    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    joined = skew_aware_lookup_join(components, min_nodes, ["component"], "inner")
    return joined.select("node", F.col("least").alias("component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.least("source", "target"), F.greatest("source", "target")
    )
    return endpoints.toDF("source", "target").filter("source <> target").distinct()


def _elect_leaders(edges: DataFrame, draw: int) -> DataFrame:
    """Elect each node's ``leader``: the node within two hops whose hash, salted by ``draw``, is lowest."""
    priority = F.xxhash64(F.lit(draw), "leader")
    leader = F.min_by("leader", priority).alias("leader")
    adjacency = union_by_name(
        edges.toDF("node", "neighbour"), edges.toDF("neighbour", "node")
    )
    candidates = adjacency.select(
        "neighbour", F.explode(F.array("node", "neighbour")).alias("leader")
    )
    one_hop_leaders = candidates.groupBy("neighbour").agg(leader)
    return (
        skew_aware_lookup_join(adjacency, one_hop_leaders, ["neighbour"], "inner")
        .groupBy("node")
        .agg(leader)
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
