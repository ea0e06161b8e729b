"""Shortest distances in a directed graph.

Breadth-first search takes one iteration per hop, and pagination or a crawler can produce a chain of
millions of pages. A shortest path never backtracks, so each edge of such a chain, whether one-way
or bidirectional, has only one possible predecessor edge. Chains are first compressed by pointer
jumping, which takes O(log n) iterations, and only the junctions between them are searched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import skew_aware_lookup_join, union_by_name
from shopsignal.storage import Workspace, materialize

# Compact the search's intermediate tables once there are this many, to keep query plans small.
_MAX_TABLES = 16


def compute_shortest_distances(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``starts``, with its minimum ``distance`` in hops."""
    with Workspace(edges.sparkSession, "distance-passes") as workspace:
        starts = workspace.table(
            starts.select("node", F.lit(0).cast("bigint").alias("distance"))
        )
        edges = edges.join(
            starts.withColumnRenamed("node", "target"), "target", "left_anti"
        )
        shortcuts = _compress_chains(edges.select("source", "target"), workspace)
        return materialize(
            _min_distance_per_node(*_spread(starts, shortcuts, workspace)), "distances"
        )


def _compress_chains(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Find each edge's ``anchor``, its nearest upstream junction, and the hops from there to its target.

    While a path is unresolved, ``before`` is the only possible predecessor of its current anchor.
    """
    in_edges = edges.groupBy(F.col("target").alias("anchor")).agg(
        F.count("*").alias("ways"),
        F.array(F.min("source"), F.max("source")).alias("sources"),
    )
    predecessors = F.array_except("sources", F.array("target"))
    paths = skew_aware_lookup_join(
        edges.withColumn("anchor", F.col("source")), in_edges, ["anchor"]
    ).select(
        "source",
        "target",
        "anchor",
        F.when(
            (F.col("ways") <= 2) & (F.size(predecessors) == 1), predecessors[0]
        ).alias("before"),
        F.lit(1).cast("bigint").alias("hops"),
    )
    paths = workspace.table(paths)
    prev_num_unresolved = None

    # Every iteration resolves some paths, unless only cycles with no entry point remain.
    while (num_unresolved := paths.filter(F.isnotnull("before")).count()) not in (
        0,
        prev_num_unresolved,
    ):
        upstream_paths = paths.toDF(
            "before", "anchor", "next_anchor", "next_before", "more_hops"
        )
        extended_paths = paths.join(upstream_paths, ["before", "anchor"]).select(
            "source",
            "target",
            "next_anchor",
            "next_before",
            F.col("hops") + F.col("more_hops"),
        )
        next_paths = workspace.table(
            paths.filter(F.isnull("before")).union(extended_paths)
        )
        workspace.release(paths)
        paths = next_paths
        prev_num_unresolved = num_unresolved
    return paths


def _spread(
    starts: DataFrame, shortcuts: DataFrame, workspace: Workspace
) -> list[DataFrame]:
    """Relax shortcut edges from the frontier of newly improved nodes until no distance improves.

    Each iteration writes only its improved distances. Return the tables that hold them all.
    """
    tables, frontier = [], starts
    while not frontier.isEmpty():
        if len(tables) >= _MAX_TABLES:
            compacted = workspace.table(_min_distance_per_node(*tables))
            workspace.release(*tables)
            tables = [compacted]
        tables.append(frontier)

        reached = shortcuts.join(frontier.withColumnRenamed("node", "anchor"), "anchor")
        candidates = _min_distance_per_node(
            reached.selectExpr("target AS node", "distance + hops AS distance")
        )
        known_distances = union_by_name(*tables).toDF("known_node", "known_distance")
        is_not_shorter = F.expr("node = known_node AND distance >= known_distance")
        frontier = workspace.table(
            candidates.join(known_distances, is_not_shorter, "left_anti")
        )
    return [*tables, frontier]


def _min_distance_per_node(*distances: DataFrame) -> DataFrame:
    return (
        union_by_name(*distances)
        .groupBy("node")
        .agg(F.min("distance").alias("distance"))
    )
