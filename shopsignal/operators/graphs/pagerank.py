"""Weighted PageRank, with Anderson acceleration.

The scores are proportional to the solution of ``mass = 1 + damping * inflow(mass)``. Dangling nodes
need no special handling in that form, because their lost mass would be redistributed uniformly.

Plain iteration converges slowly on graphs with short closed cycles, so each pass of a few steps
starts from the linear combination of recent results that minimizes their residuals. See Walker and
Ni, "Anderson acceleration for fixed-point iterations", SIAM J. Numer. Anal., 2011.

Nodes are hash-partitioned into blocks, and the edges from one block to another are packed into
arrays. Each step is then one shuffle of block-to-block messages, pre-aggregated per target node.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shopsignal.operators.joins import union_by_name
from shopsignal.storage import Workspace, materialize

# Over six steps, errors on closed 2- and 3-cycles decay equally, so one extrapolation cancels both.
_STEPS_PER_PASS = 6
_EXTRAPOLATION_HISTORY_SIZE = 4

_EDGES_PER_BLOCK = 250_000
_NODE_POSITION_COLUMNS = ["block", "slot"]
_INFLOW_SCHEMA = "block bigint, groups bigint, slots array<int>, amounts array<double>"


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    hub_edges: int = 20_000,
) -> DataFrame:
    """Compute a ``score`` per ``node`` from ``edges`` with a positive ``weight``. Scores sum to 1.

    The random walk follows an edge with probability ``damping``; otherwise, and always from a
    dangling node, it teleports to a random node. Iteration stops when no score's relative change
    over a full pass exceeds ``tolerance``. A hub's outgoing edges are split across tasks in groups
    of about ``hub_edges``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    with Workspace(edges.sparkSession, "pagerank-passes") as workspace:
        edges = workspace.table(edges)
        nodes = workspace.table(_index_nodes(edges, hub_edges))
        transitions = workspace.table(_build_transition_blocks(edges, nodes, damping))
        scores = _iterate_until_converged(
            nodes, transitions, damping, tolerance, workspace
        )
        return materialize(
            nodes.join(scores, _NODE_POSITION_COLUMNS).select("node", "score"),
            "pagerank",
        )


def _iterate_until_converged(
    nodes: DataFrame,
    transitions: DataFrame,
    damping: float,
    tolerance: float,
    workspace: Workspace,
) -> DataFrame:
    empty_array = F.array().cast("array<double>")
    history = nodes.select(
        *_NODE_POSITION_COLUMNS,
        "groups",
        empty_array.alias("masses"),
        empty_array.alias("changes"),
    )
    initial_mass = F.lit(1.0)
    min_change = math.inf
    checkpoints = []
    while True:
        history = workspace.table(_run_pass(history, initial_mass, transitions))
        workspace.release(*checkpoints)
        checkpoints = [history]
        stats = _compute_convergence_stats(history)
        latest_mass = F.col("masses")[0]
        if stats.total_mass is None or stats.greatest_relative_change <= tolerance:
            return history.select(
                *_NODE_POSITION_COLUMNS,
                (latest_mass / F.lit(stats.total_mass)).alias("score"),
            )

        # Plain iteration always converges, so fall back to it whenever extrapolation has not helped.
        is_converging = stats.total_change < damping * min_change
        initial_mass = (
            _extrapolate_masses(stats.products) if is_converging else latest_mass
        )
        min_change = min(min_change, stats.total_change)


def _index_nodes(edges: DataFrame, hub_edges: int) -> DataFrame:
    """Compute each node's ``block``, ``slot`` within it, outgoing weight and number of edge ``groups``."""
    endpoints = union_by_name(
        edges.select(F.col("source").alias("node"), "weight"),
        edges.select(F.col("target").alias("node")),
    )
    num_groups = F.floor(F.count("weight") / hub_edges) + 1
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"), num_groups.alias("groups")
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(edges.count() / _EDGES_PER_BLOCK))
    nodes_with_block = nodes.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(num_blocks))
    )
    block_window = Window.partitionBy("block").orderBy("node")
    return nodes_with_block.withColumn("slot", F.row_number().over(block_window))


def _build_transition_blocks(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Pack edges into arrays per source block, edge group and target block.

    The arrays are sorted by target slot. ``shares`` holds the damped transition probabilities.
    """
    targets = nodes.select("node", *_NODE_POSITION_COLUMNS, "groups").toDF(
        "target", "to_block", "to", "to_groups"
    )
    group = F.pmod(F.xxhash64("to_block", "to"), "groups").alias("group")
    probability = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    return (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .join(targets, "target")
        .groupBy("block", group, "to_block", "to_groups")
        .agg(
            F.sort_array(F.collect_list(F.struct("to", "slot", probability))).alias(
                "links"
            )
        )
        .selectExpr(
            "*",
            "links.slot AS senders",
            "links.to AS receivers",
            "links.share AS shares",
        )
        .drop("links")
    )


def _propagate_mass(inflows: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the next step's inflows, taking each node's mass as 1 plus its current ``inflows``."""

    def compute_contributions(incoming: pa.Table, outgoing: pa.Table) -> pa.Table:
        def flatten_column(table: pa.Table, name: str) -> np.ndarray:
            return table[name].combine_chunks().flatten().to_numpy()

        senders = flatten_column(outgoing, "senders")
        receivers = flatten_column(outgoing, "receivers")
        num_slots = senders.max(initial=0) + 1
        mass = 1 + np.bincount(
            flatten_column(incoming, "slots"),
            flatten_column(incoming, "amounts"),
            num_slots,
        )

        row_indices = (
            outgoing["receivers"].combine_chunks().value_parent_indices().to_numpy()
        )
        segment_starts = np.flatnonzero(
            np.diff(row_indices, prepend=-1) | np.diff(receivers, prepend=-1)
        )
        amounts = np.add.reduceat(
            mass[senders] * flatten_column(outgoing, "shares"), segment_starts
        )
        offsets = pa.array(
            np.searchsorted(row_indices[segment_starts], np.arange(len(outgoing) + 1)),
            pa.int32(),
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (receivers[segment_starts], amounts)
        ]
        columns = [outgoing["to_block"], outgoing["to_groups"], *list_arrays]
        return pa.table(columns, names=["block", "groups", "slots", "amounts"])

    group = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")
    grouped_inflows = inflows.select("block", group, "slots", "amounts").groupBy(
        "block", "group"
    )
    return grouped_inflows.cogroup(transitions.groupBy("block", "group")).applyInArrow(
        compute_contributions, _INFLOW_SCHEMA
    )


def _run_pass(
    history: DataFrame, initial_mass: Column, transitions: DataFrame
) -> DataFrame:
    """Run one pass from ``initial_mass``; prepend its result to ``masses`` and its residual to ``changes``."""
    inflows = (
        history.groupBy("block", "groups")
        .agg(
            F.collect_list(F.struct("slot", (initial_mass - 1).alias("amount"))).alias(
                "nodes"
            )
        )
        .selectExpr("block", "groups", "nodes.slot AS slots", "nodes.amount AS amounts")
    )
    for _ in range(_STEPS_PER_PASS):
        inflows = _propagate_mass(inflows, transitions)
    exploded = inflows.select("block", F.inline(F.arrays_zip("slots", "amounts")))
    totals = (
        exploded.toDF(*_NODE_POSITION_COLUMNS, "amount")
        .groupBy(_NODE_POSITION_COLUMNS)
        .agg(F.sum("amount").alias("inflow"))
    )
    mass = 1 + F.coalesce("inflow", F.lit(0.0))

    def prepend_to_history(value: Column, name: str) -> Column:
        return F.slice(
            F.array_prepend(name, value), 1, _EXTRAPOLATION_HISTORY_SIZE
        ).alias(name)

    return history.join(totals, _NODE_POSITION_COLUMNS, "left").select(
        *_NODE_POSITION_COLUMNS,
        "groups",
        prepend_to_history(mass, "masses"),
        prepend_to_history(mass - initial_mass, "changes"),
    )


def _compute_convergence_stats(history: DataFrame) -> Row:
    """Compute the last pass's total mass and residual norms, and the stored residuals' inner ``products``."""
    residuals = [F.get("changes", lag) for lag in range(_EXTRAPOLATION_HISTORY_SIZE)]
    inner_products = F.array(
        *(F.sum(left * right) for left in residuals for right in residuals)
    )
    return history.agg(
        F.sum(F.col("masses")[0]).alias("total_mass"),
        F.sum(F.abs(residuals[0])).alias("total_change"),
        F.max(F.abs(residuals[0] / F.col("masses")[0])).alias(
            "greatest_relative_change"
        ),
        F.array_compact(inner_products).alias("products"),
    ).first()


def _extrapolate_masses(inner_products: list[float]) -> Column:
    """Return the weighted mean of the stored masses that minimizes the combined residual's L2 norm."""
    num_passes = math.isqrt(len(inner_products))
    gram = np.reshape(inner_products, (num_passes, num_passes))
    scale = np.sqrt(np.diag(gram))
    regularized = gram / np.outer(scale, scale) + 1e-12 * np.eye(num_passes)
    weights = np.linalg.solve(regularized, 1 / scale) / scale
    weights = (weights / weights.sum()).tolist()
    return sum(F.col("masses")[lag] * weight for lag, weight in enumerate(weights))
