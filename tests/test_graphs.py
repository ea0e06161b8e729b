"""Tests for graph operators on worst-case topologies: hubs, long chains and cycles."""

import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from shopsignal import storage
from shopsignal.operators.graphs import components, distances
from shopsignal.operators.graphs.pagerank import pagerank
from tests.helpers import configured, create_df, get_physical_plan, collect_rows
from tests.promises import exact_pagerank

EDGE_SCHEMA = "source bigint, target bigint"


def build_path_edges(nodes):
    return list(zip(nodes, nodes[1:]))


@pytest.fixture
def tables_written(monkeypatch):
    """Record how many previously written tables still exist at each table write."""
    paths = []
    retained_table_counts = []
    write_table = storage._write_table

    def write_table_spy(df, path):
        retained_table_counts.append(
            sum(Path(urlparse(prev_path).path).exists() for prev_path in paths)
        )
        paths.append(path)
        return write_table(df, path)

    monkeypatch.setattr(storage, "_write_table", write_table_spy)
    yield retained_table_counts
    assert [path for path in paths if Path(urlparse(path).path).exists()] == paths[-1:]


def assert_exact_distances(spark, edges):
    expected, bfs_queue = {0: 0}, [0]
    for node in bfs_queue:
        for target in (
            t for source, t in edges if source == node and t not in expected
        ):
            expected[target] = expected[node] + 1
            bfs_queue.append(target)

    start_nodes_df = create_df(spark, "node bigint", [(0,)])
    distances_df = distances.compute_shortest_distances(
        start_nodes_df, create_df(spark, EDGE_SCHEMA, edges)
    )
    assert sorted(collect_rows(distances_df)) == sorted(expected.items())


def test_components_converge_in_few_iterations_on_long_chain(spark, tables_written):
    star_edges = [(-1, leaf) for leaf in range(-50, -1)]
    edges = (
        build_path_edges(range(1_000))
        + star_edges
        + [(5_000, 5_001), (5_001, 5_000), (7_000, 7_000)]
    )
    members = defaultdict(list)
    for node, component in collect_rows(
        components.connected_components(create_df(spark, EDGE_SCHEMA, edges))
    ):
        members[component].append(node)
    expected = [list(range(-50, 0)), list(range(1_000)), [5_000, 5_001]]
    assert sorted(map(sorted, members.values())) == expected
    assert len(tables_written) < 40


def test_distances_converge_in_few_iterations_on_long_chain(spark, tables_written):
    rng = random.Random(3)
    random_edges = [
        (rng.randrange(1_000, 1_030), rng.randrange(1_000, 1_030)) for _ in range(70)
    ]
    unreachable_edges = (
        build_path_edges([-1, -2, -3, -1]) + build_path_edges([-3, -4, 20]) + [(-9, 30)]
    )
    edges = {
        *build_path_edges(range(1_001)),
        (10, 500),
        (700, 0),
        *random_edges,
        *unreachable_edges,
    }
    assert_exact_distances(spark, edges)
    assert len(tables_written) < 40


def test_distances_converge_in_few_iterations_on_bidirectional_chain(
    spark, tables_written
):
    forward_edges = [
        *build_path_edges(range(-300, 700)),
        (699, 650),
        *build_path_edges([2_000, 2_001, 2_002, 2_003, 2_000]),
    ]
    assert_exact_distances(
        spark, [*forward_edges, *(edge[::-1] for edge in forward_edges), (2_001, 5)]
    )
    assert len(tables_written) < 25
    assert max(tables_written) < 10


def test_distances_limit_retained_tables_when_every_node_branches(
    spark, tables_written, monkeypatch
):
    monkeypatch.setattr(distances, "_MAX_TABLES", 3)
    assert_exact_distances(
        spark, [(n, n + step) for n in range(16) for step in (-2, -1, 1, 2)]
    )
    assert max(tables_written) < 8


def test_pagerank_handles_split_hub_cycles_and_dangling_nodes(spark, tables_written):
    links = [(0, leaf) for leaf in range(1, 30)] + [
        (1, 0),
        (2, 3),
        (3, 2),
        *build_path_edges([4, 5, 6, 4]),
    ]
    edges = [(source, target, 1 + target % 3) for source, target in links]
    scores_df = pagerank(
        create_df(spark, f"{EDGE_SCHEMA}, weight bigint", edges),
        damping=0.9,
        hub_edges=4,
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_pagerank(edges, 0.9), rel=1e-6
    )


def test_pagerank_iteration_shuffles_packed_blocks_instead_of_joining_edges(
    spark, monkeypatch
):
    plans, write_table = [], storage._write_table

    def write_table_spy(df, path):
        plans.append(get_physical_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(storage, "_write_table", write_table_spy)
    edges = [
        (source, target, 1 + source) for source in range(20) for target in range(20, 30)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores_df = pagerank(create_df(spark, f"{EDGE_SCHEMA}, weight bigint", edges))
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_pagerank(edges, 0.85), rel=1e-9
    )
    assert max(plan.count("Join") for plan in plans) <= 2
