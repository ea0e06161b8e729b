"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopsignal.llm import embedding_dedup, sql
from shopsignal.llm.embedding_dedup import EmbeddingDedupSettings, dedup_embeddings
from shopsignal.llm.queries import near_duplicate_embeddings
from tests.helpers import to_row_multiset, collect_rows, run_sql
from tests.llm.made_up import with_clashing_columns


def create_vector_table(rows, element_type=pa.float64()) -> pa.Table:
    fields = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(element_type),
        "label": pa.int32(),
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def generate_vectors(spread: float) -> list[tuple]:
    """Generate random vectors, pairs on both sides of the threshold, a chain and a large cluster."""
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(900, 24)))
    vectors += [vector + rng.normal(size=24) * 0.2 for vector in vectors[:150]]
    vectors += list(
        vectors[300] + rng.normal(size=(600, 24)) * rng.random((600, 1)) * spread
    )
    vectors += [
        vectors[200] * math.cos(n / 8) + vectors[201] * math.sin(n / 8)
        for n in range(20)
    ]
    vectors += [vectors[1], vectors[1], vectors[1] * 4]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in zip(ids, vectors)]
    return rows + [
        (-1, rows[0][1], 2),
        (-2, rows[0][1], None),
        (-3, None, 1),
        (-4, [0.0] * 24, 1),
    ]


def brute_force_dedup(data_dir, spread: float) -> pa.Table:
    table = create_vector_table(generate_vectors(spread), pa.float32())
    pq.write_table(table, data_dir / "embeddings.parquet")
    expected = run_sql(str(data_dir), sql.COSINE_COMPONENTS)
    assert max(expected["n_links"].to_pylist()) > 2 * EmbeddingDedupSettings().window
    return expected


def test_loose_cluster_has_high_recall_and_no_false_positives(spark, tmp_path):
    expected = {
        row[0]: row for row in collect_rows(brute_force_dedup(tmp_path, spread=0.25))
    }
    actual = collect_rows(near_duplicate_embeddings(spark, str(tmp_path)))
    for vec_id, n_links, component, _ in actual:
        assert (
            n_links <= expected[vec_id][1]
            and expected[component][2] == expected[vec_id][2]
        )
    assert sum(row[1] for row in actual) >= 0.9999 * sum(
        row[1] for row in expected.values()
    )
    assert sum(row == expected[row[0]] for row in actual) >= 0.99 * len(expected)


def test_matches_brute_force_across_window_and_block_sizes(spark, tmp_path):
    expected = brute_force_dedup(tmp_path, spread=0.12)
    actual = near_duplicate_embeddings(spark, str(tmp_path)).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_row_multiset(actual) == to_row_multiset(expected)

    embeddings_df = spark.read.parquet(str(tmp_path / "embeddings.parquet"))
    settings = EmbeddingDedupSettings(window=8, block_rows=100)
    assert to_row_multiset(
        dedup_embeddings(embeddings_df, settings)
    ) == to_row_multiset(expected)


@pytest.mark.parametrize(
    "block_values", [2**14, 2**9], ids=["by tiles", "by further passes"]
)
def test_finds_pairs_when_dense_cluster_saturates_windows(
    spark, monkeypatch, block_values
):
    monkeypatch.setattr(embedding_dedup, "CROWD_BLOCK_VALUES", block_values)
    rng = np.random.default_rng(3)
    cluster = 3 + rng.normal(size=(1_500, 64))
    vectors = np.vstack([cluster, cluster[:200] + 0.55 * rng.normal(size=(200, 64))])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = (unit_vectors @ unit_vectors.T >= EmbeddingDedupSettings().threshold).sum(
        axis=1
    ) - 1
    assert n_links.sum() > 300

    table = create_vector_table(
        (n, vector.tolist(), 1) for n, vector in enumerate(vectors)
    )
    settings = EmbeddingDedupSettings(window=2, passes_per_sort=32)
    result_df = dedup_embeddings(spark.createDataFrame(table), settings)
    assert to_row_multiset(result_df.select("vec_id", "n_links")) == to_row_multiset(
        enumerate(n_links.tolist())
    )


def test_pairs_within_quantization_error_of_threshold_are_compared_exactly(spark):
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for pair_id, margin in enumerate([1e-12, -1e-12, 1e-5, -1e-5, 1e-3, -1e-3] * 30):
        base, orthogonal = np.linalg.qr(rng.normal(size=(48, 2))).Q.T
        cosine = EmbeddingDedupSettings().threshold + margin
        rotated = base * cosine + orthogonal * math.sqrt(1 - cosine**2)
        id_a = 2 * pair_id
        id_b = 2 * pair_id + 1
        n_links = int(margin > 0)
        rows += [
            (id_a, base.tolist(), pair_id % 5),
            (id_b, rotated.tolist(), pair_id % 5),
        ]
        expected += [
            (id_a, n_links, id_a, True),
            (id_b, n_links, id_b - n_links, not n_links),
        ]
    assert to_row_multiset(
        dedup_embeddings(spark.createDataFrame(create_vector_table(rows)))
    ) == to_row_multiset(expected)


def test_links_are_independent_of_block_size_and_passes_per_sort(spark):
    embeddings_df = spark.createDataFrame(
        create_vector_table(generate_vectors(spread=0.25))
    )
    settings = EmbeddingDedupSettings(window=1, miss_chance=0.2)
    batched_settings = replace(settings, block_rows=100, passes_per_sort=2)
    assert settings.passes(embeddings_df.count()) == 3
    baseline_df, batched_df = (
        dedup_embeddings(embeddings_df, s) for s in (settings, batched_settings)
    )
    assert to_row_multiset(baseline_df) == to_row_multiset(batched_df)


def test_edge_case_rows(spark):
    long_vector = list(range(20_000))
    cases = [
        (1, [3.0, 4.0], 0, 3, 1),
        (2, [3e300, 4e300], 0, 3, 1),
        (3, [3e-300, 4e-300], 0, 3, 1),
        (4, [0.0, 1.0], 0, 3, 1),
        (5, [3.0, 4.0, 0.0], 0, 0, 5),
        (6, [-3.0, -4.0], 0, 0, 6),
        (7, long_vector, 0, 1, 7),
        (8, long_vector, 0, 1, 7),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [3.0, None],
        [3.0, math.nan],
        [3.0, math.inf],
    ] * 2
    cases += [(n, vector, 0, 0, n) for n, vector in enumerate(invalid_vectors, 10)]
    cases += [(n, [3.0, 4.0], None, 0, n) for n in (30, 31)]
    rows = [case[:3] for case in [*cases, cases[0], (None, [3.0, 4.0], 0)]]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(create_vector_table(rows))
    )
    result_df = dedup_embeddings(embeddings_df, EmbeddingDedupSettings(threshold=0.8))
    assert to_row_multiset(result_df) == to_row_multiset(
        (n, n_links, min_id, n == min_id) for n, _, _, n_links, min_id in cases
    )


def test_empty_input(spark):
    assert (
        dedup_embeddings(spark.createDataFrame(create_vector_table([]))).collect() == []
    )


def test_pass_count_grows_with_row_count():
    passes = [
        EmbeddingDedupSettings().passes(row_count) for row_count in (0, 5_000, 10**9)
    ]
    assert passes == sorted(set(passes)) and passes[-1] < 50
