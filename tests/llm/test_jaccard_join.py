"""Tests for the Jaccard join and signature trees against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shopsignal.llm import jaccard_join, signature_trees, sql
from shopsignal.llm.batches import lengths_to_offsets
from shopsignal.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_components,
)
from shopsignal.llm.queries import near_duplicate_documents
from tests.helpers import to_row_multiset, run_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    compute_connected_components,
    generate_text,
    collect_and_check_passthrough,
)


def shingles(text: str | None, width: int) -> set:
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + width] for i in range(max(1, len(words) - width + 1))} - {()}


def find_similar_pairs(
    sets: dict[int, set], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = combinations(
        ((set_id, tokens) for set_id, tokens in sets.items() if tokens), 2
    )
    return [
        (m, n)
        for (m, a), (n, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force_clusters(rows, settings):
    sets = {
        n: shingles(text, settings.shingle_words) for n, text in rows if n is not None
    }
    edges = find_similar_pairs(sets, settings.percent)
    components = compute_connected_components(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(tokens), components[doc_id], degrees[doc_id])
        for doc_id, tokens in sets.items()
    ]


def generate_corpus(seed: int) -> list[tuple]:
    """Generate clusters, a chain, pairs at the threshold, shared boilerplate and edge cases."""
    rng = random.Random(seed)
    bases = [generate_text(rng, rng.randint(8, 90)) for _ in range(20)]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 3))
        for base in bases * 4 + [max(bases)] * 60
    ]
    chain = generate_text(rng, 200).split()
    texts += [" ".join(chain[start : start + 44]) for start in range(0, 150, 5)]
    for size in (4, 8, 40):
        words = generate_text(rng, size + 5).split()
        texts += [" ".join(words[:end]) for end in (size * 3 // 4 + 4, size + 4)]
    boilerplate = generate_text(rng, 50)
    texts += [
        f"{generate_text(rng, rng.randint(1, 30))} {boilerplate}" for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "X",
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        "ha " * 9,
        "ha " * 5,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -50), (-50, texts[0]), (None, texts[1])]


@pytest.mark.parametrize("left_count", [70, 33, 1])
@pytest.mark.parametrize("bits_per_token", [0, 16])
def test_signature_trees_find_all_similar_pairs(
    monkeypatch, left_count, bits_per_token
):
    monkeypatch.setattr(signature_trees, "BITS_PER_TOKEN", bits_per_token)
    monkeypatch.setattr(signature_trees, "WORDS_AT_ONCE", 200)
    rng = random.Random(left_count)
    bases = [rng.sample(range(5_000), rng.randint(4, 150)) for _ in range(7)]
    sets = [
        {token for token in base if rng.random() < 0.87} | {-1} for base in bases * 10
    ]
    edges = find_similar_pairs(dict(enumerate(sets)), 75)
    edges = [(m, n) for m, n in edges if left_count == len(sets) or m < left_count <= n]

    sizes = np.array(list(map(len, sets)))
    tokens = np.concatenate([list(s) for s in sets])
    for weights in (None, np.ones(len(sets), int)):
        actual = signature_trees.join_sets(
            lengths_to_offsets(sizes), tokens, sizes, left_count, 75, weights
        )
        assert actual.group.tolist() == list(
            compute_connected_components(range(len(sets)), edges).values()
        )
    assert actual.partners.tolist() == [
        sum(n in edge for edge in edges) for n in range(len(sets))
    ]


def test_signature_trees_prune_dissimilar_sets():
    sizes = np.full(256, 20)
    leaves = signature_trees._build_leaves(
        lengths_to_offsets(sizes), np.arange(256 * 20), sizes, 256 * 20
    )
    tree = signature_trees._build_tree(leaves, slice(None))
    n_candidates = sum(
        len(candidates)
        for _, candidates in signature_trees._iter_candidates(tree, tree, 75)
    )
    assert n_candidates < 256 * 4


@pytest.mark.parametrize(
    ("settings", "count_links"),
    [
        (JoinSettings(block_sets=8), False),
        (JoinSettings(block_shingles=500), True),
        (JoinSettings(shingle_words=2, percent=40, block_sets=20), True),
    ],
)
def test_matches_brute_force(spark, settings, count_links):
    rows = generate_corpus(settings.block_sets)
    result_df = jaccard_components(documents(spark, rows), settings, count_links)
    assert to_row_multiset(result_df) == to_row_multiset(
        row[: 3 + count_links] for row in brute_force_clusters(rows, settings)
    )


def test_hot_group_skips_cross_block_comparisons(spark, monkeypatch):
    tile_counts = []
    join_blocks = jaccard_join._join_blocks

    def join_blocks_spy(blocks, tiles, *args):
        tile_counts.append(0 if tiles is None else tiles.count())
        return join_blocks(blocks, tiles, *args)

    monkeypatch.setattr(jaccard_join, "_join_blocks", join_blocks_spy)
    rng = random.Random(1)
    base = generate_text(rng, 100)
    long_text = generate_text(rng, 100_000)
    rows = [(doc_id, f"{base} {doc_id}") for doc_id in range(1_000)]
    rows += [
        (-2, long_text),
        (-1, apply_random_edits(rng, long_text, 50)),
        (None, base),
        (0, rows[0][1]),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), JoinSettings(block_sets=20)
    )
    assert Counter(
        row["doc_id"] for row in collect_and_check_passthrough(deduped_df)
    ) == {-2: 1, 0: 2, None: 1}
    assert sum(tile_counts) == 0


def test_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    actual = near_duplicate_documents(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, sql.SHINGLE_COMPONENTS)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_row_multiset(actual) == to_row_multiset(expected)
