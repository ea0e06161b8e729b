"""Tests for fingerprint similarity estimates against exact generalised Jaccard similarity."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopsignal.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def generalised_jaccard(left: str, right: str) -> float:
    left_counts = Counter(left.lower().split())
    right_counts = Counter(right.lower().split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def test_collision_rate_approximates_generalised_jaccard(spark):
    rng = random.Random(1)
    text = generate_text(rng, 80)
    repetitive_text = generate_text(rng, 300, "ab")
    pairs = [
        ("a", "a a"),
        ("a " * 10, "A " * 30),
        ("a a a b", "a b b b"),
        ("a " * 1000 + "b", "a " * 900 + "c " * 200),
        (text, apply_random_edits(rng, text, 20)),
        (text, f"{text} {text} {text}"),
        (text, generate_text(rng, 80, "xyz")),
        (text, "\n".join(reversed(text.upper().split()))),
        (repetitive_text, generate_text(rng, 400, "ab")),
    ]
    n_samples = 2_000
    docs_df = documents(spark, enumerate(text for pair in pairs for text in pair))
    by_pair = fingerprint_texts(docs_df, samples=n_samples).groupBy(
        F.expr("doc_id DIV 2")
    )
    estimates = dict(
        collect_rows(
            by_pair.agg(
                fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
            )
        )
    )
    for i, pair in enumerate(pairs):
        exact = generalised_jaccard(*pair)
        assert estimates[i] == pytest.approx(
            exact, abs=4 * (exact * (1 - exact) / n_samples) ** 0.5
        )


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 100_000)
    same_prefix_text = long_text[: len(long_text) // 2] + " end" * 50_000
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (20, "x"), (20, "x")]
    rows += [(21, long_text), (22, same_prefix_text)]
    actual = collect_rows(fingerprint_texts(documents(spark, rows)))
    fingerprints = dict(actual)
    assert len(actual) == len(fingerprints) == len(rows) - 1
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == fingerprints[3]
    assert fingerprints[None] == fingerprints[20] == fingerprints[4]
    assert len(set(fingerprints.values())) == len(fingerprints) - 5
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {512}


def test_key_columns_can_share_names_with_internal_columns(spark):
    keys = ["weight", "sample", "a.b"]
    result_df = fingerprint_texts(documents(spark, [(1, "x")]), keys)
    assert result_df.columns == [*keys, "fingerprint"]
    assert collect_rows(result_df)[0][:3] == tuple(keys)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = fingerprint_texts(documents(spark, []))
    assert result_df.isEmpty()
    assert "Python" not in get_physical_plan(
        fingerprint_texts(documents(spark, [(1, "x")]))
    )
