"""Tests for maximal segment search against brute force, and held-out toxicity accuracy."""

import random
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignal.llm.corpus import DOCUMENTS, LABELS, in_fold
from shopsignal.llm.queries import toxicity_scores
from shopsignal.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import to_row_multiset, create_df, get_physical_plan, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_and_check_passthrough,
)
from tests.promises import area_under_roc

# Synthetic toxic terms.
TOXIC_WORDS = ["snorkwit", "plonkus", "murkle"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def find_max_scoring_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    bounds = combinations(range(start, end + 1), 2)
    score, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in bounds), default=[0] * 4
    )
    if score <= 0:
        return []
    return [
        *find_max_scoring_segments(scores, start, a),
        (a, b, score),
        *find_max_scoring_segments(scores, b, end),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 60, "abc") for _ in range(300)]
    texts[:40] = (
        f"{text} {' '.join(rng.sample(TOXIC_WORDS, 2))}" for text in texts[:40]
    )
    texts += [f"{texts[0]} innocent"] * 100 + EDGE_CASE_TEXTS
    labels = [
        (n, int(any(word in (t or "") for word in TOXIC_WORDS)))
        for n, t in enumerate(texts)
    ]
    labels += [(0, 0), (50, None), (51, 7), (None, 1), (9_999, 1)]
    return train_toxicity(
        documents(spark, enumerate(texts)), create_df(spark, LABEL_SCHEMA, labels)
    )


def test_training_selects_discriminative_words_and_ignores_duplicates(model):
    assert sorted(model.lexicon) == sorted(TOXIC_WORDS)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    clean_text = "abc cab " * 150_000
    toxic_text = "Snorkwit, a PLONKUS! murkle " * 3
    rows = [
        (1, clean_text * 2),
        (2, f"{clean_text}{toxic_text}{clean_text}{toxic_text}"),
    ]
    scored_df = score_toxicity(documents(spark, rows), model).select(
        "doc_id", "score", "passages"
    )
    clean_row, toxic_row = sorted(scored_df.collect())
    assert clean_row.score < 0.1 and clean_row.passages == []
    assert toxic_row.score > 0.9
    assert [passage[:2] for passage in toxic_row.passages] == [
        (300_000, 300_012),
        (600_012, 600_024),
    ]


def test_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "murkle plonkus"),
        *[(20, "murkle plonkus")] * 2,
    ]
    scored_df = score_toxicity(
        documents(spark, rows).withColumn("score", F.lit("old")), model
    )
    actual = collect_and_check_passthrough(scored_df)
    assert all(0 < row["score"] <= 1 for row in actual)
    expected = ((doc_id, text, text == "murkle plonkus") for doc_id, text in rows)
    assert to_row_multiset(
        (row["doc_id"], row["text"], row["score"] >= 0.5) for row in actual
    ) == to_row_multiset(expected)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("verdicts", [[], [(1, 1)], [(1, 0), (2, 1)]])
def test_predicts_non_toxic_when_either_class_has_no_training_words(spark, verdicts):
    docs_df = documents(spark, [(1, "murkle"), (2, None)])
    model = train_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, verdicts))
    assert score_toxicity(docs_df, model).filter("score < 0.5").count() == 2


def test_query_is_accurate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    result_df = toxicity_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    held_out_df = result_df.filter("held_out").join(
        LABELS.load(spark, data_dir), "doc_id"
    )
    labels, scores, predictions = zip(
        *collect_rows(held_out_df.select("toxic", "score", "predicted"))
    )
    confusion_matrix = to_row_multiset(zip(labels, predictions))
    assert area_under_roc([label == 1 for label in labels], scores) >= 0.95
    assert confusion_matrix[1, 1] >= 0.9 * sum(labels)
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label = F.when(in_fold(0, folds=5), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    data_dir = str(tmp_path)
    DOCUMENTS.load(spark, small_dir).write.parquet(DOCUMENTS.path(data_dir))
    LABELS.load(spark, small_dir).withColumn("toxic", flipped_label).write.parquet(
        LABELS.path(data_dir)
    )
    before_df, after_df = (
        toxicity_scores(spark, d).drop("passages") for d in (small_dir, data_dir)
    )
    assert to_row_multiset(after_df) == to_row_multiset(before_df)
