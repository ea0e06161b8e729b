"""Tests for held-out accuracy and calibration of language identification."""

import random

import pytest
from pyspark.sql import functions as F

from shopsignal.llm.corpus import DOCUMENTS, in_fold
from shopsignal.llm.language_id import identify_languages, train_language_id
from shopsignal.llm.queries import document_languages
from tests.helpers import to_row_multiset, create_df, get_physical_plan, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_and_check_passthrough,
)

# Synthetic languages. The first two share most of their letters.
ALPHABETS = {"north": "abcdefg", "south": "abcdefh", "east": "αβγδε"}
LABELLED_SCHEMA = "text string, lang string"


def generate_labelled_texts(
    seed: int, texts_per_lang: int, n_words: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (generate_text(rng, n_words, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for _ in range(texts_per_lang)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "west"), ("123", "west"), ("abc", None)]
    train_df = create_df(
        spark, LABELLED_SCHEMA, generate_labelled_texts(1, 200, 40) + invalid_rows
    )
    return train_language_id(train_df, tolerated_error=0.01, tolerated_rejections=0.3)


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(spark, model):
    result_df = identify_languages(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_texts(2, 1_000, 1)), model
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("double")
    summary_df = result_df.groupBy("rejected").agg(F.avg(is_correct), F.avg("score"))
    accepted, rejected = sorted(collect_rows(summary_df))
    assert accepted[1] > 0.96 and rejected[1] < 0.7
    assert accepted[2] == pytest.approx(accepted[1], abs=0.05)
    assert rejected[2] == pytest.approx(rejected[1], abs=0.2)


def test_edge_case_rows(spark, model):
    rng = random.Random(3)
    mostly_east = (
        generate_text(rng, 1_000, ALPHABETS["north"])
        + generate_text(rng, 50, ALPHABETS["east"]) * 8_000
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "GAG"),
        (20, "hah"),
        (20, "hah"),
        (21, mostly_east),
    ]
    result_df = identify_languages(
        documents(spark, rows).withColumn("score", F.lit("old")), model
    )
    actual = collect_and_check_passthrough(result_df)
    assert to_row_multiset(
        (row["doc_id"], row["text"]) for row in actual
    ) == to_row_multiset(rows)
    for row in actual:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ALPHABETS and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
    predictions = {
        row["doc_id"]: row["lang_pred"] for row in actual if not row["rejected"]
    }
    assert [predictions[doc_id] for doc_id in (None, 20, 21)] == [
        "north",
        "south",
        "east",
    ]


def test_accepts_clean_texts_after_training_with_shared_boilerplate(spark):
    boilerplate = generate_text(random.Random(5), 60, ALPHABETS["east"])
    rows = [
        (f"{text}\n{boilerplate}", lang)
        for text, lang in generate_labelled_texts(6, 200, 40)
    ]
    model = train_language_id(create_df(spark, LABELLED_SCHEMA, rows))
    result_df = identify_languages(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_texts(7, 100, 40)), model
    )
    assert result_df.filter("rejected OR lang <> lang_pred").isEmpty()


def test_rejects_unknown_script(spark, model):
    cyrillic_text = generate_text(random.Random(4), 500, "абвгдежзик")
    assert (
        identify_languages(documents(spark, [(1, cyrillic_text)]), model)
        .first()
        .rejected
    )


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), ([("abc", "north")] * 2, "north")]
)
def test_empty_or_minimal_training_set(spark, rows, language):
    model = train_language_id(create_df(spark, LABELLED_SCHEMA, rows))
    assert (
        identify_languages(documents(spark, [(1, "xyz")]), model).first().lang_pred
        == language
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs_df = DOCUMENTS.load(spark, small_dir)
    result_df = document_languages(spark, small_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    held_out_df = result_df.filter("held_out").join(docs_df, "doc_id")
    assert (
        held_out_df.agg(
            F.avg(F.expr("int(lang = lang_pred AND NOT rejected)"))
        ).first()[0]
        >= 0.98
    )

    corrupted_lang = F.when(in_fold(2, folds=4), "wrong").otherwise(F.col("lang"))
    docs_df.withColumn("lang", corrupted_lang).write.parquet(
        DOCUMENTS.path(str(tmp_path))
    )
    assert to_row_multiset(document_languages(spark, str(tmp_path))) == to_row_multiset(
        result_df
    )
