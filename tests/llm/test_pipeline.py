"""Tests for the pipeline stages on sample data with injected synthetic documents."""

import random

import pytest

import corpus_pipeline
from shopsignal.llm.corpus import DOCUMENTS, LABELS
from shopsignal.storage import materialize
from tests.helpers import create_df, collect_rows, write_feeds
from tests.llm.made_up import with_clashing_columns

TOXIC, NO_LETTERS, NO_TEXT, COPY, QUOTING, ORIGINAL, REWRAPPED = range(1_001, 1_008)


@pytest.fixture(scope="module")
def planted_dir(spark, small_dir, tmp_path_factory):
    sample_rows = collect_rows(DOCUMENTS.load(spark, small_dir))
    labels = collect_rows(LABELS.load(spark, small_dir))
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    base_text = max(
        (row[1] for row in sample_rows if row[0] in clean_ids and row[2] == "en"),
        key=len,
    )
    rng = random.Random(1)

    def sample_text(n_words):
        return " ".join(rng.choices(base_text.split(), k=n_words))

    original = sample_text(300)
    injected_texts = {
        TOXIC: f"{sample_text(30)} stupid worthless idiot {sample_text(30)} pathetic loser, moron, trash",
        NO_LETTERS: "1234 5678",
        NO_TEXT: None,
        COPY: base_text,
        QUOTING: f"{sample_text(40)}\n{max(base_text.splitlines(), key=len)} again",
        ORIGINAL: original,
        REWRAPPED: original.replace(" the ", "\nthe "),
    }
    rows = [
        (n, text, None, None, text and len(text)) for n, text in injected_texts.items()
    ]
    tables = {DOCUMENTS: sample_rows + rows, LABELS: labels}
    return write_feeds(tmp_path_factory.mktemp("planted"), tables)


@pytest.fixture(scope="module")
def texts_after(spark, planted_dir):
    """Return the texts remaining after each filtering stage, keyed by stage name."""
    docs_df = DOCUMENTS.load(spark, planted_dir)
    texts_by_stage = {"input": dict(collect_rows(docs_df.select("doc_id", "text")))}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(
            stage(spark, with_clashing_columns(docs_df), planted_dir), name
        )
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()
        docs_df, texts_by_stage[name] = result_df, dict(
            collect_rows(result_df.select("doc_id", "text"))
        )
    return texts_by_stage


def test_stages_drop_expected_injected_cases_and_retain_most_documents(texts_after):
    outputs = list(texts_after.values())
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(outputs, outputs[1:])
    ]
    dropped_injected_ids = [
        {doc_id for doc_id in ids if doc_id >= TOXIC} for ids in dropped_ids
    ]
    assert dropped_injected_ids == [{TOXIC}, {NO_LETTERS, NO_TEXT}, {COPY}, {REWRAPPED}]
    assert len(outputs[-1]) > 0.75 * len(outputs[0])
    assert (
        texts_after["line_dedup"][QUOTING]
        == texts_after["input"][QUOTING].splitlines()[0]
    )


def test_end_to_end_run_packs_retained_documents(spark, planted_dir, texts_after):
    packed_df = corpus_pipeline.run(spark, planted_dir)
    assert {row.doc_id for row in packed_df.collect()} == texts_after[
        "jaccard_join"
    ].keys()
    assert packed_df.filter(
        "offset + length > 2048 OR octet_length(ids) <> 4 * length"
    ).isEmpty()


def test_empty_input_produces_no_pieces(spark, tmp_path):
    data_dir = write_feeds(tmp_path, {DOCUMENTS: [], LABELS: []})
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_stages_handle_null_and_duplicate_rows(spark, small_dir):
    words = DOCUMENTS.load(spark, small_dir).first().text.split()[1:12]
    rows = [
        (None,) * 5,
        (1, "", None, None, 0),
        *[(2, " ".join(words), "en", "web", None)] * 2,
    ]
    docs_df = create_df(spark, DOCUMENTS.schema, rows)
    counts = [
        stage(spark, docs_df, small_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [4, 2, 4, 4, 4]
