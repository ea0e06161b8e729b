"""Tests for token IDs and counts against the SentencePiece library and brute-force search."""

import random
from dataclasses import replace
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shopsignal.llm import piece_codec, token_counts
from shopsignal.llm.piece_codec import decode_pieces, encode_pieces
from shopsignal.llm.piece_lattice import Lattice, PieceModel, read_piece_model
from shopsignal.llm.queries import document_token_counts, encoded_documents
from shopsignal.llm.token_counts import PrefixTrie, count_tokens
from tests.helpers import to_row_multiset, collect_rows, run_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_and_check_passthrough,
)

TEXTS = st.lists(st.text() | st.text("aehnrt  \n\r=-▁é梦"), min_size=1, max_size=5)


def build_unigram_model(scores: dict[str, float]) -> PieceModel:
    """Build a synthetic unigram model without byte fallback pieces."""
    model = ModelProto(trainer_spec=TrainerSpec(model_type=TrainerSpec.UNIGRAM))
    model.normalizer_spec.add_dummy_prefix = False
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return PieceModel(model.SerializeToString(), follows_merges=False)


@cache
def kernels(model: PieceModel):
    return piece_codec._make_encoder_kernel(
        model
    ), token_counts._make_token_count_kernel(model)


def encode(model: PieceModel, texts: list[str]) -> list[list[int]]:
    encoder, counter = kernels(model)
    ids = encoder(pa.array(texts))[0].to_pylist()
    assert counter(pa.array(texts))[1].tolist() == list(map(len, ids))
    return ids


@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS)
def test_bpe_ids_match_sentencepiece(piece_model, library, texts):
    assert encode(piece_model, texts) == [library.encode(text) for text in texts]


@pytest.fixture(scope="module")
def library(piece_model):
    return piece_model.vocabulary()


@pytest.mark.parametrize("letters", ["ab", "ab▁"])
def test_unigram_ids_match_sentencepiece(letters):
    rng = random.Random(1)
    pieces = ["a", "b", "▁", "▁a", *generate_text(rng, 40, letters).split()]
    model = build_unigram_model(
        {piece: -rng.randint(256, 2_048) / 256 for piece in pieces}
    )
    texts = [generate_text(rng, 6, "ab") for _ in range(200)]
    assert encode(model, texts) == model.vocabulary().encode(texts)


def test_segmentation_without_merges_maximizes_score(piece_model, library):
    def compute_best_score(text):
        prefixes = (
            (end, library.piece_to_id(text[:end])) for end in range(1, len(text) + 1)
        )
        scores = (
            library.get_score(n) + compute_best_score(text[end:])
            for end, n in prefixes
            if n
        )
        return max(scores, default=0)

    words = generate_text(random.Random(2), 100, "aehnrst").split()
    for word, ids in zip(
        words, encode(replace(piece_model, follows_merges=False), words)
    ):
        assert sum(map(library.get_score, ids)) == compute_best_score(f"▁{word}")


def test_ties_prefer_longer_last_piece_and_unknown_characters_map_to_unk():
    model = build_unigram_model({"a": -1, "aa": -2, "xa": -1})
    assert encode(model, ["aaa", "éxax"]) == [[1, 2], [0, 3, 0]]


def test_rejects_model_with_user_defined_pieces(tmp_path):
    model = ModelProto.FromString(build_unigram_model({"a": -1}).serialized)
    model.pieces.add(piece="<mask>", type=ModelProto.SentencePiece.USER_DEFINED)
    (tmp_path / "model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        read_piece_model(str(tmp_path / "model"))


def test_trie_scores_each_prefix_once(piece_model, monkeypatch):
    lattice = Lattice(piece_model)
    scored_suffixes = []
    extend = lattice.extend
    monkeypatch.setattr(
        lattice,
        "extend",
        lambda c, suffix: (scored_suffixes.append(suffix), extend(c, suffix)),
    )
    trie = PrefixTrie(lattice)
    assert [trie.insert(word) for word in ("▁the", "▁them", "▁thexq", "▁to")] == [
        1,
        1,
        3,
        1,
    ]
    assert scored_suffixes == ["▁the", "m", "xq", "o"]


def test_edge_case_rows_round_trip(spark, piece_model, library):
    long_texts = ["a" * 100_000, generate_text(random.Random(3), 20) * 25_000]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_texts), (None, "x"), (20, "x"), (20, "x")]
    docs_df = documents(spark, rows).withColumns(
        {"ids": F.lit(0), "n_tokens": F.lit("old")}
    )
    encoded_df = encode_pieces(count_tokens(docs_df, piece_model), piece_model)
    actual = collect_and_check_passthrough(decode_pieces(encoded_df, piece_model))
    assert to_row_multiset(
        (row["doc_id"], row["text"]) for row in actual
    ) == to_row_multiset((n, t or "") for n, t in rows)
    assert all(row["ids"] == library.encode(row["text"]) for row in actual)
    assert all(row["n_tokens"] == len(row["ids"]) for row in actual)


def test_decodes_null_special_and_invalid_ids(spark, piece_model, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [None, [], [1, word_id, 2], [word_id, None, -1, 10**6], [lead_byte_id]]
    encoded_df = spark.createDataFrame(pa.table({"ids": id_lists}))
    texts = [row.text for row in decode_pieces(encoded_df, piece_model).collect()]
    assert texts == ["", "", "word", "word ⁇  ⁇  ⁇ ", "�"]


def test_empty_input(spark, piece_model):
    encoded_df = encode_pieces(
        count_tokens(documents(spark, []), piece_model), piece_model
    )
    assert decode_pieces(encoded_df, piece_model).collect() == []


def test_queries_match_sentencepiece(spark, small_dir, library):
    rows = collect_rows(run_sql(small_dir, "SELECT doc_id, text FROM documents"))
    expected = {doc_id: library.encode(text) for doc_id, text in rows}
    encoded_df = encoded_documents(spark, small_dir).filter("round_trips")
    assert dict(collect_rows(encoded_df.select("doc_id", "ids"))) == expected
    counts_df = document_token_counts(spark, small_dir).select("doc_id", "n_tokens")
    assert dict(collect_rows(counts_df)) == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
