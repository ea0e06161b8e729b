"""Tests that sequence packing preserves all tokens, respects capacity and keeps padding low."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsignal.llm.byte_bpe import ByteBpeTokenizer, read_byte_bpe
from shopsignal.llm.corpus import get_tokenizer_path
from shopsignal.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from shopsignal.llm.packing_plan import plan_sequences
from shopsignal.llm.queries import packed_pieces
from shopsignal.storage import get_input_size_bytes
from tests.helpers import (
    to_row_multiset,
    create_df,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_and_check_passthrough,
    with_clashing_columns,
)

FRAGMENTS = [*"ab Zé日7.,!'\n\t  \x85\x1c", "'s", "'ll", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def library_ids(byte_bpe):
    tokenizer = Tokenizer.from_str(byte_bpe)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def chunked(byte_bpe):
    return ByteBpeTokenizer(byte_bpe)


def expected_pieces(rows, tokenize, capacity):
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 0], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def count_sequences(placements, capacity):
    """Assert that sequences are contiguous and within capacity, then return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_chunked_encoding_matches_full_text_encoding(chunked, library_ids, texts):
    offsets, ids = chunked.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_bpe(get_tokenizer_path("word_bpe_49k.json"))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 0, 0, 1, 2, 7, 1_000, 10**11]), min_size=1, max_size=24
    )
)
def test_plan_preserves_histogram_counts(histogram):
    counts = np.array([0, *histogram])
    planned_counts = Counter()
    for pattern, n_sequences in plan_sequences(counts).items():
        assert 0 < sum(pattern) <= len(histogram) and n_sequences > 0
        for length in pattern:
            planned_counts[length] += n_sequences
    assert [planned_counts[length] for length in range(len(counts))] == counts.tolist()


def test_planner_beats_best_fit_decreasing_on_adversarial_input():
    # The optimum is 9,000 sequences. Best-fit decreasing needs 11,000.
    counts = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 1_000
    )
    assert plan_sequences(counts).total() <= 9_010


def test_planner_avoids_greedy_pattern_that_leaves_long_pieces_unpaired():
    counts = np.bincount([1_100, 680], minlength=2_049) * 30_000
    assert plan_sequences(counts).total() == 30_000


def test_planner_is_near_optimal_when_single_sweep_and_best_fit_are_not():
    # The optimum is 60,000 sequences, split evenly between 1,100 + 680 and 960 + 544 + 544.
    counts = np.bincount([1_100, 680, 960, 544, 544], minlength=2_049) * 30_000
    assert plan_sequences(counts).total() <= 60_130


def test_planner_is_near_optimal_on_long_tailed_histogram():
    lengths = np.random.default_rng(1).lognormal(4.5, 1, 100_000).astype(int) % 256 + 1
    assert plan_sequences(np.bincount(lengths)).total() <= 1.001 * lengths.sum() / 256


def test_edge_case_rows_are_split_packed_and_assembled(
    spark, byte_bpe, library_ids, tiny_slices
):
    rng, capacity = random.Random(1), 32
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        " a" * 63,
        generate_text(rng, 4_000),
    ]
    texts += [generate_text(rng, rng.randint(1, 20)) for _ in range(100)]
    rows = [*enumerate(texts), (None, "x"), (500, "x"), (500, "x")]
    pieces_df = tokenize_into_pieces(documents(spark, rows), byte_bpe, capacity)
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df).withColumn("offset", F.lit("old")), capacity
    )
    actual = collect_and_check_passthrough(packed_df)

    expected = list(expected_pieces(rows, library_ids, capacity))
    assert to_row_multiset(
        tuple(row.values())[:5] for row in actual
    ) == to_row_multiset(expected)
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in actual]
    assert (
        count_sequences(placements, capacity)
        <= sum(row[3] for row in expected) / capacity + 4
    )

    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert all(
        sequences[r["sequence_id"]][4 * r["offset"] :].startswith(r["ids"])
        for r in actual
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark, byte_bpe):
    assert (
        pack_pieces(tokenize_into_pieces(documents(spark, []), byte_bpe)).collect()
        == []
    )
    pieces_df = create_df(
        spark, "doc_id bigint, piece int, length int", [(1, 0, n) for n in (0, 9, None)]
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, capacity=8)


def test_query_packs_all_tokens(spark, small_dir, library_ids):
    rows = collect_rows(run_sql(small_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(rows, library_ids, 2048)
    ]
    actual = collect_rows(packed_pieces(spark, small_dir))
    assert to_row_multiset(row[:5] for row in actual) == to_row_multiset(expected)
    n_sequences = count_sequences([(*row[5:], row[3]) for row in actual], 2048)
    assert n_sequences <= sum(row[3] for row in expected) / 2048 + 2


def test_query_computes_checksums_after_shuffle(spark, small_dir):
    after_shuffle, before_shuffle = get_physical_plan(
        packed_pieces(spark, small_dir)
    ).split("Exchange hashpartitioning", 1)
    assert "crc32(" in after_shuffle and "crc32(" not in before_shuffle


def test_stored_pieces_are_about_half_the_size_of_raw_token_ids(spark):
    # Synthetic token IDs with a skewed frequency distribution, as in a real vocabulary.
    ids = (50_000 ** np.random.default_rng(0).random((200, 2_048))).astype("<u4")
    payloads = [row.tobytes() for row in ids]
    pieces_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(payloads)), "ids": payloads})
    )
    packed_df = pack_pieces(
        pieces_df.coalesce(1).selectExpr("*", "0 AS piece", "2048 AS length")
    )
    assert to_row_multiset(packed_df.select("doc_id", "ids")) == to_row_multiset(
        enumerate(payloads)
    )
    assert 0 < get_input_size_bytes(packed_df) < 0.52 * ids.nbytes
