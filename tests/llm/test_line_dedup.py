"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignal.llm import sql
from shopsignal.llm.line_dedup import dedup_lines, is_within_edit_distance
from shopsignal.llm.queries import deduplicated_lines
from tests.helpers import to_row_multiset, run_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    collect_and_check_passthrough,
)


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(rows, max_edits, min_words):
    def is_near_duplicate(left, right):
        is_candidate = (
            min(len(left), len(right)) >= min_words
            and len({*left} - {*right}) <= max_edits
        )
        return left == right or (is_candidate and levenshtein(left, right) <= max_edits)

    seen = []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = line.encode().split()
            if not (
                words
                and any(is_near_duplicate(words, seen_words) for seen_words in seen)
            ):
                retained_lines.append(line)
            seen.append(words)
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def results(deduped_df):
    return to_row_multiset(
        tuple(row.values()) for row in collect_and_check_passthrough(deduped_df)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize(("max_edits", "min_words"), [(0, 1), (1, 5), (2, 7)])
def test_matches_brute_force(spark, max_edits, min_words):
    rng = random.Random(max_edits)
    bases = [generate_text(rng, rng.randint(4, 12)) for _ in range(60)]
    lines = [apply_random_edits(rng, base, rng.randint(0, 3)) for base in bases * 5]
    lines += [" ".join(rng.choices("xyz", k=rng.randint(4, 10))) for _ in range(100)]
    lines += [f"made up for the test on page {page} of many" for page in range(200)]
    rng.shuffle(lines)
    rows = [(-i, "\n".join(lines[i::100])) for i in range(100)]
    deduped_df = dedup_lines(documents(spark, rows), max_edits, min_words)
    assert results(deduped_df) == to_row_multiset(
        brute_force_dedup(rows, max_edits, min_words)
    )


def test_edge_case_rows(spark):
    long_line = generate_text(random.Random(1), 100_000)
    many_lines = "\n".join(f"line {i % 20_000}" for i in range(40_000))
    cases = [
        (None, "x\nx", "x\nx", 2, 0),
        (20, "a b\n\n \n a\tb \r\nA b\n", "a b\n\n \nA b\n", 6, 1),
        *[(21, "own line\nx", "own line", 2, 1)] * 2,
        (22, "x", "", 1, 1),
        (23, long_line, long_line, 1, 0),
        (24, f"{long_line} more\nlast", "last", 2, 1),
        (25, many_lines, many_lines[: len(many_lines) // 2], 40_000, 20_000),
    ]
    cases += [
        (n, t, t, 0 if t is None else t.count("\n") + 1, 0)
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = documents(spark, (case[:2] for case in cases)).withColumn(
        "n_lines", F.lit("old")
    )
    assert results(dedup_lines(docs_df)) == to_row_multiset(
        (case[0], *case[2:]) for case in cases
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, sql.TEXTS_WITHOUT_REPEATED_LINES)
    assert to_row_multiset(deduplicated_lines(spark, small_dir)) == to_row_multiset(
        expected
    )
