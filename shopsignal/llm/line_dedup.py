"""Removing lines that repeat, exactly or within a few word edits, by a deletion-neighbourhood join.

Two lines are within ``k`` edits exactly if deleting words from each gives the same variant, and the
two sets of gaps together have at most ``k`` members. So lines emit their variants as hashed keys,
equal variants are joined, the edit distance is verified, and the earliest line stays. See Mor and
Fraenkel, "A hash code method for detecting and correcting spelling errors", 1982.

Two lossless steps keep the join small. Exact copies are merged first. And because ``k`` edits leave
one of ``k + 1`` segments intact, a line that shares no segment with another line emits nothing.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopsignal.llm.batches import (
    Kernel,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    with_computed_columns,
)
from shopsignal.llm.columns import carried
from shopsignal.llm.lookups import join_with_bitmap_filter
from shopsignal.llm.shared_keys import count_shared_keys
from shopsignal.llm.words import GOLDEN_GAMMA, mix64, spaced_words, hash_words
from shopsignal.operators.joins import skew_aware_lookup_join
from shopsignal.storage import Workspace, materialize

# Two 64-bit hashes of its words identify a line.
_DIGEST_COLUMNS = ["high", "low"]

_LINES_SCHEMA = (
    "lines array<struct<line: int, high: bigint, low: bigint, segments: array<bigint>>>"
)
_VARIANTS_SCHEMA = "variants array<struct<variant: bigint, gaps: array<int>>>"


def dedup_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Every row with ``text`` rid of repeated lines, its ``n_lines`` before and its ``n_removed``.

    A line is a sequence of words between ASCII white space. It goes if an earlier line, by
    ``doc_id`` and then by position, has the same words; or if both have ``min_words`` and differ by
    at most ``max_edits`` inserted, deleted or replaced words. It does not matter whether that
    earlier line stays. A line of ``n`` words has about ``n ** max_edits`` variants.

    Blank lines always stay, and null and empty texts are unchanged. Rows that share an id are
    copies of one document and all get its result. Rows with a null id take no part and are
    unchanged. Columns with the names of the results are replaced, and all others are kept.
    """
    if not 0 <= 2 * max_edits < min_words:
        raise ValueError(
            f"{max_edits} edits need lines of more than {2 * max_edits} words"
        )
    texts = documents.select("doc_id", "text").filter(F.isnotnull("doc_id"))

    with Workspace(documents.sparkSession, "line-dedup") as work:
        described = with_computed_columns(
            texts,
            "text",
            _LINES_SCHEMA,
            partial(_make_line_hash_kernel, max_edits, min_words),
        )
        lines = work.table(described.select("doc_id", F.inline("lines")))
        originals = work.table(_get_distinct_lines(lines))
        suspects = work.table(
            _fetch_line_texts(work.table(_find_candidate_lines(originals)), texts)
        )
        near_copies = _find_near_duplicates(
            work.table(_explode_deletion_variants(suspects, max_edits)),
            suspects,
            max_edits,
        )
        removed = _find_exact_duplicates(lines, originals).union(near_copies)
        by_document = removed.groupBy("doc_id").agg(
            F.collect_set("line").alias("removed")
        )
        return _remove_lines(documents, materialize(by_document, "removed-lines"))


def is_within_edit_distance(one: Sequence, other: Sequence, edits: int) -> bool:
    """Whether the Levenshtein distance of two sequences is at most ``edits``."""
    same = next((at for at, (a, b) in enumerate(zip(one, other)) if a != b), None)
    if same is None:
        return abs(len(one) - len(other)) <= edits
    return edits > 0 and any(
        is_within_edit_distance(
            one[same + skip :], other[same + other_skip :], edits - 1
        )
        for skip, other_skip in ((1, 1), (1, 0), (0, 1))
    )


def _line_position() -> Column:
    return F.struct("doc_id", "line")


def _make_line_hash_kernel(max_edits: int, min_words: int) -> Kernel:
    def describe(texts: pa.Array) -> list:
        line_offsets = [0]
        numbers = []
        digests = []
        segment_offsets = [0]
        segments = []
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
            for number, line in enumerate(text.split(b"\n")):
                if words := line.split():
                    joined = b" ".join(words)
                    numbers.append(number)
                    digests += xxh3_64_intdigest(joined, 0), xxh3_64_intdigest(
                        joined, 1
                    )
                    if len(words) >= min_words:
                        segments += _segment_keys(words, max_edits)
                    segment_offsets.append(len(segments))
            line_offsets.append(len(numbers))

        high, low = _to_signed_int64(digests).reshape(-1, 2).T
        columns = (
            np.int32(numbers),
            high,
            low,
            to_list_array(segment_offsets, _to_signed_int64(segments)),
        )
        lines = pa.StructArray.from_arrays(
            columns, ["line", *_DIGEST_COLUMNS, "segments"]
        )
        return [to_list_array(line_offsets, lines)]

    return describe


def _to_signed_int64(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, np.uint64).view(np.int64)


def _segment_keys(words: list[bytes], max_edits: int) -> Iterator[int]:
    """Hashes of the stretches of a line that can be an intact segment of one of its variants.

    Some segment has no more edits on either side than it has segments there, which limits how far
    it is shifted. See Li, Deng, Wang and Feng, "Pass-Join", 2011.
    """
    parts = max_edits + 1
    for deleted in range(parts):
        length = len(words) - deleted
        for part in range(parts):
            start = length * part // parts
            end = length * (part + 1) // parts
            for shift in range(
                max(0, deleted + part - max_edits), min(deleted, part) + 1
            ):
                stretch = b" ".join(words[start + shift : end + shift])
                yield xxh3_64_intdigest(stretch, length * parts + part)


def _get_distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line with an ``id``, its ``first`` place and its number of ``copies``."""
    merged = lines.groupBy(_DIGEST_COLUMNS).agg(
        F.min(_line_position()).alias("first"),
        F.first("segments").alias("source"),
        F.count("*").alias("copies"),
    )
    return merged.withColumn("id", F.monotonically_increasing_id())


def _find_exact_duplicates(lines: DataFrame, originals: DataFrame) -> DataFrame:
    repeated = lines.join(originals.filter("copies > 1"), _DIGEST_COLUMNS)
    return repeated.filter(_line_position() > F.col("first")).select("doc_id", "line")


def _find_candidate_lines(originals: DataFrame) -> DataFrame:
    """The distinct lines that share a segment, as the lines ``wanted`` from each document."""

    def segment_keys(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets, keys = flatten_list_array(segments)
        return offsets, keys.view(np.uint64)

    total = originals.agg(F.sum(F.size("source"))).first()[0] or 0
    sharing = originals.join(count_shared_keys(originals, segment_keys, total), "id")
    return (
        sharing.select("first.*")
        .groupBy("doc_id")
        .agg(F.collect_list("line").alias("wanted"))
    )


def _fetch_line_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    cut = join_with_bitmap_filter(texts, wanted, "doc_id").select(
        "doc_id", "wanted", _split_lines()
    )
    chosen = F.transform("wanted", lambda line: F.struct(line, F.get("lines", line)))
    found = cut.select("doc_id", F.inline(chosen).alias("line", "text"))
    return found.select(_line_position().alias("place"), "text").distinct()


def _split_lines() -> Column:
    """The ``lines`` of a text. The generator keeps this from being redone for each lookup."""
    return F.explode(F.array(F.split("text", "\n"))).alias("lines")


def _explode_deletion_variants(suspects: DataFrame, max_edits: int) -> DataFrame:
    def neighbourhoods(texts: pa.Array) -> list:
        offsets, words = spaced_words(texts)
        lines = np.split(hash_words(words), offsets[1:-1])
        found = [_hash_deletion_variants(line, max_edits) for line in lines]
        return [
            to_list_array(
                lengths_to_offsets(list(map(len, found))), pa.concat_arrays(found)
            )
        ]

    described = with_computed_columns(
        suspects, "text", _VARIANTS_SCHEMA, lambda: neighbourhoods
    )
    return described.select("place", F.inline("variants"))


def _hash_deletion_variants(words: np.ndarray, max_edits: int) -> pa.Array:
    """The hash and the gaps of every way to delete up to ``max_edits`` of these hashed words.

    A variant's hash is a sum over its words, each keyed by its new position, so it follows from
    running sums in constant time. Words that are deleted side by side leave different gaps.
    """
    places = np.arange(len(words), dtype=np.uint64)
    sums = [
        np.cumulative_sum(
            mix64(words + (places - np.uint64(shift)) * GOLDEN_GAMMA),
            include_initial=True,
        )
        for shift in range(max_edits + 1)
    ]
    variants = []
    for count in range(max_edits + 1):
        deleted = np.array(list(combinations(range(len(words)), count)), np.int32)
        hashes = np.full(len(deleted), sums[count][-1])
        gaps = (deleted - np.arange(count, dtype=np.int32)) * max_edits
        for nth, at in enumerate(deleted.T):
            hashes += sums[nth][at] - sums[nth + 1][at + 1]
            if nth:
                gaps[:, nth] = np.maximum(gaps[:, nth], gaps[:, nth - 1] + 1)
        gap_lists = to_list_array(np.arange(len(deleted) + 1) * count, gaps.ravel())
        columns = hashes.view(np.int64), gap_lists
        variants.append(pa.StructArray.from_arrays(columns, ["variant", "gaps"]))
    return pa.concat_arrays(variants)


def _find_near_duplicates(
    variants: DataFrame, suspects: DataFrame, max_edits: int
) -> DataFrame:
    """The places of the lines that have an earlier one within the edit bound.

    Lines that reach a variant through the same gaps are within the bound of the same lines. So each
    line meets only the earliest of such a class, however large it is.
    """
    repeated = variants.groupBy("variant").count().filter("count > 1")
    shared = skew_aware_lookup_join(variants, repeated, ["variant"], "left_semi")
    classes = shared.groupBy("variant", F.col("gaps").alias("other_gaps"))
    pairs = (
        skew_aware_lookup_join(
            variants, classes.agg(F.min("place").alias("earlier")), ["variant"], "inner"
        )
        .filter(F.col("earlier") < F.col("place"))
        .filter(F.size(F.array_union("gaps", "other_gaps")) <= max_edits)
        .select("place", "earlier")
        .distinct()
        .join(suspects, "place")
        .join(suspects.toDF("earlier", "earlier_text"), "earlier")
    )

    def verify(joined: pa.Array) -> list:
        both = (text.encode().split(b"\n") for text in joined.to_pylist())
        return [
            [
                is_within_edit_distance(one.split(), other.split(), max_edits)
                for one, other in both
            ]
        ]

    both_lines = F.format_string("%s\n%s", "text", "earlier_text")
    verified = with_computed_columns(
        pairs, both_lines, "is_near boolean", lambda: verify
    )
    return verified.filter("is_near").select("place.*")


def _remove_lines(documents: DataFrame, removed: DataFrame) -> DataFrame:
    rows = documents.select(carried(documents, "n_lines", "n_removed"), "doc_id")
    # The lists grow with the corpus and take many times their file size in memory, so they are
    # never broadcast. Hashing them spares the texts a sort.
    cut = (
        rows.join(removed.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("text", F.col("carried.text"))
        .select(
            "carried", F.coalesce("removed", F.array()).alias("removed"), _split_lines()
        )
    )
    kept = F.array_except(F.sequence(F.lit(0), F.array_size("lines") - 1), "removed")
    text = F.array_join(F.transform(kept, lambda line: F.get("lines", line)), "\n")
    before, after = (
        F.zeroifnull(F.array_size(some)).cast("bigint") for some in ("lines", kept)
    )
    return cut.withColumn("carried", F.col("carried").withField("text", text)).select(
        "carried.*", before.alias("n_lines"), (before - after).alias("n_removed")
    )
