"""Weighted MinHash document fingerprints, using only built-in Spark functions.

Each text is treated as a bag of lowercased words weighted by term frequency. With consistent
weighted sampling, the probability that two fingerprints match on a given sample equals the weighted
Jaccard similarity of the bags: the sum of the minimum weights over the sum of the maximum weights.

See Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", ICDM 2010.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.columns import column_named

DIGITS_PER_SAMPLE = 8

# The minimum draw for a text of n words is exponentially distributed with mean 1 / n. It exceeds
# this multiple of the mean about once in ten billion samples, so larger draws are pruned and all
# map to the same digest.
PRUNING_CUTOFF = 23

# Matches a word, or a single empty token if the text is blank.
_WORD_PATTERN = r"\S+|\A(?=\s*\z)"


def fingerprint_texts(
    documents_df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of each full ``text``, as eight hex digits per sample.

    Words are counted per row and aggregated into samples map-side, so only the samples are
    shuffled. No shuffle is needed if the input is already partitioned by a subset of the keys.

    Null, empty and blank texts share a fingerprint that differs from all others. Rows with the same
    keys, including null keys, are merged using each word's maximum count across those rows, so
    duplicate rows do not affect the result. Other columns are ignored.
    """
    if samples < 1:
        raise ValueError(f"a fingerprint needs at least one sample, not {samples}")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts_df = documents_df.select(*map(column_named, keys), "text").toDF(
        *key_aliases, "text"
    )
    sample_indices = F.sequence(F.lit(0), F.lit(samples - 1))
    terms_df = _extract_weighted_terms(texts_df, key_aliases).withColumn(
        "sample", F.explode(sample_indices)
    )

    # A draw depends only on its term and level, so the minimum draw identifies that pair.
    min_draws_df = (
        _with_minhash_draws(terms_df, seed)
        .groupBy(*key_aliases, "sample")
        .agg(F.min("draw").alias("draw"))
    )
    draws_by_sample = F.map_from_entries(
        F.collect_list(F.struct("sample", "draw"))
    ).alias("draws")
    digests = F.transform(
        sample_indices, lambda sample: _hex_digest(F.col("draws")[sample])
    )
    fingerprints_df = (
        min_draws_df.groupBy(*key_aliases)
        .agg(draws_by_sample)
        .select(*key_aliases, F.array_join(digests, ""))
    )
    return fingerprints_df.toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    num_samples = (F.octet_length(left) / DIGITS_PER_SAMPLE).cast("int")

    def get_digest(fingerprint: Column, sample: Column) -> Column:
        start = sample * DIGITS_PER_SAMPLE + 1
        return F.substring(fingerprint.cast("binary"), start, DIGITS_PER_SAMPLE)

    num_matches = F.aggregate(
        F.sequence(F.lit(0), num_samples - 1),
        F.lit(0),
        lambda acc, sample: acc
        + (get_digest(left, sample) == get_digest(right, sample)).cast("int"),
    )
    return num_matches / num_samples


def _extract_weighted_terms(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct word's ``term`` hash and ``weight``, with its text's draw ``ceiling``."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    sorted_terms = F.sort_array(
        F.transform(words, lambda word: F.xxhash64(word))
    ).alias("terms")
    run_ends = F.expr(
        "filter(sequence(1, size(terms)), i -> NOT terms[i - 1] <=> get(terms, i))"
    )
    term_weights = F.expr(
        "transform(ends, (stop, i) -> named_struct("
        "'term', terms[stop - 1], 'weight', double(stop - coalesce(get(ends, i - 1), 0))))"
    )
    draw_cutoff = PRUNING_CUTOFF / F.size("terms")
    runs_df = texts_df.select(*keys, sorted_terms).withColumn("ends", run_ends)
    return runs_df.withColumn("ceiling", draw_cutoff).select(
        *keys, "ceiling", F.inline(term_weights)
    )


def _with_minhash_draws(terms_df: DataFrame, seed: int) -> DataFrame:
    """Add ``draw = c / exp(r * (level - beta + 1))`` and keep rows where it is below ``ceiling``.

    ``r = -ln(u1 * u2)`` and ``c = -ln(u3 * u4)`` are Gamma(2, 1), ``beta = -ln(u1) / r`` is uniform
    and independent of both, and ``level = floor(ln(weight) / r + beta)``. The draw simplifies to
    ``c * u2 * (u1 * u2) ^ level``, and the level is 0 if and only if ``weight * u2 < 1``. Most
    terms are filtered out first using a lower bound that needs no logarithms.
    """
    u1, u2 = _uniform_pair(F.xxhash64(F.lit(2 * seed), "term", "sample"))
    u3, u4 = _uniform_pair(F.xxhash64(F.lit(2 * seed + 1), "term", "sample"))
    weight = F.col("weight")
    is_level_zero = weight * u2 < 1

    lower_bound = (1 - u3 * u4) * u2 * F.when(is_level_zero, 1.0).otherwise(u1 / weight)
    level = F.floor(F.ln(u1 / weight) / F.ln(u1 * u2))
    draw = (
        -F.ln(u3 * u4)
        * u2
        * F.when(is_level_zero, 1.0).otherwise(F.pow(u1 * u2, level))
    )
    candidates_df = terms_df.filter(lower_bound < F.col("ceiling"))
    return candidates_df.withColumn("draw", draw).filter("draw < ceiling")


def _uniform_pair(bits: Column) -> list[Column]:
    halves = F.shiftrightunsigned(bits, 32), bits.bitwiseAND(2**32 - 1)
    return [(half + 0.5) * 2.0**-32 for half in halves]


def _hex_digest(draw: Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(draw), 64 - 4 * DIGITS_PER_SAMPLE)
    return F.lpad(F.lower(F.hex(bits)), DIGITS_PER_SAMPLE, "0")
