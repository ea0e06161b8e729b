"""Detect toxic passages as maximal-scoring segments and compute a calibrated score per document.

1. Each word is scored by the log-odds of its rates in toxic and clean documents, with a Dirichlet
   prior. Words that are not statistically significant are pooled by prefix, and all remaining
   words share a slightly negative default score.
2. A single pass over each text finds all its maximal-scoring segments.
3. In clean text of ``n`` words, about ``K * n * exp(-decay * s)`` segments reach the score ``s``,
   so the top score follows a Gumbel distribution. This E-value determines segment significance.
4. The negative log E-values of significant segments are summed into a document's evidence score,
   which logistic calibration maps to a probability.

See Monroe, Colaresi and Quinn, "Fightin' words", 2008; Ruzzo and Tompa, "A linear time algorithm
for finding all maximal scoring subsequences", 1999; and Karlin and Altschul, "Applications and
statistics for multiple high-scoring segments in molecular sequences", 1993.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import (
    Kernel,
    to_list_array,
    offsets_to_segment_ids,
    with_computed_columns,
)
from shopsignal.llm.columns import carried
from shopsignal.llm.words import WordCache, letter_words
from shopsignal.operators.joins import union_by_name
from shopsignal.storage import Workspace

# Prefix lengths used to pool words that are not significant on their own, in backoff order.
PREFIX_LENGTHS = (7, 5)
WILDCARD = "*"

# Prior pseudocount per word, split between the classes in proportion to their total word counts.
PRIOR_OCCURRENCES = 2.0

# E-value threshold: a segment is reported as a passage if clean text of the same length is
# expected to contain fewer than this many segments that score as high.
SIGNIFICANT_EXPECTATION = 0.05

# Bin width for evidence scores. The logistic fit needs only their histogram.
EVIDENCE_STEP = 0.02

_SEGMENTS_SCHEMA = "n_words bigint, segments array<struct<first_word: bigint, end_word: bigint, log_odds: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, extreme-value parameters for clean text, and logistic calibration coefficients.

    The keys of ``lexicon`` are lowercase words, or prefixes followed by ``*``.
    """

    lexicon: dict[str, float] = field(default_factory=dict, repr=False)
    other_words: float = -0.01
    segments_per_word: float = 1.0
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = -4.0


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 200_000,
    max_lexicon_size: int = 100_000,
) -> ToxicityModel:
    """Train a model on the full text of up to ``max_documents`` documents, sampled by id hash.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Labels other than 0 and 1 are ignored,
    and conflicting labels for the same document or text resolve to toxic. Texts are deduplicated.
    The model keeps the ``max_lexicon_size`` most significant words. If either class has no words,
    the model flags nothing as toxic.
    """
    doc_labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic") == 1).alias("toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    labeled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    with Workspace(documents.sparkSession, "toxicity") as workspace:
        examples = workspace.table(
            labeled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        counts = workspace.table(_count_document_frequencies(examples))
        totals = counts.agg(F.sum("in_toxic"), F.sum("in_clean"), F.count("*")).first()
        if not all(totals):
            return ToxicityModel()
        model = _fit_lexicon(counts, *totals, max_lexicon_size)
        segments_df = workspace.table(_with_segments(examples, model).drop("text"))
        model = _fit_extreme_values(segments_df.filter("NOT toxic"), model)
        return _fit_logistic(segments_df, model)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and the significant ``passages`` of each row's full text.

    Each passage has ``first_word`` and exclusive ``end_word`` indices (a word is a run of letters),
    its ``log_odds``, and its ``surprise``: the negative log of its E-value in clean text. If a
    segment ties with one of its subsegments, the subsegment is reported. Requires no shuffle.

    Null and empty texts get no passages and the lowest score. Duplicate rows are preserved, and
    existing columns with the output names are replaced.
    """
    texts = documents.select(carried(documents, "score", "passages"), "text")
    logit = model.intercept + model.slope * _evidence_score(model)
    output_columns = {
        "score": 1 / (1 + F.exp(-logit)),
        "passages": _significant_passages(model),
    }
    return (
        _with_segments(texts, model)
        .withColumns(output_columns)
        .select("carried.*", *output_columns)
    )


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and score of every maximal-scoring segment, in linear time.

    ``positive_steps`` holds each positive score's index and the prefix sums before and after it.
    """
    segments: list[tuple[int, int, float, float, int]] = []
    for position, start_sum, end_sum in positive_steps:
        start, candidate = position, len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate][2] >= start_sum:
                candidate = segments[candidate][4]
            if candidate < 0 or segments[candidate][3] >= end_sum:
                break
            start, _, start_sum, _, predecessor = segments[candidate]
            del segments[candidate:]
            candidate = predecessor
        segments.append((start, position + 1, start_sum, end_sum, candidate))
    return [
        (start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in segments
    ]


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count each word's document frequency by class. Counting once per text limits spam's impact."""
    words = with_computed_columns(
        examples, "text", "words array<string>", lambda: _extract_distinct_words
    )
    return (
        words.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
    )


def _extract_distinct_words(texts: pa.Array) -> list:
    offsets, words = letter_words(texts)
    encoded = words.dictionary_encode()
    pairs = np.sort(offsets_to_segment_ids(offsets) << 32 | encoded.indices.to_numpy())
    row_indices, word_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)
    starts = np.searchsorted(row_indices, np.arange(len(offsets)))
    return [to_list_array(starts, encoded.dictionary.take(word_ids))]


def _fit_lexicon(
    counts: DataFrame,
    total_toxic: int,
    total_clean: int,
    vocab_size: int,
    max_lexicon_size: int,
) -> ToxicityModel:
    toxic_share = total_toxic / (total_toxic + total_clean)
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")

    def log_odds(toxic_count: int, clean_count: int) -> float:
        toxic_rate = (toxic_count + PRIOR_OCCURRENCES * toxic_share) / total_toxic
        return math.log(
            toxic_rate
            * total_clean
            / (clean_count + PRIOR_OCCURRENCES * (1 - toxic_share))
        )

    def divergence(count: Column, expected_share: float) -> Column:
        expected = (in_toxic + in_clean) * expected_share
        return F.coalesce(count * F.ln(count / expected), F.lit(0.0))

    # By the Chernoff bound, fewer than one word is expected to exceed the threshold by chance.
    significance = divergence(in_toxic, toxic_share) + divergence(
        in_clean, 1 - toxic_share
    )
    is_significant = (significance > math.log(vocab_size)) & (
        in_toxic > toxic_share * (in_toxic + in_clean)
    )
    levels = [counts]
    for length in PREFIX_LENGTHS:
        prefix = F.concat(F.substring("word", 1, length), F.lit(WILDCARD)).alias("word")
        prefix_groups = (
            levels[-1]
            .filter(~is_significant & (F.length("word") >= length))
            .groupBy(prefix)
        )
        levels.append(prefix_groups.sum("in_toxic", "in_clean").toDF(*counts.columns))
    top_terms = (
        union_by_name(*levels)
        .filter(is_significant)
        .orderBy(F.desc(significance), "word")
        .take(max_lexicon_size)
    )

    default_score = log_odds(
        total_toxic - sum(row.in_toxic for row in top_terms),
        total_clean - sum(row.in_clean for row in top_terms),
    )
    lexicon = {row.word: log_odds(row.in_toxic, row.in_clean) for row in top_terms}
    return ToxicityModel(lexicon, min(default_score, 0.0))


def _with_segments(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    return with_computed_columns(
        texts, "text", _SEGMENTS_SCHEMA, partial(_make_segment_kernel, model)
    )


def _make_segment_kernel(model: ToxicityModel) -> Kernel:
    terms = pa.array(list(model.lexicon), pa.large_string())
    scores = pa.array(list(model.lexicon.values()), pa.float64())

    def lookup_scores(words: pa.Array) -> pa.Array:
        prefixes = (
            pc.utf8_replace_slice(words, n, 2**31, WILDCARD) for n in PREFIX_LENGTHS
        )
        term_indices = pc.coalesce(
            *(pc.index_in(key, terms) for key in (words, *prefixes))
        )
        return scores.take(term_indices).fill_null(model.other_words)

    get_scores = WordCache(lookup_scores)

    def extract_segments(texts: pa.Array) -> list:
        offsets, words = letter_words(texts)
        segments = []
        for word_scores in np.split(get_scores(words).to_numpy(), offsets[1:-1]):
            prefix_sums = np.cumulative_sum(word_scores, include_initial=True)
            indices = np.flatnonzero(word_scores > 0)
            positive_steps = zip(
                indices.tolist(),
                prefix_sums[indices].tolist(),
                prefix_sums[indices + 1].tolist(),
            )
            segments.append(find_maximal_segments(positive_steps))
        return [np.diff(offsets), segments]

    return extract_segments


def _fit_extreme_values(clean_df: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit clean segments' rate and exponential tail by maximum likelihood with add-one smoothing."""
    num_words, num_segments, total_score = clean_df.agg(
        F.sum("n_words"),
        F.sum(F.size("segments")),
        F.sum(_array_sum(F.col("segments.log_odds"))),
    ).first()
    rate = (num_segments + 1) / (num_words + 1)
    return replace(
        model, segments_per_word=rate, decay=(num_segments + 1) / (total_score + 1)
    )


def _fit_logistic(segments_df: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit a logistic regression to the evidence histogram using Newton's method.

    Weak L2 regularization keeps the weights finite when the classes are perfectly separable.
    """
    evidence_bin = F.round(_evidence_score(model) / EVIDENCE_STEP) * EVIDENCE_STEP
    histogram = segments_df.groupBy(evidence_bin.alias("evidence")).agg(
        F.count_if("toxic"), F.count("*")
    )
    evidence, toxic_counts, total_counts = np.array(sorted(histogram.collect())).T
    features = np.column_stack([np.ones_like(evidence), evidence])
    l2_penalty = 0.01
    weights = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (toxic_counts - total_counts * probs) - l2_penalty * weights
        )
        hessian = features.T * (
            total_counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        weights += np.linalg.solve(hessian, gradient)
    return replace(model, intercept=float(weights[0]), slope=float(weights[1]))


def _score_segments(model: ToxicityModel) -> Column:
    log_expected_count = F.ln(model.segments_per_word * F.col("n_words"))
    return F.transform(
        "segments",
        lambda segment: segment.withField(
            "surprise", model.decay * segment["log_odds"] - log_expected_count
        ),
    )


def _significant_passages(model: ToxicityModel) -> Column:
    return F.filter(
        _score_segments(model),
        lambda segment: segment["surprise"] > -math.log(SIGNIFICANT_EXPECTATION),
    )


def _evidence_score(model: ToxicityModel) -> Column:
    """Return the log-scaled total ``surprise`` of the passages, or of the best segment if none."""
    max_surprise = F.array_max(_score_segments(model)["surprise"])
    return F.log1p(
        F.greatest(_array_sum(_significant_passages(model)["surprise"]), max_surprise)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
