"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

Each text is represented by the mean embedding of its words' character n-grams. The model is trained
with SGD on short windows of labelled text, because short texts are the hardest to classify. Held-out
documents are used to calibrate the softmax temperature, which decreases with text length, and the
confidence threshold below which a prediction is rejected.

See Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification", 2017.
"""

from dataclasses import dataclass, field, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import (
    Kernel,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_by_segment,
    iter_slices,
    concat_ranges,
    with_computed_columns,
)
from shopsignal.llm.words import GOLDEN_GAMMA, letter_words, mix64, to_utf8_buffers

UNDETERMINED = "und"

BUCKET_BITS = 17
DIMENSIONS = 16
LONGEST_SUBWORD = 4

EPOCHS = 2
BATCH_SIZE = 64
MIN_STEPS = 400

# Per-example learning rates. Each embedding contributes only slightly to a few examples, whereas
# the output layer is shared by all of them.
EMBEDDING_RATE = 0.4
OUTPUT_RATE = 0.0015

# Training texts are split into windows of 1, 2, 4, 8 or 16 words, with one size per document.
WINDOW_SIZES = 5
LONGEST_WORD = 40

# One in this many documents is held out for calibration.
CALIBRATION_FOLDS = 5

# Calibration assumes this fraction of windows is not in the language of the source document.
OUTLIER_FRACTION = 0.005


@dataclass(frozen=True)
class LanguageModel:
    """Model weights (one column per hash bucket or language) and calibration parameters.

    The logits of a text with ``n`` subwords are scaled by ``sharpness * n ** length_power``,
    with ``n`` capped at ``calibrated_length``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray = field(repr=False)
    output: np.ndarray = field(repr=False)
    sharpness: float = 1.0
    length_power: float = 0.0
    calibrated_length: int = 1
    least_confidence: float = 0.5

    def chances(self, logits: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language, with one row per text."""
        scale = (
            self.sharpness
            * np.clip(subword_counts, 1, self.calibrated_length) ** self.length_power
        )
        return _softmax(logits * scale[:, None])


def train_language_id(
    documents: DataFrame,
    max_documents: int = 20_000,
    max_windows: int = 60_000,
    tolerated_error: float = 0.02,
    tolerated_rejections: float = 0.02,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    Spark samples ``max_documents`` documents by hash, splits their full texts into windows, and
    samples ``max_windows`` of those. Windows are deduplicated first, so boilerplate counts once.
    Only the sampled windows are collected to the driver.

    The rejection threshold is calibrated on the shortest held-out windows, so longer texts perform
    better. It starts at 0.5 and is raised until the mean calibrated error probability of accepted
    windows falls to ``tolerated_error``, or the rejection rate reaches ``tolerated_rejections``.
    If there are no usable rows, the model labels every text as undetermined.
    """
    windows = _sample_windows(documents, max_documents, max_windows, seed).toArrow()
    languages, labels = np.unique(windows["lang"].to_numpy(), return_inverse=True)
    if not len(languages):
        return _init_model((UNDETERMINED,), seed)

    texts = windows["window"].combine_chunks()
    is_holdout = windows["held_back"].to_numpy()
    is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])
    model = _init_model(tuple(languages), seed)
    _fit_sgd(model, texts.filter(~is_holdout), labels[~is_holdout], seed)
    if not is_holdout.any():
        return model
    logits, subword_counts = _compute_logits(model, texts.filter(is_holdout))
    model = _calibrate_temperature(model, logits, subword_counts, labels[is_holdout])
    is_short = subword_counts <= np.quantile(subword_counts, 1 / WINDOW_SIZES)
    confidences = model.chances(logits, subword_counts).max(axis=1)[is_short]
    return _calibrate_threshold(
        model, confidences, tolerated_error, tolerated_rejections
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and a ``rejected`` flag.

    Uses only the ``text`` column, without truncation, and requires no shuffle. Rejected rows keep
    their top prediction. Texts that are null or contain no letters are labelled ``und``, scored 0
    and rejected. Ties are broken by language name in ascending order. Duplicate rows are preserved,
    and existing output columns are overwritten.
    """
    output_schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(
        documents, "text", output_schema, partial(_make_classifier_kernel, model)
    )


def _sample_windows(
    documents: DataFrame, max_documents: int, max_windows: int, seed: int
) -> DataFrame:
    labelled = documents.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", F.xxhash64(F.lit(seed), "lang", "text").alias("ticket"))
    sampled_hashes = (
        labelled.select("ticket").distinct().orderBy("ticket").limit(max_documents)
    )
    hash_cutoff = sampled_hashes.agg(F.max("ticket")).first()[0]

    window_size = F.expr(f"shiftleft(1, int(pmod(xxhash64(ticket), {WINDOW_SIZES})))")
    pattern = F.format_string(
        rf"(?:\p{{L}}{{1,{LONGEST_WORD}}}\P{{L}}{{0,4}}){{1,%d}}", window_size
    )
    windows = (
        labelled.filter(F.col("ticket") <= F.lit(hash_cutoff))
        .withColumn("window", F.explode(F.regexp_extract_all("text", pattern, 0)))
        .groupBy("lang", "window")
        .agg(F.min("ticket").alias("ticket"))
    )

    # Short windows are more numerous, so sample them at a lower rate.
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "lang", "window"), 11)
        / window_size
    )
    sampled_windows = windows.orderBy(sample_key, "lang", "window").limit(max_windows)
    is_holdout = F.pmod("ticket", F.lit(CALIBRATION_FOLDS)) == 0
    return sampled_windows.select("lang", "window", is_holdout.alias("held_back"))


def _init_model(languages: tuple[str, ...], seed: int) -> LanguageModel:
    """Initialise a model with zero embeddings, so unseen subwords do not favour any language."""
    output_weights = np.random.default_rng(seed).standard_normal(
        (DIMENSIONS, len(languages)), np.float32
    )
    return LanguageModel(
        languages, np.zeros((DIMENSIONS, 2**BUCKET_BITS), np.float32), output_weights
    )


def _fit_sgd(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, seed: int
) -> None:
    """Minimise cross-entropy in place using mini-batch SGD with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    embeddings = model.embeddings
    output_weights = model.output
    num_steps = max(MIN_STEPS, EPOCHS * len(texts) // BATCH_SIZE)
    for step in range(num_steps):
        batch_indices = rng.integers(len(texts), size=BATCH_SIZE)
        word_offsets, words = letter_words(texts.take(batch_indices))
        subword_offsets, buckets = _hash_subwords(words)
        offsets = subword_offsets[word_offsets]
        active_buckets, column_indices = np.unique(buckets, return_inverse=True)
        counts = np.zeros((BATCH_SIZE, len(active_buckets)), np.float32)
        np.add.at(
            counts.ravel(),
            offsets_to_segment_ids(offsets) * len(active_buckets) + column_indices,
            np.float32(1),
        )
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        # Use einsum: these products are too small to benefit from the threads that @ would start.
        mean_embeddings = np.einsum(
            "ts,ds->td", frequencies, embeddings.take(active_buckets, axis=1)
        )
        error = _softmax(mean_embeddings @ output_weights)
        error[np.arange(BATCH_SIZE), labels[batch_indices]] -= 1
        lr_decay = 1 - step / num_steps
        gradient = np.einsum("dt,ts->ds", output_weights @ error.T, frequencies)
        embeddings[:, active_buckets] -= EMBEDDING_RATE * lr_decay * gradient
        output_weights -= OUTPUT_RATE * lr_decay * mean_embeddings.T @ error


def _calibrate_temperature(
    model: LanguageModel,
    logits: np.ndarray,
    subword_counts: np.ndarray,
    labels: np.ndarray,
) -> LanguageModel:
    model = replace(model, calibrated_length=max(1, int(subword_counts.max())))

    def log_loss(candidate: LanguageModel) -> float:
        true_label_probs = candidate.chances(logits, subword_counts)[
            np.arange(len(labels)), labels
        ]
        return (
            -np.log(true_label_probs + OUTLIER_FRACTION).sum()
            + np.log(candidate.sharpness) ** 2
        )

    grid = product(np.geomspace(1 / 64, 4, 17).tolist(), (0.0, 0.25, 0.5, 0.75, 1.0))
    return min(
        (replace(model, sharpness=s, length_power=p) for s, p in grid), key=log_loss
    )


def _calibrate_threshold(
    model: LanguageModel,
    confidences: np.ndarray,
    max_error_rate: float,
    max_rejection_rate: float,
) -> LanguageModel:
    scores_desc = np.sort(confidences)[::-1]
    num_accepted = np.arange(1, len(confidences) + 1)
    exceeds_error_rate = np.cumsum(1 - scores_desc) > max_error_rate * num_accepted
    rejected = scores_desc[
        exceeds_error_rate
        & (num_accepted - 1 >= (1 - max_rejection_rate) * len(num_accepted))
    ]
    return replace(
        model, least_confidence=float(rejected.max(initial=model.least_confidence))
    )


def _make_classifier_kernel(model: LanguageModel) -> Kernel:
    languages = pa.array([*model.languages, UNDETERMINED])

    def classify(texts: pa.Array) -> list:
        logits, subword_counts = _compute_logits(model, texts)
        probs = model.chances(logits, subword_counts)
        predictions = languages.take(
            np.where(subword_counts > 0, probs.argmax(axis=1), len(languages) - 1)
        )
        is_known = pc.not_equal(predictions, UNDETERMINED).to_numpy(
            zero_copy_only=False
        )
        scores = probs.max(axis=1) * is_known
        return [predictions, scores, scores < model.least_confidence]

    return classify


def _compute_logits(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return raw logits and subword counts per text, embedding each distinct word only once."""
    offsets, words = letter_words(texts)
    encoded = words.dictionary_encode()
    word_indices = encoded.indices.to_numpy().astype(np.intp)
    unique_words = encoded.dictionary

    word_sums = np.zeros((DIMENSIONS + 1, len(unique_words)))
    for chunk in iter_slices(unique_words, 2**16):
        subword_offsets, buckets = _hash_subwords(unique_words[chunk])
        word_sums[:-1, chunk] = [
            sum_by_segment(row[buckets], subword_offsets) for row in model.embeddings
        ]
        word_sums[-1, chunk] = np.diff(subword_offsets)
    *embedding_sums, subword_counts = (
        sum_by_segment(row[word_indices], offsets) for row in word_sums
    )
    return (
        np.array(embedding_sums) / np.maximum(subword_counts, 1)
    ).T @ model.output, subword_counts


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return its n-gram offsets and hash buckets."""
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    char_offsets = lengths_to_offsets(padded_lengths)
    utf32_bytes = to_utf8_buffers(words)[1].tobytes().decode().encode("utf-32-le")
    code_points = np.full(char_offsets[-1] + LONGEST_SUBWORD, ord(" "), np.uint64)
    code_points[concat_ranges(char_offsets[:-1] + 1, padded_lengths - 2)] = (
        np.frombuffer(utf32_bytes, "<u4")
    )

    hashes = np.zeros(char_offsets[-1], np.uint64)
    buckets = np.empty((char_offsets[-1], LONGEST_SUBWORD), np.intp)
    for shift in range(LONGEST_SUBWORD):
        hashes = mix64(hashes + code_points[shift:][: len(hashes)] * GOLDEN_GAMMA)
        buckets[:, shift] = hashes >> (64 - BUCKET_BITS)
    remaining_chars = np.repeat(char_offsets[1:], padded_lengths) - np.arange(
        char_offsets[-1]
    )
    in_bounds = remaining_chars[:, None] > np.arange(LONGEST_SUBWORD)
    return (
        lengths_to_offsets(np.minimum(remaining_chars, LONGEST_SUBWORD))[char_offsets],
        buckets[in_bounds],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
