"""Vectorized tokenization, word hashing and per-word caching for batches of texts.

Each tokenizer returns ``(offsets, words)``: a flat array of all words, and the offset at which each
text's words start. A null text has no words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsignal.llm.batches import lengths_to_offsets, sum_by_segment, concat_ranges

# Odd 64-bit multipliers: the golden ratio, and those of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and UTF-8 data buffers of ``texts`` as NumPy arrays."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_utf8_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow string array from its buffers; the inverse of :func:`to_utf8_buffers`."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize ``texts`` on ASCII whitespace."""
    offsets, data = to_utf8_buffers(texts)
    return _extract_byte_runs(offsets, data, ~is_ascii_space(data))


def letter_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize ``texts`` into lowercase runs of Unicode letters."""
    offsets, data = to_utf8_buffers(pc.utf8_lower(texts))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    is_letter[non_ascii_indices] = np.repeat(
        np.strings.isalpha(code_points.view("<U1")), byte_widths
    )
    return _extract_byte_runs(offsets, data, is_letter)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash over all bytes of each word, in 8-byte blocks."""
    offsets, data = to_utf8_buffers(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    lengths = np.diff(offsets)
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining = (np.repeat(lengths, block_counts) - block_offsets).astype(np.uint64)
    values = uint64_view[np.repeat(offsets[:-1], block_counts) + block_offsets]
    values <<= 64 - 8 * np.minimum(remaining, 8)
    return sum_by_segment(
        mix64(mix64(values) + remaining * GOLDEN_GAMMA),
        lengths_to_offsets(block_counts),
    )


class WordCache:
    """Memoizes a vectorized function for up to ``capacity`` words, using exact matching.

    There is no eviction: the first words seen stay cached, and those are mostly the frequent ones.
    All others are recomputed in each batch in which they occur.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 500_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of ``words``, computing only the cache misses."""
        encoded = words.dictionary_encode()

        # It is cheaper to hash the batch's distinct words and probe with the cached ones.
        dictionary_indices = pc.index_in(self._words, encoded.dictionary)
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[dictionary_indices.drop_null()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        new_words = encoded.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._words) + np.arange(
            len(new_words)
        )

        results = pa.concat_arrays([self._results, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[: self._capacity]
        self._results = results[: self._capacity]
        return results.take(result_indices[encoded.indices])


def _extract_byte_runs(
    offsets: np.ndarray, data: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Extract each contiguous run of bytes selected by ``mask``. Runs never cross text boundaries."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:])
    return np.searchsorted(starts, offsets), from_utf8_buffers(
        lengths_to_offsets(ends + 1 - starts), data[mask]
    )
