"""Set-similarity join of two blocks of sets, using dual traversal of signature trees.

Each leaf stores the bitmap of one set. Each internal node stores the OR of its children's bitmaps
and their range of set sizes. The bits two nodes share give an upper bound on the overlap of any two
sets below them. Node pairs that cannot reach the threshold are pruned, and the remaining candidate
leaf pairs are verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shopsignal.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_by_segment,
    concat_ranges,
)
from shopsignal.llm.forests import union_groups

BITS_PER_TOKEN = 16

# Number of 64-bit bitmap words compared per batch.
WORDS_AT_ONCE = 2**19


@dataclass(frozen=True)
class TreeLevel:
    """One tree level. Node ``n`` is the parent of nodes ``2n`` and ``2n + 1`` in the level below.

    ``hidden`` is the maximum collision count of any set under a node, where a collision is a token
    that maps to a bit already set by another token of the same set.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class SetJoinResult:
    """Join results for each set.

    ``group`` is the lowest set index in its connected component, and ``partners`` is the total
    weight of its matches.
    """

    group: np.ndarray
    partners: np.ndarray


def join_sets(
    offsets: np.ndarray,
    tokens: np.ndarray,
    sizes: np.ndarray,
    left_count: int,
    percent: int,
    weights: np.ndarray | None = None,
) -> SetJoinResult:
    """Join the first ``left_count`` sets with the rest, or self-join them if there are no others.

    Two sets match if their Jaccard similarity is at least ``percent / 100``. ``tokens`` may omit
    tokens unique to one set, as long as ``sizes`` counts them. Without ``weights``, matches are not
    counted and pairs already in the same component are skipped.
    """
    unique_tokens, tokens = np.unique(tokens, return_inverse=True)
    leaves = _build_leaves(offsets, tokens, sizes, len(unique_tokens))
    lengths = np.diff(offsets)
    is_self_join = left_count == len(sizes)
    left = _build_tree(leaves, slice(left_count))
    right = left if is_self_join else _build_tree(leaves, slice(left_count, None))

    result = SetJoinResult(np.arange(len(sizes)), np.zeros(len(sizes), np.int64))
    is_member = np.zeros(len(unique_tokens), np.int32)
    for probe, candidates in _iter_candidates(left, right, percent):
        candidates = (
            candidates[candidates > probe] if is_self_join else candidates + left_count
        )
        if weights is None:
            candidates = candidates[result.group[candidates] != result.group[probe]]
        if not len(candidates):
            continue
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        is_member[probe_tokens] = 1
        hits = is_member[
            tokens[concat_ranges(offsets[candidates], lengths[candidates])]
        ]
        is_member[probe_tokens] = 0
        overlaps = sum_by_segment(hits, lengths_to_offsets(lengths[candidates])).astype(
            np.int64
        )
        matches = candidates[
            _meets_jaccard_threshold(
                overlaps, sizes[probe] + sizes[candidates], percent
            )
        ]
        union_groups(result.group, probe, matches)
        if weights is not None:
            result.partners[probe] += weights[matches].sum()
            result.partners[matches] += weights[probe]
    return result


def _meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (summed_sizes - overlap)


def _build_leaves(
    offsets: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, vocab_size: int
) -> TreeLevel:
    num_words = min(vocab_size, BITS_PER_TOKEN * len(tokens) // len(sizes)) // 64 + 1
    bits = np.zeros((len(sizes), 64 * num_words), bool)
    bits[offsets_to_segment_ids(offsets), tokens % (64 * num_words)] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    return TreeLevel(bitmaps, sizes, sizes, np.diff(offsets) - _popcount(bitmaps))


def _build_tree(leaves: TreeLevel, leaf_slice: slice) -> list[TreeLevel]:
    """Build a tree over a slice of the leaves and return its levels, from leaves to root."""
    levels = [TreeLevel(*(values[leaf_slice] for values in vars(leaves).values()))]
    while len((child_level := levels[-1]).bitmaps) > 1:
        pair_starts = np.arange(0, len(child_level.bitmaps), 2)
        levels.append(
            TreeLevel(
                np.bitwise_or.reduceat(child_level.bitmaps, pair_starts),
                np.minimum.reduceat(child_level.smallest, pair_starts),
                np.maximum.reduceat(child_level.largest, pair_starts),
                np.maximum.reduceat(child_level.hidden, pair_starts),
            )
        )
    return levels


def _iter_candidates(
    left: list[TreeLevel], right: list[TreeLevel], percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield left leaf indices, each with the right leaf indices that remain after pruning."""
    batch_size = max(1, WORDS_AT_ONCE // left[0].bitmaps.shape[1])
    stack = [(max(len(left), len(right)) - 1, np.zeros((1, 2), np.int64))]
    while stack:
        height, pairs = stack.pop()
        left_level, right_level = (
            tree[min(height, len(tree) - 1)] for tree in (left, right)
        )
        pairs = pairs[
            (pairs[:, 0] < len(left_level.bitmaps))
            & (pairs[:, 1] < len(right_level.bitmaps))
        ]
        if left is right:
            pairs = pairs[pairs[:, 0] <= pairs[:, 1]]
        pairs = pairs[_may_match(left_level, right_level, *pairs.T, percent)]
        if height:
            children = (2 * pairs[:, None] + [[0, 0], [0, 1], [1, 0], [1, 1]]).reshape(
                -1, 2
            )
            starts = range(0, len(children), batch_size)
            stack += [
                (height - 1, children[start : start + batch_size]) for start in starts
            ]
        else:
            pairs = pairs[np.argsort(pairs[:, 0])]
            leaves, starts = np.unique(pairs[:, 0], return_index=True)
            yield from zip(leaves.tolist(), np.split(pairs[:, 1], starts[1:]))


def _may_match(
    left: TreeLevel, right: TreeLevel, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    """Check each node pair against the threshold, using its maximum overlap and minimum sizes."""
    common_bits = _popcount(left.bitmaps[a] & right.bitmaps[b])
    bitmap_bound = common_bits + np.minimum(left.hidden[a], right.hidden[b])
    max_overlap = np.minimum(
        bitmap_bound, np.minimum(left.largest[a], right.largest[b])
    )
    return _meets_jaccard_threshold(
        max_overlap, left.smallest[a] + right.smallest[b], percent
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
