"""Count SentencePiece tokens without materializing them, using dynamic programming over a trie.

The forward score of a prefix does not depend on what follows it. Each task therefore inserts its
distinct pre-tokens into a trie and computes each node's score once for all words with that prefix.
A word's terminal node holds its token count, so no backtracking is needed and no token ids are
stored.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopsignal.llm.batches import Kernel, sum_by_segment, with_computed_columns
from shopsignal.llm.piece_lattice import Cell, Lattice, PieceModel
from shopsignal.llm.words import WordCache


def count_tokens(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` columns, counted over each row's full ``text``.

    Requires no shuffle. Null and empty texts have a count of 0, and ties are broken as in
    :func:`shopsignal.llm.piece_codec.encode_pieces`. Duplicate rows are preserved, and existing
    columns with the output names are replaced.
    """
    output_schema = "n_pre_tokens bigint, n_tokens bigint"
    return with_computed_columns(
        documents, "text", output_schema, partial(_make_token_count_kernel, model)
    )


class PrefixTrie:
    """A trie of pre-tokens. Each node stores its prefix's Viterbi cell and its children.

    Words should be inserted in sorted order. Earlier branches are then never revisited, so they
    are pruned and memory use is bounded by the length of the longest word.
    """

    def __init__(self, lattice: Lattice):
        self._lattice = lattice
        self._top: dict[str, tuple[Cell, dict]] = {}

    def insert(self, word: str) -> int:
        """Insert any missing nodes for ``word`` and return its token count."""
        children, cells = self._top, [self._lattice.start]
        for character in word:
            if character not in children:
                children.clear()
                break
            cell, children = children[character]
            cells.append(cell)

        prefix_length = len(cells) - 1
        self._lattice.extend(cells, word[prefix_length:])
        for character, cell in zip(word[prefix_length:], cells[prefix_length + 1 :]):
            node = children[character] = cell, {}
            children = node[1]
        return cells[-1][3]


def _make_token_count_kernel(model: PieceModel) -> Kernel:
    lattice = Lattice(model)
    trie = PrefixTrie(lattice)

    def count_word_tokens(words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words)
        counts = [trie.insert(word) for word in words.take(order).to_pylist()]
        return pa.array(counts, pa.int64()).take(pc.sort_indices(order))

    get_token_counts = WordCache(count_word_tokens)

    def count_text_tokens(texts: pa.Array) -> list:
        offsets, words = lattice.pre_tokens(texts)
        return [
            np.diff(offsets),
            sum_by_segment(get_token_counts(words).to_numpy(), offsets),
        ]

    return count_text_tokens
