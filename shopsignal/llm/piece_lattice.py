"""Viterbi tokenization over an Aho-Corasick automaton built from a SentencePiece vocabulary.

At each character, the automaton's output links list the pieces that end at that position. Each
piece's score is added to that of the best segmentation before it, and the best candidate is kept.

This is sufficient for unigram models. Byte-pair encoding (BPE) models add a constraint: two pieces
may be adjacent only if applying BPE to their concatenation yields exactly those two pieces. The BPE
segmentation is the only one that satisfies this constraint, so for both model types the token ids
match what a model trained on the vocabulary expects. See Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023.
"""

import math
from collections import deque
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shopsignal.llm.words import from_utf8_buffers, to_utf8_buffers

# SentencePiece's whitespace marker.
SPACE = "▁"

# Subtracted from the lowest piece score to score out-of-vocabulary characters.
UNKNOWN_PENALTY = 10.0

PAIR_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, shipped to executors in the task closure."""

    serialized: bytes = field(repr=False)
    follows_merges: bool

    def vocabulary(self) -> SentencePieceProcessor:
        """Return a processor exposing the pieces, their scores and the normalization rules."""
        return SentencePieceProcessor(model_proto=self.serialized)


def read_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model from a local file on the driver."""
    serialized = Path(path).read_bytes()
    model_proto = ModelProto.FromString(serialized)
    model_type = model_proto.trainer_spec.model_type
    if model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    if any(piece.type == piece.USER_DEFINED for piece in model_proto.pieces):
        raise ValueError(
            f"{path} has user-defined pieces, which override scores and merges"
        )
    return PieceModel(serialized, follows_merges=model_type == TrainerSpec.BPE)


@dataclass(slots=True, eq=False)
class State:
    """An automaton state for a piece prefix. Complete pieces also have ``ids`` and a ``score``.

    ``fallback`` is the failure link, to the longest proper suffix that is a state. ``shorter`` is
    the output link, to the longest proper suffix that is a piece.
    """

    text: str
    ids: tuple[int, ...] = ()
    score: float = 0.0
    children: dict[str, "State"] = field(default_factory=dict)
    fallback: "State | None" = None
    shorter: "State | None" = None


# The Viterbi cell for a word prefix: the automaton state, followed by the score, last piece and
# token count of the prefix's best segmentation.
Cell = tuple[State, float, State, int]


class Lattice:
    """Finds the best segmentation of every prefix of a word in a single pass."""

    def __init__(self, model: PieceModel):
        self._vocabulary = vocabulary = model.vocabulary()
        special_checks = (
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_unused,
        )
        self._ids = {
            vocabulary.id_to_piece(piece_id): piece_id
            for piece_id in range(len(vocabulary))
            if not vocabulary.is_byte(piece_id)
            and not any(check(piece_id) for check in special_checks)
        }
        self._scores = {
            piece: vocabulary.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._pieces_span_words = any(
            SPACE in piece.lstrip(SPACE) for piece in self._ids
        )
        self._follows_merges = model.follows_merges
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._merges_into)
        self._root = self._build_automaton()
        self.start: Cell = (self._root, 0.0, self._root, 0)

    def pre_tokens(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Normalize texts, then split before each run of spaces unless pieces can span words."""
        normalized = [
            self._vocabulary.normalize(text or "") for text in texts.to_pylist()
        ]
        offsets, data = to_utf8_buffers(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if not self._pieces_span_words:
            first, second, third = SPACE.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_offsets[np.diff(space_offsets, prepend=-4) > 3]] = True
        boundaries = np.flatnonzero(is_boundary)
        return np.searchsorted(boundaries, offsets), from_utf8_buffers(boundaries, data)

    def extend(self, cells: list[Cell], characters: str) -> None:
        """Append one cell per character to ``cells``, which must cover every prefix so far."""
        root = self._root
        may_follow = self._may_follow
        is_unigram = not self._follows_merges
        state = cells[-1][0]
        for character in characters:
            while character not in state.children and state is not root:
                state = state.fallback
            state = state.children.get(character) or self._unknown(character)

            best = None
            piece = state if state.ids else state.shorter
            while piece:
                _, score, prev_piece, token_count = cells[-len(piece.text)]
                score += piece.score
                if (best is None or score > best[1]) and (
                    is_unigram or may_follow(prev_piece, piece)
                ):
                    best = state, score, piece, token_count + len(piece.ids)
                    if not is_unigram:
                        break
                piece = piece.shorter
            cells.append(best)

    def _build_automaton(self) -> State:
        root = State("")
        root.children = {
            character: self._bare(character) for character in set("".join(self._ids))
        }
        for piece, piece_id in self._ids.items():
            state = root
            for character in piece:
                if character not in state.children:
                    state.children[character] = State(state.text + character)
                state = state.children[character]
            state.ids, state.score = (piece_id,), self._scores[piece]

        queue = deque([root])
        while queue:
            parent = queue.popleft()
            for character, state in parent.children.items():
                suffix = parent.fallback
                while suffix and character not in suffix.children:
                    suffix = suffix.fallback
                state.fallback = suffix.children[character] if suffix else root
                state.shorter = (
                    state.fallback if state.fallback.ids else state.fallback.shorter
                )
                queue.append(state)
        return root

    def _bare(self, character: str) -> State:
        """Build an out-of-vocabulary state, using byte fallback if available or the unknown id."""
        ids = tuple(
            self._vocabulary.piece_to_id(f"<0x{byte:02X}>")
            for byte in character.encode()
        )
        has_byte_fallback = self._vocabulary.is_byte(ids[0])
        return State(
            character, ids if has_byte_fallback else ids[:1], self._unknown_score
        )

    def _unknown(self, character: str) -> State:
        state = self._root.children[character] = self._bare(character)
        state.fallback = self._root
        return state

    def _merges_into(self, prev_piece: State, piece: State) -> bool:
        """Return whether applying BPE to the concatenated text yields these same two pieces."""
        get_score, neg_inf = self._scores.get, -math.inf
        symbols = list(prev_piece.text + piece.text)
        boundary = len(prev_piece.text) - 1
        scores = [
            get_score(left + right, neg_inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        while scores and (best_score := max(scores)) > neg_inf:
            index = scores.index(best_score)
            if index == boundary:
                return False
            boundary -= index < boundary
            symbols[index] += symbols.pop(index + 1)
            del scores[index]
            if index > 0:
                scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], neg_inf
                )
            if index < len(scores):
                scores[index] = get_score(symbols[index] + symbols[index + 1], neg_inf)
        return symbols[-1] == piece.text
