"""Encode text to SentencePiece ids and decode ids back to text, without a shuffle."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shopsignal.llm.batches import (
    Kernel,
    to_list_array,
    flatten_list_array,
    with_computed_columns,
)
from shopsignal.llm.piece_lattice import SPACE, Lattice, PieceModel
from shopsignal.llm.words import WordCache

# The text SentencePiece emits when decoding the unknown id.
UNKNOWN_TEXT = " ⁇ "


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row's full ``text`` into ``ids``; see :mod:`.piece_lattice` for the algorithm.

    An out-of-vocabulary character falls back to its UTF-8 bytes, or to one unknown id if the model
    has no byte pieces. Ties between unigram segmentations are broken in favour of the longer final
    piece. Null and empty texts yield no ids. Duplicate rows are preserved, and an existing ``ids``
    column is overwritten.
    """
    return with_computed_columns(
        documents, "text", "ids array<int>", partial(_make_encoder_kernel, model)
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, overwriting any existing ``text`` column.

    This inverts :func:`encode_pieces` up to the model's normalisation, which at minimum maps ``▁``
    to a space. Null and empty lists decode to an empty string, and control ids are skipped. Null and
    out-of-vocabulary ids are treated as unknown, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return with_computed_columns(
        encoded, "ids", "text string", partial(_make_decoder_kernel, model)
    )


def _make_encoder_kernel(model: PieceModel) -> Kernel:
    lattice = Lattice(model)

    def encode_word(word: str) -> list[int]:
        cells = [lattice.start]
        lattice.extend(cells, word)
        ids, end = [], len(word)
        while end:
            piece = cells[end][2]
            ids += piece.ids[::-1]
            end -= len(piece.text)
        return ids[::-1]

    id_list_type = pa.list_(pa.int32())
    encode_cached = WordCache(
        lambda words: pa.array(map(encode_word, words.to_pylist()), id_list_type)
    )

    def encode(texts: pa.Array) -> list:
        word_offsets, words = lattice.pre_tokens(texts)
        id_offsets, ids = flatten_list_array(encode_cached(words))
        return [to_list_array(id_offsets[word_offsets], ids)]

    return encode


def _make_decoder_kernel(model: PieceModel) -> Kernel:
    vocabulary = model.vocabulary()
    piece_bytes = pa.array(
        [_piece_to_bytes(vocabulary, piece_id) for piece_id in range(len(vocabulary))]
    )
    dummy_prefix = " " if vocabulary.normalize("a").startswith(SPACE) else ""

    def decode(id_lists: pa.Array) -> list:
        offsets, ids = flatten_list_array(id_lists)
        ids = pc.if_else(
            (ids >= 0) & (ids < len(piece_bytes)), ids, vocabulary.unk_id()
        )
        joined = pc.binary_join(
            to_list_array(offsets, piece_bytes.take(ids.cast(pa.int32()))), b""
        )
        texts = (
            text_bytes.decode(errors="replace") for text_bytes in joined.to_pylist()
        )
        return [[text.removeprefix(dummy_prefix) for text in texts]]

    return decode


def _piece_to_bytes(vocabulary: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = vocabulary.id_to_piece(piece_id)
    if vocabulary.is_byte(piece_id):
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    if vocabulary.is_control(piece_id):
        return b""
    return (
        UNKNOWN_TEXT if vocabulary.is_unknown(piece_id) else piece.replace(SPACE, " ")
    ).encode()
