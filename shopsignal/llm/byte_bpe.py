"""Batched byte-level BPE encoding that calls the tokenizer once per distinct chunk.

The byte-level pre-tokenizer always splits where whitespace follows non-whitespace, where a letter
follows a lone line feed, and where punctuation follows a letter. Texts are chunked at those
boundaries, so a text's ids are its chunks' ids concatenated, and most chunks are cache hits.
"""

import json
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopsignal.llm.batches import to_list_array, flatten_list_array
from shopsignal.llm.words import (
    WordCache,
    is_ascii_space,
    from_utf8_buffers,
    to_utf8_buffers,
)

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# Flags bytes that are the second-to-last UTF-8 byte of a non-ASCII whitespace character.
_MULTIBYTE_SPACES = [
    chr(code).encode() for code in range(128, 0x3001) if chr(code).isspace()
]
_MAY_BE_MULTIBYTE_SPACE = np.isin(
    np.arange(256), [space[-2] for space in _MULTIBYTE_SPACES]
)

# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_IS_UNPRINTABLE = np.array(
    [byte == ord(" ") or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_ALPHABET = np.where(
    _IS_UNPRINTABLE, 255 + _IS_UNPRINTABLE.cumsum(), np.arange(256)
).astype("<u2")

# A chunk of Latin letters is a single pre-token, so BPE merges can be applied to it directly.
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def read_byte_bpe(path: str) -> str:
    """Return a ``tokenizers`` file's JSON after checking that it is a plain byte-level tokenizer."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        config.get("normalizer")
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves texts unchanged"
        )
    added_tokens = pa.array(
        [token["content"] for token in config["added_tokens"]], pa.string()
    )
    if len(_split_into_chunks(added_tokens)[1]) > len(added_tokens):
        raise ValueError(
            f"{path} has added tokens with white space or punctuation inside"
        )
    return tokenizer_json


class ByteBpeTokenizer:
    """Per-task tokenizer built from the JSON returned by :func:`read_byte_bpe`."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._ids_of = WordCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids. No special tokens are added."""
        chunk_offsets, chunks = _split_into_chunks(texts)
        id_offsets, ids = flatten_list_array(self._ids_of(chunks))
        return id_offsets[chunk_offsets], ids

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        offsets, data = to_utf8_buffers(chunks)
        byte_level_text = _BYTE_ALPHABET[data].tobytes().decode("utf-16-le")
        is_word = pc.match_substring_regex(chunks, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids = []
        id_offsets = [0]
        get_id = attrgetter("id")
        for i, (start, end) in enumerate(pairwise(offsets.tolist())):
            if is_word[i]:
                ids += map(get_id, self._merge(byte_level_text[start:end]))
            else:
                ids += self._tokenizer.encode(
                    chunks[i].as_py(), add_special_tokens=False
                ).ids
            id_offsets.append(len(ids))
        return to_list_array(id_offsets, np.array(ids, np.uint32))


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    offsets, data = to_utf8_buffers(texts)
    is_space = is_ascii_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~is_space[:-1] & is_space[1:]
    is_boundary[2:] &= ~_MAY_BE_MULTIBYTE_SPACE[data[:-1]]
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (data[:-1] == ord("\n")) & _IS_LETTER[data[1:]]
    )
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, offsets), from_utf8_buffers(boundaries, data)
