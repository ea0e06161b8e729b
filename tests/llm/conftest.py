"""Shared sample corpus and tokenizer fixtures for the corpus tests."""

import pytest

from shopsignal.llm.byte_bpe import read_byte_bpe
from shopsignal.llm.corpus import BYTE_BPE_FILE, PIECE_MODEL_FILE, get_tokenizer_path
from shopsignal.llm.piece_lattice import PieceModel, read_piece_model


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return read_piece_model(get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return read_byte_bpe(get_tokenizer_path(BYTE_BPE_FILE))
