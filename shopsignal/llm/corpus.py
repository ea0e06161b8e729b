"""Corpus table definitions and public tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsignal.sources.feeds import Feed

DOCUMENTS = Feed(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = Feed("embeddings", "vec_id bigint, embedding array<double>, label bigint")
LABELS = Feed("labels", "doc_id bigint, quality bigint, toxic bigint")

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``folds``, e.g. for a held-out test set."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))
