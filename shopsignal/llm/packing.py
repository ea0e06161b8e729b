"""Pack tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths is collected to the driver. :mod:`.packing_plan` converts it to
patterns that assign a slot to the n-th piece of each length. Pieces are ranked within each length by
an ordered scan that splits skewed keys (such as full-length pieces), so they are shuffled only once.
"""

from collections import Counter
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.batches import Kernel, with_computed_columns
from shopsignal.llm.byte_bpe import ByteBpeTokenizer
from shopsignal.llm.columns import carried
from shopsignal.llm.packing_plan import Pattern, plan_sequences
from shopsignal.operators.timeline import Timeline, sum_before
from shopsignal.settings import temporary_settings
from shopsignal.storage import materialize

BYTES_PER_ID = 4

# Bounds the size of the histogram and of the broadcast plan, which has a few patterns per length.
MAX_CAPACITY = 32_768

# Token ids are mostly zero bytes and a few frequent values. Spark's default codec only compresses
# repeated byte sequences, which leaves the ids larger than the source text.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer`` comes from :func:`shopsignal.llm.byte_bpe.read_byte_bpe`. ``end_id`` is appended to
    each document. Only documents longer than ``capacity`` are split, and every piece except the
    first is full-length. ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null id are tokenized like any other row. Other columns are ignored.
    """
    make_encoder = partial(_make_encoder_kernel, tokenizer, end_id)
    encoded = with_computed_columns(
        documents.select("doc_id", "text"), "text", "ids binary", make_encoder
    )
    num_tokens = F.expr(f"octet_length(ids) DIV {BYTES_PER_ID}")
    end_offsets = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity).cast("bigint")
    )
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    return encoded.select(
        "doc_id", "ids", F.posexplode(end_offsets).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", start * BYTES_PER_ID + 1, length * BYTES_PER_ID).alias(
            "ids"
        ),
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other
    length raises ``ValueError``. Pieces of equal length are assigned in hash order of ``doc_id`` and
    ``piece``, which mixes the documents. Duplicate rows each get their own slot, and empty input
    yields no sequences. Existing output columns are overwritten, and all others are preserved.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(
            f"the capacity must be from 1 to {MAX_CAPACITY}, not {capacity}"
        )
    items = pieces.select(
        carried(pieces, "sequence_id", "offset"),
        F.when(F.col("length").between(1, capacity), F.col("length")).alias("length"),
        F.xxhash64("doc_id", "piece").alias("turn"),
        F.monotonically_increasing_id().alias("tie"),
    )
    with temporary_settings(pieces.sparkSession, _COMPRESSION_CONF, {}):
        items = materialize(items, "packing-pieces")
    placements = _places(
        pieces.sparkSession, plan_sequences(_length_histogram(items, capacity))
    )

    ranked = (
        Timeline.of(items, ["length"], ["turn", "tie"])
        .scan(rank=sum_before(F.lit(1)))
        .rows
    )
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "carried.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _make_encoder_kernel(definition: str, end_id: int) -> Kernel:
    tokenizer = ByteBpeTokenizer(definition)

    def encode(texts: pa.Array) -> list:
        offsets, ids = tokenizer.encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        split_offsets = offsets[1:-1] + np.arange(1, len(texts))
        return [
            [document.tobytes() for document in np.split(terminated_ids, split_offsets)]
        ]

    return encode


def _length_histogram(items: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in items.groupBy("length").count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[length] = count
    return counts


def _places(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build the placement table, which assigns a range of piece ranks to each (pattern, length)."""
    placements = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, group in groupby(pattern):
            copies = len(list(group))
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * num_sequences
            placements.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    copies,
                    first_sequence,
                    offset,
                )
            )
            offset += copies * length
        first_sequence += num_sequences
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_PLACEMENT_COLUMNS))
