"""Size-balanced sharding by sample-based range partitioning, using only built-in Spark functions.

Records are ordered by key hash, then by id hash. Quantiles of a size-weighted sample provide the
boundaries that split this ordering into many small ranges. Exact range sizes are then computed over
all records, and oversized ranges are resampled and split again. Each shard consists of consecutive
ranges, so no task ever sorts a whole shard.
"""

import json
import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shopsignal.functions.conditions import isin_integers
from shopsignal.llm.columns import carried
from shopsignal.operators.ranges import Position, with_range_number
from shopsignal.sources.sinks import overwrite_table
from shopsignal.storage import Workspace

RANGES_PER_SHARD = 128
RANGE_BYTES = 128 * 2**20

# These two limits bound the sample size and the number of boundaries, regardless of input size.
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16

# A range larger than this multiple of the target size is split again.
MAX_RANGE_LOAD_FACTOR = 2


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: Column | str = "text",
    size: Column | None = None,
    id_col: Column | str = "doc_id",
) -> DataFrame:
    """Assign each record a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    A shard's total ``size`` (:func:`text_size` by default) differs from the mean by at most the
    size of the largest range: about 1/64 of a shard, or one record. Records with the same key are
    adjacent and share a shard unless their total size exceeds the range limit. Such hot keys are
    split by ``id_col``. The result does not depend on how the input is partitioned.

    Null keys and ids are treated as regular values, and a null or negative size counts as 0.
    Duplicate rows get separate, adjacent slots. Some shards are empty if there are too few
    records. Existing ``shard`` and ``slot`` columns are replaced, and all others are preserved.
    """
    if not 1 <= num_shards <= MAX_RANGES:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_RANGES}, not {num_shards}"
        )
    size = F.greatest((text_size() if size is None else size).cast("bigint"), F.lit(0))
    hashed_df = records.select(
        carried(records, "shard", "slot"),
        F.xxhash64(key).alias("key"),
        F.xxhash64(id_col).alias("tie"),
        size.alias("size"),
    )
    with Workspace(records.sparkSession, "sharding") as workspace:
        boundaries, range_stats = _choose_range_boundaries(
            workspace.table(hashed_df.drop("carried")), num_shards
        )

    shard_ids, slot_offsets = _assign_ranges_to_shards(
        range_stats, len(boundaries) + 1, num_shards
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "tie")) - 1
    )
    return _assign_ranges(hashed_df, boundaries).select(
        "carried.*",
        _lookup_by_range(shard_ids).cast("int").alias("shard"),
        (_lookup_by_range(slot_offsets) + index_in_range).alias("slot"),
    )


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write documents and their slots as Parquet, partitioned by shard."""
    overwrite_table(assign_shards(documents, num_shards), path, split_by=["shard"])


def _choose_range_boundaries(
    sizes_df: DataFrame, num_shards: int
) -> tuple[list[Position], list[Row]]:
    """Split oversized ranges until none can be split, and return the boundaries and range stats."""
    boundaries: list[Position] = []
    range_stats = _collect_range_stats(_assign_ranges(sizes_df, boundaries))
    total_size = sum(stats.size for stats in range_stats)
    num_ranges = min(
        MAX_RANGES,
        max(num_shards * RANGES_PER_SHARD, math.ceil(total_size / RANGE_BYTES)),
    )
    target_size = total_size / num_ranges

    while oversized := [
        r
        for r in range_stats
        if r.size > MAX_RANGE_LOAD_FACTOR * target_size and r.first != r.last
    ]:
        range_ids = [stats.range for stats in oversized]
        oversized_df = _assign_ranges(sizes_df, boundaries).filter(
            isin_integers("range", range_ids)
        )
        sample = _sample_by_size(
            oversized_df, target_size / SAMPLES_PER_RANGE, draw=len(boundaries)
        )
        for stats in oversized:
            quantiles = _weighted_quantiles(sample.get(stats.range, []), target_size)
            new_boundaries = [
                boundary for boundary in quantiles if boundary > tuple(stats.first)
            ]
            boundaries += new_boundaries or [_fallback_boundary(stats)]
        boundaries.sort()
        range_stats = _collect_range_stats(_assign_ranges(sizes_df, boundaries))
    return boundaries, range_stats


def _assign_ranges(df: DataFrame, boundaries: Sequence[Position]) -> DataFrame:
    return with_range_number(df, "range", F.array("key", "tie"), boundaries)


def _collect_range_stats(df: DataFrame) -> list[Row]:
    """Collect each non-empty range's exact size, row count and min/max position, in range order."""
    stats_df = df.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("records"),
        F.min(F.struct("key", "tie")).alias("first"),
        F.max(F.struct("key", "tie")).alias("last"),
    )
    return sorted(stats_df.collect())


def _sample_by_size(
    df: DataFrame, size_per_sample: float, draw: int
) -> dict[int, list[Row]]:
    """Sample positions in proportion to size, grouped by range and with a sampling ``weight``."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(draw), "key", "tie"), 11) / 2.0**53
    weight = F.sum(F.greatest("size", F.lit(size_per_sample))).alias("weight")
    sampled_df = df.filter(uniform * size_per_sample < F.col("size"))
    sample = sorted(sampled_df.groupBy("range", "key", "tie").agg(weight).collect())
    return {
        range_id: list(rows)
        for range_id, rows in groupby(sample, key=lambda row: row.range)
    }


def _weighted_quantiles(sample: Sequence[Row], target_size: float) -> list[Position]:
    """Return boundaries about ``target_size`` apart by weight. Only hot keys span a boundary."""
    boundaries, range_weight = [], 0.0
    for key, rows in groupby(sample, key=lambda row: row.key):
        candidates = [((key, row.tie), row.weight) for row in rows]
        key_weight = sum(weight for _, weight in candidates)
        if key_weight > MAX_RANGE_LOAD_FACTOR * target_size:
            candidates[0] = (key,), candidates[0][1]
        else:
            candidates = [((key,), key_weight)]
        for position, weight in candidates:
            if range_weight and range_weight + weight / 2 > target_size:
                boundaries.append(position)
                range_weight = 0.0
            range_weight += weight
    return boundaries


def _fallback_boundary(stats: Row) -> Position:
    """Return a boundary guaranteed to split the range, for when sampling yields none."""
    is_single_key = stats.first.key == stats.last.key
    return tuple(stats.last) if is_single_key else (stats.last.key,)


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_ranges: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its midpoint, and the slot of its first record."""
    total_size = sum(stats.size for stats in range_stats)
    shard_ids = [0] * num_ranges
    slot_offsets = [0] * num_ranges
    row_counts = [0] * num_shards
    cumulative_size = 0
    for stats in range_stats:
        shard = min(
            num_shards - 1,
            (2 * cumulative_size + stats.size) * num_shards // max(2 * total_size, 1),
        )
        shard_ids[stats.range], slot_offsets[stats.range] = shard, row_counts[shard]
        row_counts[shard] += stats.records
        cumulative_size += stats.size
    return shard_ids, slot_offsets


def _lookup_by_range(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col("range")]
