"""Pruning of long-tail keys from a sliding-window top-N ranking, without changing the result.

Most keys in a high-volume feed are far from the top N, yet summing overlapping spans sorts each of
their counts several times. Two bounds prune them first. A window's top-N threshold is at least the
n-th largest count in any subset of its keys, and a key's count is at most the sum of its nearby rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import floor_div
from shopsignal.operators.spans import FIRST_TICK, LAST_TICK
from shopsignal.operators.windows import SlidingWindows

DEFAULT_GROUP_BYTES = 8_000_000

_BLOCK = "_block"
_WINDOWS_PER_BLOCK = 256
_ROW_OVERHEAD_BYTES = 48
_CANDIDATES_PER_RANK = 16

# With fewer rows per window and rank, pruning is not worth the extra shuffle.
_OVERLOAD_FACTOR = 4


def filter_top_n_candidates(
    counts: DataFrame,
    key: str,
    time_ms: str,
    windows: SlidingWindows,
    n: int,
    group_bytes: int = DEFAULT_GROUP_BYTES,
) -> DataFrame:
    """Filter ``counts`` to the rows that can affect each window's top ``n`` keys by total count.

    Rows must have a non-null ``key``, a time and a positive ``cnt``. A key retains all its rows in
    windows where it is in the top ``n``, including ties. Elsewhere its total can only decrease.

    Rows are compared within a block of windows. Keys are hash-partitioned so that the largest
    block has groups of about ``group_bytes``. ``counts`` is read twice, the first time eagerly.
    """
    df = counts.select(key, time_ms, "cnt")
    block_bounds = (
        floor_div(tick, _WINDOWS_PER_BLOCK) for tick in (FIRST_TICK, LAST_TICK)
    )
    spans = df.select("*", *windows.holding(time_ms))
    block_spans = spans.withColumn(_BLOCK, F.explode(F.sequence(*block_bounds)))

    size_bytes = F.sum(F.octet_length(F.col(key).cast("string")) + _ROW_OVERHEAD_BYTES)
    block_stats = block_spans.groupBy(_BLOCK).agg(
        F.count("*").alias("rows"), size_bytes.alias("bytes")
    )
    max_rows, max_bytes = block_stats.agg(F.max("rows"), F.max("bytes")).first()
    if not max_rows or max_rows <= _OVERLOAD_FACTOR * n * _WINDOWS_PER_BLOCK:
        return df

    columns = df.columns
    block_size = _WINDOWS_PER_BLOCK

    def prune_group(group: pa.Table) -> pa.Table:
        key_ids = (
            group[key]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        weights = group["cnt"].to_numpy()
        block_start = group[_BLOCK][0].as_py() * block_size
        raw_first, raw_last = (
            group[tick].to_numpy() - block_start for tick in (FIRST_TICK, LAST_TICK)
        )
        first = raw_first.clip(min=0)
        last = raw_last.clip(max=block_size - 1)

        # Lower bound on each window's top-N threshold, using only the most frequent keys.
        key_totals = np.bincount(key_ids, weights)
        key_ranks = np.argsort(np.argsort(-key_totals))[key_ids]
        deltas = np.zeros((_CANDIDATES_PER_RANK * n, block_size + 1), np.int64)
        is_top_key = key_ranks < len(deltas)
        np.add.at(
            deltas, (key_ranks[is_top_key], first[is_top_key]), weights[is_top_key]
        )
        np.subtract.at(
            deltas, (key_ranks[is_top_key], last[is_top_key] + 1), weights[is_top_key]
        )
        thresholds = np.sort(deltas.cumsum(axis=1), axis=0)[-n]
        min_thresholds = np.full(len(weights), thresholds.max())
        for offset in range((last - first).max() + 1):
            min_thresholds = np.minimum(
                min_thresholds, thresholds[np.minimum(first + offset, last)]
            )

        # Upper bound for each row: the sum over rows of the same key that share a window with it.
        low = key_ids * block_size + first
        high = key_ids * block_size + last
        order = np.argsort(low + high)
        prefix_sums = np.append(0, weights[order].cumsum())
        overlap_end = low[order].searchsorted(high, "right")
        overlap_start = high[order].searchsorted(low)
        is_candidate = (
            prefix_sums[overlap_end] - prefix_sums[overlap_start] >= min_thresholds
        )

        # A row that spans several blocks is never pruned, and only its last block emits it.
        return group.select(columns).filter(
            (raw_last < block_size) & (is_candidate | (raw_first < 0))
        )

    bucket = F.pmod(F.xxhash64(key), F.lit(math.ceil(max_bytes / group_bytes)))
    groups = block_spans.withColumn("_share", bucket).groupBy(_BLOCK, "_share")
    return groups.applyInArrow(prune_group, df.schema.toNullable())
