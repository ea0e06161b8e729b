"""Range partitioning of hot keys into contiguous slices of roughly equal size.

This is order-preserving salting: a slice is a range of its key's sort order, not a random subset.
Boundaries are full sort keys, so they can also split rows that share a timestamp. They come from
a sample, which only affects how the work is partitioned. Every row is assigned to a slice.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.conditions import isin_integers
from shopsignal.operators.ranges import Position, with_range_number
from shopsignal.settings import SLICE_ROWS, get_positive_int_setting

SLICE = "_slice"

# MAX_CUTS bounds the sample size and the number of slices, regardless of input size.
MAX_CUTS = 32_768
SAMPLES_PER_SLICE = 16
MIN_SLICE_ROWS = 500


@dataclass(frozen=True)
class Slicing:
    """Rows with an added ``SLICE`` column, which is null for keys that fit in one slice.

    Rows that tie in the sort order share a slice. ``has_hot_ties`` indicates whether one such group
    would fill a slice by itself. ``total`` is the input row count.
    """

    rows: DataFrame
    has_hot_keys: bool
    has_hot_ties: bool
    total: int


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Slicing:
    """Assign slice numbers to each hot key's rows in ``order``. Eagerly counts and samples ``rows``."""
    key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")
    position = F.array(key_hash, *(F.col(name).cast("bigint") for name in order))
    total = rows.count()
    sample, samples_per_slice = _sample_positions(rows, position, total)
    boundaries = [
        boundary
        for _, key_positions in groupby(sorted(sample), key=lambda pos: pos[0])
        for boundary in list(key_positions)[samples_per_slice::samples_per_slice]
    ]
    if not boundaries:
        return Slicing(
            rows.withColumn(SLICE, F.lit(None).cast("int")), False, False, total
        )
    boundaries = boundaries[:: math.ceil(len(boundaries) / MAX_CUTS)]
    has_hot_ties = max(Counter(sample).values()) > samples_per_slice
    hot_key_position = F.when(
        isin_integers("_key", {boundary[0] for boundary in boundaries}), position
    )
    sliced = with_range_number(
        rows.withColumn("_key", key_hash), SLICE, hot_key_position, boundaries
    )
    return Slicing(sliced.drop("_key"), True, has_hot_ties, total)


def _sample_positions(
    rows: DataFrame, position: Column, total: int
) -> tuple[list[Position], int]:
    """Return a bounded sample of sort positions and the number of samples per slice."""
    # Square-root scaling balances slice size against the number of slices.
    default_slice_rows = max(MIN_SLICE_ROWS, 4 * math.isqrt(total))
    target_slice_rows = (
        get_positive_int_setting(rows.sparkSession, SLICE_ROWS) or default_slice_rows
    )
    slice_rows = max(target_slice_rows, math.ceil(total / MAX_CUTS))
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    if total <= slice_rows:
        return [], samples_per_slice
    sample = rows.sample(samples_per_slice / slice_rows, seed=0).select(position)
    return [tuple(row[0]) for row in sample.collect()], samples_per_slice
