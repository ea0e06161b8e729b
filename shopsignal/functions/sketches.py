"""Distinct counts from fixed-size HyperLogLog sketches, which can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers take 16 KB and give a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate: build an HLL sketch of a group's distinct non-null values."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _REGISTER_BITS
    )


def distinct_estimate(value: Column | str) -> Column:
    """Aggregate: estimate the number of distinct non-null values in a group."""
    return F.hll_sketch_estimate(distinct_sketch(value))


def merged_estimate(sketch: Column | str) -> Column:
    """Aggregate: merge a group's HLL sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
