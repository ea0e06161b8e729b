"""Join and union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def skew_aware_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup ``table`` with one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate already partitioned by the join key would prevent that, so the
    lookup table is rebalanced first. It is broadcast if its runtime size is small enough.
    """
    return df.join(table.hint("rebalance"), list(keys), how)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
