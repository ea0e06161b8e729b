"""Range bucketing of rows by sort key, without a join or a shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A composite sort key: a tuple of integers, compared lexicographically.
Position = tuple[int, ...]


def with_range_number(
    df: DataFrame, output_col: str, position: Column, boundaries: Sequence[Position]
) -> DataFrame:
    """Add ``output_col``, the number of sorted ``boundaries`` less than or equal to ``position``.

    ``position`` is an ``array<bigint>``; a null position gives a null result. The boundaries are
    embedded in the query plan, so callers must limit their number.
    """
    search_df = df.withColumn("_at", position).withColumn(
        "_n", F.when(F.isnotnull("_at"), 0)
    )

    # Binary search, unrolled to one bit per projection so that it runs as generated code.
    for stride in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        pivots = json.dumps(boundaries[stride - 1 :: 2 * stride])
        pivot = f"get(from_json('{pivots}', 'array<array<bigint>>'), _n)"
        search_df = search_df.withColumn(
            "_n", F.expr(f"2 * _n + if({pivot} <= _at, 1, 0)")
        )

    # The explode prevents the optimizer from inlining those projections into downstream filters.
    return search_df.select(*df.columns, F.explode(F.array("_n")).alias(output_col))
