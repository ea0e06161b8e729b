"""Predicates and conditional aggregates."""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))


def isin_integers(column: str, values: Collection[int]) -> Column:
    """Like ``isin``, but sends thousands of integers in one JVM call instead of one per value."""
    literals = ", ".join(f"{value:d}L" for value in sorted(values))
    return F.expr(f"`{column}` IN ({literals})") if values else F.lit(False)


def sum_if(condition: Column, column: str) -> Column:
    """Aggregate: sum ``column`` over the rows matching ``condition``, or 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
