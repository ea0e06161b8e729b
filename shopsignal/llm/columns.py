"""Helpers for passing arbitrarily named input columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Return the column with this exact name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def carried(df: DataFrame, *output_cols: str) -> Column:
    """Pack all columns except the operator's ``output_cols`` into a struct named ``carried``.

    Nesting avoids name collisions with intermediate columns. Select ``"carried.*"`` to unpack.
    """
    return F.struct(*map(column_named, df.drop(*output_cols).columns)).alias("carried")
