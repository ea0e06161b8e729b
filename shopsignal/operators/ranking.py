"""Per-group top-N rankings and text report formatting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "rnk"


def top_n(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with a 1-based rank in ``rnk``.

    Spark applies the limit in every task before the shuffle, so even a very large group shuffles
    at most ``n`` rows per task.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, not {n}")
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    ranked = df.withColumn(RANK, rank).filter(F.col(RANK) <= n)
    return ranked.withColumn(RANK, F.col(RANK).cast("bigint"))


def top_n_by_count(
    counts: DataFrame, group_cols: Sequence[str], key: str, n: int, count: str = "cnt"
) -> DataFrame:
    """Return each group's top ``n`` keys by ``count``, breaking ties by ascending key."""
    return top_n(counts, group_cols, [F.desc(count), key], n).select(
        *group_cols, RANK, key, count
    )


def format_ranking_reports(
    ranking: DataFrame, group_col: str, header: Column, entry: Column
) -> DataFrame:
    """Format a top-N ranking as one text ``report`` per group: a header, then one line per rank."""
    sorted_entries = F.sort_array(F.collect_list(F.struct(RANK, entry.alias("text"))))
    lines = F.concat(F.array(header), sorted_entries["text"], F.array(F.lit("")))
    return ranking.groupBy(group_col).agg(F.array_join(lines, "\n").alias("report"))
