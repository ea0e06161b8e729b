"""Batch event counts over sliding event-time windows.

Rows are pre-aggregated per slide, so the shuffles carry one row per key and slide instead of one
per key and window. A running sum turns those counts into levels: ranges of consecutive windows in
which a key's count is constant. Levels are only exploded into windows at the very end.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import HOUR, MINUTE, as_column, floor_div
from shopsignal.operators.ranking import RANK, top_n
from shopsignal.operators.sizing import materialize_if_large
from shopsignal.operators.spans import (
    FIRST_TICK,
    LAST_TICK,
    merge_overlapping_spans,
    span_columns,
    sum_overlapping_spans,
)

WINDOW_END = "window_end_ms"


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows with an exclusive end. Window index n starts n slides after the epoch."""

    size_seconds: int
    slide_seconds: int

    def __post_init__(self):
        if not 0 < self.slide_seconds <= self.size_seconds:
            raise ValueError(f"the slide must be positive and at most the size: {self}")

    def end_ms(self, window_index: Column | str) -> Column:
        """Return the end of a window in epoch milliseconds."""
        return (as_column(window_index) * self.slide_seconds + self.size_seconds) * 1000

    def first_ending_after(self, time_ms: Column | str) -> Column:
        """Return the index of the first window containing ``time_ms``."""
        return self.last_starting_by(as_column(time_ms) - self.size_seconds * 1000) + 1

    def last_starting_by(self, time_ms: Column | str) -> Column:
        """Return the index of the last window containing ``time_ms``."""
        return floor_div(time_ms, self.slide_seconds * 1000)

    def holding(self, time_ms: Column | str) -> list[Column]:
        """Return the span (first and last index) of the windows containing ``time_ms``."""
        return span_columns(
            self.first_ending_after(time_ms), self.last_starting_by(time_ms)
        )


HOUR_BY_FIVE_MINUTES = SlidingWindows(HOUR, 5 * MINUTE)
MINUTE_BY_FIVE_SECONDS = SlidingWindows(MINUTE, 5)


def count_levels(
    rows: DataFrame,
    keys: Sequence[str],
    time_ms: Column | str,
    windows: SlidingWindows,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each key's row count, ``cnt``, as levels covering its non-empty windows.

    Pass ``counts`` to compute other named additive aggregates instead, such as ``count_if``.
    """
    counts = counts or {"cnt": F.count("*")}
    aggregates = [count.alias(name) for name, count in counts.items()]
    spans = rows.groupBy(*keys, *windows.holding(time_ms)).agg(*aggregates)
    return sum_overlapping_spans(spans, keys, list(counts))


def explode_windows(levels: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode levels into one row per window, replacing their bounds with ``window_end_ms``."""
    exploded = levels.withColumn(
        FIRST_TICK, F.explode(F.sequence(FIRST_TICK, LAST_TICK))
    )
    with_window_end = exploded.withColumn(FIRST_TICK, windows.end_ms(FIRST_TICK))
    return with_window_end.withColumnRenamed(FIRST_TICK, WINDOW_END).drop(LAST_TICK)


def window_counts(
    rows: DataFrame,
    keys: Sequence[str],
    time_ms: Column | str,
    windows: SlidingWindows,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the :func:`count_levels` of ``rows`` as one row per key and ``window_end_ms``."""
    return explode_windows(count_levels(rows, keys, time_ms, windows, counts), windows)


def top_n_per_window(
    levels: DataFrame,
    windows: SlidingWindows,
    key: str,
    n: int,
    by: str = "cnt",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each window's top ``n`` keys by descending ``by``, breaking ties by ascending key.

    A level outranked by ``n`` others with the same span cannot reach the top ``n`` in any window,
    so it is pruned before exploding. ``within`` lists extra columns to partition the ranking by.

    For large inputs the ranking is materialized eagerly, so all upstream stages get small tasks.
    """
    order = [F.desc(by), key]
    candidates = top_n(levels, [*within, FIRST_TICK, LAST_TICK], order, n).drop(RANK)
    ranking = top_n(
        explode_windows(candidates, windows), [*within, WINDOW_END], order, n
    )
    result = ranking.select(
        WINDOW_END, RANK, *levels.drop(FIRST_TICK, LAST_TICK).columns
    )
    return materialize_if_large(result, "ranking")


def distinct_member_spans(
    rows: DataFrame,
    keys: Sequence[str],
    member_col: str,
    time_ms: Column | str,
    windows: SlidingWindows,
    count_as: str,
) -> DataFrame:
    """Return window spans that sum to each key's exact distinct count of ``member_col``."""
    member_spans = rows.select(*keys, member_col, *windows.holding(time_ms))
    merged_spans = merge_overlapping_spans(
        member_spans, [*keys, member_col], windows.size_seconds // windows.slide_seconds
    )
    return merged_spans.groupBy(*keys, FIRST_TICK, LAST_TICK).agg(
        F.count("*").alias(count_as)
    )
