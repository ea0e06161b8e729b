"""Watermarks and sliding windows on streams."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import as_column, to_millis
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.windows import WINDOW_END, SlidingWindows
from shopsignal.streaming.job import LiveJob

EVENT_TIMESTAMP = "event_timestamp"


def with_watermark(
    df: DataFrame, time_ms: Column | str, delay_seconds: int
) -> DataFrame:
    """Add ``event_timestamp``, with a watermark ``delay_seconds`` behind the maximum event time.

    Spark treats a row exactly at the watermark as late. Watermarks have millisecond precision, so
    adding one microsecond to each timestamp retains rows that tie with the latest event time.
    """
    timestamped_df = df.withColumn(
        EVENT_TIMESTAMP, F.timestamp_micros(as_column(time_ms) * 1000 + 1)
    )
    valid_df = timestamped_df.filter(F.isnotnull(EVENT_TIMESTAMP))
    return valid_df.withWatermark(EVENT_TIMESTAMP, f"{delay_seconds} seconds")


def filter_with_watermark(
    job: LiveJob,
    df: DataFrame,
    time_ms: Column | str,
    delay_seconds: int,
    condition: Column | None = None,
) -> DataFrame:
    """Filter by ``condition`` while all rows and the end-of-input marker advance the watermark."""
    events = df.withColumns(
        {
            "_time_ms": as_column(time_ms),
            "_keep": F.lit(True) if condition is None else condition,
        }
    )
    end_marker = job.end_of_input().select(to_millis("event_time").alias("_time_ms"))
    watermarked_df = with_watermark(
        union_by_name(events, end_marker), "_time_ms", delay_seconds
    )

    # The optimizer would push a plain filter below the watermark, so dropped rows would no longer
    # advance it. An always-false predicate that references the timestamp blocks the pushdown.
    always_false = F.unix_micros(EVENT_TIMESTAMP) < F.col("_time_ms") * 1000
    return watermarked_df.filter(F.col("_keep") | always_false).drop(
        "_time_ms", "_keep"
    )


def aggregate_closed_windows(
    df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Emit ``aggregates`` (default ``cnt``) per key and ``window_end_ms`` when each window closes.

    A late row still counts toward any of its windows that are open. All rows of a window are
    emitted in the same micro-batch, so per-window rankings or totals need only that batch.
    """
    aggregates = aggregates or {"cnt": F.count("*")}
    window = F.window(
        EVENT_TIMESTAMP,
        f"{windows.size_seconds} seconds",
        f"{windows.slide_seconds} seconds",
    )
    aggregated_df = df.groupBy(window, *keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated_df.select(
        *keys, F.unix_millis("window.end").alias(WINDOW_END), *aggregates
    )
