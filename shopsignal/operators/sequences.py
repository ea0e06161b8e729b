"""Batch event pattern matching: strict sequences, followed-by with a timeout, bursts and runs.

Events have an ``event_time`` in epoch seconds and a ``seq`` that breaks ties. A condition that
evaluates to null is treated as false.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.epoch import DAY, floor_div
from shopsignal.operators.timeline import Timeline, following, previous, sum_before
from shopsignal.storage import materialize

EVENT_ORDER = ("event_time", "seq")
ARRIVAL_ORDER = ("seq",)


def match_strict_sequence(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within_seconds: int,
    *,
    order: Sequence[str] = EVENT_ORDER,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the ``second`` events that immediately follow a ``first`` event with the same key.

    Any intervening event breaks the match, and the second's time must be less than the first's plus
    ``within_seconds``. Matches may overlap. Without ``keys``, all events form one sequence. The
    added struct ``first`` holds the first event's ``event_time`` and its ``carry`` columns.
    """
    prev_event = previous(first.alias("matches"), "event_time", *carry)
    paired = Timeline.of(events, keys, order).scan(first=prev_event).rows
    is_within_timeout = F.col("event_time") < F.col("first.event_time") + within_seconds
    matches = paired.filter(second & F.col("first.matches") & is_within_timeout)
    return matches.withColumn("first", F.col("first").dropFields("matches"))


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within_seconds: int | None = None,
    *,
    has_copies: bool = False,
) -> DataFrame:
    """Return every ``first`` event, with the time of its key's next ``second`` event as ``follow_time``.

    Other events may occur between the two, and one second event can match several first events.
    ``follow_time`` is null on timeout: no second event followed, or the gap was at least
    ``within_seconds``. With ``has_copies``, identical rows are deduplicated.
    """
    timeline = Timeline.of(events.filter(first | second), keys, EVENT_ORDER)
    scan = timeline.scan_distinct if has_copies else timeline.scan
    first_events = scan(follower=following("event_time", where=second)).rows.filter(
        first
    )
    follow_time = F.col("follower.event_time")
    if within_seconds is not None:
        follow_time = F.when(
            follow_time < F.col("event_time") + within_seconds, follow_time
        )
    return first_events.withColumn("follow_time", follow_time).drop("follower")


def group_into_bursts(
    events: DataFrame, keys: Sequence[str], wait_seconds: int
) -> DataFrame:
    """Group each key's events into bursts that share a deadline.

    Every event sets a deadline ``wait_seconds`` later and is assigned to its key's earliest
    deadline at or after its own time. Return one row per key and non-empty ``deadline``, with the
    burst's ``first_time``, ``last_time`` and ``event_count``.
    """
    counts_per_second = events.groupBy(*keys, "event_time").count()

    # A deadline needs a lookback of 2 * wait_seconds, so replicate the end of each day into the next.
    last_deadline_affected = F.col("event_time") + 2 * wait_seconds
    days = F.sequence(
        floor_div("event_time", DAY), floor_div(last_deadline_affected, DAY)
    )
    lookback_window = (
        Window.partitionBy(*keys, "day")
        .orderBy("event_time")
        .rangeBetween(-wait_seconds, 0)
    )
    return (
        counts_per_second.withColumn("day", F.explode(days))
        .withColumn(
            "deadline", F.min("event_time").over(lookback_window) + wait_seconds
        )
        .filter(floor_div("deadline", DAY) == F.col("day"))
        .groupBy(*keys, "day", "deadline")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.sum("count").alias("event_count"),
        )
        .drop("day")
    )


def with_run_id(
    df: DataFrame, keys: Sequence[str], position: str, step: int = 1
) -> DataFrame:
    """Add ``run``, a gaps-and-islands ID shared by a key's consecutive rows that are ``step`` apart.

    A key's positions must be distinct, and differ by multiples of ``step``.
    """
    timeline = Timeline.of(materialize(df, "runs"), keys, [position])
    cumulative_df = timeline.scan(run=sum_before(F.lit(step))).rows
    return cumulative_df.withColumn("run", F.col(position) - F.col("run"))
