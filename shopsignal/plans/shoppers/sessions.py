"""Shopper sessionization: group each user's events into sessions separated by inactivity gaps."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import MINUTE, floor_div, to_millis, to_seconds
from shopsignal.operators.sizing import limit_task_size
from shopsignal.operators.timeline import Timeline, max_before, sum_before
from shopsignal.plans.shoppers.actions import BUY, VIEW, is_action
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.sources.sinks import read_table
from shopsignal.storage import materialize
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.replay import ReplaySource, replay
from shopsignal.streaming.summaries import (
    EVENT_TIME_COL,
    MicroBatchContext,
    add_summary_query,
)

MAX_GAP_SECONDS = 30 * MINUTE
SESSION_SCHEMA = (
    "user_id bigint, start_time bigint, end_time bigint, event_count bigint, views bigint, "
    "buys bigint"
)


def sessionize(events: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return one row per session. A gap of exactly ``max_gap_seconds`` does not end a session.

    A period of ``max_gap_seconds`` cannot contain a session boundary, so events are pre-aggregated
    by user and period, and only those aggregates are sorted.
    """
    partial_sessions = _aggregate_by_period(
        max_gap_seconds, events.filter(all_not_null("user_id", "event_time"))
    ).drop(EVENT_TIME_COL)
    return _merge_partial_sessions(
        materialize(partial_sessions, "active-periods"), ["period"], max_gap_seconds
    )


def live_user_sessions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    delay_seconds: int = 0,
) -> LiveJob:
    """Emit each session's summary once its user is inactive for more than ``max_gap_seconds``.

    Each micro-batch is pre-aggregated by user and period, as in :func:`sessionize`, and merged with
    the open sessions. A continuously active crawler uses only one row of state. Events more than
    ``max_gap_seconds`` behind the watermark are dropped, unless their period has a later event.
    """
    job = LiveJob(spark, checkpoint_path)
    events = BEHAVIOR_EVENTS.read_stream(spark, input_path)
    actions = events.select(
        "user_id", "behavior", to_millis("event_time").alias(EVENT_TIME_COL)
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return _aggregate_by_period(
            max_gap_seconds, batch.withColumn("event_time", to_seconds(EVENT_TIME_COL))
        )

    split_sessions = partial(_split_closed_and_open_sessions, max_gap_seconds)
    add_summary_query(
        job,
        "sessions",
        actions,
        aggregate_batch,
        split_sessions,
        output_path,
        delay_seconds,
    )
    return job


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize historical shopper events to backfill the time before the streaming job ran."""
    return sessionize(BEHAVIOR_EVENTS.load(spark, data_dir))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay shopper events through the streaming job and return the sessions."""
    replay_source = ReplaySource(BEHAVIOR_EVENTS.load(spark, data_dir), "event_time")
    return read_table(spark, replay(live_user_sessions, replay_source), SESSION_SCHEMA)


def _aggregate_by_period(max_gap_seconds: int, events: DataFrame) -> DataFrame:
    grouped = events.groupBy(
        "user_id", floor_div("event_time", max_gap_seconds).alias("period")
    )
    return grouped.agg(*_session_aggregates()).withColumn(
        EVENT_TIME_COL, to_millis("end_time")
    )


def _merge_partial_sessions(
    partial_sessions: DataFrame, order_by: list[str], max_gap_seconds: int
) -> DataFrame:
    """Merge partial sessions, which may overlap. ``order_by`` must sort them by start time."""
    gap_seconds = F.col("start_time") - F.col("active_until")
    with_boundaries = (
        Timeline.of(partial_sessions, ["user_id"], order_by)
        .scan(active_until=max_before("end_time"))
        .with_columns(pauses=F.when(gap_seconds > max_gap_seconds, 1).otherwise(0))
        .scan(earlier_pauses=sum_before("pauses"))
        .rows
    )
    return (
        with_boundaries.groupBy(
            "user_id", (F.col("earlier_pauses") + F.col("pauses")).alias("session")
        )
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in ("event_count", "views", "buys")),
        )
        .drop("session")
    )


def _split_closed_and_open_sessions(
    max_gap_seconds: int, batch: MicroBatchContext
) -> tuple[DataFrame, DataFrame]:
    close_time_ms = to_millis(F.col("end_time") + max_gap_seconds) + 1
    partial_sessions = batch.summaries.filter(
        all_not_null("user_id") & batch.was_open(close_time_ms)
    )

    # Sessions from state have a null period, which breaks start_time ties with new rows.
    partial_sessions = partial_sessions.withColumn(
        "is_carried", F.isnull("period").cast("int")
    )
    with limit_task_size(partial_sessions):
        sessions = batch.work.table(
            _merge_partial_sessions(
                partial_sessions, ["start_time", "is_carried"], max_gap_seconds
            )
        )
    is_open = batch.stays_open(close_time_ms)
    return sessions.filter(~is_open), sessions.filter(is_open)


def _session_aggregates() -> list[Column]:
    return [
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count("*").alias("event_count"),
        F.count_if(is_action(VIEW)).alias("views"),
        F.count_if(is_action(BUY)).alias("buys"),
    ]
