"""Detect bursts of login failures per user. An intervening success does not reset a burst.

Each failure sets a deadline two seconds later. A deadline groups the user's failures up to that
time that are not assigned to an earlier deadline. A group of at least two failures is a burst.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.text import format_template
from shopsignal.operators.sequences import group_into_bursts
from shopsignal.plans.logins.attempts import (
    RAPID_FAILURE_SECONDS,
    is_failure,
    filter_valid_attempts,
)
from shopsignal.sources.feeds import LOGIN_EVENTS
from shopsignal.sources.sinks import read_table
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.patterns import add_pattern_query, build_lookback_pattern
from shopsignal.streaming.replay import ReplaySource, replay

# The published message format: the wait in seconds, then the failure count with no leading space.
MESSAGE = "login fail in {} seconds for{} items."

BURST_SCHEMA = (
    "user_id bigint, first_fail_time bigint, last_fail_time bigint, fail_count bigint, "
    "warning_msg string"
)


def burst_warnings(
    logins: DataFrame, wait_seconds: int = RAPID_FAILURE_SECONDS
) -> DataFrame:
    """Return one warning per burst, including the ``deadline`` at which the burst closes."""
    failures = filter_valid_attempts(logins).filter(is_failure())
    return (
        group_into_bursts(failures, ["user_id"], wait_seconds)
        .filter(F.col("event_count") >= 2)
        .select(
            "user_id",
            F.col("first_time").alias("first_fail_time"),
            F.col("last_time").alias("last_fail_time"),
            F.col("event_count").alias("fail_count"),
            format_template(MESSAGE, F.lit(wait_seconds), "event_count").alias(
                "warning_msg"
            ),
            "deadline",
        )
    )


def live_failure_bursts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    wait_seconds: int = RAPID_FAILURE_SECONDS,
    delay_seconds: int = 0,
) -> LiveJob:
    """Stream logins and emit a warning for each burst once the watermark passes its deadline.

    Attempts by any user advance the watermark.
    """
    job = LiveJob(spark, checkpoint_path)
    pattern = build_lookback_pattern(
        find=lambda logins: burst_warnings(logins, wait_seconds),
        settled_at="deadline",
        seconds=2 * wait_seconds,
        relevant=is_failure(),
    )
    logins = LOGIN_EVENTS.read_stream(spark, input_path).drop("seq", "ip")
    add_pattern_query(job, [logins], pattern, output_path, delay_seconds=delay_seconds)
    return job


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical bursts and their failure counts, to identify automated password guessing."""
    return burst_warnings(LOGIN_EVENTS.load(spark, data_dir)).drop("deadline")


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins in event-time order and return the streaming job's burst warnings."""
    replay_source = ReplaySource(LOGIN_EVENTS.load(spark, data_dir), "event_time")
    return read_table(spark, replay(live_failure_bursts, replay_source), BURST_SCHEMA)
