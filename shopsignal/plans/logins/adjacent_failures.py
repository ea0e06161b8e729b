"""Pattern detector for two login failures consecutive in event time and under two seconds apart.

By default the whole feed is treated as one sequence, which detects failure spikes across accounts.
A pair may then span two users and is attributed to the first, and an intervening attempt by any
user breaks the match. With ``per_user``, the sequence is partitioned by user.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.operators.sequences import match_strict_sequence
from shopsignal.plans.logins.attempts import (
    RAPID_FAILURE_SECONDS,
    is_failure,
    is_success,
    filter_valid_attempts,
)
from shopsignal.plans.logins.warnings import WARNING_SCHEMA, to_warnings
from shopsignal.sources.feeds import LOGIN_EVENTS
from shopsignal.sources.sinks import read_table, overwrite_table
from shopsignal.storage import join_path, create_scratch_dir
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.patterns import add_pattern_query, build_lookback_pattern
from shopsignal.streaming.replay import ReplaySource, replay

# The published message and output label of this detector.
MESSAGE = "login fail warning"
LABEL = "Login Fail WithCep"


def pattern_warnings(
    logins: DataFrame,
    within_seconds: int = RAPID_FAILURE_SECONDS,
    per_user: bool = False,
) -> DataFrame:
    """Return one warning per pair of rapid failures that are consecutive in event time."""
    partition_keys = ["user_id"] if per_user else []
    attempts = logins.filter(all_not_null(*partition_keys, "event_time"))
    pairs = match_strict_sequence(
        attempts,
        partition_keys,
        is_failure(),
        is_failure(),
        within_seconds,
        carry=["user_id"],
    )
    return to_warnings(pairs, "first.user_id", MESSAGE, LABEL)


def find_rapid_failure_pairs(
    logins: DataFrame, within_seconds: int = RAPID_FAILURE_SECONDS
) -> DataFrame:
    """Return each user's pairs of rapid consecutive failures, with the ``seq`` and IP of both."""
    pairs = match_strict_sequence(
        filter_valid_attempts(logins),
        ["user_id"],
        is_failure(),
        is_failure(),
        within_seconds,
        carry=["seq", "ip"],
    )
    return pairs.select(
        F.col("seq").alias("last_seq"),
        F.col("first.seq").alias("first_seq"),
        "user_id",
        F.col("first.ip").alias("first_ip"),
        F.col("ip").alias("last_ip"),
        F.col("first.event_time").alias("first_fail_time"),
        F.col("event_time").alias("last_fail_time"),
    )


def find_corrected_failures(logins: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return failures whose user's next attempt succeeds within ``within_seconds``, e.g. typos."""
    pairs = match_strict_sequence(
        filter_valid_attempts(logins),
        ["user_id"],
        is_failure(),
        is_success(),
        within_seconds,
        carry=["seq", "ip"],
    )
    return pairs.select(
        F.col("first.seq").alias("fail_seq"),
        "user_id",
        F.col("first.event_time").alias("fail_time"),
        F.col("event_time").alias("success_time"),
        (F.col("ip") == F.col("first.ip")).alias("same_ip"),
    )


def backfill_login_fail_pattern(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    within_seconds: int = RAPID_FAILURE_SECONDS,
    per_user: bool = False,
) -> None:
    """Write pattern warnings for historical logins to ``warnings``, overwriting existing output."""
    warnings = pattern_warnings(
        LOGIN_EVENTS.read(spark, input_path), within_seconds, per_user
    )
    overwrite_table(warnings, join_path(output_path, "warnings"))


def live_login_fail_pattern(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    within_seconds: int = RAPID_FAILURE_SECONDS,
    per_user: bool = False,
    delay_seconds: int = 0,
) -> LiveJob:
    """Stream logins and emit a warning once the watermark passes two rapid consecutive failures.

    Until then an out-of-order attempt could still fall between them. Attempts that arrive more than
    ``delay_seconds`` behind the latest event time are dropped.
    """
    job = LiveJob(spark, checkpoint_path)
    pattern = build_lookback_pattern(
        find=lambda logins: pattern_warnings(logins, within_seconds, per_user),
        settled_at="last_fail_time",
        seconds=within_seconds,
    )
    streams = [LOGIN_EVENTS.read_stream(spark, input_path).drop("ip")]
    add_pattern_query(
        job,
        streams,
        pattern,
        join_path(output_path, "warnings"),
        delay_seconds=delay_seconds,
    )
    return job


def login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pattern detector's backfill with all users in one sequence and return its warnings."""
    output_path = create_scratch_dir(spark, "login-fail-pattern")
    backfill_login_fail_pattern(spark, LOGIN_EVENTS.path(data_dir), output_path)
    return read_table(spark, join_path(output_path, "warnings"), WARNING_SCHEMA)


def login_fail_pattern_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rapid failure pairs per user, with both IP addresses for investigation."""
    return find_rapid_failure_pairs(LOGIN_EVENTS.load(spark, data_dir))


def login_typo_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed logins where the user's next attempt succeeds in under a minute."""
    return find_corrected_failures(LOGIN_EVENTS.load(spark, data_dir))


def stream_login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins in event-time order and return the streaming job's pattern warnings."""
    replay_source = ReplaySource(LOGIN_EVENTS.load(spark, data_dir), "event_time")
    output_path = replay(live_login_fail_pattern, replay_source)
    return read_table(spark, join_path(output_path, "warnings"), WARNING_SCHEMA)
