"""Detect attacks that span many accounts, which per-user detectors miss."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null, sum_if
from shopsignal.functions.epoch import MINUTE, to_millis
from shopsignal.operators.graphs.components import connected_components
from shopsignal.operators.joins import skew_aware_lookup_join, union_by_name
from shopsignal.operators.spans import sum_overlapping_spans
from shopsignal.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    distinct_member_spans,
    explode_windows,
)
from shopsignal.plans.logins.attempts import is_failure, is_success
from shopsignal.sources.feeds import LOGIN_EVENTS
from shopsignal.sources.sinks import read_table
from shopsignal.storage import materialize
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.replay import ReplaySource, replay
from shopsignal.streaming.summaries import EVENT_TIME_COL, add_window_count_query

MIN_SPRAYED_ACCOUNTS = 10
SPRAYING_WINDOWS = SlidingWindows(10 * MINUTE, MINUTE)
SPRAYING_SCHEMA = "ip string, window_end_ms bigint, failed_users bigint, fail_count bigint, success_count bigint"


def find_account_rings(logins: DataFrame) -> DataFrame:
    """Return each account with failed logins, along with the ID and size of its ring.

    A ring is a connected component of accounts linked by failed logins from shared IPs. Each IP
    links its accounts to an anchor, their minimum ``user_id``, rather than pairwise. This yields
    the same components with one edge per account and IP.
    """
    failures = logins.filter(is_failure() & all_not_null("user_id", "ip"))
    ip_user_pairs = materialize(
        failures.select("ip", "user_id").distinct(), "tried-accounts"
    )
    anchors = ip_user_pairs.groupBy("ip").agg(F.min("user_id").alias("anchor"))
    edges = skew_aware_lookup_join(ip_user_pairs, anchors, ["ip"]).select(
        F.col("user_id").alias("source"), F.col("anchor").alias("target")
    )
    members = connected_components(edges)

    # Every IP has exactly one anchor, so counting by anchor avoids double counting.
    ip_counts = anchors.groupBy(F.col("anchor").alias("node")).agg(
        F.count("*").alias("ips")
    )
    rings = (
        members.join(ip_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            F.count("*").alias("ring_users"),
            F.sum("ips").alias("ring_ips"),
        )
    )
    return skew_aware_lookup_join(members, rings, ["component"]).select(
        F.col("node").alias("user_id"), "ring_id", "ring_users", "ring_ips"
    )


def detect_spraying_ips(
    logins: DataFrame,
    windows: SlidingWindows = SPRAYING_WINDOWS,
    min_accounts: int = MIN_SPRAYED_ACCOUNTS,
) -> DataFrame:
    """Return each IP and window with failed logins on at least ``min_accounts`` accounts."""
    attempts = (
        _prepare_ip_attempts(logins)
        .filter(all_not_null("ip"))
        .withColumn("cnt", F.lit(1))
    )
    return _find_ips_over_threshold(min_accounts, windows, attempts)


def live_password_spraying(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    min_accounts: int = MIN_SPRAYED_ACCOUNTS,
    window_seconds: int = 10 * MINUTE,
    slide_seconds: int = MINUTE,
    delay_seconds: int = 0,
) -> LiveJob:
    """Flag IPs with failed logins on at least ``min_accounts`` accounts as each window closes.

    State is one count per IP, failed account and open slide, so the distinct count is exact and a
    high-volume IP is spread across all tasks. One additional count tracks each IP's successes.
    """
    job = LiveJob(spark, checkpoint_path)
    attempts = _prepare_ip_attempts(LOGIN_EVENTS.read_stream(spark, input_path))
    keys = ["ip", "failed_user"]
    windows = SlidingWindows(window_seconds, slide_seconds)
    build_alerts = partial(_find_ips_over_threshold, min_accounts, windows)
    add_window_count_query(
        job, "alerts", attempts, keys, windows, build_alerts, output_path, delay_seconds
    )
    return job


def attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts attacked from shared IPs, so each campaign can be handled as one case."""
    return find_account_rings(LOGIN_EVENTS.load(spark, data_dir))


def password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with historical login failures on at least ten accounts in a ten-minute window."""
    return detect_spraying_ips(LOGIN_EVENTS.load(spark, data_dir))


def stream_password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins and return IPs flagged for failures on at least ten accounts in ten minutes."""
    replay_source = ReplaySource(LOGIN_EVENTS.load(spark, data_dir), "event_time")
    return read_table(
        spark, replay(live_password_spraying, replay_source), SPRAYING_SCHEMA
    )


def _prepare_ip_attempts(logins: DataFrame) -> DataFrame:
    """Select the ``ip``, ``failed_user`` and event time of each timestamped login.

    ``ip`` is null unless the attempt has a user and a known outcome. ``failed_user`` is set only
    for failures.
    """
    is_countable = all_not_null("user_id") & (is_failure() | is_success())
    return logins.filter(all_not_null("event_time")).select(
        F.when(is_countable, F.col("ip")).alias("ip"),
        F.when(is_failure(), F.col("user_id")).alias("failed_user"),
        to_millis("event_time").alias(EVENT_TIME_COL),
    )


def _find_ips_over_threshold(
    min_accounts: int, windows: SlidingWindows, tallies: DataFrame
) -> DataFrame:
    has_failed_user = all_not_null("failed_user")
    account_spans = distinct_member_spans(
        tallies.filter(has_failed_user),
        ["ip"],
        "failed_user",
        EVENT_TIME_COL,
        windows,
        count_as="failed_users",
    )
    attempt_spans = tallies.groupBy("ip", *windows.holding(EVENT_TIME_COL)).agg(
        sum_if(has_failed_user, "cnt").alias("fail_count"),
        sum_if(~has_failed_user, "cnt").alias("success_count"),
    )
    count_cols = ["failed_users", "fail_count", "success_count"]
    span_counts = sum_overlapping_spans(
        union_by_name(account_spans, attempt_spans), ["ip"], count_cols
    )
    return explode_windows(
        span_counts.filter(F.col("failed_users") >= min_accounts), windows
    )
