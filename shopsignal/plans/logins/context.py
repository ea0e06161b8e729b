"""Correlate login failures with nearby access requests and subsequent purchases.

A time range join would pair every failure of a hot key with every nearby request or purchase.
Instead, each event contributes to a running total over its time range, and the totals are looked up
by timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import HOUR, MINUTE, ceil_div, floor_div
from shopsignal.operators.joins import skew_aware_lookup_join, union_by_name
from shopsignal.operators.spans import (
    FIRST_TICK,
    LAST_TICK,
    merge_overlapping_spans,
    span_columns,
    with_span_totals,
)
from shopsignal.plans.logins.adjacent_failures import find_rapid_failure_pairs
from shopsignal.plans.logins.attempts import is_failure
from shopsignal.plans.shoppers.actions import BUY, is_action
from shopsignal.sources.feeds import ACCESS_EVENTS, BEHAVIOR_EVENTS, LOGIN_EVENTS
from shopsignal.sources.sinks import append_batch, read_table
from shopsignal.storage import join_path, glob_paths, materialize
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.patterns import Pattern, WatermarkStep, add_pattern_query
from shopsignal.streaming.replay import ReplaySource, replay

HOLD_SECONDS = 15 * MINUTE
HELD_BUY_SCHEMA = (
    "buy_seq bigint, user_id bigint, item_id bigint, buy_time bigint, fail_count bigint, "
    "last_fail_time bigint"
)


def count_requests_around_warnings(
    logins: DataFrame, requests: DataFrame, margin_seconds: int = MINUTE
) -> DataFrame:
    """For each per-user warning, count its IP's requests and distinct URLs within ``margin_seconds``."""
    pairs = find_rapid_failure_pairs(logins)
    warnings = pairs.select(
        "last_seq", "user_id", F.col("last_ip").alias("ip"), "last_fail_time"
    )
    warnings = materialize(warnings, "login-warnings")

    # A request counts towards warnings whose timestamp, in seconds, is within these bounds.
    span_bounds = span_columns(
        ceil_div("event_time_ms", 1000) - margin_seconds,
        floor_div("event_time_ms", 1000) + margin_seconds,
    )
    valid_requests = requests.filter(all_not_null("ip", "event_time_ms"))
    suspect_requests = skew_aware_lookup_join(
        valid_requests, warnings.select("ip").distinct(), ["ip"], "left_semi"
    )
    # Without the rebalance, downstream steps would inherit the join's partitioning by IP.
    spans = (
        suspect_requests.select("seq", "ip", "url", *span_bounds)
        .hint("rebalance")
        .distinct()
    )
    url_spans = merge_overlapping_spans(
        spans.filter(all_not_null("url")), ["ip", "url"], 2 * margin_seconds
    )
    span_counts = (
        union_by_name(spans.drop("url"), url_spans)
        .groupBy("ip", FIRST_TICK, LAST_TICK)
        .agg(F.count("seq").alias("request_count"), F.count("url").alias("url_count"))
    )
    count_columns = ["request_count", "url_count"]
    with_totals = with_span_totals(
        warnings, "last_fail_time", span_counts, ["ip"], count_columns
    )
    return with_totals.select(*warnings.columns, *count_columns)


def find_buys_after_failures(
    buys: DataFrame,
    failures: DataFrame,
    within_seconds: int = HOLD_SECONDS,
    min_failures: int = 2,
) -> DataFrame:
    """Return purchases whose account had at least ``min_failures`` recent login failures.

    ``failures`` has a ``fail_count`` per ``user_id`` and ``event_time``. A failure is recent if it
    occurs in the same second as the purchase or less than ``within_seconds`` before it. Purchases
    are deduplicated.
    """
    buys = buys.select("seq", "user_id", "item_id", "event_time").distinct()
    buys = buys.withColumnsRenamed({"seq": "buy_seq", "event_time": "buy_time"})
    span_bounds = span_columns(
        F.col("event_time"), F.col("event_time") + (within_seconds - 1)
    )
    spans = failures.select("user_id", "fail_count", *span_bounds)
    return (
        with_span_totals(buys, "buy_time", spans, ["user_id"], ["fail_count"])
        .filter(F.col("fail_count") >= min_failures)
        .select(
            *buys.columns, "fail_count", F.col("latest_start").alias("last_fail_time")
        )
    )


def live_held_buys(
    spark: SparkSession,
    behavior_path: str,
    login_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    within_seconds: int = HOLD_SECONDS,
    min_failures: int = 2,
    delay_seconds: int = 0,
) -> LiveJob:
    """Build a streaming job that puts purchases on hold when they closely follow repeated login failures.

    A purchase is evaluated once both streams have advanced past its timestamp, so either stream may
    run ahead. Events from the faster stream are written once to a buffer until they are due. Only
    recent failure counts are kept in state.
    """
    job = LiveJob(spark, checkpoint_path)

    def process_step(step: WatermarkStep) -> tuple[DataFrame, DataFrame]:
        due_events = _release_due_events(step, join_path(checkpoint_path, "waiting"))
        failures = step.cached(
            due_events.filter(is_failure() | all_not_null("fail_count"))
            .groupBy("user_id", "event_time")
            .agg(F.sum(F.coalesce("fail_count", F.lit(1))).alias("fail_count"))
        )
        buys = due_events.filter(is_action(BUY))
        recent_failures = failures.filter(
            ~step.has_passed(F.col("event_time") + (within_seconds - 1))
        )
        return (
            find_buys_after_failures(buys, failures, within_seconds, min_failures),
            recent_failures,
        )

    is_relevant = all_not_null("user_id") & (is_action(BUY) | is_failure())
    pattern = Pattern(process_step, is_relevant, state_columns="fail_count bigint")
    feeds = [
        BEHAVIOR_EVENTS.read_stream(spark, behavior_path).drop("category_id"),
        LOGIN_EVENTS.read_stream(spark, login_path).drop("ip"),
    ]
    add_pattern_query(job, feeds, pattern, output_path, delay_seconds=delay_seconds)
    return job


def alert_ip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login warning with its IP's request and URL counts for the minute before and after."""
    logins = LOGIN_EVENTS.load(spark, data_dir)
    requests = ACCESS_EVENTS.load(spark, data_dir)
    return count_requests_around_warnings(logins, requests)


def stream_buys_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return the purchases put on hold after repeated login failures."""
    sources = (
        ReplaySource(feed.load(spark, data_dir), "event_time")
        for feed in (BEHAVIOR_EVENTS, LOGIN_EVENTS)
    )
    return read_table(spark, replay(live_held_buys, *sources), HELD_BUY_SCHEMA)


def _release_due_events(step: WatermarkStep, buffer_path: str) -> DataFrame:
    """Return the events the watermark passes in this step, plus the failure counts from state.

    Events ahead of the watermark are buffered in ``buffer_path``, partitioned by hour.
    """
    spark = step.events.sparkSession
    is_due = step.passes("event_time")
    # List partitions before writing, because those added by this step contain no due events.
    partition_paths = glob_paths(spark, join_path(buffer_path, "hour=*"))
    early_events = step.arrived.filter(~step.has_passed("event_time"))
    by_hour = early_events.withColumn("hour", floor_div("event_time", HOUR))
    append_batch(by_hour, buffer_path, step.batch_id, split_by=["hour"])

    events = step.events.filter(is_due | all_not_null("fail_count"))
    hours = (
        range(step.start // HOUR, (step.end - 1) // HOUR + 1)
        if step.start < step.end
        else ()
    )
    if due_paths := [
        path for path in partition_paths if int(path.rpartition("=")[2]) in hours
    ]:
        reader = spark.read.schema(early_events.schema).option(
            "recursiveFileLookup", True
        )
        events = union_by_name(events, reader.parquet(*due_paths).filter(is_due))
    return events
