"""Login warning triage: incidents, suspected takeovers and the most attacked accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import MINUTE, to_millis, utc_date
from shopsignal.operators.joins import skew_aware_lookup_join, union_by_name
from shopsignal.operators.sequences import EVENT_ORDER
from shopsignal.operators.timeline import Timeline, following, previous
from shopsignal.operators.windows import (
    HOUR_BY_FIVE_MINUTES,
    SlidingWindows,
    count_levels,
    top_n_per_window,
)
from shopsignal.plans.logins.adjacent_failures import pattern_warnings
from shopsignal.plans.logins.attempts import (
    RAPID_FAILURE_SECONDS,
    is_failure,
    is_success,
    filter_valid_attempts,
)
from shopsignal.plans.logins.repeated_failures import user_warnings
from shopsignal.sources.feeds import LOGIN_EVENTS


def find_failure_incidents(
    logins: DataFrame, within_seconds: int = RAPID_FAILURE_SECONDS
) -> DataFrame:
    """Return one row per run of a user's consecutive rapid failures, with the next attempt's type.

    Each failure is compared with the adjacent attempts, then tagged with the start of its run. Runs
    are aggregated from these rows, so even a very long run is never collected in a single task.
    """
    failed = is_failure().alias("failed")
    event_time = F.col("event_time")
    follows_failure = F.col("before.failed") & (
        event_time < F.col("before.event_time") + within_seconds
    )
    precedes_failure = F.col("after.failed") & (
        F.col("after.event_time") < event_time + within_seconds
    )
    starts_run = F.col("starts_run")
    attempts = (
        Timeline.of(filter_valid_attempts(logins), ["user_id"], EVENT_ORDER)
        .for_chained_scans()
        .scan(after=following(failed, "event_time", "event_type"))
        .scan(before=previous(failed, "event_time"))
        .with_columns(starts_run=~follows_failure.eqNullSafe(True))
        .scan(start=previous("seq", where=starts_run))
        .rows
    )
    first_seq = F.when(starts_run, F.col("seq")).otherwise(F.col("start.seq"))
    next_event_type = F.when(
        ~precedes_failure.eqNullSafe(True), F.col("after.event_type")
    )
    return (
        attempts.filter(is_failure() & (follows_failure | precedes_failure))
        .groupBy(first_seq.alias("first_seq"), "user_id")
        .agg(
            F.min(event_time).alias("first_fail_time"),
            F.max(event_time).alias("last_fail_time"),
            F.count("*").alias("fail_count"),
            F.count_distinct("ip").alias("ip_count"),
            F.max(next_event_type).alias("next_event_type"),
        )
    )


def detect_suspected_takeovers(
    logins: DataFrame, min_failures: int = 3, within_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return successful logins that end a run of at least ``min_failures`` recent failures.

    ``new_ip`` is true if the account has no earlier success from that IP, and null if the IP is null.
    """
    attempts = filter_valid_attempts(logins)
    run_end = following(
        is_success().alias("succeeded"), "seq", "ip", "event_time", where=~is_failure()
    )
    with_run_end = (
        Timeline.of(attempts, ["user_id"], EVENT_ORDER).scan(end=run_end).rows
    )
    is_recent = F.col("end.event_time") < F.col("event_time") + within_seconds
    takeovers = (
        with_run_end.filter(is_failure() & F.col("end.succeeded") & is_recent)
        .groupBy(
            F.col("end.seq").alias("success_seq"),
            "user_id",
            F.col("end.ip").alias("ip"),
            F.col("end.event_time").alias("success_time"),
        )
        .agg(
            F.count("*").alias("fail_count"),
            F.min("event_time").alias("first_fail_time"),
        )
        .filter(F.col("fail_count") >= min_failures)
    )
    first_successes = (
        attempts.filter(is_success() & all_not_null("ip"))
        .groupBy("user_id", "ip")
        .agg(F.min_by("seq", F.struct(*EVENT_ORDER)).alias("first_success_seq"))
    )
    is_new_ip = F.col("first_success_seq") == F.col("success_seq")
    return skew_aware_lookup_join(takeovers, first_successes, ["user_id", "ip"]).select(
        *takeovers.columns, is_new_ip.alias("new_ip")
    )


def rank_attacked_accounts(
    logins: DataFrame, windows: SlidingWindows = HOUR_BY_FIVE_MINUTES, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` accounts with the most rapid failure pairs in each window."""
    warnings = pattern_warnings(logins, per_user=True)
    aggregations = {"warning_count": F.count("*")}
    levels = count_levels(
        warnings, ["user_id"], to_millis("last_fail_time"), windows, aggregations
    )
    return top_n_per_window(levels, windows, "user_id", top_n, by="warning_count")


def compare_detectors(logins: DataFrame) -> DataFrame:
    """Count failures per date, broken down by which of the two login detectors flagged them."""

    def to_flags(warnings: DataFrame, flag_column: str) -> DataFrame:
        event_date = utc_date("last_fail_time").alias("event_date")
        return warnings.select(event_date, "last_seq", F.lit(True).alias(flag_column))

    by_user = F.col("by_user") > 0
    by_pattern = F.col("by_pattern") > 0
    conditions = {
        "flagged_by_both": by_user & by_pattern,
        "user_only": by_user & ~by_pattern,
        "pattern_only": ~by_user & by_pattern,
    }
    flags = union_by_name(
        to_flags(user_warnings(logins), "by_user"),
        to_flags(pattern_warnings(logins), "by_pattern"),
    )
    flagged_per_date = (
        flags.groupBy("event_date", "last_seq")
        .agg(
            F.count("by_user").alias("by_user"),
            F.count("by_pattern").alias("by_pattern"),
        )
        .groupBy("event_date")
        .agg(*(F.count_if(cond).alias(name) for name, cond in conditions.items()))
    )
    failures = logins.filter(is_failure() & all_not_null("event_time"))
    failures_per_date = failures.groupBy(
        utc_date("event_time").alias("event_date")
    ).count()
    unflagged = F.col("count") - sum(map(F.col, conditions))
    return (
        failures_per_date.join(flagged_per_date, "event_date", "left")
        .fillna(0, list(conditions))
        .select("event_date", *conditions, unflagged.alias("unflagged"))
    )


def login_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping login warnings into one incident per run, with the next attempt's type."""
    return find_failure_incidents(LOGIN_EVENTS.load(spark, data_dir))


def account_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected brute-force logins: successes directly after at least three recent failures."""
    return detect_suspected_takeovers(LOGIN_EVENTS.load(spark, data_dir))


def top_attacked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most attacked accounts per one-hour sliding window, to prioritize protection."""
    return rank_attacked_accounts(LOGIN_EVENTS.load(spark, data_dir))


def login_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily overlap between the two login detectors, to assess whether both are needed."""
    return compare_detectors(LOGIN_EVENTS.load(spark, data_dir))
