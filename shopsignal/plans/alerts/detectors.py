"""Batch jobs that run all detectors over historical logins and orders."""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.operators.joins import union_by_name
from shopsignal.plans.logins.adjacent_failures import pattern_warnings
from shopsignal.plans.logins.repeated_failures import (
    snapshot_pending_failures,
    user_warnings,
)
from shopsignal.plans.logins.warnings import warning_lines
from shopsignal.plans.orders.payments import DEADLINE_SECONDS
from shopsignal.plans.orders.timeouts import (
    compute_order_outcomes,
    format_outcome_lines,
    snapshot_pending_creates,
)
from shopsignal.sources.feeds import DETECTOR_SNAPSHOT, LOGIN_EVENTS, ORDER_EVENTS
from shopsignal.sources.sinks import (
    read_labelled_text,
    overwrite_labelled_text,
    overwrite_table,
)
from shopsignal.storage import join_path, create_scratch_dir


def alert_lines(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the results of both login detectors and the order check as labelled text lines."""
    return union_by_name(
        warning_lines(user_warnings(logins)),
        warning_lines(pattern_warnings(logins)),
        format_outcome_lines(compute_order_outcomes(orders)),
    )


def backfill_alert_lines(
    spark: SparkSession, login_path: str, order_path: str, output_path: str
) -> None:
    """Write all three detectors' results as text under ``alerts``, partitioned by label."""
    lines = alert_lines(
        LOGIN_EVENTS.read(spark, login_path), ORDER_EVENTS.read(spark, order_path)
    )
    overwrite_labelled_text(lines, join_path(output_path, "alerts"))


def store_detector_snapshot(
    spark: SparkSession,
    login_path: str,
    order_path: str,
    output_path: str,
    *,
    deadline_seconds: int = DEADLINE_SECONDS,
) -> None:
    """Write the login failures and unpaid orders pending at the end of the input to ``snapshot``.

    Pass that table as ``snapshot_path`` to bootstrap the streaming login and order jobs, which then
    resume as if they had processed the historical data themselves.
    """
    snapshot = union_by_name(
        snapshot_pending_failures(LOGIN_EVENTS.read(spark, login_path)),
        snapshot_pending_creates(
            ORDER_EVENTS.read(spark, order_path), deadline_seconds
        ),
    )
    overwrite_table(snapshot, join_path(output_path, "snapshot"))


def labelled_alert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three detectors and return the labelled text lines they write."""
    output_path = create_scratch_dir(spark, "alert-lines")
    feed_paths = LOGIN_EVENTS.path(data_dir), ORDER_EVENTS.path(data_dir)
    backfill_alert_lines(spark, *feed_paths, output_path)
    return read_labelled_text(spark, join_path(output_path, "alerts"))


def detector_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login failures and unpaid orders used to bootstrap the streaming detectors."""
    output_path = create_scratch_dir(spark, "detector-snapshot")
    feed_paths = LOGIN_EVENTS.path(data_dir), ORDER_EVENTS.path(data_dir)
    store_detector_snapshot(spark, *feed_paths, output_path)
    return DETECTOR_SNAPSHOT.read(spark, join_path(output_path, "snapshot"))
