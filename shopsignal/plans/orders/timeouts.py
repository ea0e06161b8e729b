"""Order timeouts: each created order is either paid within 15 minutes or times out.

Both jobs write to ``outcomes`` under their output path, partitioned by label: ``label=payed`` for
paid orders and ``label=timeout`` for the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.text import format_template
from shopsignal.plans.orders.payments import (
    CREATE,
    DEADLINE_SECONDS,
    PAY,
    to_create_events,
    is_event_type,
    match_payments,
    filter_valid_order_events,
    resolve_creates,
)
from shopsignal.sources.feeds import DETECTOR_SNAPSHOT, ORDER_EVENTS
from shopsignal.sources.sinks import to_labelled_lines, read_table, overwrite_table
from shopsignal.storage import join_path, create_scratch_dir
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.patterns import Pattern, WatermarkStep, add_pattern_query
from shopsignal.streaming.replay import ReplaySource, replay

# Published output format, including the "payed" spelling. OUTCOME_TEXT takes (order ID, message).
PAID_LABEL = "payed"
PAID_MESSAGE = "order payed successfully"
TIMEOUT_LABEL = "timeout"
TIMEOUT_MESSAGE = "order time out"
OUTCOME_TEXT = "OrderResult({},{})"

# Identifies this detector's rows in a snapshot.
DETECTOR = "order"

OUTCOME_SCHEMA = (
    "create_seq bigint, order_id bigint, create_time bigint, pay_time bigint, result_msg string, "
    "label string"
)


def compute_order_outcomes(
    events: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Label each create event as paid or timed out. Any still pending at end of input time out."""
    return label_outcomes(match_payments(events, deadline_seconds))


def label_outcomes(create_events: DataFrame) -> DataFrame:
    """Add ``result_msg`` and ``label`` columns based on whether ``pay_time`` is set."""
    is_paid = all_not_null("pay_time")
    return create_events.withColumns(
        {
            "result_msg": F.when(is_paid, PAID_MESSAGE).otherwise(TIMEOUT_MESSAGE),
            "label": F.when(is_paid, PAID_LABEL).otherwise(TIMEOUT_LABEL),
        }
    )


def format_outcome_lines(outcomes: DataFrame) -> DataFrame:
    """Format outcomes as labelled text lines."""
    return to_labelled_lines(
        outcomes, format_template(OUTCOME_TEXT, "order_id", "result_msg")
    )


def snapshot_pending_creates(
    events: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Return snapshot rows for create events that are unpaid but not expired at end of input."""
    valid_events = filter_valid_order_events(events)
    max_event_time = valid_events.agg(F.max("event_time")).first()[0] or 0
    recent_events = valid_events.filter(
        F.col("event_time") > max_event_time - deadline_seconds
    )
    return (
        match_payments(recent_events, deadline_seconds)
        .filter(F.isnull("pay_time"))
        .select(
            F.lit(DETECTOR).alias("detector"),
            F.col("create_seq").alias("seq"),
            F.col("order_id").alias("entity_id"),
            F.col("create_time").alias("event_time"),
        )
    )


def backfill_order_timeout(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    deadline_seconds: int = DEADLINE_SECONDS,
) -> None:
    """Label historical create events as paid or timed out, overwriting existing output."""
    outcomes = compute_order_outcomes(
        ORDER_EVENTS.read(spark, input_path), deadline_seconds
    )
    overwrite_table(outcomes, join_path(output_path, "outcomes"), split_by=["label"])


def live_order_timeout(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    deadline_seconds: int = DEADLINE_SECONDS,
    delay_seconds: int = 0,
    snapshot_path: str | None = None,
) -> LiveJob:
    """Emit each create event's outcome once the watermark passes its payment or deadline.

    Event time advances across all orders, so an order with no further events still times out.
    Events more than ``delay_seconds`` late are dropped. If ``snapshot_path`` is set, the initial
    state is restored from the create events that a backfill left pending.
    """
    job = LiveJob(spark, checkpoint_path)
    pattern = Pattern(
        advance=lambda step: _resolve_outcomes(step, deadline_seconds),
        relevant=is_event_type(CREATE) | is_event_type(PAY),
    )
    add_pattern_query(
        job,
        [ORDER_EVENTS.read_stream(spark, input_path)],
        pattern,
        join_path(output_path, "outcomes"),
        delay_seconds=delay_seconds,
        split_by=["label"],
        pending=_restore_from_snapshot(spark, snapshot_path) if snapshot_path else None,
    )
    return job


def order_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return each create event's outcome: paid or timed out."""
    output_path = create_scratch_dir(spark, "order-timeout")
    backfill_order_timeout(spark, ORDER_EVENTS.path(data_dir), output_path)
    return read_table(spark, join_path(output_path, "outcomes"), OUTCOME_SCHEMA)


def stream_order_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order events through the streaming job in event-time order and return the outcomes."""
    replay_source = ReplaySource(ORDER_EVENTS.load(spark, data_dir), "event_time")
    output_path = replay(live_order_timeout, replay_source)
    return read_table(spark, join_path(output_path, "outcomes"), OUTCOME_SCHEMA)


def _resolve_outcomes(
    step: WatermarkStep, deadline_seconds: int
) -> tuple[DataFrame, DataFrame]:
    resolved, pending = resolve_creates(step, deadline_seconds)
    return label_outcomes(resolved), pending


def _restore_from_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    pending = DETECTOR_SNAPSHOT.read(spark, snapshot_path).filter(
        F.col("detector") == DETECTOR
    )
    return to_create_events(pending.select("seq", "entity_id", "event_time"))
