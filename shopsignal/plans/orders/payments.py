"""Match order create events to their payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import MINUTE
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.sequences import match_followed_by
from shopsignal.streaming.patterns import WatermarkStep

# Values of the feed's event_type column, compared by exact match.
CREATE = "create"
PAY = "pay"
OTHER = "other"

# Exclusive upper bound on the time between a create and its matching payment.
DEADLINE_SECONDS = 15 * MINUTE


def is_event_type(event_type: str) -> Column:
    """Return a null-safe predicate for records with the given ``event_type``."""
    return F.col("event_type").eqNullSafe(event_type)


def filter_valid_order_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``order_id`` and ``event_time``."""
    return events.filter(all_not_null("order_id", "event_time"))


def match_payments(
    events: DataFrame, deadline_seconds: int | None = DEADLINE_SECONDS
) -> DataFrame:
    """Return one row per create, with the ``pay_time`` of the order's first subsequent payment.

    ``pay_time`` is null if no payment follows before the deadline. Records are not deduplicated,
    one payment can match several creates, and payments without an earlier create are dropped.
    """
    creates = match_followed_by(
        filter_valid_order_events(events),
        ["order_id"],
        is_event_type(CREATE),
        is_event_type(PAY),
        deadline_seconds,
    )
    return creates.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("event_time").alias("create_time"),
        F.col("follow_time").alias("pay_time"),
    )


def resolve_creates(
    step: WatermarkStep, deadline_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the creates paid or timed out in this watermark step, and the events to keep in state.

    The state holds unresolved creates and events that the watermark has not yet passed.
    """
    is_final = step.has_passed("event_time")
    creates = step.cached(
        match_payments(step.events.filter(is_final), deadline_seconds)
    )
    is_resolved = all_not_null("pay_time") | step.has_passed(
        F.col("create_time") + deadline_seconds - 1
    )
    pending = creates.filter(~is_resolved).select(
        "create_seq", "order_id", "create_time"
    )
    return creates.filter(is_resolved), union_by_name(
        to_create_events(pending), step.events.filter(~is_final)
    )


def to_create_events(creates: DataFrame) -> DataFrame:
    """Build create events from three positional columns: ``seq``, order ID and event time."""
    return creates.toDF("seq", "order_id", "event_time").withColumn(
        "event_type", F.lit(CREATE)
    )
