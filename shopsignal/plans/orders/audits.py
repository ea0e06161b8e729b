"""Audit orders for inconsistent records and false timeouts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.operators.arrival import with_arrival_clock
from shopsignal.operators.sequences import EVENT_ORDER
from shopsignal.operators.timeline import Timeline, following
from shopsignal.plans.orders.payments import (
    CREATE,
    DEADLINE_SECONDS,
    PAY,
    is_event_type,
    filter_valid_order_events,
)
from shopsignal.sources.feeds import ORDER_EVENTS
from shopsignal.storage import materialize


def find_order_issues(
    events: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Return one row per order and ``issue``. Duplicate records and non-payment are not issues."""

    def first_event_time(event_type: str) -> Column:
        return F.min(F.when(is_event_type(event_type), F.col("event_time")))

    orders = (
        _filter_creates_and_payments(events)
        .select("order_id", "event_type", "event_time")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count_if(is_event_type(CREATE)).alias("creates"),
            F.count_if(is_event_type(PAY)).alias("pays"),
            (first_event_time(PAY) - first_event_time(CREATE)).alias("wait"),
        )
    )
    checks = {
        "pay_without_create": F.col("creates") == 0,
        "pay_before_create": F.col("wait") < 0,
        "pay_after_timeout": F.col("wait") >= deadline_seconds,
        "repeated_create": F.col("creates") > 1,
        "repeated_pay": F.col("pays") > 1,
    }
    issue = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    order_issues = orders.select("order_id", issue.alias("issue"), "creates", "pays")
    return order_issues.filter(all_not_null("issue"))


def find_false_timeouts(
    events: DataFrame, deadline_seconds: int = DEADLINE_SECONDS, delay_seconds: int = 0
) -> DataFrame:
    """Find creates that were paid in time but time out in a streaming job that drops late events.

    An event's lag is how far it is behind the maximum event time that arrived before it. The event
    is late if its lag exceeds ``delay_seconds``.
    """
    with_clock = with_arrival_clock(filter_valid_order_events(events), "event_time")
    lag = F.col("clock") - F.col("event_time")
    with_lag = (
        _filter_creates_and_payments(with_clock)
        .withColumn("lag", lag)
        .drop("clock", "copies")
    )
    is_on_time = F.col("lag") <= delay_seconds
    creates = (
        Timeline.of(materialize(with_lag, "order-lags"), ["order_id"], EVENT_ORDER)
        .scan(
            payment=following("event_time", "lag", where=is_event_type(PAY)),
            seen_payment=following("event_time", where=is_event_type(PAY) & is_on_time),
        )
        .rows.filter(is_event_type(CREATE) & is_on_time)
    )

    def meets_deadline(payment_col: str) -> Column:
        is_before_deadline = (
            F.col(payment_col)["event_time"] < F.col("event_time") + deadline_seconds
        )
        return is_before_deadline.eqNullSafe(True)

    return creates.filter(
        meets_deadline("payment") & ~meets_deadline("seen_payment")
    ).select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("event_time").alias("create_time"),
        F.col("payment.event_time").alias("pay_time"),
        F.col("payment.lag").alias("pay_lag_seconds"),
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with missing, repeated or mistimed events for accounting to reconcile."""
    return find_order_issues(ORDER_EVENTS.load(spark, data_dir))


def false_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that were paid in time but whose payment reached the streaming job too late."""
    return find_false_timeouts(ORDER_EVENTS.load(spark, data_dir))


def _filter_creates_and_payments(events: DataFrame) -> DataFrame:
    return filter_valid_order_events(events).filter(
        is_event_type(CREATE) | is_event_type(PAY)
    )
