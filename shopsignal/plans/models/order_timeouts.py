"""Predict whether an order that is still unpaid after one minute will time out.

Features use only data available by the end of that minute: the order's own event counts, the
shop-wide ratio of payments to creates (which indicates outages), and the time of day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import HOUR, MINUTE
from shopsignal.operators.spans import span_columns, with_span_totals
from shopsignal.plans.models.training import (
    encode_time_of_day,
    get_last_date_start,
    log_ratio,
    train_classifier,
    with_probability,
)
from shopsignal.plans.orders.payments import (
    CREATE,
    DEADLINE_SECONDS,
    OTHER,
    PAY,
    is_event_type,
    match_payments,
    filter_valid_order_events,
)
from shopsignal.sources.feeds import ORDER_EVENTS
from shopsignal.sources.sinks import overwrite_table
from shopsignal.storage import join_path, materialize, create_scratch_dir

WAIT_SECONDS = MINUTE


def build_unpaid_order_examples(events: DataFrame) -> DataFrame:
    """Return creates unpaid after ``WAIT_SECONDS``, with event counts and a ``timed_out`` label."""
    valid_events = filter_valid_order_events(events)
    is_paid_early = F.col("pay_time") < F.col("create_time") + WAIT_SECONDS
    unpaid = match_payments(valid_events).filter(~is_paid_early.eqNullSafe(True))
    examples = materialize(
        unpaid.withColumn("timed_out", F.isnull("pay_time")), "waiting-orders"
    )

    order_columns = {"own_creates": CREATE, "own_pays": PAY, "own_others": OTHER}
    shop_columns = {"shop_creates": CREATE, "shop_pays": PAY}
    order_counts = _with_recent_event_counts(
        examples, valid_events, ["order_id"], order_columns, HOUR
    )
    shop_counts = _with_recent_event_counts(
        examples, valid_events, [], shop_columns, 10 * MINUTE
    )
    return order_counts.join(
        shop_counts.select("create_seq", *shop_columns), "create_seq"
    )


def predict_timeouts(
    events: DataFrame, model_path: str, train: bool = True
) -> DataFrame:
    """Return the label and predicted timeout ``probability`` for the last date's unpaid creates.

    If ``train`` is true, first fit and save a model on the creates whose deadline passed before
    that date. Otherwise, use the saved model.
    """
    holdout_start = get_last_date_start(filter_valid_order_events(events), "event_time")
    examples = materialize(build_unpaid_order_examples(events), "order-examples")
    if train:
        training_set = examples.filter(
            F.col("create_time") + DEADLINE_SECONDS <= holdout_start
        )
        train_classifier(training_set, _build_features(), "timed_out", model_path)
    holdout_set = examples.filter(F.col("create_time") >= holdout_start)
    scored = with_probability(holdout_set, _build_features(), model_path)
    return scored.select("create_seq", "order_id", "timed_out", "probability")


def score_waiting_orders(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    *,
    train: bool = True
) -> None:
    """Write timeout probabilities for the last date's unpaid orders to ``predictions``."""
    predictions = predict_timeouts(
        ORDER_EVENTS.read(spark, input_path), model_path, train
    )
    overwrite_table(predictions, join_path(output_path, "predictions"))


def order_timeout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the timeout probability of the last date's orders still unpaid after one minute."""
    model_path = create_scratch_dir(spark, "order-model")
    return predict_timeouts(ORDER_EVENTS.load(spark, data_dir), model_path)


def _with_recent_event_counts(
    creates: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_types: Mapping[str, str],
    lookback_seconds: int,
) -> DataFrame:
    """Count events by type from ``lookback_seconds`` before each create to the end of its wait."""
    event_time = F.col("event_time")
    create_time_span = span_columns(
        event_time - (WAIT_SECONDS - 1), event_time + lookback_seconds
    )
    counts = events.groupBy(*keys, *create_time_span).agg(
        *(
            F.count_if(is_event_type(event_type)).alias(name)
            for name, event_type in event_types.items()
        )
    )
    return with_span_totals(
        creates, "create_time", counts, keys, list(event_types)
    ).drop("latest_start")


def _build_features() -> list[Column]:
    return [
        F.col("own_others") > 0,
        F.col("own_pays") > 0,
        F.col("own_pays") >= F.col("own_creates"),
        F.log1p("own_creates"),
        log_ratio("shop_pays", "shop_creates"),
        F.least(log_ratio("shop_pays", "shop_creates") + 1, F.lit(0)),
        *encode_time_of_day("create_time"),
    ]
