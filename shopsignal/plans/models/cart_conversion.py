"""Predict whether a cart converts to a purchase within an hour.

Features use only the activity of the cart's user, item and category on prior days,
which prevents data leakage from later events.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import DAY, floor_div
from shopsignal.plans.models.training import (
    get_last_date_start,
    log_ratio,
    train_classifier,
    with_probability,
)
from shopsignal.plans.shoppers.actions import ACTION_COUNTS, action_counts
from shopsignal.plans.shoppers.journeys import (
    CART_DEADLINE_SECONDS,
    compute_cart_outcomes,
)
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.sources.sinks import overwrite_table
from shopsignal.storage import join_path, materialize, create_scratch_dir

_ENTITY_COLUMNS = ("user_id", "item_id", "category_id")

# Smoothing pseudo-count: with this many carts, the observed rate and the prior get equal weight.
_SMOOTHING_CARTS = 4


def cart_examples(events: DataFrame) -> DataFrame:
    """Return each cart with its ``bought`` label and prior user, item and category action counts."""
    actions = events.filter(all_not_null("user_id", "item_id", "event_time"))
    carts = compute_cart_outcomes(actions, carry=["category_id"]).withColumns(
        {"bought": all_not_null("buy_time"), "day": floor_div("cart_time", DAY)}
    )
    histories = materialize(_count_prior_actions(actions.distinct()), "cart-histories")
    for entity_index, entity_column in enumerate(_ENTITY_COLUMNS):
        counts = (
            F.col(name).alias(f"{entity_column}_{name}") for name in ACTION_COUNTS
        )
        history = histories.filter(F.col("subject") == entity_index)
        history = history.select(F.col("id").alias(entity_column), "day", *counts)
        carts = carts.join(history, [entity_column, "day"], "left")
    return carts


def predict_conversions(
    events: DataFrame, model_path: str, train: bool = True
) -> DataFrame:
    """Return the last date's carts with their actual outcome and predicted conversion ``probability``.

    If ``train`` is true, first fit the model on carts whose conversion window closed before that
    date and save it. Otherwise, use the saved model.
    """
    holdout_start = get_last_date_start(
        events.filter(all_not_null("user_id", "item_id")), "event_time"
    )
    examples = materialize(cart_examples(events), "cart-examples")
    if train:
        training_set = examples.filter(
            F.col("cart_time") + CART_DEADLINE_SECONDS <= holdout_start
        )
        train_classifier(training_set, _build_features(), "bought", model_path)
    holdout_set = examples.filter(F.col("cart_time") >= holdout_start)
    scored = with_probability(holdout_set, _build_features(), model_path)
    return scored.select("cart_seq", "user_id", "item_id", "bought", "probability")


def score_carts(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    *,
    train: bool = True,
) -> None:
    """Write the conversion probability of each cart from the last date to ``predictions``."""
    predictions = predict_conversions(
        BEHAVIOR_EVENTS.read(spark, input_path), model_path, train
    )
    overwrite_table(predictions, join_path(output_path, "predictions"))


def cart_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the one-hour conversion probability of each cart from the last date."""
    model_path = create_scratch_dir(spark, "cart-model")
    return predict_conversions(BEHAVIOR_EVENTS.load(spark, data_dir), model_path)


def _count_prior_actions(actions: DataFrame) -> DataFrame:
    """Count each entity's actions over all prior days, for each day on which it has a cart."""
    entities = F.posexplode(F.array(*_ENTITY_COLUMNS)).alias("subject", "id")
    daily_counts = (
        actions.select(entities, floor_div("event_time", DAY).alias("day"), "behavior")
        .groupBy("subject", "id", "day")
        .agg(*(count.alias(name) for name, count in action_counts().items()))
    )
    entity_window = Window.partitionBy("subject", "id").orderBy("day")
    prior_days_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {name: F.sum(name).over(prior_days_window) for name in ACTION_COUNTS}
    return daily_counts.withColumns({"has_cart": F.col("carts") > 0, **totals}).filter(
        "has_cart"
    )


def _build_features() -> list[Column]:
    features = []
    for entity_column in _ENTITY_COLUMNS:
        views, carts, favs, buys = (
            F.col(f"{entity_column}_{name}") for name in ACTION_COUNTS
        )
        smoothed_carts = carts + _SMOOTHING_CARTS
        # Together, these two features let the model shrink small-sample rates towards the mean.
        features += [F.least(buys, carts) / smoothed_carts, carts / smoothed_carts]
        features += [
            log_ratio(carts, views),
            log_ratio(favs, views),
            log_ratio(buys, views),
        ]
    return features
