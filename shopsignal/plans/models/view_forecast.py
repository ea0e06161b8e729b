"""Forecast one day of hourly views per category.

A forecast is the category's daily level times that hour's share of daily views, both weighted
towards recent days. Hourly seasonality is noisy for small categories, so it is shrunk towards the
shop-wide profile.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import (
    DAY,
    HOUR,
    floor_div,
    floor_to_multiple,
    hour_of_day,
)
from shopsignal.plans.models.training import get_last_date_start
from shopsignal.plans.shoppers.actions import VIEW, is_action
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.storage import materialize

_HOURS = range(24)

# Daily weights decay exponentially, halving every week.
_HALF_LIFE_DAYS = 7

# Weight of the shop-wide hourly prior, as a pseudo-count of category views.
_PRIOR_VIEWS = 200.0


def count_hourly_category_views(events: DataFrame) -> DataFrame:
    """Count ``views`` per category and clock hour. Duplicate records are counted."""
    views = events.filter(is_action(VIEW) & all_not_null("category_id", "event_time"))
    hour_start = floor_to_multiple("event_time", HOUR).alias("hour_start")
    return views.groupBy("category_id", hour_start).agg(F.count("*").alias("views"))


def forecast_day(hourly_views: DataFrame, day_start: int) -> DataFrame:
    """Compute a day's hourly ``forecast_views`` for every category with views before that day."""
    history = hourly_views.filter(F.col("hour_start") < day_start)
    age_days = get_last_date_start(history, "hour_start") // DAY - floor_div(
        "hour_start", DAY
    )
    history = history.withColumn("weight", F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    weighted_days = history.agg(F.sum_distinct("weight")).first()[0] or 1.0

    weighted_views = F.col("views") * F.col("weight")
    hour = hour_of_day("hour_start")
    by_hour = F.array(
        *(F.sum(F.when(hour == h, weighted_views).otherwise(0)) for h in _HOURS)
    )
    shop_views = [views or 0.0 for views in history.agg(by_hour).first()[0]]
    prior = F.lit(
        [_PRIOR_VIEWS * views / (sum(shop_views) or 1.0) for views in shop_views]
    )

    share = (F.col("in_hour") + prior[F.col("hour")]) / (F.col("in_all") + _PRIOR_VIEWS)
    return (
        history.groupBy("category_id")
        .agg(F.sum(weighted_views).alias("in_all"), by_hour.alias("by_hour"))
        .select(
            "category_id", "in_all", F.posexplode("by_hour").alias("hour", "in_hour")
        )
        .select(
            "category_id",
            (F.col("hour").cast("bigint") * HOUR + day_start).alias("hour_start"),
            (F.col("in_all") / weighted_days * share).alias("forecast_views"),
        )
    )


def backtest_last_date(events: DataFrame) -> DataFrame:
    """Forecast the last date with views from earlier dates and join the actual view counts."""
    hourly_views = materialize(count_hourly_category_views(events), "hourly-views")
    forecast = forecast_day(
        hourly_views, get_last_date_start(hourly_views, "hour_start")
    )
    actual_views = F.coalesce("views", F.lit(0)).alias("actual_views")
    return forecast.join(hourly_views, ["category_id", "hour_start"], "left").select(
        "category_id", "hour_start", actual_views, "forecast_views"
    )


def category_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual views per category for every hour of the last date."""
    return backtest_last_date(BEHAVIOR_EVENTS.load(spark, data_dir))
