"""Shopper activity by date and category, and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import utc_date
from shopsignal.functions.sketches import distinct_sketch, merged_estimate
from shopsignal.plans.shoppers.actions import (
    ACTION_COUNTS,
    VIEW,
    action_counts,
    is_action,
)
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.sources.sinks import read_table, overwrite_partitions
from shopsignal.storage import create_scratch_dir

VIEWER_SUMMARY_SCHEMA = "category_id int, event_date date, views bigint, viewers binary"

_GRAINS = {
    "date_category": ["event_date", "category_id"],
    "date": ["event_date"],
    "category": ["category_id"],
    "total": [],
}


def roll_up_actions(events: DataFrame) -> DataFrame:
    """Count actions and exact distinct users by date and category, by each alone, and overall.

    ``grain`` holds the aggregation level, distinguishing subtotals from rows with a null category.
    """
    user_counts = (
        events.filter(all_not_null("event_time"))
        .groupBy(utc_date("event_time").alias("event_date"), "category_id", "user_id")
        .agg(*(count.alias(name) for name, count in action_counts().items()))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ACTION_COUNTS]
    grain = F.lit(list(_GRAINS))[
        F.grouping("event_date") * 2 + F.grouping("category_id")
    ]
    grouping_sets = [[*columns, "user_id"] for columns in _GRAINS.values()]
    return (
        user_counts.groupingSets(grouping_sets, "event_date", "category_id", "user_id")
        .agg(grain.alias("grain"), *sum_exprs)
        .groupBy("grain", "event_date", "category_id")
        .agg(
            *sum_exprs,
            F.count("user_id").alias("active_users"),
            F.count_if(all_not_null("user_id") & (F.col("buys") > 0)).alias("buyers"),
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for user cohorts defined by first active date."""
    active_days = (
        events.filter(all_not_null("user_id", "event_time"))
        .select("user_id", utc_date("event_time").alias("event_date"))
        .distinct()
    )
    # In both windows, each partition holds at most one row per calendar day.
    cohort_date = F.min("event_date").over(Window.partitionBy("user_id"))
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    day_offset = (
        F.datediff("event_date", "cohort_date").cast("bigint").alias("day_offset")
    )
    return (
        active_days.withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", day_offset)
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_date",
            "day_offset",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def build_daily_viewer_sketches(events: DataFrame) -> DataFrame:
    """Compute the view count and a fixed-size distinct-viewer sketch per category and date."""
    return (
        events.filter(
            is_action(VIEW) & all_not_null("user_id", "category_id", "event_time")
        )
        .groupBy("category_id", utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("views"), distinct_sketch("user_id").alias("viewers"))
    )


def estimate_viewers_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return views and estimated distinct viewers per category over an inclusive date range."""
    return (
        summaries.filter(F.col("event_date").between(start_date, end_date))
        .groupBy("category_id")
        .agg(
            F.sum("views").alias("views"),
            merged_estimate("viewers").alias("approx_viewers"),
        )
    )


def estimate_rolling_viewers(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct viewers per category for each date and the ``days`` days ending on it."""
    is_window_end = F.col("age") == 0
    return (
        summaries.withColumn("age", F.explode(F.lit(list(range(days)))))
        .groupBy("category_id", F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.sum(F.when(is_window_end, F.col("views"))).alias("views"),
            merged_estimate(F.when(is_window_end, F.col("viewers"))).alias(
                "approx_viewers_1d"
            ),
            merged_estimate("viewers").alias(f"approx_viewers_{days}d"),
        )
        .filter(all_not_null("views"))
    )


def store_viewer_summaries(
    spark: SparkSession, input_path: str, output_path: str, delivery: str
) -> None:
    """Write viewer summaries for one delivery. A rerun overwrites only that delivery's partitions.

    Readers sum views and merge sketches across all deliveries, so late records are included.
    """
    summaries = build_daily_viewer_sketches(BEHAVIOR_EVENTS.read(spark, input_path))
    output_df = summaries.withColumn("delivery", F.lit(delivery)).hint(
        "rebalance", "event_date"
    )
    overwrite_partitions(output_df, output_path, ["event_date", "delivery"])


def behavior_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return action, active user and buyer counts at each date and category grain."""
    return roll_up_actions(BEHAVIOR_EVENTS.load(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention curves: the share of each daily cohort that is active on later days."""
    return compute_cohort_retention(BEHAVIOR_EVENTS.load(spark, data_dir))


def approx_rolling_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries and use them to estimate daily and seven-day viewers per category."""
    path = create_scratch_dir(spark, "viewer-summaries")
    store_viewer_summaries(
        spark, BEHAVIOR_EVENTS.path(data_dir), path, delivery="history"
    )
    return estimate_rolling_viewers(read_table(spark, path, VIEWER_SUMMARY_SCHEMA))
