"""Additional item popularity metrics from typed behavior events. Events are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import HOUR
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.ranking import RANK, top_n_by_count
from shopsignal.operators.sequences import with_run_id
from shopsignal.operators.spans import (
    FIRST_TICK,
    LAST_TICK,
    span_columns,
    sum_overlapping_spans,
)
from shopsignal.operators.windows import (
    HOUR_BY_FIVE_MINUTES,
    WINDOW_END,
    SlidingWindows,
    count_levels,
    distinct_member_spans,
    top_n_per_window,
    window_counts,
)
from shopsignal.plans.items.hot import TOP_ITEMS, rank_items
from shopsignal.plans.shoppers.actions import (
    action_counts,
    filter_item_actions,
    filter_item_views,
)
from shopsignal.sources.feeds import BEHAVIOR_EVENTS

HOURLY_WINDOWS = SlidingWindows(HOUR, HOUR)


def rank_within_categories(views: DataFrame, top: int = TOP_ITEMS) -> DataFrame:
    """Return the most viewed items per category and one-hour tumbling window.

    Each view counts toward the category recorded on that event.
    """
    hour_end = HOURLY_WINDOWS.end_ms(
        HOURLY_WINDOWS.last_starting_by("event_time_ms")
    ).alias(WINDOW_END)
    categorized_views = views.filter(all_not_null("category_id"))
    counts = categorized_views.groupBy(hour_end, "category_id", "item_id").agg(
        F.count("*").alias("cnt")
    )
    return top_n_by_count(counts, [WINDOW_END, "category_id"], "item_id", top)


def rank_by_viewers(
    views: DataFrame,
    windows: SlidingWindows = HOUR_BY_FIVE_MINUTES,
    top: int = TOP_ITEMS,
) -> DataFrame:
    """Rank items per window by distinct viewers, so page reloads cannot inflate the ranking."""
    signed_in_views = views.filter(all_not_null("user_id"))
    viewer_spans = distinct_member_spans(
        signed_in_views,
        ["item_id"],
        "user_id",
        "event_time_ms",
        windows,
        count_as="viewers",
    )
    view_spans = signed_in_views.groupBy(
        "item_id", *windows.holding("event_time_ms")
    ).agg(F.count("*").alias("views"))
    span_counts = sum_overlapping_spans(
        union_by_name(viewer_spans, view_spans), ["item_id"], ["viewers", "views"]
    )
    return top_n_per_window(span_counts, windows, "item_id", top, by="viewers")


def rank_by_growth(
    views: DataFrame,
    windows: SlidingWindows = HOUR_BY_FIVE_MINUTES,
    top: int = TOP_ITEMS,
) -> DataFrame:
    """Rank items per window by their increase in views over the previous non-overlapping window."""
    slides_per_window, remainder = divmod(windows.size_seconds, windows.slide_seconds)
    if remainder:
        raise ValueError(f"no window ends where another begins: {windows}")
    view_counts = views.groupBy("item_id", *windows.holding("event_time_ms")).count()

    # Emit each count twice: as cnt in its own windows, and as previous_cnt one window length later.
    def build_span(
        offset: int, current_count: Column, previous_count: Column
    ) -> Column:
        bounds = span_columns(F.col(FIRST_TICK) + offset, F.col(LAST_TICK) + offset)
        return F.struct(
            *bounds, current_count.alias("cnt"), previous_count.alias("previous_cnt")
        )

    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    spans = F.inline(
        F.array(build_span(0, count, zero), build_span(slides_per_window, zero, count))
    )
    span_counts = sum_overlapping_spans(
        view_counts.select("item_id", spans), ["item_id"], ["cnt", "previous_cnt"]
    )
    gains = span_counts.withColumn("gain", F.col("cnt") - F.col("previous_cnt")).filter(
        "gain > 0"
    )
    return top_n_per_window(gains, windows, "item_id", top, by="gain")


def find_ranking_streaks(
    ranking: DataFrame, windows: SlidingWindows = HOUR_BY_FIVE_MINUTES
) -> DataFrame:
    """Return one row per run of consecutive windows in which an item appears in ``ranking``."""
    return (
        with_run_id(ranking, ["item_id"], WINDOW_END, step=windows.slide_seconds * 1000)
        .groupBy("item_id", "run")
        .agg(
            F.min(WINDOW_END).alias("first_window_end_ms"),
            F.max(WINDOW_END).alias("last_window_end_ms"),
            F.count("*").alias("window_count"),
            F.min(RANK).alias("best_rnk"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("run")
    )


def rank_with_conversion_metrics(
    actions: DataFrame,
    windows: SlidingWindows = HOUR_BY_FIVE_MINUTES,
    top: int = TOP_ITEMS,
) -> DataFrame:
    """Return the most viewed items per window with action counts, view share and conversion rate."""
    count_exprs = action_counts()
    span_counts = count_levels(
        actions, ["item_id"], "event_time_ms", windows, count_exprs
    )
    ranking = top_n_per_window(
        span_counts.filter("views > 0"), windows, "item_id", top, by="views"
    )
    total_views = window_counts(
        actions, [], "event_time_ms", windows, {"all_views": count_exprs["views"]}
    )
    return ranking.join(total_views, WINDOW_END).select(
        *ranking.columns,
        (F.col("views") / F.col("all_views")).alias("view_share"),
        (F.col("buys") / F.col("views")).alias("buys_per_view"),
    )


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item views from the typed behavior events, the input to the item rankings."""
    views = filter_item_views(BEHAVIOR_EVENTS.load(spark, data_dir))
    return views.select("seq", "user_id", "item_id", "category_id", "event_time_ms")


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unranked view counts per item and one-hour sliding window, for use in dashboards."""
    views = page_views(spark, data_dir)
    return window_counts(views, ["item_id"], "event_time_ms", HOUR_BY_FIVE_MINUTES)


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category and one-hour tumbling window."""
    return rank_within_categories(page_views(spark, data_dir))


def hot_items_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the most distinct viewers per one-hour sliding window."""
    return rank_by_viewers(page_views(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by view growth per one-hour window, to detect trends early."""
    return rank_by_growth(page_views(spark, data_dir))


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long items stay ranked, to distinguish sustained popularity from short spikes."""
    return find_ranking_streaks(rank_items(page_views(spark, data_dir)))


def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion metrics for the three most viewed items per one-hour sliding window."""
    return rank_with_conversion_metrics(
        filter_item_actions(BEHAVIOR_EVENTS.load(spark, data_dir))
    )
