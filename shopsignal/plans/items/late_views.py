"""Late-arriving item views: find the ranking errors they cause and update stored rankings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import isin_integers, all_not_null
from shopsignal.functions.epoch import HOUR, MINUTE, floor_div, to_millis
from shopsignal.operators.arrival import with_arrival_clock
from shopsignal.operators.ranking import RANK
from shopsignal.operators.spans import (
    FIRST_TICK,
    LAST_TICK,
    is_nonempty_span,
    span_columns,
    sum_overlapping_spans,
)
from shopsignal.operators.windows import (
    HOUR_BY_FIVE_MINUTES,
    WINDOW_END,
    SlidingWindows,
    explode_windows,
    top_n_per_window,
)
from shopsignal.plans.items.hot import RANKING_SCHEMA, TOP_ITEMS
from shopsignal.plans.shoppers.actions import VIEW, is_action, filter_item_views
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.sources.sinks import read_table, overwrite_partitions, overwrite_table
from shopsignal.storage import join_path, create_scratch_dir
from shopsignal.streaming.replay import build_batch_filters
from shopsignal.streaming.tables import UpsertTable

_VERSIONS = ("live", "final")
_COUNTS_SCHEMA = (
    "item_id bigint, first_tick bigint, last_tick bigint, cnt bigint, epoch_hour bigint, "
    "epoch_day bigint, delivery string"
)


def find_live_ranking_errors(
    events: DataFrame,
    windows: SlidingWindows = HOUR_BY_FIVE_MINUTES,
    top: int = TOP_ITEMS,
) -> DataFrame:
    """Return the ranks where the live ranking differs from the final ranking over all views.

    The live ranking has no watermark delay: a view counts in a window only if no previously
    received event, of any type, has an event time at or after the window end.
    """
    timestamped_events = events.filter(all_not_null("event_time")).select(
        "seq",
        F.when(is_action(VIEW), F.col("item_id")).alias("item_id"),
        to_millis("event_time").alias("time_ms"),
    )
    views = with_arrival_clock(timestamped_events, "time_ms").filter(
        all_not_null("item_id")
    )
    first_open_tick = windows.first_ending_after("clock").alias("first_open")
    view_counts = views.groupBy(
        "item_id", *windows.holding("time_ms"), first_open_tick
    ).agg(F.sum("copies").alias("final"))

    # The final ranking counts a view in all its windows; the live ranking only in those still open.
    last_closed_tick = F.least(F.col("first_open") - 1, LAST_TICK)
    closed_span = F.struct(
        *span_columns(FIRST_TICK, last_closed_tick),
        F.lit(0).cast("bigint").alias("live"),
    )
    open_span = F.struct(
        *span_columns("first_open", LAST_TICK), F.col("final").alias("live")
    )
    spans = view_counts.select(
        "item_id", "final", F.inline(F.array(closed_span, open_span))
    )
    span_counts = (
        sum_overlapping_spans(spans.filter(is_nonempty_span()), ["item_id"], _VERSIONS)
        .unpivot(["item_id", FIRST_TICK, LAST_TICK], _VERSIONS, "version", "cnt")
        .filter("cnt > 0")
    )
    rankings = top_n_per_window(
        span_counts, windows, "item_id", top, within=["version"]
    )

    pivoted = rankings.groupBy(WINDOW_END, RANK).agg(
        *(
            F.max(F.when(F.col("version") == version, F.col(name))).alias(
                f"{version}_{name}"
            )
            for version in _VERSIONS
            for name in ("item_id", "cnt")
        )
    )
    same_item = F.equal_null("live_item_id", "final_item_id")
    return pivoted.filter(~(same_item & F.equal_null("live_cnt", "final_cnt")))


class IncrementalRanking:
    """A stored hot-item ranking, updated incrementally from deliveries (named batches of events).

    View counts are partitioned by delivery and summed on read, so merges are idempotent and safe
    to retry after a partial failure. Only the windows affected by a delivery are upserted, using
    the stored counts for the surrounding hours. Concurrent merges are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: SlidingWindows = HOUR_BY_FIVE_MINUTES,
        top: int = TOP_ITEMS,
    ):
        self._spark = spark
        self._windows = windows
        self._top = top
        self._counts_path = join_path(path, "counts")
        self._places = UpsertTable(
            join_path(path, "ranking"),
            f"{RANKING_SCHEMA}, revision bigint",
            _get_latest_revisions,
        )

    def merge(self, delivery: str, events: DataFrame) -> None:
        """Deduplicate the events of one ``seq`` range and merge them into the ranking."""
        self._store_counts(delivery, events)
        revision = self._places.batches_applied(self._spark)
        updates = self._rank_windows_touched_by(delivery)
        self._places.upsert(
            updates.withColumn("revision", F.lit(revision).cast("bigint")), revision
        )

    def read(self) -> DataFrame:
        """Return the current ranking."""
        return self._places.read(self._spark).drop("revision")

    def _store_counts(self, delivery: str, events: DataFrame) -> None:
        views = (
            filter_item_views(events)
            .select("seq", "item_id", "event_time_ms")
            .distinct()
        )
        epoch_hour = floor_div("event_time_ms", HOUR * 1000).alias("epoch_hour")
        counts = (
            views.groupBy(
                epoch_hour, "item_id", *self._windows.holding("event_time_ms")
            )
            .agg(F.count("*").alias("cnt"))
            .withColumns(
                {"epoch_day": floor_div("epoch_hour", 24), "delivery": F.lit(delivery)}
            )
        )
        rebalanced = counts.hint("rebalance", "epoch_day")
        overwrite_partitions(rebalanced, self._counts_path, ["epoch_day", "delivery"])

    def _rank_windows_touched_by(self, delivery: str) -> DataFrame:
        windows = self._windows
        counts = read_table(self._spark, self._counts_path, _COUNTS_SCHEMA)
        delivery_counts = counts.filter(F.col("delivery") == delivery)

        # Collects at most one row per hour. Filtering on literals enables partition pruning.
        hours = [
            row.epoch_hour
            for row in delivery_counts.select("epoch_hour").distinct().collect()
        ]
        window_hours = math.ceil(windows.size_seconds / HOUR)
        nearby_hours = {
            hour + offset
            for hour in hours
            for offset in range(-window_hours, window_hours + 1)
        }
        nearby_counts = counts.filter(
            isin_integers("epoch_day", {hour // 24 for hour in nearby_hours})
            & isin_integers("epoch_hour", nearby_hours)
        )

        spans = nearby_counts.groupBy("item_id", FIRST_TICK, LAST_TICK).agg(
            F.sum("cnt").alias("cnt")
        )
        span_counts = sum_overlapping_spans(spans, ["item_id"], ["cnt"])
        ranking = top_n_per_window(span_counts, windows, "item_id", self._top)
        affected_windows = explode_windows(
            delivery_counts.select(FIRST_TICK, LAST_TICK).distinct(), windows
        )
        return ranking.join(affected_windows, WINDOW_END, "left_semi")


def _get_latest_revisions(places: DataFrame) -> DataFrame:
    # Counts only increase, so a revised window never loses a rank and no deletes are needed.
    latest_values = (
        F.max_by(name, "revision").alias(name)
        for name in ("item_id", "cnt", "revision")
    )
    return places.groupBy(WINDOW_END, RANK).agg(*latest_values)


def merge_hot_items_delivery(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    delivery: str,
    *,
    top: int = TOP_ITEMS,
    window_seconds: int = HOUR,
    slide_seconds: int = 5 * MINUTE,
) -> None:
    """Merge one named delivery of behavior events into the stored hot-item ranking."""
    ranking = IncrementalRanking(
        spark, output_path, SlidingWindows(window_seconds, slide_seconds), top
    )
    ranking.merge(delivery, BEHAVIOR_EVENTS.read(spark, input_path))


def export_stored_ranking(
    spark: SparkSession, table_path: str, output_path: str
) -> None:
    """Export the merged hot-item ranking to ``hot_items``, a plain table that any tool can read."""
    overwrite_table(
        IncrementalRanking(spark, table_path).read(),
        join_path(output_path, "hot_items"),
    )


def hot_items_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the behavior events one delivery at a time and return the stored hot-item ranking."""
    events = BEHAVIOR_EVENTS.load(spark, data_dir)
    ranking = IncrementalRanking(spark, create_scratch_dir(spark, "stored-ranking"))
    for batch_index, batch_filter in enumerate(
        build_batch_filters(events, "seq", count=3)
    ):
        ranking.merge(f"part-{batch_index}", events.filter(batch_filter))
    return ranking.read()


def hot_items_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published and corrected values of item ranks affected by late views."""
    return find_live_ranking_errors(BEHAVIOR_EVENTS.load(spark, data_dir))
