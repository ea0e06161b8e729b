"""The effect of late-arriving hits on URL rankings under a bounded watermark delay.

The watermark advances per record, in ``seq`` order, so results do not depend on micro-batch
boundaries. A hit's watermark is the maximum event time of the hits that arrived before it, minus
the delay. The hit misses every window whose last millisecond is at or before that watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import MINUTE
from shopsignal.operators.arrival import with_arrival_clock
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.sequences import ARRIVAL_ORDER
from shopsignal.operators.spans import (
    FIRST_TICK,
    LAST_TICK,
    is_nonempty_span,
    span_columns,
    sum_overlapping_spans,
)
from shopsignal.operators.timeline import Timeline, max_before
from shopsignal.operators.windows import (
    MINUTE_BY_FIVE_SECONDS,
    SlidingWindows,
    top_n_per_window,
)
from shopsignal.plans.traffic.hot import TOP_URLS
from shopsignal.plans.traffic.requests import WATERMARK_DELAY_SECONDS, filter_valid_hits
from shopsignal.sources.feeds import ACCESS_EVENTS
from shopsignal.sources.sinks import append_batch, read_table
from shopsignal.storage import join_path, create_directory
from shopsignal.streaming.job import LiveJob, cached
from shopsignal.streaming.replay import ReplaySource, replay
from shopsignal.streaming.tables import BatchStateStore

ROUTED_HIT_SCHEMA = (
    "seq bigint, url string, event_time_ms bigint, watermark_ms bigint, windows_missed bigint, "
    "route string"
)

_HIT_COLUMNS = ["seq", "url", "event_time_ms"]


class OutOfOrderHitError(ValueError):
    """Raised when a new hit arrives after hits with a higher ``seq`` have been routed."""


def rank_as_arrived(
    hits: DataFrame,
    windows: SlidingWindows = MINUTE_BY_FIVE_SECONDS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    top: int = TOP_URLS,
) -> DataFrame:
    """Rank URLs, counting each hit only in the windows still open when it arrived."""
    # The arrival clock includes the hit's own event time, which must not close any of its windows.
    if delay_seconds < 1:
        raise ValueError("the wait for disorder must be at least a second")
    hits_with_clock = with_arrival_clock(hits.select(_HIT_COLUMNS), "event_time_ms")
    span_bounds = span_columns(
        _first_open_window(windows), windows.last_starting_by("event_time_ms")
    )
    spans = (
        hits_with_clock.withColumn(
            "watermark_ms", F.col("clock") - delay_seconds * 1000
        )
        .select("url", "copies", *span_bounds)
        .filter(is_nonempty_span())
        .groupBy("url", FIRST_TICK, LAST_TICK)
        .agg(F.sum("copies").alias("cnt"))
    )
    return top_n_per_window(
        sum_overlapping_spans(spans, ["url"], ["cnt"]), windows, "url", top
    )


def route_by_lateness(
    hits: DataFrame,
    windows: SlidingWindows = MINUTE_BY_FIVE_SECONDS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    prev_max_time_ms: int | None = None,
) -> DataFrame:
    """Deduplicate hits and add ``watermark_ms``, ``windows_missed`` and ``route`` (timely or late).

    ``prev_max_time_ms`` is the maximum event time of any hits that arrived before this batch.
    """
    max_time_ms = F.greatest("clock", F.lit(prev_max_time_ms).cast("bigint"))
    end_window_exclusive = windows.last_starting_by("event_time_ms") + 1
    first_window = windows.first_ending_after("event_time_ms")
    return (
        Timeline.of(hits.select(_HIT_COLUMNS), [], ARRIVAL_ORDER)
        .scan_distinct(clock=max_before("event_time_ms"))
        .rows.select(
            *_HIT_COLUMNS, (max_time_ms - delay_seconds * 1000).alias("watermark_ms")
        )
        .withColumn(
            "windows_missed",
            F.least(_first_open_window(windows), end_window_exclusive) - first_window,
        )
        .withColumn(
            "route", F.when(F.col("windows_missed") > 0, "late").otherwise("timely")
        )
    )


def live_late_hits(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    window_seconds: int = MINUTE,
    slide_seconds: int = 5,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> LiveJob:
    """Write streaming hits to ``route=timely``, or to ``route=late`` if they miss a window.

    Duplicates of hits routed in an earlier batch go to ``route=repeated``. Files must arrive in
    ``seq`` order because a hit's watermark depends on all preceding hits. A new hit with a ``seq``
    below the highest already processed fails the job with :class:`OutOfOrderHitError`.
    """
    job = LiveJob(spark, checkpoint_path)
    windows = SlidingWindows(window_seconds, slide_seconds)
    stream = filter_valid_hits(ACCESS_EVENTS.read_stream(spark, input_path))
    state_cols = ["seq", "event_time_ms"]
    state_store = BatchStateStore(
        join_path(checkpoint_path, "progress"), stream.select(state_cols).schema
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = state_store.before(batch.sparkSession, batch_id).filter(
            all_not_null("seq")
        )
        last_seq, prev_max_time_ms = prev_state.first() or (None, None)
        is_new = F.lit(True) if last_seq is None else F.col("seq") > last_seq
        with cached(batch) as hits:
            routed = route_by_lateness(
                hits.filter(is_new), windows, delay_seconds, prev_max_time_ms
            )
            duplicates = hits.filter(~is_new).withColumn("route", F.lit("repeated"))
            _require_already_routed(duplicates, output_path)
            append_batch(
                union_by_name(routed, duplicates),
                output_path,
                batch_id,
                split_by=["route"],
            )
            new_state = union_by_name(prev_state, hits).agg(
                *(F.max(name).alias(name) for name in state_cols)
            )
            state_store.save(new_state, batch_id)

    create_directory(spark, output_path)
    job.for_each_batch("routes", stream.select(_HIT_COLUMNS), route_batch)
    return job


def hot_urls_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the URL leaderboard as it appeared live, using the hits' arrival order."""
    return rank_as_arrived(filter_valid_hits(ACCESS_EVENTS.load(spark, data_dir)))


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay hits through the streaming job and return those that missed at least one window."""
    output_path = replay(
        live_late_hits, ReplaySource(ACCESS_EVENTS.load(spark, data_dir), "seq")
    )
    routed = read_table(spark, output_path, ROUTED_HIT_SCHEMA)
    return routed.filter(F.col("route") == "late").drop("route")


def _require_already_routed(hits: DataFrame, output_path: str) -> None:
    min_seq, max_seq = hits.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return
    routed = read_table(hits.sparkSession, output_path, "seq bigint")
    routed_in_range = routed.filter(F.col("seq").between(min_seq, max_seq))
    if unrouted := hits.join(routed_in_range, "seq", "left_anti").first():
        raise OutOfOrderHitError(
            f"the hit with seq {unrouted.seq} came after later ones were routed"
        )


def _first_open_window(windows: SlidingWindows) -> Column:
    return windows.first_ending_after(
        F.greatest("event_time_ms", F.col("watermark_ms") + 1)
    )
