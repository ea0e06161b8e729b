"""Sliding-window streaming jobs over the typed request feed. Records are not deduplicated.

Each job uses a watermark delay of ``delay_seconds`` for out-of-order events and appends a window's
rows once, when the window closes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import HOUR, MINUTE
from shopsignal.functions.sketches import distinct_estimate
from shopsignal.operators.spans import FIRST_TICK, LAST_TICK
from shopsignal.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    count_levels,
    window_counts,
)
from shopsignal.plans.traffic.requests import WATERMARK_DELAY_SECONDS, filter_valid_hits
from shopsignal.sources.feeds import ACCESS_EVENTS
from shopsignal.sources.sinks import read_table
from shopsignal.streaming.event_time import (
    aggregate_closed_windows,
    filter_with_watermark,
)
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.replay import ReplaySource, replay
from shopsignal.streaming.summaries import (
    EVENT_TIME_COL,
    add_window_count_query,
    sum_counts,
)

URL_COUNT_SCHEMA = "url string, window_end_ms bigint, cnt bigint"
RATE_ALERT_SCHEMA = (
    "ip string, window_end_ms bigint, cnt bigint, top_url string, top_url_cnt bigint"
)
VISITOR_SCHEMA = "window_end_ms bigint, hits bigint, approx_clients bigint"


def live_url_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    window_seconds: int = MINUTE,
    slide_seconds: int = 5,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> LiveJob:
    """Count hits per URL and window in the request stream."""
    job = LiveJob(spark, checkpoint_path)
    hits = filter_valid_hits(ACCESS_EVENTS.read_stream(spark, input_path))
    windows = SlidingWindows(window_seconds, slide_seconds)
    count_hits = partial(
        window_counts,
        keys=["url"],
        time_ms=EVENT_TIME_COL,
        windows=windows,
        counts=sum_counts(),
    )
    add_window_count_query(
        job, "counts", hits, ["url"], windows, count_hits, output_path, delay_seconds
    )
    return job


def live_rate_alerts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    max_requests: int = 30,
    window_seconds: int = MINUTE,
    slide_seconds: int = 5,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> LiveJob:
    """Flag clients that exceed ``max_requests`` in a window, along with their most requested URL.

    State is keyed by client, URL and open slide, so a crawler's many URLs are spread across tasks.
    """
    job = LiveJob(spark, checkpoint_path)
    hits = filter_valid_hits(ACCESS_EVENTS.read_stream(spark, input_path)).filter(
        all_not_null("ip")
    )
    windows = SlidingWindows(window_seconds, slide_seconds)
    build_alerts = partial(_find_clients_over_limit, max_requests, windows)
    add_window_count_query(
        job,
        "alerts",
        hits,
        ["ip", "url"],
        windows,
        build_alerts,
        output_path,
        delay_seconds,
    )
    return job


def live_visitor_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    window_seconds: int = HOUR,
    slide_seconds: int = 5 * MINUTE,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> LiveJob:
    """Count site-wide hits and estimate distinct clients per window.

    Each window keeps one fixed-size sketch in state, and each task shuffles one sketch per window.
    """
    job = LiveJob(spark, checkpoint_path)
    requests = ACCESS_EVENTS.read_stream(spark, input_path)
    requests = filter_with_watermark(job, requests, "event_time_ms", delay_seconds)
    aggregates = {"hits": F.count("*"), "approx_clients": distinct_estimate("ip")}
    visitors = aggregate_closed_windows(
        requests, [], SlidingWindows(window_seconds, slide_seconds), aggregates
    )
    job.append("visitors", visitors, output_path)
    return job


def stream_url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's hit counts per URL and sliding one-minute window."""
    return read_table(
        spark,
        replay(live_url_counts, _load_request_recording(spark, data_dir)),
        URL_COUNT_SCHEMA,
    )


def stream_ip_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's throttling candidates: IPs that exceed 30 hits per minute."""
    output_path = replay(live_rate_alerts, _load_request_recording(spark, data_dir))
    return read_table(spark, output_path, RATE_ALERT_SCHEMA)


def stream_approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's hits and estimated clients per sliding one-hour window."""
    output_path = replay(live_visitor_counts, _load_request_recording(spark, data_dir))
    return read_table(spark, output_path, VISITOR_SCHEMA)


def _find_clients_over_limit(
    max_requests: int, windows: SlidingWindows, tallies: DataFrame
) -> DataFrame:
    """Return the clients that exceed ``max_requests`` in each window, with their top URL.

    Client totals are computed first, so per-URL counts are expanded only for slides in a window
    that triggers an alert.
    """
    client_totals = count_levels(tallies, ["ip"], EVENT_TIME_COL, windows, sum_counts())
    last_slide = windows.last_starting_by(windows.end_ms(LAST_TICK) - 1)
    slide = F.explode(F.sequence(FIRST_TICK, last_slide)).alias("slide")
    alert_slides = (
        client_totals.filter(F.col("cnt") > max_requests).select("ip", slide).distinct()
    )
    slide_counts = tallies.withColumn("slide", windows.last_starting_by(EVENT_TIME_COL))
    candidate_counts = slide_counts.join(alert_slides, ["ip", "slide"], "left_semi")

    url_counts = window_counts(
        candidate_counts, ["ip", "url"], EVENT_TIME_COL, windows, sum_counts()
    )
    url_sort_key = F.struct(-F.col("cnt"), "url")
    client_counts = url_counts.groupBy("ip", WINDOW_END).agg(
        F.sum("cnt").alias("cnt"),
        F.min_by("url", url_sort_key).alias("top_url"),
        F.max("cnt").alias("top_url_cnt"),
    )
    return client_counts.filter(F.col("cnt") > max_requests)


def _load_request_recording(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(ACCESS_EVENTS.load(spark, data_dir), "event_time_ms")
