"""Traffic volume and trends by URL and path prefix. Duplicate records are included in counts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import sum_if
from shopsignal.functions.epoch import (
    HOUR,
    MINUTE,
    floor_div,
    floor_to_multiple,
    to_seconds,
    utc_date,
)
from shopsignal.operators.ranking import RANK
from shopsignal.operators.spans import FIRST_TICK, span_columns, sum_overlapping_spans
from shopsignal.operators.windows import (
    MINUTE_BY_FIVE_SECONDS,
    WINDOW_END,
    SlidingWindows,
    window_counts,
)
from shopsignal.plans.traffic.hot import rank_urls
from shopsignal.plans.traffic.requests import filter_valid_hits
from shopsignal.sources.feeds import ACCESS_EVENTS, ACCESS_LINES
from shopsignal.sources.lines import (
    parse_offset_seconds,
    parse_access_lines,
    select_valid_rows,
)


def find_rank_changes(
    ranking: DataFrame, windows: SlidingWindows = MINUTE_BY_FIVE_SECONDS
) -> DataFrame:
    """Find URLs that entered, left or moved in each window's ranking since the previous window."""
    # Emit each ranked row for its own window and for the next one, which may be empty.
    exploded = ranking.withColumn("slides_ago", F.explode(F.lit([0, 1])))
    target_window_end = F.col(WINDOW_END) + F.col("slides_ago") * (
        windows.slide_seconds * 1000
    )
    change_type = (
        F.when(F.isnull("previous_rnk"), "entered")
        .when(F.isnull(RANK), "left")
        .otherwise("moved")
    )
    return (
        exploded.groupBy(target_window_end.alias(WINDOW_END), "url")
        .agg(
            F.max(F.when(F.col("slides_ago") == 1, F.col(RANK))).alias("previous_rnk"),
            F.max(F.when(F.col("slides_ago") == 0, F.col(RANK))).alias(RANK),
        )
        .filter(~F.equal_null("previous_rnk", RANK))
        .withColumn("change_type", change_type)
    )


def roll_up_paths(hits: DataFrame) -> DataFrame:
    """Count daily hits and exact distinct clients for every prefix of each requested path."""
    path = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    event_date = utc_date(to_seconds("event_time_ms")).alias("event_date")
    hits_per_client = (
        hits.filter(F.col("url").startswith("/"))
        .groupBy(event_date, path.alias("path"), "ip")
        .agg(F.count("*").alias("hits"))
        .withColumn("segments", F.array_remove(F.split("path", "/"), ""))
    )
    prefix = F.concat(
        F.lit("/"), F.array_join(F.slice("segments", 1, F.col("depth")), "/")
    )
    return (
        hits_per_client.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.size("segments")))
        )
        .groupBy(
            "event_date", prefix.alias("path_prefix"), F.col("depth").cast("bigint")
        )
        .agg(F.sum("hits").alias("hits"), F.count_distinct("ip").alias("clients"))
    )


def detect_traffic_spikes(
    hits: DataFrame, baseline_minutes: int = 60, min_hits: int = 10, factor: int = 5
) -> DataFrame:
    """Find minutes in which a URL's hits reach ``min_hits`` and ``factor`` times its trailing mean."""
    epoch_minute = floor_div("event_time_ms", MINUTE * 1000)
    hits_per_minute = hits.groupBy("url", epoch_minute.alias("minute")).count()
    minute = F.col("minute")
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    current_span = F.struct(
        *span_columns(minute, minute), count.alias("cnt"), zero.alias("before")
    )
    baseline_span = F.struct(
        *span_columns(minute + 1, minute + baseline_minutes),
        zero.alias("cnt"),
        count.alias("before"),
    )
    spans = hits_per_minute.select(
        "url", F.inline(F.array(current_span, baseline_span))
    )
    is_spike = (F.col("cnt") >= min_hits) & (
        F.col("cnt") * baseline_minutes >= F.col("before") * factor
    )
    return (
        sum_overlapping_spans(spans, ["url"], ["cnt", "before"])
        .filter(is_spike)
        .select(
            "url",
            (F.col(FIRST_TICK) * (MINUTE * 1000)).alias("minute_start_ms"),
            "cnt",
            (F.col("before") / baseline_minutes).alias("baseline"),
        )
    )


def find_heavy_hitter_urls(hits: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find each hour's heavy-hitter URLs using a fixed-size frequent-items sketch.

    Every URL with at least ``min_share`` of the hour's hits is reported, and none with less than
    half of that. Only sketches are shuffled, regardless of URL cardinality.
    """
    # Tracking n URLs keeps the error below 3 / n of total hits, here a tenth of min_share.
    max_items_tracked = math.ceil(30 / min_share)
    num_candidates = math.ceil(2 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col("url"), F.lit(num_candidates), F.lit(max_items_tracked)
    )
    return (
        hits.groupBy(
            floor_to_multiple("event_time_ms", HOUR * 1000).alias("hour_start_ms")
        )
        .agg(sketch.alias("heaviest"), F.count("*").alias("hour_hits"))
        .select(
            "hour_start_ms",
            F.inline("heaviest").alias("url", "approx_cnt"),
            "hour_hits",
        )
        .filter(F.col("approx_cnt") >= F.col("hour_hits") * (0.75 * min_share))
    )


def count_hits_by_local_and_utc_hour(access_log: DataFrame) -> DataFrame:
    """Count parsed log lines per hour, both by logged local time and by offset-adjusted UTC time."""
    utc_time_ms = (
        F.col("event_time_ms") - parse_offset_seconds(F.col("utc_offset")) * 1000
    )
    hourly_counts = access_log.groupBy(
        floor_to_multiple("event_time_ms", HOUR * 1000).alias("written"),
        floor_to_multiple(utc_time_ms, HOUR * 1000).alias("true"),
    ).count()
    hour_columns = ["written", "true"]
    return (
        hourly_counts.unpivot("count", hour_columns, "reading", "hour_start_ms")
        .groupBy("hour_start_ms")
        .agg(
            *(
                sum_if(F.col("reading") == name, "count").alias(f"{name}_hits")
                for name in hour_columns
            )
        )
    )


def url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per URL in one-minute sliding windows over the stored requests."""
    hits = filter_valid_hits(ACCESS_EVENTS.load(spark, data_dir))
    return window_counts(hits, ["url"], "event_time_ms", MINUTE_BY_FIVE_SECONDS)


def hot_url_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes between consecutive URL rankings, for displays that update incrementally."""
    return find_rank_changes(
        rank_urls(filter_valid_hits(ACCESS_EVENTS.load(spark, data_dir)))
    )


def path_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic per path prefix, including all paths under that prefix."""
    return roll_up_paths(filter_valid_hits(ACCESS_EVENTS.load(spark, data_dir)))


def url_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report minutes in which a URL has at least ten hits and five times its trailing mean."""
    return detect_traffic_spikes(filter_valid_hits(ACCESS_EVENTS.load(spark, data_dir)))


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which URLs have at least 2% of each hour's hits, without counting every URL."""
    return find_heavy_hitter_urls(
        filter_valid_hits(ACCESS_EVENTS.load(spark, data_dir))
    )


def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly hits with and without each line's UTC offset to assess the offsets' impact."""
    access_log = select_valid_rows(
        parse_access_lines(ACCESS_LINES.load(spark, data_dir))
    )
    return count_hits_by_local_and_utc_hour(access_log)
