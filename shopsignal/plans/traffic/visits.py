"""Visit metrics: landing pages, navigation routes and dwell times.

Records that share a ``seq`` are duplicates and are counted once.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import to_seconds, utc_date
from shopsignal.operators.ranking import RANK, top_n
from shopsignal.operators.timeline import following, previous
from shopsignal.plans.traffic.requests import in_same_visit, build_page_timeline
from shopsignal.sources.feeds import ACCESS_EVENTS

_DWELL_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def aggregate_visits_by_landing_page(requests: DataFrame) -> DataFrame:
    """Aggregate visits, bounces, page requests and mean visit duration by landing page.

    A visit's duration is the sum of the gaps between its pages, so requests are aggregated directly
    by landing page without first being grouped by visit.
    """
    starts_visit = F.col("starts_visit")
    pages = (
        build_page_timeline(requests)
        .for_chained_scans()
        .scan_distinct(before=previous("event_time_ms", "seq"))
        .with_columns(
            starts_visit=~in_same_visit("before.event_time_ms", "event_time_ms")
        )
        .scan(landing=previous("url", "seq", where=starts_visit))
        .rows
    )
    landing_url = F.when(starts_visit, F.col("url")).otherwise(F.col("landing.url"))
    is_second_page = ~starts_visit & (F.col("before.seq") == F.col("landing.seq"))
    since_previous_ms = F.col("event_time_ms") - F.col("before.event_time_ms")
    gap_ms = F.when(starts_visit, 0).otherwise(since_previous_ms)
    visit_count = F.count_if(starts_visit)
    return pages.groupBy(landing_url.alias("landing_url")).agg(
        visit_count.alias("visits"),
        (visit_count - F.count_if(is_second_page)).alias("bounces"),
        F.count("*").alias("page_requests"),
        (F.sum(gap_ms) / visit_count).alias("mean_duration_ms"),
    )


def rank_routes(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Rank each date's most frequent routes of three consecutive pages within a visit."""
    page_columns = ("url", "event_time_ms")
    page_triples = (
        build_page_timeline(requests)
        .scan_distinct(first=previous(*page_columns), third=following(*page_columns))
        .rows.filter(in_same_visit("first.event_time_ms", "event_time_ms"))
        .filter(in_same_visit("event_time_ms", "third.event_time_ms"))
    )
    route_counts = page_triples.groupBy(
        utc_date(to_seconds("first.event_time_ms")).alias("event_date"),
        F.col("first.url").alias("first_url"),
        F.col("url").alias("second_url"),
        F.col("third.url").alias("third_url"),
    ).agg(F.count("*").alias("cnt"))
    url_columns = ["first_url", "second_url", "third_url"]
    ranking = top_n(route_counts, ["event_date"], [F.desc("cnt"), *url_columns], limit)
    return ranking.select("event_date", RANK, *url_columns, "cnt")


def page_steps(requests: DataFrame) -> DataFrame:
    """Return each page request's ``url``, the visit's ``next_url`` and the gap as ``dwell_ms``.

    ``next_url`` and ``dwell_ms`` are null on the last page of a visit.
    """
    pages = (
        build_page_timeline(requests)
        .scan_distinct(next=following("url", "event_time_ms"))
        .rows
    )
    visit_continues = in_same_visit("event_time_ms", "next.event_time_ms")
    return pages.select(
        "url",
        F.when(visit_continues, F.col("next.url")).alias("next_url"),
        F.when(
            visit_continues, F.col("next.event_time_ms") - F.col("event_time_ms")
        ).alias("dwell_ms"),
    )


def estimate_dwell_quantiles(
    requests: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate dwell time quantiles per page using mergeable, bounded-size sketches."""
    accuracy = math.ceil(1 / rank_error)
    quantiles = F.percentile_approx(
        "dwell_ms", list(_DWELL_QUANTILES.values()), accuracy
    )
    return (
        page_steps(requests)
        .filter(F.isnotnull("dwell_ms"))
        .groupBy("url")
        .agg(
            F.count("*").alias("dwell_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DWELL_QUANTILES)
            ),
        )
    )


def landing_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement per landing page, including bounces and mean visit duration."""
    return aggregate_visits_by_landing_page(ACCESS_EVENTS.load(spark, data_dir))


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 most frequent three-page routes for each date."""
    return rank_routes(ACCESS_EVENTS.load(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate p50, p90 and p99 dwell time for each page."""
    return estimate_dwell_quantiles(ACCESS_EVENTS.load(spark, data_dir))
