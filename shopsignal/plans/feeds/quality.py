"""Data quality checks for the four typed feeds: null keys, unknown types, duplicates, late data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null, sum_if
from shopsignal.functions.epoch import to_seconds, utc_date
from shopsignal.operators.arrival import with_arrival_clock
from shopsignal.operators.joins import union_by_name
from shopsignal.plans.logins.attempts import FAIL, SUCCESS
from shopsignal.plans.orders.payments import CREATE, OTHER, PAY
from shopsignal.plans.shoppers.actions import ACTIONS
from shopsignal.sources.feeds import (
    ACCESS_EVENTS,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    Feed,
)

CANDIDATE_DELAYS = (0, 5, 60, 300, 3600)
HTTP_METHODS = ("GET", "POST", "HEAD", "PUT", "DELETE", "PATCH", "OPTIONS")


@dataclass(frozen=True)
class FeedExpectations:
    """Requirements for a valid feed record: a key, a known type and an event time."""

    feed: Feed
    key: str
    type_column: str
    known_types: Sequence[str]
    time_column: str = "event_time"
    millis_per_unit: int = 1000

    def time_ms(self) -> Column:
        """Return the event time in epoch milliseconds."""
        return F.col(self.time_column) * self.millis_per_unit


FEED_EXPECTATIONS = (
    FeedExpectations(BEHAVIOR_EVENTS, "item_id", "behavior", ACTIONS),
    FeedExpectations(
        ACCESS_EVENTS, "url", "http_method", HTTP_METHODS, "event_time_ms", 1
    ),
    FeedExpectations(LOGIN_EVENTS, "user_id", "event_type", (SUCCESS, FAIL)),
    FeedExpectations(ORDER_EVENTS, "order_id", "event_type", (CREATE, PAY, OTHER)),
)


def compute_daily_quality_metrics(
    records: DataFrame, expectations: FeedExpectations
) -> DataFrame:
    """Count a feed's total rows, null keys, unknown types and duplicates per date.

    A duplicate matches another record on every column except ``seq``. Records with no event time
    are grouped under a null date.
    """
    record_counts = records.groupBy(
        [name for name in records.columns if name != "seq"]
    ).count()
    has_known_type = (
        F.col(expectations.type_column).isin(*expectations.known_types).eqNullSafe(True)
    )
    return record_counts.groupBy(
        F.lit(expectations.feed.name).alias("feed"),
        utc_date(to_seconds(expectations.time_ms())).alias("event_date"),
    ).agg(
        F.sum("count").alias("total_rows"),
        sum_if(F.isnull(expectations.key), "count").alias("null_keys"),
        sum_if(~has_known_type, "count").alias("unknown_types"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
    )


def count_late_records_by_delay(
    arrivals: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count each feed's late records for each watermark delay in ``delays``, given in seconds.

    ``arrivals`` must have a ``feed``, ``seq`` and ``time_ms`` for every record.
    """
    with_clock = with_arrival_clock(arrivals, "time_ms", feeds=["feed"])
    lag_ms = F.col("clock") - F.col("time_ms")
    delay_metrics = (
        F.struct(
            F.lit(delay).cast("bigint").alias("delay_seconds"),
            F.sum("copies").alias("total_rows"),
            sum_if(lag_ms > delay * 1000, "copies").alias("late_rows"),
        )
        for delay in delays
    )
    return (
        with_clock.groupBy("feed")
        .agg(F.array(*delay_metrics).alias("per_delay"))
        .select("feed", F.inline("per_delay"))
        .withColumn("late_share", F.col("late_rows") / F.col("total_rows"))
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quality metrics per typed feed, to detect producers sending invalid records."""
    return union_by_name(
        *(
            compute_daily_quality_metrics(spec.feed.load(spark, data_dir), spec)
            for spec in FEED_EXPECTATIONS
        )
    )


def watermark_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per typed feed that would be late under each candidate watermark delay."""
    arrivals = (
        spec.feed.load(spark, data_dir)
        .filter(all_not_null(spec.time_column))
        .select(F.lit(feed_index).alias("feed"), "seq", spec.time_ms().alias("time_ms"))
        for feed_index, spec in enumerate(FEED_EXPECTATIONS)
    )
    feed_names = F.lit([spec.feed.name for spec in FEED_EXPECTATIONS])
    return count_late_records_by_delay(union_by_name(*arrivals)).withColumn(
        "feed", feed_names[F.col("feed")]
    )
