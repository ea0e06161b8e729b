"""Unsupervised detection of crawlers and request-flooding bots.

Nearly all clients are human, so the client population serves as the baseline. Each signal's median
and standard deviation are estimated from quantiles, which are robust to a few extreme outliers. A
client's anomaly score is the Euclidean norm of its positive z-scores across all signals.
"""

from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import MINUTE, floor_div
from shopsignal.plans.traffic.hot import rank_urls
from shopsignal.plans.traffic.requests import is_asset, filter_valid_hits
from shopsignal.sources.feeds import ACCESS_EVENTS
from shopsignal.storage import materialize

ROBOT_SCORE_THRESHOLD = 6.0

_ANONYMOUS = "-"
_UPPER_QUANTILE = 0.9

# Signals are log-scaled. This floor stops low variance from inflating small differences.
_MIN_SPREAD = 0.4


def client_profiles(requests: DataFrame) -> DataFrame:
    """Aggregate hit counts, peak rate, active minutes and signed-in users per client IP."""
    minute = floor_div("event_time_ms", MINUTE * 1000).alias("minute")
    activity = (
        filter_valid_hits(requests)
        .filter(all_not_null("ip"))
        .select("seq", "ip", minute, is_asset().alias("is_asset"))
        .distinct()
        .groupBy("ip", "minute")
        .agg(F.count("*").alias("hits"), F.count_if("is_asset").alias("asset_hits"))
        .groupBy("ip")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("asset_hits").alias("asset_hits"),
            F.max("hits").alias("peak_minute_hits"),
            F.count("*").alias("active_minutes"),
        )
    )
    signed_in = requests.filter(F.col("user_name") != _ANONYMOUS).groupBy("ip")
    user_counts = signed_in.agg(F.count_distinct("user_name").alias("signed_in_users"))
    return activity.join(user_counts, "ip", "left").fillna(0, "signed_in_users")


def score_clients(
    requests: DataFrame, threshold: float = ROBOT_SCORE_THRESHOLD
) -> DataFrame:
    """Return client profiles with ``robot_score`` and ``is_robot`` (score >= ``threshold``)."""
    profiles = materialize(client_profiles(requests), "client-profiles")
    signals = _build_signals()
    quantiles = (
        F.percentile_approx(s, [0.5, _UPPER_QUANTILE], accuracy=1_000) for s in signals
    )
    baselines = profiles.agg(*quantiles).first()
    z_scores = (
        _scaled_excess(s, *(baseline or (0.0, 0.0)))
        for s, baseline in zip(signals, baselines)
    )
    scored = profiles.withColumn("robot_score", reduce(F.hypot, z_scores))
    return scored.withColumn("is_robot", F.col("robot_score") >= threshold)


def exclude_robots(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop requests from clients that :func:`score_clients` flagged as robots."""
    return requests.join(scores.filter("is_robot").select("ip"), "ip", "left_anti")


def robot_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client for signs of crawling or request flooding."""
    return score_clients(ACCESS_EVENTS.load(spark, data_dir))


def hot_urls_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank URLs by request count, excluding robot traffic."""
    requests = ACCESS_EVENTS.load(spark, data_dir)
    return rank_urls(
        filter_valid_hits(exclude_robots(requests, score_clients(requests)))
    )


def _build_signals() -> list[Column]:
    """Return the log-scaled peak request rate, page-to-asset ratio and active minutes per user."""
    page_hits = F.col("hits") - F.col("asset_hits")
    return [
        F.log1p("peak_minute_hits"),
        F.log1p(page_hits / (F.col("asset_hits") + 1)),
        F.log1p(F.col("active_minutes") / (F.col("signed_in_users") + 1)),
    ]


def _scaled_excess(signal: Column, median: float, upper_quantile: float) -> Column:
    spread = max(
        (upper_quantile - median) / NormalDist().inv_cdf(_UPPER_QUANTILE), _MIN_SPREAD
    )
    return F.greatest((signal - median) / spread, F.lit(0.0))
