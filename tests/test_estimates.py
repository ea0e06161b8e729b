"""Tests for sketch error bounds on inputs too large for the sketches to represent exactly."""

import pytest
from pyspark.sql import functions as F

from shopsignal.functions.sketches import distinct_sketch, merged_estimate
from shopsignal.plans.traffic.visits import estimate_dwell_quantiles
from shopsignal.plans.traffic.volume import find_heavy_hitter_urls

NUM_ROWS = 200_000


def test_finds_heavy_hitter_urls_in_long_tail_traffic(spark):
    url_expr = """
    CASE WHEN id % 1000 < 20 THEN '/steady' WHEN id % 1000 < 29 THEN '/too-light'
         WHEN id > 195800 THEN '/sudden' ELSE concat('/', id) END AS url
    """
    hits_df = spark.range(NUM_ROWS, numPartitions=7).selectExpr(
        "id AS event_time_ms", url_expr
    )
    exact_counts = dict(
        hits_df.groupBy("url")
        .count()
        .filter(F.col("count") >= NUM_ROWS * 0.02)
        .collect()
    )
    assert exact_counts.keys() == {"/steady", "/sudden"}
    approx_counts = dict(
        find_heavy_hitter_urls(hits_df).select("url", "approx_cnt").collect()
    )
    assert approx_counts == pytest.approx(exact_counts, abs=NUM_ROWS * 0.002)


def test_merged_sketches_count_shared_values_once(spark):
    daily_df = (
        spark.range(NUM_ROWS)
        .groupBy(F.col("id") % 7)
        .agg(distinct_sketch(F.col("id") % 90_000))
    )
    estimate = daily_df.toDF("day", "sketch").agg(merged_estimate("sketch")).first()[0]
    assert estimate == pytest.approx(90_000, rel=0.03)


def test_dwell_quantiles_within_tolerance_for_high_traffic_page(spark):
    # Request n occurs n ms after the previous one, so the dwell times are 1, 2, 3, ...
    requests_df = spark.range(NUM_ROWS + 1).selectExpr(
        "id AS seq",
        "'client' AS ip",
        "id * (id + 1) DIV 2 AS event_time_ms",
        "'/' AS url",
    )
    _, count, *quantiles = estimate_dwell_quantiles(requests_df).first()
    assert count == NUM_ROWS
    assert quantiles == pytest.approx(
        [NUM_ROWS * q for q in (0.5, 0.9, 0.99)], abs=NUM_ROWS * 0.001
    )
