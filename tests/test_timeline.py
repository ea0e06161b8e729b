"""Test ordered scans against a pure Python reference implementation."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignal.operators import slicing
from shopsignal.operators.timeline import (
    Timeline,
    following,
    max_before,
    previous,
    sum_before,
)
from tests.helpers import to_row_multiset, create_df

SCHEMA = "seq bigint, key string, time bigint, value bigint"
EVENTS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "rare"]),
        st.sampled_from([-(2**63), -1, 0, 0, 0, 1, 2**63 - 1]),
        st.none() | st.integers(-9, 9),
    ),
    min_size=30,
    max_size=80,
)


def scan_with_spark(spark, rows, keys):
    scanned = Timeline.of(create_df(spark, SCHEMA, rows), keys, ["time", "seq"]).scan(
        before=previous("value"),
        next_big=following("seq", where=F.col("value") > 7),
        greatest=max_before("value"),
        total=sum_before("value"),
    )
    scanned = scanned.scan(twice=previous("before.value"))
    return scanned.rows.selectExpr(
        "seq",
        "before.value",
        "twice.value AS twice",
        "next_big.seq AS big",
        "greatest",
        "total",
    )


def scan_in_python(rows, keys):
    for seq, key, time, _ in rows:
        partition = sorted((t, s, v) for s, k, t, v in rows if k == key or not keys)
        preceding = [None, None] + [v for t, s, v in partition if (t, s) < (time, seq)]
        next_matches = [
            s for t, s, v in partition if (t, s) > (time, seq) and (v or 0) > 7
        ]
        non_null = [value for value in preceding if value is not None]
        yield seq, preceding[-1], preceding[-2], [*next_matches, None][0], max(
            non_null, default=None
        ), sum(non_null)


@pytest.mark.parametrize("keys", [["key"], []])
@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(events=EVENTS)
def test_scans_match_reference_across_slices(spark, tiny_slices, keys, events):
    rows = [(seq, *event) for seq, event in enumerate(events)]
    assert to_row_multiset(scan_with_spark(spark, rows, keys)) == to_row_multiset(
        scan_in_python(rows, keys)
    )


def get_max_group_size(timeline: Timeline) -> int:
    group_sizes_df = timeline.slicing.rows.groupBy(
        *timeline.keys, slicing.SLICE
    ).count()
    return group_sizes_df.agg(F.max("count")).first()[0]


def test_skewed_key_with_tied_timestamps_is_split_across_slices(spark):
    df = spark.range(300_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, 0, id) AS key", "7 AS time"
    )
    assert get_max_group_size(Timeline.of(df, ["key"], ["time", "seq"])) < 15_000


def test_skewed_duplicates_are_collapsed_into_weighted_rows(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, 0, id) AS seq")
    timeline = Timeline.of(df, [], ["seq"]).with_weight("copies")
    assert get_max_group_size(timeline) < 15_000
    assert timeline.rows.agg(F.sum("copies")).first()[0] == 300_000


@pytest.mark.parametrize(
    ("seq", "is_flood"), [("id % 2000", False), ("least(id, 1999)", True)]
)
def test_scan_distinct_deduplicates_with_and_without_skew(spark, seq, is_flood):
    timeline = Timeline.of(spark.range(4_000).selectExpr(f"{seq} AS seq"), [], ["seq"])
    assert timeline.slicing.has_hot_ties == is_flood
    neighbours_df = timeline.scan_distinct(
        before=previous("seq"), after=following("seq")
    ).rows
    padded = [None, *range(2_000), None]
    actual_df = neighbours_df.selectExpr(
        "before.seq AS before", "seq", "after.seq AS after"
    )
    assert to_row_multiset(actual_df) == to_row_multiset(
        zip(padded, padded[1:], padded[2:])
    )
    numbered_df = timeline.scan_distinct(number=sum_before(F.lit(1))).rows
    assert to_row_multiset(numbered_df) == to_row_multiset(enumerate(range(2_000)))


def test_slice_count_is_bounded(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 5)
    timeline = Timeline.of(spark.range(10_000), [], ["id"])
    assert timeline.slicing.rows.select(slicing.SLICE).distinct().count() <= 6
    assert (
        timeline.scan(number=sum_before(F.lit(1))).rows.filter("number <> id").isEmpty()
    )
