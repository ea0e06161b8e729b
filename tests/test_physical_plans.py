"""Test physical plan properties that affect performance at scale."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from shopsignal.operators.joins import skew_aware_lookup_join
from shopsignal.plans.items.catalogue import item_category_history
from shopsignal.plans.items.hot import rank_items
from shopsignal.plans.items.rankings import (
    hot_items_by_viewers,
    item_window_counts,
    page_views,
    trending_items,
)
from shopsignal.plans.logins.adjacent_failures import pattern_warnings
from shopsignal.plans.logins.triage import login_alert_incidents
from shopsignal.plans.traffic.visits import landing_page_visits
from shopsignal.settings import TASK_ROWS
from shopsignal.sources.feeds import BEHAVIOR_EVENTS, LOGIN_EVENTS
from tests.helpers import (
    to_row_multiset,
    configured,
    get_executed_plan,
    get_physical_plan,
    write_feeds,
)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(item_window_counts(spark, odd_dir))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(behavior,pv\)", plan)
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>" in plan
    )


def test_rankings_apply_partial_aggregation_and_limit_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(rank_items(page_views(spark, odd_dir)))
    nodes = re.findall(r"Exchange|partial_count|(?<=row_number\(\), 3, )Partial", plan)
    assert nodes[::-1] == [
        "partial_count",
        "Exchange",
        "Exchange",
        *["Partial", "Exchange"] * 2,
    ]


def test_unkeyed_pattern_uses_multiple_partitions(spark, sample_dir):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warnings_df = pattern_warnings(LOGIN_EVENTS.load(spark, sample_dir))
        assert warnings_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("report", [login_alert_incidents, landing_page_visits])
def test_chained_scans_read_feed_once(spark, odd_dir, tiny_slices, report):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert get_physical_plan(report(spark, odd_dir)).count("_events.parquet") == 1


def test_slice_summaries_with_urls_respect_broadcast_threshold(
    spark, odd_dir, tiny_slices
):
    broadcast_df = landing_page_visits(spark, odd_dir)
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        sort_merge_df = landing_page_visits(spark, odd_dir)
        assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
        assert sorted(sort_merge_df.collect()) == sorted(broadcast_df.collect())


def test_lookup_join_against_aggregate_splits_skewed_partition(spark):
    small_thresholds = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "hash(id)")
    with configured(spark, small_thresholds):
        assert "skew=true" in get_executed_plan(
            skew_aware_lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


@pytest.fixture(scope="module")
def views_dir(tmp_path_factory) -> str:
    views = [(n, n % 31, n % 97, n // 700, "pv", n * 7) for n in range(2_000)]
    return write_feeds(
        tmp_path_factory.mktemp("views") / "100% made up", {BEHAVIOR_EVENTS: views}
    )


def assert_tasks_grow_with_the_input(spark, report, data_dir):
    """Assert that fewer rows per task gives more tasks than cores without changing the result."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    expected = to_row_multiset(report(spark, data_dir))
    min_tasks = 2 * sc.defaultParallelism
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with configured(spark, {TASK_ROWS: str(2_000 // min_tasks)}):
            assert expected and to_row_multiset(report(spark, data_dir)) == expected
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= min_tasks


def test_viewer_ranking_task_count_scales_with_input(spark, views_dir):
    assert_tasks_grow_with_the_input(spark, hot_items_by_viewers, views_dir)


def test_chained_scans_share_one_shuffle_that_scales_with_input(spark, views_dir):
    assert_tasks_grow_with_the_input(spark, item_category_history, views_dir)
    with configured(spark, {TASK_ROWS: "100"}):
        plan = get_physical_plan(item_category_history(spark, views_dir))
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert "ENSURE_REQUIREMENTS" not in plan[plan.index("Window") :]


def test_hot_key_scans_return_same_rows_at_higher_parallelism(
    spark, views_dir, tiny_slices
):
    assert_tasks_grow_with_the_input(spark, item_category_history, views_dir)


@pytest.mark.parametrize("report", [trending_items, item_window_counts])
def test_running_sum_task_count_scales_with_input(spark, views_dir, report):
    assert_tasks_grow_with_the_input(spark, report, views_dir)
