"""Test every report against three datasets: sample data, synthetic edge cases, and empty feeds.

Exact reports must match their reference SQL. Estimates and models must pass the property checks
in ``promises.py``.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shopsignal import catalog
from shopsignal.plans.alerts import sql as alerts
from shopsignal.plans.feeds import sql as feeds
from shopsignal.plans.items import sql as items
from shopsignal.plans.logins import sql as logins
from shopsignal.plans.orders import sql as orders
from shopsignal.plans.shoppers import sql as shoppers
from shopsignal.plans.traffic import sql as traffic
from shopsignal.settings import SLICE_ROWS
from shopsignal.sources.sinks import overwrite_table
from shopsignal.streaming import job
from tests.helpers import to_row_multiset, configured, get_physical_plan, run_sql
from tests.promises import PROPERTY_CHECKS

REPORTS = catalog.reports()
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

STATEMENTS = {
    "hot_items": items.HOT_ITEMS,
    "hot_items_report": items.HOT_ITEM_REPORTS,
    "stream_hot_items": items.HOT_ITEM_REPORTS,
    "hot_items_incremental_merge": items.HOT_ITEMS_DEDUPLICATED,
    "hot_items_late_corrections": items.LIVE_RANKING_CORRECTIONS,
    "page_views": items.PAGE_VIEWS,
    "item_window_counts": items.ITEM_WINDOW_COUNTS,
    "hot_items_per_category": items.HOT_ITEMS_PER_CATEGORY,
    "hot_items_by_viewers": items.HOT_ITEMS_BY_VIEWERS,
    "trending_items": items.TRENDING_ITEMS,
    "hot_item_streaks": items.HOT_ITEM_STREAKS,
    "hot_item_conversion": items.HOT_ITEM_CONVERSION,
    "item_category_history": items.CATEGORY_VERSIONS,
    "items_bought_together": items.BASKET_RULES,
    "hot_urls": traffic.HOT_URLS,
    "hot_urls_report": traffic.HOT_URL_REPORTS,
    "stream_hot_urls": traffic.HOT_URL_REPORTS,
    "hot_urls_as_arrived": traffic.HOT_URLS_AS_ARRIVED,
    "stream_late_data": traffic.LATE_HITS,
    "stream_url_window_counts": traffic.URL_WINDOW_COUNTS,
    "stream_ip_rate_alerts": traffic.CLIENT_RATE_ALERTS,
    "page_click_depth": traffic.CLICK_DEPTHS,
    "landing_page_visits": traffic.LANDING_PAGE_VISITS,
    "top_page_paths": traffic.TOP_ROUTES,
    "url_window_counts": traffic.URL_WINDOW_COUNTS,
    "hot_url_rank_changes": traffic.URL_RANK_CHANGES,
    "path_traffic_rollup": traffic.PATH_TRAFFIC,
    "url_traffic_spikes": traffic.TRAFFIC_SPIKES,
    "log_offset_audit": traffic.HITS_BY_LOCAL_AND_UTC_HOUR,
    "login_fail_pattern": logins.PATTERN_WARNINGS,
    "login_fail_pattern_per_user": logins.RAPID_FAILURE_PAIRS,
    "login_typo_recoveries": logins.CORRECTED_FAILURES,
    "stream_login_fail_pattern": logins.PATTERN_WARNINGS,
    "failure_bursts": logins.FAILURE_BURSTS,
    "stream_failure_bursts": logins.FAILURE_BURSTS,
    "attack_rings": logins.ACCOUNT_RINGS,
    "password_spraying": logins.SPRAYING_ADDRESSES,
    "stream_password_spraying": logins.SPRAYING_ADDRESSES,
    "alert_ip_requests": logins.REQUESTS_AROUND_WARNINGS,
    "stream_buys_after_failures": logins.HELD_BUYS,
    "stream_account_lockouts": logins.ACCOUNT_LOCKOUTS,
    "login_fail": logins.USER_WARNINGS,
    "stream_login_fail": logins.USER_WARNINGS,
    "login_alert_incidents": logins.FAILURE_INCIDENTS,
    "account_takeovers": logins.SUSPECTED_TAKEOVERS,
    "top_attacked_accounts": logins.TOP_ATTACKED_ACCOUNTS,
    "login_detector_comparison": logins.DETECTOR_COMPARISON,
    "order_reconciliation": orders.ORDER_ISSUES,
    "false_order_timeouts": orders.FALSE_TIMEOUTS,
    "payment_latency": orders.PAYMENT_LATENCY,
    "open_order_backlog": orders.OPEN_ORDER_BACKLOG,
    "payment_deadline_sweep": orders.OUTCOMES_BY_DEADLINE,
    "payment_outages": orders.PAYMENT_OUTAGES,
    "stream_order_timeout_rate": orders.TIMEOUT_RATES,
    "stream_order_state_upsert": orders.ORDER_STATES,
    "order_timeout": orders.ORDER_OUTCOMES,
    "stream_order_timeout": orders.ORDER_OUTCOMES,
    "stream_printed_results": alerts.PRINTED_RESULTS,
    "labelled_alert_sink": alerts.ALERT_LINES,
    "detector_state_snapshot": alerts.PENDING_EVENTS,
    "stream_line_quarantine": feeds.REJECTED_LINES,
    "stream_dedup_behaviors": feeds.DISTINCT_ACTIONS,
    "ingest_behavior_csv": feeds.TYPED_BEHAVIOR_LINES,
    "ingest_access_log": feeds.TYPED_ACCESS_LINES,
    "typed_events": feeds.TYPED_EVENTS,
    "feed_quality_report": feeds.DAILY_FEED_QUALITY,
    "watermark_delay_profile": feeds.LATE_ROWS_BY_DELAY,
    "behavior_rollup": shoppers.ACTION_ROLLUP,
    "retention_cohorts": shoppers.COHORT_RETENTION,
    "purchase_funnel": shoppers.PURCHASE_FUNNEL,
    "next_viewed_items": shoppers.NEXT_VIEWED_ITEMS,
    "favourite_purchases": shoppers.FAVOURITE_PURCHASES,
    "abandoned_carts": shoppers.ABANDONED_CARTS,
    "stream_abandoned_carts": shoppers.ABANDONED_CARTS,
    "user_sessions": shoppers.USER_SESSIONS,
    "stream_user_sessions": shoppers.USER_SESSIONS,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request, spark):
    with configured(spark, {SLICE_ROWS: "12"} if request.param == "odd_dir" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plan_guard():
    """Fail any table write or streaming query whose physical plan has an unscalable operator."""
    await_all = job._await_all

    def with_plan_check(write):
        def checked_write(writer, path):
            assert not UNSCALABLE_OPERATORS.search(get_physical_plan(writer._df))
            write(writer, path)

        return checked_write

    def checked_await(queries):
        await_all(queries)
        assert not any(
            UNSCALABLE_OPERATORS.search(q._jsq.explainInternal(False)) for q in queries
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "_await_all", checked_await)
        for name in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


@pytest.fixture(scope="module")
def results(request, spark, data_dir, plan_guard):
    """Compute the selected reports concurrently, since a single report leaves most cores idle."""

    def run_report(name):
        report_df = REPORTS[name](spark, data_dir)
        assert not UNSCALABLE_OPERATORS.search(get_physical_plan(report_df))
        return report_df.toArrow()

    cases = (item for item in request.session.items if "results" in item.fixturenames)
    report_names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_report, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


def test_plan_guard_rejects_cross_join_on_write(spark, plan_guard, output):
    with pytest.raises(AssertionError):
        overwrite_table(spark.range(2).crossJoin(spark.range(2).toDF("other")), output)


def test_every_report_has_reference_sql_or_property_check():
    assert sorted([*STATEMENTS, *PROPERTY_CHECKS]) == sorted(REPORTS)


def test_every_report_and_command_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    commands = [
        name.replace("_", "-")
        for name in catalog.get_batch_jobs() | catalog.get_streaming_jobs()
    ]
    assert sorted(re.findall(r"^\| `(.+?)`", docs, re.MULTILINE)) == sorted(
        [*REPORTS, *commands]
    )


@pytest.mark.parametrize("name", PROPERTY_CHECKS)
def test_report_passes_property_checks(results, data_dir, name):
    PROPERTY_CHECKS[name](results[name].result(), data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_row_multiset(actual) == to_row_multiset(expected)
