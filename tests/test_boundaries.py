"""Boundary tests for each report's thresholds, with synthetic input and hand-computed results."""

import pytest

from shopsignal.operators.windows import SlidingWindows
from shopsignal.plans.items.catalogue import (
    mine_association_rules,
    build_category_history,
)
from shopsignal.plans.items.late_views import find_live_ranking_errors
from shopsignal.plans.logins.triage import (
    find_failure_incidents,
    detect_suspected_takeovers,
)
from shopsignal.plans.orders.audits import find_order_issues, find_false_timeouts
from shopsignal.plans.shoppers.journeys import compute_item_funnel
from shopsignal.plans.traffic.visits import aggregate_visits_by_landing_page
from shopsignal.sources.feeds import (
    ACCESS_EVENTS,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)
from tests.helpers import create_df, collect_rows
from tests.shorthand import actions, hits, parse_logins, orders

pytestmark = pytest.mark.usefixtures("tiny_slices")


def test_funnel_requires_ordered_steps_in_under_one_day(spark):
    journeys = [
        "1v0 1c0 1b86399",
        "2v0 2c86399 2b86400",
        "3v0 3c86400 3b86401",
        "4c0 4v0 4b1",
        "5v0 5b1 5c2",
        "6v0 6v50000 6c90000 6b136399",
        "7c0 7b1",
    ]
    events_df = create_df(spark, BEHAVIOR_EVENTS.schema, actions(" ".join(journeys)))
    assert collect_rows(compute_item_funnel(events_df)) == [(7, 6, 4, 2)]


def test_takeover_requires_three_consecutive_failures_in_under_five_minutes(spark):
    login_specs = [
        "1f1 1f2 1f3 1s300",
        "2f0 2f2 2f3 2s300",
        "3f1 3s2 3f3 3f4 3s5",
        "4s0 4f1 4f500 4f501 4f501 4s501",
    ]
    takeovers_df = detect_suspected_takeovers(
        create_df(spark, LOGIN_EVENTS.schema, parse_logins(" ".join(login_specs)))
    )
    takeovers = collect_rows(
        takeovers_df.select("user_id", "fail_count", "first_fail_time", "new_ip")
    )
    assert sorted(takeovers) == [(1, 3, 1, True), (4, 3, 500, False)]


def test_incident_ends_on_two_second_gap_or_successful_login(spark):
    attempts = parse_logins("1f0 1f1 1f2 1f4 1f4 1s4 1f5 2f0 2f2 3f9 3f8")
    incidents_df = find_failure_incidents(
        create_df(spark, LOGIN_EVENTS.schema, attempts)
    )
    assert sorted(collect_rows(incidents_df.drop("first_seq", "ip_count"))) == [
        (1, 0, 2, 3, "fail"),
        (1, 4, 4, 2, "success"),
        (3, 8, 9, 2, None),
    ]


def test_timeout_is_false_only_when_caused_solely_by_late_arriving_payment(spark):
    arrival_spec = "1c0 2c0 3c0 4c200 3p899 9o1000 1p899 2p900 3p10 4p1000 5c990 5p995"
    false_timeouts_df = find_false_timeouts(
        create_df(spark, ORDER_EVENTS.schema, orders(arrival_spec))
    )
    assert collect_rows(false_timeouts_df.drop("create_seq")) == [(1, 0, 899, 101)]


def test_order_issues_exclude_redelivered_events_and_on_time_payments(spark):
    order_events = orders(
        "1c0 1c0 1p899 1p899 2c0 2p900 3p5 3c5 4p4 4c5 5p0 5p1 6c0 6c1 7c0"
    )
    issues_df = find_order_issues(
        create_df(spark, ORDER_EVENTS.schema, order_events)
    ).select("order_id", "issue")
    assert sorted(collect_rows(issues_df)) == [
        (2, "pay_after_timeout"),
        (4, "pay_before_create"),
        (5, "pay_without_create"),
        (5, "repeated_pay"),
        (6, "repeated_create"),
    ]


def test_view_is_late_once_any_event_advances_watermark_to_window_end(spark):
    on_time_events = actions("1v1 9b9", item=1) + actions("1v2 2v3 3v11 9b20", item=2)
    late_events = actions("1v18 2v19", item=3)
    events_df = create_df(spark, BEHAVIOR_EVENTS.schema, on_time_events + late_events)
    errors_df = find_live_ranking_errors(events_df, SlidingWindows(10, 10), top=1)
    assert collect_rows(errors_df) == [(20_000, 1, 2, 1, 3, 2)]


def test_gap_of_exactly_30_minutes_does_not_split_visit(spark):
    landing_hits = hits("/a", 0)
    later_hits = hits("/b", 1_800_000, 3_600_001) + hits("/static/a.css", 2_000_000)
    visits_df = aggregate_visits_by_landing_page(
        create_df(spark, ACCESS_EVENTS.schema, landing_hits * 2 + later_hits)
    )
    assert sorted(collect_rows(visits_df)) == [
        ("/a", 1, 0, 2, 1_800_000.0),
        ("/b", 1, 1, 1, 0.0),
    ]


def test_reverting_category_creates_new_version_within_same_second(spark):
    history = [
        (1, 5, 10),
        (2, 5, 20),
        (2, 5, 20),
        (3, 6, 20),
        (4, None, 20),
        (5, 5, 20),
    ]
    rows = [(seq, None, 7, category, None, time) for seq, category, time in history]
    assert sorted(
        collect_rows(
            build_category_history(create_df(spark, BEHAVIOR_EVENTS.schema, rows))
        )
    ) == [
        (7, 1, 5, 10, 20, 2),
        (7, 2, 6, 20, 20, 1),
        (7, 3, 5, 20, None, 1),
    ]


@pytest.mark.parametrize(
    ("one_in", "expected"),
    [(3, [("10", 9, 2, 0.5, 0.75), ("9", 10, 2, 0.5, 0.75)]), (2, [])],
)
def test_association_rules_use_daily_baskets_and_require_min_support(
    spark, one_in, expected
):
    purchases = actions("1b0 1b1 2b0 3b86399 4b0", item=9) + actions(
        "1b5 2b5 3b86400 5b0", item=10
    )
    rules_df = mine_association_rules(
        create_df(spark, BEHAVIOR_EVENTS.schema, purchases), one_in=one_in
    )
    assert sorted(collect_rows(rules_df)) == expected
