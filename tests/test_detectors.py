"""Tests for the login and order detectors, with synthetic events and hand-computed results."""

import pytest

from shopsignal.plans.logins.adjacent_failures import pattern_warnings
from shopsignal.plans.logins.bursts import burst_warnings
from shopsignal.plans.logins.repeated_failures import user_warnings
from shopsignal.plans.orders.payment_health import find_outages
from shopsignal.plans.orders.timeouts import compute_order_outcomes
from shopsignal.sources.feeds import LOGIN_EVENTS, ORDER_EVENTS
from tests.helpers import create_df, collect_rows
from tests.shorthand import parse_logins, orders

# Each case lists the login attempts, then the expected (user_id, first_fail_time, last_fail_time)
# rows from user_warnings, pattern_warnings and burst_warnings.
LOGIN_CASES = {
    "overlapping pairs": (
        "1f42 1f43 1f44 2s45",
        [(1, 42, 43), (1, 43, 44)],
        [(1, 42, 43), (1, 43, 44)],
        [(1, 42, 44)],
    ),
    "reset and expiry": (
        "1f42 1s43 1f44 1f47 1f48 2s50",
        [(1, 47, 48)],
        [(1, 47, 48)],
        [(1, 42, 44), (1, 47, 48)],
    ),
    "exactly on the bound": ("1f0 1f2", [], [], [(1, 0, 2)]),
    "equal times": ("1f0 1f0", [(1, 0, 0)], [(1, 0, 0)], [(1, 0, 0)]),
    "own success between": ("1f0 1s0 1f1", [], [], [(1, 0, 1)]),
    "two users": ("1f0 2f1", [], [(1, 0, 1)], []),
    "another user's success between": ("1f0 2s0 1f1", [(1, 0, 1)], [], [(1, 0, 1)]),
    "an old deadline splits a burst": (
        "1f0 1f1 1f3 1f4",
        [(1, 0, 1), (1, 3, 4)],
        [(1, 0, 1), (1, 3, 4)],
        [(1, 0, 1)],
    ),
    "an older failure arrives next": ("1f100 1f0", [(1, 100, 0)], [], []),
}

# Each case lists one order's events, then the expected pay_time for each create event.
ORDER_CASES = {
    "paid despite another step": ("2c43 2o45 2p50", [50]),
    "paid far too late": ("1c42 1p1120", [None]),
    "just in time": ("1c0 1p899", [899]),
    "exactly on the deadline": ("1c0 1p900", [None]),
    "one payment for two creates": ("1c0 1c5 1p10", [10, 10]),
    "the first payment counts": ("1c0 1p5 1p6", [5]),
    "paid before the create": ("1p0 1c5", [None]),
    "a payment alone": ("1p0", []),
    "same second, create first": ("1c0 1p0", [0]),
    "same second, payment first": ("1p0 1c0", [None]),
}


@pytest.mark.parametrize("case", LOGIN_CASES)
def test_login_detectors(spark, case):
    login_spec, *expected = LOGIN_CASES[case]
    events_df = create_df(spark, LOGIN_EVENTS.schema, parse_logins(login_spec))
    actual = [
        sorted(
            collect_rows(
                detector(events_df).select(
                    "user_id", "first_fail_time", "last_fail_time"
                )
            )
        )
        for detector in (user_warnings, pattern_warnings, burst_warnings)
    ]
    assert actual == expected


def test_pattern_warnings_supports_per_user_matching(spark):
    events_df = create_df(spark, LOGIN_EVENTS.schema, parse_logins("1f0 2s0 1f1 2f1"))
    assert [
        row.user_id for row in pattern_warnings(events_df, per_user=True).collect()
    ] == [1]


@pytest.mark.parametrize("case", ORDER_CASES)
def test_order_outcomes(spark, case):
    order_spec, pay_times = ORDER_CASES[case]
    outcomes_df = compute_order_outcomes(
        create_df(spark, ORDER_EVENTS.schema, orders(order_spec))
    )
    timed_out = ("order time out", "timeout")
    paid = ("order payed successfully", "payed")
    expected = [(time, *(timed_out if time is None else paid)) for time in pay_times]
    assert [row[3:] for row in sorted(collect_rows(outcomes_df))] == expected


def test_outages_merge_failing_periods_and_ignore_low_volume_and_monitoring_orders(
    spark,
):
    def build_period_specs(period, num_unpaid, num_paid):
        start = period * 1_800
        order_ids = range(period * 100, period * 100 + num_unpaid + num_paid)
        return [f"{n}c{start}" for n in order_ids] + [
            f"{n}p{start + 9}" for n in order_ids[num_unpaid:]
        ]

    period_counts = [
        (1, 60),
        (1, 60),
        (20, 2),
        (18, 3),
        (1, 60),
        (1, 0),
        (0, 1),
        (20, 0),
    ]
    specs = [
        spec
        for period, counts in enumerate(period_counts)
        for spec in build_period_specs(period, *counts)
    ]
    events_df = create_df(
        spark, ORDER_EVENTS.schema, orders(" ".join(specs + ["9999c10800"] * 50))
    )
    assert sorted(collect_rows(find_outages(events_df))) == [
        (3600, 7200, 43, 38),
        (12600, 14400, 20, 20),
    ]
