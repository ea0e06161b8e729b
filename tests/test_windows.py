"""Test sliding windows and span totals against a brute-force Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from shopsignal.operators.ranking import top_n
from shopsignal.operators.spans import sum_overlapping_spans, with_span_totals
from shopsignal.operators.windows import (
    SlidingWindows,
    count_levels,
    distinct_member_spans,
    explode_windows,
    top_n_per_window,
    window_counts,
)
from tests.helpers import to_row_multiset, create_df

SCHEMA = "key bigint, member bigint, time_ms bigint"


@pytest.fixture(params=[(60, 5), (5, 5), (7, 3)], ids=["sliding", "tumbling", "uneven"])
def windows(request):
    return SlidingWindows(*request.param)


@pytest.fixture
def events():
    """Generate events on window edges and on both sides of the epoch, a window block boundary."""
    rng = random.Random(1)
    times = (
        rng.randrange(-70, 70) * 1000 + rng.choice((0, 1, 999)) for _ in range(300)
    )
    return [(rng.randrange(9), rng.randrange(4), time) for time in times]


def window_ends(windows, time_ms):
    starts = (index * windows.slide_seconds * 1000 for index in range(-60, 60))
    bounds = ((start, start + windows.size_seconds * 1000) for start in starts)
    return [end for start, end in bounds if start <= time_ms < end]


def test_window_counts_match_reference(spark, windows, events):
    expected = Counter(
        (key, end) for key, _, time in events for end in window_ends(windows, time)
    )
    actual_df = window_counts(
        create_df(spark, SCHEMA, events), ["key"], "time_ms", windows
    )
    assert to_row_multiset(actual_df) == to_row_multiset(
        (*group, count) for group, count in expected.items()
    )


def test_distinct_counts_match_reference(spark, windows, events):
    distinct_rows = {
        (key, end, member)
        for key, member, time in events
        for end in window_ends(windows, time)
    }
    events_df = create_df(spark, SCHEMA, events)
    spans_df = distinct_member_spans(
        events_df, ["key"], "member", "time_ms", windows, "members"
    )
    actual_df = explode_windows(
        sum_overlapping_spans(spans_df, ["key"], ["members"]), windows
    )
    assert to_row_multiset(actual_df) == to_row_multiset(
        (*group, n) for group, n in Counter(row[:2] for row in distinct_rows).items()
    )


def test_rankings_break_ties_by_key(spark, windows, events):
    counts_by_window = defaultdict(Counter)
    for key, _, time in events:
        for end in window_ends(windows, time):
            counts_by_window[end][key] += 1
    expected = [
        (end, rank, key, counts[key])
        for end, counts in counts_by_window.items()
        for rank, key in enumerate(
            sorted(counts, key=lambda k: (-counts[k], k))[:2], start=1
        )
    ]
    levels_df = count_levels(
        create_df(spark, SCHEMA, events), ["key"], "time_ms", windows
    )
    assert to_row_multiset(
        top_n_per_window(levels_df, windows, "key", 2)
    ) == to_row_multiset(expected)


def test_span_totals_match_reference_at_each_tick(spark):
    rng = random.Random(2)
    starts = [rng.randrange(-40, 40) for _ in range(30)]
    spans = [
        (rng.randrange(2), start, start + 6, rng.randrange(1, 4)) for start in starts
    ]
    probes = [(key, tick) for key in (0, 0, 1, 2, None) for tick in range(-45, 50)]

    def compute_expected_row(key, tick):
        active_spans = [
            row for row in spans if row[0] == key and row[1] <= tick <= row[2]
        ]
        latest_start = max((row[1] for row in active_spans), default=None)
        return key, tick, sum(row[3] for row in active_spans), latest_start

    spans_df = create_df(
        spark, "key int, first_tick bigint, last_tick bigint, amount bigint", spans
    )
    probes_df = create_df(spark, "key int, at bigint", probes)
    actual_df = with_span_totals(probes_df, "at", spans_df, ["key"], ["amount"])
    actual_df = actual_df.selectExpr(
        "key", "at", "amount", "if(amount > 0, latest_start, NULL)"
    )
    assert to_row_multiset(actual_df) == to_row_multiset(
        compute_expected_row(*probe) for probe in probes
    )


@pytest.mark.parametrize("shape", [(5, 0), (5, 6), (-5, -5)])
def test_invalid_window_size_or_slide_is_rejected(shape):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(*shape)


def test_top_n_rejects_zero_limit(spark):
    with pytest.raises(ValueError, match="at least one place"):
        top_n(spark.range(1), ["id"], ["id"], 0)
