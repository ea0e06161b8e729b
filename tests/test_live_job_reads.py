"""Tests for micro-batch scan counts and edge-case batch handling in streaming jobs.

All input is synthetic, including the malformed lines.
"""

import pytest

from shopsignal.plans.alerts.printing import live_printed_results
from shopsignal.plans.logins.context import live_held_buys
from shopsignal.plans.shoppers.journeys import live_abandoned_carts
from shopsignal.plans.traffic.monitors import live_url_counts
from shopsignal.sources.feeds import ACCESS_EVENTS, BEHAVIOR_EVENTS, LOGIN_EVENTS
from shopsignal.sources.sinks import read_table
from tests.helpers import to_row_multiset, collect_rows, collect_stage_metrics
from tests.shorthand import actions, hits, parse_logins

NUM_ROWS = 2_000


@pytest.fixture
def paths(inbox, output, tmp_path):
    return inbox.path, output, str(tmp_path / "checkpoint")


@pytest.fixture
def written(spark, output):
    return lambda schema: sorted(collect_rows(read_table(spark, output, schema)))


def test_login_detector_scans_batch_files_once(spark, inbox, paths, capsys):
    inbox.add(LOGIN_EVENTS, parse_logins("1s0 " * NUM_ROWS + "1f1 1f2"))
    metrics = collect_stage_metrics(
        spark, live_printed_results(spark, "login-fail", *paths).catch_up
    )
    assert capsys.readouterr().out == "loginFail> Warning(1,1,2,login fail)\n"
    assert NUM_ROWS <= metrics["rows_read"] < 1.1 * NUM_ROWS


def test_counts_are_not_rescanned_for_max_event_time_or_closed_slides(
    spark, inbox, paths, capsys
):
    inbox.add_lines(
        [*(f"1,{item},1,pv,0" for item in range(NUM_ROWS)), "1,7,1,buy,3600"]
    )
    metrics = collect_stage_metrics(
        spark, live_printed_results(spark, "hot-items", *paths).catch_up
    )
    assert capsys.readouterr().out.count("transStream>") == 12
    assert metrics["rows_read"] < 4.1 * NUM_ROWS

    inbox.add_lines(f"1,{item},1,pv,0" for item in range(NUM_ROWS))
    late_metrics = collect_stage_metrics(
        spark, live_printed_results(spark, "hot-items", *paths).catch_up
    )
    assert capsys.readouterr().out == ""
    assert late_metrics["rows_read"] < 3.1 * NUM_ROWS


def test_batches_without_valid_lines_do_not_close_windows(spark, inbox, paths, capsys):
    for lines in ([], ["1,7,1,pv,0"], ["x,7,1,pv,90000", ""], ["1,7,1,pv,0"]):
        inbox.add_lines(lines)
        live_printed_results(spark, "hot-items", *paths).catch_up()
        assert capsys.readouterr().out == ""
    live_printed_results(spark, "hot-items", *paths).finish()
    assert capsys.readouterr().out.count("1:商品ID=7浏览量=2") == 12


def test_login_failure_state_persists_across_empty_batches_and_incomplete_rows(
    spark, inbox, paths, capsys
):
    incomplete_rows = [(1, None, None, "fail", 5), (2, 1, None, "success", None)]
    for rows in (
        [(0, 1, None, "fail", 5)],
        [],
        [*incomplete_rows, (3, 1, None, "fail", 6)],
    ):
        inbox.add(LOGIN_EVENTS, rows)
        live_printed_results(spark, "login-fail", *paths).catch_up()
    assert capsys.readouterr().out == "loginFail> Warning(1,5,6,login fail)\n"


def test_reduced_watermark_delay_applies_from_latest_open_slide(
    spark, inbox, paths, written
):
    for times_ms, delay_seconds in (((-1, 20_000), 60), ((-2,), 0)):
        inbox.add(ACCESS_EVENTS, hits("/a", *times_ms))
        options = {
            "window_seconds": 7,
            "slide_seconds": 3,
            "delay_seconds": delay_seconds,
        }
        live_url_counts(spark, *paths, **options).catch_up()
    assert written("window_end_ms bigint, cnt bigint") == [(1_000, 2), (4_000, 2)]


def test_views_advance_cart_watermark_without_rescan(spark, inbox, paths, written):
    views = actions("9v3600 " * 10 * NUM_ROWS)
    inbox.add(BEHAVIOR_EVENTS, actions("1c0 2c0 2b5") + views)
    metrics = collect_stage_metrics(spark, live_abandoned_carts(spark, *paths).catch_up)
    assert written("user_id bigint") == [(1,)]
    assert metrics["rows_read"] < 1.1 * len(views)
    assert metrics["bytes_read"] < 40 * len(views)


def test_cart_state_persists_across_empty_batches_and_times_out_on_incomplete_rows(
    spark, inbox, paths, written
):
    cart_row = (2, 1, 7, None, "cart", 10)
    incomplete_rows = [
        (3, None, 7, 1, "cart", 10),
        (4, 2, None, 1, "cart", 10),
        (5, 1, 7, 1, "buy", None),
    ]
    late_row = (6, 3, 7, 1, "cart", 9)
    for rows, expected in (
        ([(1, 9, 7, 1, "pv", 10)], []),
        ([cart_row, cart_row, *incomplete_rows, late_row], []),
        ([], []),
        ([(7, None, None, None, None, 3_610)], [(2,)]),
    ):
        inbox.add(BEHAVIOR_EVENTS, rows)
        live_abandoned_carts(spark, *paths).catch_up()
        assert written("cart_seq bigint") == expected


def test_held_buys_scans_failures_once_without_rereading_newly_buffered_rows(
    spark, inbox, second_inbox, paths, written
):
    second_inbox.add(BEHAVIOR_EVENTS, actions("1b12 1b100"))
    inbox.add(LOGIN_EVENTS, parse_logins("1f10 1f10 1f50"))
    job = live_held_buys(spark, second_inbox.path, *paths)
    plans = []
    job.listeners.append(
        lambda held_df, _: plans.append(str(held_df._jdf.queryExecution().analyzed()))
    )
    job.catch_up()
    # Expect one scan each for login failures, purchases and the timestamps that have purchases.
    assert plans[0].count("LogicalRDD") == 3
    assert "parquet" not in plans[0]

    job.finish()
    held_rows = written("buy_time bigint, fail_count bigint, last_fail_time bigint")
    assert held_rows == [(12, 2, 10), (100, 3, 50)]


def test_buys_with_nulls_or_duplicates_are_not_merged_with_same_second_failures(
    spark, inbox, second_inbox, paths, output
):
    seq_user_item = [
        (1, 1, None),
        (1, 1, None),
        (1, 1, 7),
        (None, 1, None),
        (2, None, 7),
    ]
    second_inbox.add(BEHAVIOR_EVENTS, [(*buy, 1, "buy", 10) for buy in seq_user_item])
    attempts = [(1, "fail", 10), (1, "fail", 10), (1, None, 10), (1, "fail", None)]
    attempts += [(None, "fail", 10)] * 2
    inbox.add(
        LOGIN_EVENTS,
        [(seq, user, None, *rest) for seq, (user, *rest) in enumerate(attempts)],
    )
    live_held_buys(spark, second_inbox.path, *paths).finish()
    held_df = read_table(
        spark, output, "buy_seq bigint, item_id bigint, fail_count bigint"
    )
    assert to_row_multiset(held_df) == to_row_multiset(
        [(1, None, 2), (1, 7, 2), (None, None, 2)]
    )
