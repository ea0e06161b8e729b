"""Test live job output and timing across restarts and failures. All input is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shopsignal.cli import main
from shopsignal.plans.alerts.detectors import store_detector_snapshot
from shopsignal.plans.alerts.printing import TEXT_VIEWS, live_printed_results
from shopsignal.plans.feeds.landing import live_behavior_dedup, live_line_landing
from shopsignal.plans.items.hot import live_hot_items
from shopsignal.plans.logins.adjacent_failures import live_login_fail_pattern
from shopsignal.plans.logins.bursts import live_failure_bursts
from shopsignal.plans.logins.campaigns import live_password_spraying
from shopsignal.plans.logins.context import live_held_buys
from shopsignal.plans.logins.lockouts import live_account_lockouts
from shopsignal.plans.logins.repeated_failures import STATE_GROUPS, live_login_fail
from shopsignal.plans.orders.payment_health import live_timeout_rate
from shopsignal.plans.orders.state import live_order_states
from shopsignal.plans.orders.timeouts import live_order_timeout
from shopsignal.plans.shoppers.journeys import live_abandoned_carts
from shopsignal.plans.shoppers.sessions import live_user_sessions
from shopsignal.plans.traffic.hot import live_hot_urls
from shopsignal.plans.traffic.late_hits import live_late_hits
from shopsignal.plans.traffic.monitors import (
    VISITOR_SCHEMA,
    live_rate_alerts,
    live_url_counts,
    live_visitor_counts,
)
from shopsignal.sources.feeds import (
    ACCESS_EVENTS,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)
from shopsignal.sources.sinks import read_table
from shopsignal.streaming.job import LiveJob
from tests.helpers import list_subdirs, collect_rows, write_feeds
from tests.shorthand import actions, hits, parse_logins, orders

WARNING_SCHEMA = "user_id bigint, first_fail_time bigint, last_fail_time bigint"
OUTCOME_SCHEMA = "order_id bigint, label string"


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def restart(spark, inbox, output, checkpoint):
    """Return a factory that rebuilds a job on the same directories to simulate a restart."""
    return lambda build_job, **options: build_job(
        spark, inbox.path, output, checkpoint, **options
    )


@pytest.fixture
def written(spark, output):
    return lambda schema, table="": sorted(
        collect_rows(read_table(spark, f"{output}/{table}", schema))
    )


@pytest.fixture
def open_rows(spark, checkpoint):
    """Return a reader for a pattern job's latest open rows that have a non-null first column."""

    def read_open_rows(schema):
        latest = max(
            Path(checkpoint, "open_rows").iterdir(), key=lambda f: f.stat().st_mtime_ns
        )
        rows = collect_rows(read_table(spark, str(latest), schema))
        return sorted(row for row in rows if row[0] is not None)

    return read_open_rows


def run_until_idle(job) -> list[list]:
    """Start a job, stop it once it is idle, and return the progress reports of each query."""
    queries = job.start()
    for query in queries:
        query.processAllAvailable()
        query.stop()
    return [query.recentProgress for query in queries]


def delete_last_commits(checkpoint: str) -> None:
    """Simulate a failure after the last batch was written but before it was committed."""
    for commits_dir in Path(checkpoint).glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_hot_items_advance_watermark_on_any_valid_line_and_skip_closed_windows(
    inbox, restart, written, checkpoint
):
    def build_job():
        return restart(live_hot_items, window_seconds=10, slide_seconds=5, top=1)

    def read_top_items():
        reports = written("window_end_ms bigint, report string", "reports")
        return [(end_ms // 1000, report.splitlines()[1]) for end_ms, report in reports]

    inbox.add_lines(["1,7,1,pv,101", "1,9,1,buy,105", "1,9,1,pv,99999999999"])
    build_job().catch_up()
    assert read_top_items() == [(105, "1:商品ID=7浏览量=1")]

    delete_last_commits(checkpoint)
    inbox.add_lines(["1,8,1,pv,102", "2,8,1,pv,103"])
    build_job().finish()
    assert read_top_items() == [
        (105, "1:商品ID=7浏览量=1"),
        (110, "1:商品ID=8浏览量=2"),
    ]
    assert written("reason string", "quarantine") == [("bad_time",)]


def test_running_job_deletes_relayed_batches_only_after_they_are_consumed(
    spark, inbox, output, checkpoint, written
):
    job = LiveJob(spark, checkpoint)
    events_df = ORDER_EVENTS.read_stream(spark, inbox.path)
    job.append(
        "copy",
        job.relay("steps", events_df, lambda df, _: df, events_df.schema),
        output,
    )
    relay_query, reader_query = job.start()
    for order_id in range(8):
        inbox.add(ORDER_EVENTS, orders(f"{order_id}c0"))
        relay_query.processAllAvailable()
        if order_id >= 2:
            reader_query.processAllAvailable()
    relay_query.stop()
    reader_query.stop()
    assert written("order_id bigint") == [(order_id,) for order_id in range(8)]
    assert "0" not in list_subdirs(checkpoint, "steps_relay", "ready")


def test_hot_items_fail_on_invalid_line_when_configured(inbox, restart):
    inbox.add_lines(["1,7,1,pv,101", "not,a,line"])
    with pytest.raises(
        StreamingQueryException, match=r"invalid line \(short\): not,a,line"
    ):
        restart(live_hot_items, fail_on_invalid=True).catch_up()


def test_url_counts_use_one_minute_watermark_delay(inbox, restart, written):
    def process_batch(rows):
        inbox.add(ACCESS_EVENTS, rows)
        restart(live_url_counts, window_seconds=10, slide_seconds=10).catch_up()
        return written("url string, window_end_ms bigint, cnt bigint")

    assert process_batch(hits("/a", 1_000) + hits("/b", 69_000)) == []
    assert process_batch(hits("/a", 2_000) + hits("/b", 70_000)) == [("/a", 10_000, 2)]
    assert process_batch(hits("/a", 3_000)) == [("/a", 10_000, 2)]


def test_hot_urls_use_one_minute_delay_and_read_each_file_once(
    inbox, restart, written, checkpoint
):
    def process_batch(*lines):
        inbox.add_lines(f"192.0.2.1 - - 01/01/1970:00:{line}" for line in lines)
        restart(live_hot_urls, window_seconds=10, slide_seconds=10).catch_up()
        return [
            report.splitlines()[1:] for (report,) in written("report string", "reports")
        ]

    assert (
        process_batch("00:01 +0000 GET /a", "01:09 +0000 GET /b", "00:02", "00:02")
        == []
    )
    ranking = [["No1: url=/a 流量=2"]]
    assert (
        process_batch("00:02 +0000 GET /a", "01:10 +0000 GET /b", "00:61 +0000 GET /")
        == ranking
    )
    delete_last_commits(checkpoint)
    assert process_batch("00:03 +0000 GET /a") == ranking
    assert written("reason string", "quarantine") == [
        ("bad_time",),
        ("short",),
        ("short",),
    ]

    source_logs = "".join(
        log.read_text() for log in Path(checkpoint).glob("*/sources/*/[0-9]")
    )
    assert source_logs.count(inbox.path) == 3


def test_rate_alerts_count_across_batches_until_window_closes(inbox, restart, written):
    first = hits("/a", 1_000, 2_000)
    second = hits("/b", 9_999) + hits("/", 70_000, ip="other")
    for rows, expected in (
        (first + hits("/", 0, 1, 69_999, ip="other"), []),
        (second, [10_000]),
    ):
        inbox.add(ACCESS_EVENTS, rows)
        restart(
            live_rate_alerts, window_seconds=10, slide_seconds=10, max_requests=2
        ).catch_up()
        assert written("ip string, window_end_ms bigint") == [
            ("192.0.2.1", e) for e in expected
        ]


def test_visitors_are_deduplicated_across_batches(inbox, restart, written, checkpoint):
    second_batch = hits("/", 2_000, 70_000) + hits("/", 3_000, ip="other")
    for rows, expected in (
        (hits("/", 1_000, 69_999), []),
        (second_batch, [(10_000, 3, 2)]),
    ):
        inbox.add(ACCESS_EVENTS, rows)
        restart(live_visitor_counts, window_seconds=10, slide_seconds=10).catch_up()
        assert written(VISITOR_SCHEMA) == expected
        delete_last_commits(checkpoint)


def test_spraying_counts_distinct_accounts_across_batches(inbox, restart, written):
    options = {"window_seconds": 10, "slide_seconds": 10, "min_accounts": 3}
    for attempts, expected in (
        ("1f0 2f1 1f2", []),
        ("3f9 1f10 1f11 2f12 9s20", [(10_000,)]),
    ):
        inbox.add(LOGIN_EVENTS, parse_logins(attempts))
        restart(live_password_spraying, **options).catch_up()
        assert written("window_end_ms bigint") == expected


def test_end_of_input_is_processed_after_all_files(
    spark, inbox, output, checkpoint, capsys
):
    for attempts in ("1f6", "1f5"):
        inbox.add(LOGIN_EVENTS, parse_logins(attempts))
    paths = inbox.path, output, checkpoint
    main(["live-login-fail-pattern", *paths, "--until", "end-of-input", "--print"])
    assert (
        capsys.readouterr().out
        == "Login Fail WithCep> Warning(1,5,6,login fail warning)\n"
    )


def test_small_batch_reads_only_its_own_keys_from_large_state_store(
    spark, inbox, restart, written, checkpoint
):
    inbox.add(
        LOGIN_EVENTS,
        parse_logins(" ".join(f"{user}f100" for user in range(300)) + " 300s100"),
    )
    restart(live_login_fail).catch_up()

    inbox.add(LOGIN_EVENTS, parse_logins("0s900000 1f101"))
    _, progress = run_until_idle(restart(live_login_fail))
    (state_operator,) = (
        batch.stateOperators[0] for batch in progress if batch.numInputRows
    )
    assert state_operator.customMetrics["rocksdbGetCount"] < 10
    assert state_operator.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert written(WARNING_SCHEMA, "warnings") == [(1, 100, 101)]

    state_df = spark.read.format("statestore").load(f"{checkpoint}/warnings")
    state_users_df = state_df.selectExpr(
        "explode_outer(value.groupState.user_ids) AS user_id"
    )
    assert sorted(row.user_id for row in state_users_df.collect()) == list(
        range(1, 300)
    )


def test_warning_is_emitted_in_same_batch_as_second_failure(
    inbox, restart, written, checkpoint
):
    inbox.add(LOGIN_EVENTS, parse_logins("1f100 2f100 3f100 3s100"))
    restart(live_login_fail).catch_up()

    inbox.add(LOGIN_EVENTS, parse_logins("1f101 3f101"))
    run_until_idle(restart(live_login_fail))
    assert written(WARNING_SCHEMA, "warnings") == [(1, 100, 101)]

    delete_last_commits(checkpoint)
    inbox.add(LOGIN_EVENTS, parse_logins("2f7"))
    restart(live_login_fail).catch_up()
    assert written(WARNING_SCHEMA, "warnings") == [(1, 100, 101), (2, 100, 7)]


def test_out_of_order_file_does_not_duplicate_warnings(inbox, restart, written):
    delayed_row, *other_rows = parse_logins("1f100 1f100 1f101")
    for rows in (other_rows, [delayed_row]):
        inbox.add(LOGIN_EVENTS, rows)
        restart(live_login_fail).catch_up()
    assert written("last_seq bigint", "warnings") == [
        delayed_row[:1],
        other_rows[1][:1],
    ]


def test_pattern_waits_for_watermark_and_drops_late_rows(
    inbox, restart, written, caplog
):
    inbox.add(LOGIN_EVENTS, parse_logins("1f10 2f11"))
    restart(live_login_fail_pattern).catch_up()
    assert written(WARNING_SCHEMA, "warnings") == []

    inbox.add(LOGIN_EVENTS, parse_logins("9s10 3f11 4f12"))
    restart(live_login_fail_pattern).catch_up()
    assert written(WARNING_SCHEMA, "warnings") == [(1, 10, 11), (2, 11, 11)]
    assert "batch 1 drops 1 late rows" in caplog.messages

    restart(live_login_fail_pattern).finish()
    assert written(WARNING_SCHEMA, "warnings") == [
        (1, 10, 11),
        (2, 11, 11),
        (3, 11, 12),
    ]


def test_out_of_order_rows_are_reordered_within_watermark_delay(
    inbox, restart, written
):
    for attempts in ("1f10 2f11 3f14", "9s10 4f13 9s30"):
        inbox.add(LOGIN_EVENTS, parse_logins(attempts))
        restart(live_login_fail_pattern, delay_seconds=5).catch_up()
    assert written(WARNING_SCHEMA, "warnings") == [(4, 13, 14)]


def test_inactive_orders_time_out_exactly_at_deadline(
    inbox, restart, written, checkpoint
):
    inbox.add(ORDER_EVENTS, orders("1c0 2c0 3c0 4c500 9o899"))
    restart(live_order_timeout).catch_up()
    assert written(OUTCOME_SCHEMA, "outcomes") == []

    inbox.add(ORDER_EVENTS, orders("2p899 3p898 9o900"))
    restart(live_order_timeout).catch_up()
    expected = [(1, "timeout"), (2, "payed"), (3, "timeout")]
    assert written(OUTCOME_SCHEMA, "outcomes") == expected

    delete_last_commits(checkpoint)
    restart(live_order_timeout).finish()
    assert written(OUTCOME_SCHEMA, "outcomes") == [*expected, (4, "timeout")]


def test_resolved_orders_are_evicted_from_state(inbox, restart, open_rows):
    inbox.add(ORDER_EVENTS, orders("1c0 2c500 2p600 3c700 4p800 9o850 5c900"))
    restart(live_order_timeout).catch_up()
    assert open_rows("order_id bigint, event_type string") == [
        (3, "create"),
        (5, "create"),
    ]


def test_resolved_carts_are_evicted_from_state(inbox, restart, open_rows):
    inbox.add(BEHAVIOR_EVENTS, actions("1c0 2c500 2b600 3c700 4b800 9v3600"))
    restart(live_abandoned_carts).catch_up()
    assert open_rows("user_id bigint, behavior string") == [(3, "cart")]


def test_timeout_rate_stores_counts_per_slide(
    inbox, restart, written, open_rows, checkpoint
):
    def process_batch(events):
        inbox.add(ORDER_EVENTS, orders(events))
        restart(live_timeout_rate, window_seconds=600, deadline_seconds=100).catch_up()
        delete_last_commits(checkpoint)
        assert open_rows("order_id bigint") == []
        counts_schema = "creates bigint, timeouts bigint"
        return open_rows(counts_schema), written(
            f"window_end_ms bigint, {counts_schema}"
        )

    assert process_batch("1c0 2c1 2p2 3c298 9o398") == ([(3, 2)], [])
    assert process_batch("4c398 4p398 9o399") == ([(1, 0), (3, 2)], [(300_000, 3, 2)])
    assert process_batch("9o699") == ([(1, 0)], [(300_000, 3, 2), (600_000, 4, 2)])


def test_prints_all_results_of_large_batch(spark, inbox, output, checkpoint, capsys):
    inbox.add(
        ORDER_EVENTS,
        orders(" ".join(f"{order}c0" for order in range(100)) + " 100c900"),
    )
    expected = [f"timeout> OrderResult({order},order time out)" for order in range(101)]

    run_until_idle(
        live_printed_results(spark, "order-timeout", inbox.path, output, checkpoint)
    )
    assert capsys.readouterr().out.splitlines() == expected[:100]
    live_printed_results(
        spark, "order-timeout", inbox.path, output, checkpoint
    ).finish()
    assert capsys.readouterr().out.splitlines() == expected[100:]

    TEXT_VIEWS["order-timeout"].follow(spark, output).catch_up()
    assert capsys.readouterr().out.splitlines() == expected


def test_detectors_resume_from_snapshot(
    spark, tmp_path, inbox, second_inbox, output, written
):
    history = {
        LOGIN_EVENTS: parse_logins("1f10 2f10 2s10"),
        ORDER_EVENTS: orders("1c0 2c500 3c500 9o900"),
    }
    folder = write_feeds(tmp_path / "history", history)
    store_detector_snapshot(
        spark, LOGIN_EVENTS.path(folder), ORDER_EVENTS.path(folder), folder
    )

    inbox.add(LOGIN_EVENTS, parse_logins("1f11 2f11"))
    second_inbox.add(ORDER_EVENTS, orders("2p1000"))
    for build, source in ((live_login_fail, inbox), (live_order_timeout, second_inbox)):
        checkpoint = str(tmp_path / build.__name__)
        build(
            spark, source.path, output, checkpoint, snapshot_path=f"{folder}/snapshot"
        ).finish()
    assert written(WARNING_SCHEMA, "warnings") == [(1, 10, 11)]
    assert written(OUTCOME_SCHEMA, "outcomes") == [(2, "payed"), (3, "timeout")]


def test_console_tails_output_when_attached_before_first_result(
    spark, inbox, restart, output, capsys
):
    inbox.add(ORDER_EVENTS, orders("1c0 2c0"))
    restart(live_order_timeout).catch_up()
    console = TEXT_VIEWS["order-timeout"].follow(spark, output)
    for events, expected in (
        ("1p5 9o6", "payed> OrderResult(1,order payed successfully)\n"),
        ("9o900", "timeout> OrderResult(2,order time out)\n"),
    ):
        inbox.add(ORDER_EVENTS, orders(events))
        restart(live_order_timeout).catch_up()
        console.catch_up()
        assert capsys.readouterr().out == expected


def test_burst_is_emitted_after_watermark_passes_deadline(inbox, restart, written):
    for attempts, expected in (("1f0 1f1 9s2", []), ("1f2 9s3", [(1, 0, 2)])):
        inbox.add(LOGIN_EVENTS, parse_logins(attempts))
        restart(live_failure_bursts).catch_up()
        assert written(WARNING_SCHEMA) == expected


def test_abandoned_carts_are_deduplicated_across_batches(inbox, restart, written):
    carts = actions("1c0 2c0")
    for rows in (carts, carts + actions("2b3599 9v3600")):
        inbox.add(BEHAVIOR_EVENTS, rows)
        restart(live_abandoned_carts).catch_up()
    assert written("user_id bigint") == [(1,)]


def test_session_stays_open_at_exactly_max_gap(inbox, restart, written):
    for events in ("1v0 2v1800", "1b1800 3v3601"):
        inbox.add(BEHAVIOR_EVENTS, actions(events))
        restart(live_user_sessions).catch_up()
    sessions = written("user_id bigint, start_time bigint, end_time bigint")
    assert sessions == [(1, 0, 1800), (2, 1800, 1800)]


def test_dedup_drops_duplicates_and_writes_late_records_separately(
    inbox, restart, written, checkpoint
):
    for events in ("1v0 1v40 1v50", "1v40 1v50 2v50 3v39 3v40"):
        inbox.add(BEHAVIOR_EVENTS, actions(events))
        restart(live_behavior_dedup, delay_seconds=10).catch_up()
        delete_last_commits(checkpoint)
    schema = "user_id bigint, event_time bigint"
    assert written(schema, "actions") == [(1, 0), (1, 40), (1, 50), (2, 50), (3, 40)]
    assert written(schema, "overdue") == [(3, 39)]


def test_lockout_is_emitted_immediately_and_counted_on_expiry(
    inbox, restart, written, checkpoint
):
    counts_schema = "lock_time bigint, blocked_rows bigint, blocked_successes bigint"
    for attempts, expected_locks, expected_lockouts in (
        ("1f0 1f1 1s1 9s2", [(1,)], []),
        ("1f900 1f901", [(1,)], [(1, 2, 1)]),
        ("1f902 9s1802", [(1,), (902,)], [(1, 2, 1), (902, 0, 0)]),
    ):
        inbox.add(LOGIN_EVENTS, parse_logins(attempts))
        restart(live_account_lockouts).catch_up()
        assert written("lock_time bigint", "locks") == expected_locks
        assert written(counts_schema, "lockouts") == expected_lockouts
        delete_last_commits(checkpoint)


def test_faster_stream_backlog_is_written_once(
    spark, inbox, second_inbox, output, checkpoint, open_rows
):
    second_inbox.add(LOGIN_EVENTS, parse_logins("1f10 1f10 1f10 9s11"))
    backlog_files = []
    for events in ("1b100 2b5000", "3b9000"):
        inbox.add(BEHAVIOR_EVENTS, actions(events))
        live_held_buys(
            spark, inbox.path, second_inbox.path, output, checkpoint
        ).catch_up()
        backlog_files.append(set(Path(checkpoint, "waiting").rglob("*.parquet")))
        assert open_rows("user_id bigint, event_time bigint, fail_count bigint") == [
            (1, 10, 3)
        ]
    assert backlog_files[0] < backlog_files[1]
    assert spark.read.parquet(f"{checkpoint}/waiting").count() == 3


def test_purchases_are_buffered_until_login_stream_catches_up(
    spark, inbox, second_inbox, output, checkpoint, written
):
    inbox.add(BEHAVIOR_EVENTS, actions("1b1000 9v90000"))
    for attempts, expected in (("1f100 1f101", []), ("1f1000 9s1001", [(1000, 2)])):
        second_inbox.add(LOGIN_EVENTS, parse_logins(attempts))
        live_held_buys(
            spark, inbox.path, second_inbox.path, output, checkpoint
        ).catch_up()
        assert written("buy_time bigint, fail_count bigint") == expected


def test_late_hits_watermark_persists_across_restart(
    inbox, restart, written, checkpoint
):
    latest_hits = hits("/new", 184_999)
    inbox.add(ACCESS_EVENTS, latest_hits)
    restart(live_late_hits).catch_up()
    delete_last_commits(checkpoint)
    inbox.add(ACCESS_EVENTS, latest_hits + hits("/old", 0, 124_999, 125_000))
    restart(live_late_hits).catch_up()
    assert written("route string, event_time_ms bigint, windows_missed bigint") == [
        ("late", 0, 12),
        ("late", 124_999, 1),
        ("repeated", 184_999, None),
        ("timely", 125_000, 0),
        ("timely", 184_999, 0),
    ]


def test_late_hits_job_fails_on_unseen_out_of_order_seq(inbox, restart):
    delayed_row, newer_row = hits("/a", 1_000, 2_000)
    inbox.add(ACCESS_EVENTS, [newer_row])
    restart(live_late_hits).catch_up()
    inbox.add(ACCESS_EVENTS, [delayed_row])
    with pytest.raises(
        StreamingQueryException, match=f"seq {delayed_row[0]} came after later ones"
    ):
        restart(live_late_hits).catch_up()


def test_order_states_are_idempotent_on_batch_replay(
    spark, inbox, restart, output, checkpoint
):
    for events in ("1c10 1p20", "1o15 1c5 2c30", "2o30"):
        inbox.add(ORDER_EVENTS, orders(events))
        restart(live_order_states).catch_up()
        delete_last_commits(checkpoint)
    main(["export-order-states", output, f"{output}_copy"])
    states = sorted(collect_rows(spark.read.parquet(f"{output}_copy/order_states")))
    assert states == [(1, 5, 20, "pay", 20, 4), (2, 30, None, "other", 30, 2)]


def test_lines_are_ingested_exactly_once(
    spark, inbox, second_inbox, output, checkpoint, written
):
    for event_time in (90_000, 5):
        inbox.add_lines([f"1,2,3,pv,{event_time}", ""])
        second_inbox.add_lines(["a - - 01/01/1970:00:00:07 +0000 GET /"])
        live_line_landing(
            spark, inbox.path, second_inbox.path, output, checkpoint
        ).catch_up()
        delete_last_commits(checkpoint)
    assert written("event_time_ms bigint", "behavior") == [(5_000,), (90_000_000,)]
    assert written("event_time_ms bigint", "access") == [(7_000,)] * 2
    assert written("feed string, line string", "quarantine") == [("behavior", "")] * 2


def test_state_key_count_is_bounded_for_many_users(
    spark, inbox, restart, written, checkpoint
):
    users = [2**62 + offset for offset in range(STATE_GROUPS + 500)]
    reset_users = users[:100]
    fast_users = users[100:200]
    slow_users = users[200:300]
    second_batch = {
        "s100": reset_users,
        "f101": reset_users[:50] + fast_users,
        "f102": slow_users,
    }
    for batch in ({"f100": users}, second_batch):
        attempts = (
            f"{user}{attempt}"
            for attempt, user_ids in batch.items()
            for user in user_ids
        )
        inbox.add(LOGIN_EVENTS, parse_logins(" ".join(attempts)))
        restart(live_login_fail).catch_up()
    assert written(WARNING_SCHEMA, "warnings") == [
        (user, 100, 101) for user in fast_users
    ]

    state_df = spark.read.format("statestore").load(f"{checkpoint}/warnings")
    assert state_df.count() <= STATE_GROUPS
    state_users = collect_rows(
        state_df.selectExpr("explode_outer(value.groupState.user_ids)")
    )
    assert sorted(state_users) == [(user,) for user in users[:50] + users[100:]]


def test_spraying_stores_one_count_per_open_slide(
    inbox, restart, written, open_rows, checkpoint
):
    options = {"window_seconds": 30, "slide_seconds": 10, "min_accounts": 2}
    for attempts in ("1f0 1f11 1f12 9s20", "1f13 2f5 2f14 9s30"):
        inbox.add(LOGIN_EVENTS, parse_logins(attempts))
        restart(live_password_spraying, **options).catch_up()
        delete_last_commits(checkpoint)
    assert open_rows("failed_user bigint, cnt bigint") == [(1, 3), (2, 1)]

    restart(live_password_spraying, **options).finish()
    schema = "window_end_ms bigint, failed_users bigint, fail_count bigint, success_count bigint"
    assert written(schema) == [(30_000, 2, 6, 1), (40_000, 2, 4, 2)]


def test_rate_alerts_store_one_count_per_open_slide(inbox, restart, written, open_rows):
    options = {"window_seconds": 7, "slide_seconds": 3, "max_requests": 3}
    for rows in (hits("/b", 0) + hits("/a", 1), hits("/b", 2)):
        inbox.add(ACCESS_EVENTS, rows)
        restart(live_rate_alerts, **options).catch_up()
    assert open_rows("url string, cnt bigint") == [("/a", 1), ("/b", 2)]

    inbox.add(ACCESS_EVENTS, hits("/a", 6_999) + hits("/b", 7_000))
    restart(live_rate_alerts, **options).finish()
    alerts = written(
        "window_end_ms bigint, cnt bigint, top_url string, top_url_cnt bigint"
    )
    assert alerts == [(7_000, 4, "/a", 2)]


def test_hot_items_keep_only_open_slides_in_state(inbox, restart, written, open_rows):
    inbox.add_lines(
        ["1,6,1,pv,0", "1,7,1,pv,3600", "2,7,1,pv,3601", "1,8,99999999999,pv,90000"]
    )
    restart(live_hot_items).catch_up()
    assert open_rows("item_id bigint, cnt bigint") == [(7, 2)]
    assert written("window_end_ms bigint", "reports") == [
        (n * 300_000,) for n in range(1, 13)
    ]


def test_windows_closed_within_batch_are_printed_and_not_kept_in_state(
    spark, inbox, output, checkpoint, open_rows, capsys
):
    inbox.add_lines(["1,7,1,pv,0", "1,7,1,buy,3600"])
    live_printed_results(spark, "hot-items", inbox.path, output, checkpoint).catch_up()
    reports = (
        f"transStream> 时间：{n * 300_000}\n1:商品ID=7浏览量=1\n\n"
        for n in range(1, 13)
    )
    assert capsys.readouterr().out == "".join(reports)
    assert open_rows("item_id bigint") == []


def test_hot_urls_keep_only_open_slides_in_state(inbox, restart, open_rows):
    times = ("00:00", "02:00", "02:04")
    inbox.add_lines(
        f"192.0.2.1 - - 01/01/1970:00:{time} +0000 GET /a" for time in times
    )
    restart(live_hot_urls).catch_up()
    assert open_rows("url string, cnt bigint") == [("/a", 2)]


def test_longer_watermark_delay_does_not_reopen_url_windows(
    inbox, restart, written, open_rows
):
    for times, delay in (((0, 60_000), 0), ((1, 60_001), 60)):
        inbox.add(ACCESS_EVENTS, hits("/a", *times))
        restart(live_url_counts, delay_seconds=delay).catch_up()
    assert open_rows("url string, cnt bigint") == [("/a", 2)]
    restart(live_url_counts).finish()
    expected = [(n * 5_000, 1 if n <= 12 else 2) for n in range(1, 25)]
    assert written("window_end_ms bigint, cnt bigint") == expected


def test_out_of_order_events_merge_into_open_sessions(
    inbox, restart, written, open_rows, checkpoint, tiny_slices
):
    options = {"max_gap_seconds": 10, "delay_seconds": 50}
    for events in ("1v100 1v110 1v120 1v140 2v0", "1v100 1v101 1b130 2v5"):
        inbox.add(BEHAVIOR_EVENTS, actions(events))
        restart(live_user_sessions, **options).catch_up()
        delete_last_commits(checkpoint)
    schema = "user_id bigint, start_time bigint, end_time bigint, event_count bigint, buys bigint"
    assert open_rows(schema) == [(1, 100, 140, 7, 1)]
    restart(live_user_sessions, **options).finish()
    assert written(schema) == [(1, 100, 140, 7, 1), (2, 0, 0, 1, 0)]
