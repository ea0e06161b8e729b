"""Test the backfill and ingestion jobs through the CLI. All input data is synthetic."""

import re
from datetime import date

import pytest

from shopsignal import catalog
from shopsignal.cli import build_parser, main
from shopsignal.plans.items.late_views import IncrementalRanking
from shopsignal.plans.shoppers.activity import (
    VIEWER_SUMMARY_SCHEMA,
    estimate_rolling_viewers,
    estimate_viewers_between,
)
from shopsignal.sources.feeds import (
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    Feed,
    SchemaMismatchError,
)
from shopsignal.sources.lines import InvalidLineError
from shopsignal.sources.sinks import read_table
from shopsignal.streaming.tables import UpsertTable
from tests.helpers import (
    to_row_multiset,
    configured,
    list_subdirs,
    create_df,
    collect_rows,
)
from tests.shorthand import actions, parse_logins, orders

BEHAVIOR_LINES = [
    "1,10,100,pv,1511658000",
    "2,10,100,pv,1511658001",
    "3, 20 ,100, pv ,1511658002",
    "4,30,200,pv,1511658003",
    "5,40,200,pv,1511658299",
    "6,40,200,buy,1511658299",
    "7,40,200,pv,1511658300",
    "8,20,100,PV,1511658301",
]
LOG_LINE = "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /images/search.png"


def test_hot_items_backfill_overwrites_output_on_rerun(spark, inbox, output, capsys):
    inbox.add_lines([*BEHAVIOR_LINES, "no,line"])
    main(["backfill-hot-items", inbox.path, output, "--top", "1"])
    main(["backfill-hot-items", inbox.path, output])

    ranking = sorted(collect_rows(spark.read.parquet(f"{output}/ranking")))
    assert len(ranking) == 37
    assert [row[2:] for row in ranking[:3]] == [(10, 2), (20, 1), (30, 1)]
    assert [row[2:] for row in ranking[3:6]] == [(10, 2), (40, 2), (20, 1)]
    assert min(collect_rows(spark.read.parquet(f"{output}/reports"))) == (
        1511658300000,
        "transStream",
        "时间：1511658300000\n1:商品ID=10浏览量=2\n2:商品ID=20浏览量=1\n3:商品ID=30浏览量=1\n",
    )
    assert collect_rows(spark.read.parquet(f"{output}/quarantine")) == [
        ("no,line", "short")
    ]

    with pytest.raises(InvalidLineError, match="no,line"):
        main(["backfill-hot-items", inbox.path, output, "--fail-on-invalid"])
    main(["show", "hot-items", output, "--last", "1"])
    assert (
        capsys.readouterr().out
        == "transStream> 时间：1511661900000\n1:商品ID=40浏览量=1\n\n"
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_hot_urls_backfill_reports_in_source_time_zone(spark, inbox, output, zone):
    inbox.add_lines([LOG_LINE])
    main(
        [
            "backfill-hot-urls",
            inbox.path,
            output,
            "--time-zone",
            zone,
            "--fail-on-invalid",
        ]
    )
    reports = sorted(collect_rows(spark.read.parquet(f"{output}/reports")))
    assert len(reports) == 12
    assert (
        reports[0][1]
        == "时间:2015-05-17 10:05:05.0\nNo1: url=/images/search.png 流量=1\n"
    )


def test_reload_removes_stale_date_partitions(spark, inbox, second_inbox, output):
    inbox.add_lines(["1,2,3,pv,0", "1,2,3,pv,86400"])
    second_inbox.add_lines(["1,2,3,pv,86399"])
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        main(["load-behavior-lines", inbox.path, output])
        assert list_subdirs(output, "events") == [
            "event_date=1970-01-01",
            "event_date=1970-01-02",
        ]
        main(["load-behavior-lines", second_inbox.path, output])
        assert list_subdirs(output, "events") == ["event_date=1970-01-01"]


def test_typed_events_missing_id_or_time_are_quarantined(
    spark, inbox, second_inbox, output
):
    inbox.add(LOGIN_EVENTS, [(1, 5, None, None, 9), (2, None, "x", "fail", 9)])
    second_inbox.add(ORDER_EVENTS, [(1, 6, "pay", 9), (3, 6, "pay", None)])
    main(["load-typed-events", inbox.path, second_inbox.path, output])
    assert list_subdirs(output, "events") == ["feed=login", "feed=order"]
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "feed", "seq", "reason"
    )
    assert to_row_multiset(quarantine_df) == to_row_multiset(
        [("login", 2, "no_id"), ("order", 3, "no_time")]
    )


@pytest.mark.parametrize(
    "schema",
    [
        "seq bigint, order_id int, event_type string, event_time bigint",
        "seq bigint, event_type string, event_time bigint",
        f"{ORDER_EVENTS.schema}, note string",
    ],
)
@pytest.mark.parametrize(("sound_files", "row_count"), [(0, 0), (1, 0), (1, 1)])
def test_typed_events_with_mismatched_schema_are_rejected(
    spark, inbox, second_inbox, output, schema, sound_files, row_count
):
    inbox.add(LOGIN_EVENTS, [(1 - 2**63, None, None, "\U0010ffff", None)])
    for _ in range(sound_files):
        second_inbox.add(ORDER_EVENTS, orders("1c0"))
    second_inbox.add(
        Feed("other", schema), [(1, *[None] * schema.count(","))] * row_count
    )
    with pytest.raises(SchemaMismatchError, match="order_events"):
        main(["load-typed-events", inbox.path, second_inbox.path, output])
    assert list_subdirs(output) == []


def test_access_log_timestamps_are_parsed_in_source_time_zone(spark, inbox, output):
    inbox.add_lines([LOG_LINE, "too short"])
    main(["load-access-lines", inbox.path, output, "--time-zone", "Pacific/Auckland"])
    assert list_subdirs(output, "events") == ["event_date=2015-05-16"]
    events_df = read_table(
        spark, f"{output}/events", "event_time_ms bigint, url string"
    )
    assert collect_rows(events_df) == [(1_431_813_903_000, "/images/search.png")]
    assert collect_rows(spark.read.parquet(f"{output}/quarantine")) == [
        ("too short", "short")
    ]


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        ("login-fail", [], ["1,10,11", "3,30,20"]),
        ("login-fail", ["--within-seconds", "3"], ["1,10,11", "1,11,13", "3,30,20"]),
        ("login-fail-pattern", [], ["1,13,14"]),
        ("login-fail-pattern", ["--per-user"], ["1,10,11"]),
    ],
)
def test_login_backfills(spark, inbox, output, capsys, job, options, expected):
    inbox.add(LOGIN_EVENTS, parse_logins("1f10 2s10 1f11 1f13 2f14 3f30 3f20"))
    main([f"backfill-{job}", inbox.path, output, *options])
    main(["show", job, output])
    assert (
        re.findall(r"> Warning\(([\d,]+),login fail", capsys.readouterr().out)
        == expected
    )


def test_order_outcomes_are_partitioned_by_label(spark, inbox, output, capsys):
    inbox.add(ORDER_EVENTS, orders("1c42 2c43 2o45 2p50 1p1120"))
    main(["backfill-order-timeout", inbox.path, output])
    assert list_subdirs(output, "outcomes") == ["label=payed", "label=timeout"]
    main(["show", "order-timeout", output])
    assert capsys.readouterr().out.splitlines() == [
        "timeout> OrderResult(1,order time out)",
        "payed> OrderResult(2,order payed successfully)",
    ]
    main(["backfill-order-timeout", inbox.path, output, "--deadline-seconds", "1200"])
    assert list_subdirs(output, "outcomes") == ["label=payed"]


def test_alert_lines_are_written_as_text_partitioned_by_label(
    spark, inbox, second_inbox, output
):
    inbox.add(LOGIN_EVENTS, parse_logins("1f47 1f48"))
    second_inbox.add(ORDER_EVENTS, orders("1c0"))
    for _ in range(2):
        main(["backfill-alert-lines", inbox.path, second_inbox.path, output])
    assert to_row_multiset(spark.read.text(f"{output}/alerts")) == to_row_multiset(
        [
            ("loginFail> Warning(1,47,48,login fail)", "loginFail"),
            (
                "Login Fail WithCep> Warning(1,47,48,login fail warning)",
                "Login Fail WithCep",
            ),
            ("timeout> OrderResult(1,order time out)", "timeout"),
        ]
    )


def test_viewer_summaries_merge_across_overlapping_batches(
    spark, inbox, second_inbox, output
):
    inbox.add(BEHAVIOR_EVENTS, actions("1v0 2v5 2v86400 3v86400"))
    second_inbox.add(BEHAVIOR_EVENTS, actions("3v172800 4v172800 2v86401"))
    for source, name in (
        (inbox, "monday"),
        (second_inbox, "tuesday"),
        (second_inbox, "tuesday"),
    ):
        main(["store-viewer-summaries", source.path, output, name])
    summaries_df = read_table(spark, output, VIEWER_SUMMARY_SCHEMA)
    assert collect_rows(
        estimate_viewers_between(summaries_df, date(1970, 1, 2), date(1970, 1, 3))
    ) == [(1, 5, 3)]
    daily_estimates = sorted(collect_rows(estimate_rolling_viewers(summaries_df)))
    assert [row[2:] for row in daily_estimates] == [(2, 2, 2), (3, 2, 3), (2, 2, 4)]


def test_ranking_merge_is_idempotent_after_partial_failure(
    spark, inbox, output, monkeypatch
):
    def create_batch_df(rows):
        return create_df(spark, BEHAVIOR_EVENTS.schema, rows)

    def fail_upsert(*_):
        raise InterruptedError

    first_batch = actions("1v86000 1v500000", item=1)
    late_batch = actions("1v86400 2v86401", item=2)
    last_batch = actions("1v900000", item=3)

    ranking = IncrementalRanking(spark, f"{output}/in_steps", top=1)
    ranking.merge("1", create_batch_df(first_batch))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_upsert)
        ranking.merge("01", create_batch_df(late_batch))
    for name, rows in (("2", last_batch), ("01", late_batch), ("1", first_batch)):
        ranking.merge(name, create_batch_df(rows))

    inbox.add(BEHAVIOR_EVENTS, first_batch + late_batch + last_batch)
    main(
        [
            "merge-hot-items-delivery",
            inbox.path,
            f"{output}/at_once",
            "all",
            "--top",
            "1",
        ]
    )
    main(["export-stored-ranking", f"{output}/at_once", output])
    assert to_row_multiset(ranking.read()) == to_row_multiset(
        spark.read.parquet(f"{output}/hot_items")
    )
    assert (86_700_000, 1, 2, 2) in to_row_multiset(ranking.read())


def test_report_is_written_to_output_path(spark, odd_dir, output):
    main(["report", "order_reconciliation", odd_dir, "--output-path", output])
    expected_df = catalog.reports()["order_reconciliation"](spark, odd_dir)
    assert to_row_multiset(
        spark.read.parquet(f"{output}/order_reconciliation")
    ) == to_row_multiset(expected_df)


def test_every_job_has_cli_command_with_help(capsys):
    parser = build_parser()
    for name in [
        *catalog.get_batch_jobs(),
        *catalog.get_streaming_jobs(),
        "report",
        "show",
    ]:
        command = name.replace("_", "-")
        assert command in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert "output" in capsys.readouterr().out
