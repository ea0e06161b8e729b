"""Test replaying stored feeds through the live jobs. All input is synthetic."""

import threading

import pytest

from shopsignal.plans.alerts import printing
from shopsignal.plans.items import hot as hot_items
from shopsignal.plans.traffic import hot as hot_urls
from shopsignal.sources.feeds import ACCESS_LINES, BEHAVIOR_LINES
from tests.helpers import to_row_multiset, get_physical_plan, write_feeds
from tests.odd_feeds import CORRUPT_ACCESS_LINES, CORRUPT_BEHAVIOR_LINES

SHOPPER_LINES = [
    "9,9,9,pv,-0",
    "8,8,8,,\t9\x01,77",
    "7,7,7,buy, +010 ",
    "1,1,1,pv,4102444799,",
]
LOG_LINES = [
    "a - - 31/12/1999:23:59:59 +0000 GET /",
    " - - 31/01/2000:09:59:59 -0800 GET /two words",
    "a -  31/01/2000:10:00:58 +0800 GET /",
    "a - - 31/01/2000:10:01:00 UTC  /",
    "a - - 01/02/2000:00:00:00 +0000 GET /",
]


@pytest.mark.parametrize(
    ("job", "feed", "valid", "corrupt"),
    [
        (hot_items, BEHAVIOR_LINES, SHOPPER_LINES, CORRUPT_BEHAVIOR_LINES),
        (hot_urls, ACCESS_LINES, LOG_LINES, CORRUPT_ACCESS_LINES),
    ],
)
def test_lines_are_sorted_by_time_without_full_parse(
    spark, tmp_path, job, feed, valid, corrupt
):
    data_dir = write_feeds(
        tmp_path, {feed: list(enumerate([*corrupt, *reversed(valid)]))}
    )
    lines_df = feed.load(spark, data_dir)
    recording = job.in_time_order(lines_df)
    sorted_rows = recording.rows.orderBy(recording.position).select("line").collect()
    assert [row.line for row in sorted_rows if row.line in valid] == valid
    assert to_row_multiset(sorted_rows) == to_row_multiset(lines_df.select("line"))
    assert "split(" not in get_physical_plan(recording.rows)


def test_printing_jobs_are_replayed_concurrently(spark, empty_dir, monkeypatch):
    barrier = threading.Barrier(len(printing.TEXT_VIEWS), timeout=60)
    arrival_indices = []
    monkeypatch.setattr(
        printing, "replay", lambda *_: arrival_indices.append(barrier.wait())
    )
    printing.stream_printed_results(spark, empty_dir)
    assert sorted(arrival_indices) == list(range(len(printing.TEXT_VIEWS)))


def test_stream_printed_results_propagates_replay_failure(
    spark, empty_dir, monkeypatch
):
    def fake_replay(_build_job, recording):
        if "order_id" in recording.rows.columns:
            raise OSError("the orders are unreadable")

    monkeypatch.setattr(printing, "replay", fake_replay)
    with pytest.raises(OSError, match="unreadable"):
        printing.stream_printed_results(spark, empty_dir)
