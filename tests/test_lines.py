"""Tests for the behavior and access log parsers. All lines, valid and corrupt, are synthetic."""

import pytest

from shopsignal.sources.lines import (
    parse_access_lines,
    parse_behavior_lines,
    select_rejected_lines,
    select_valid_rows,
)
from tests.helpers import get_executed_plan, create_df, collect_rows
from tests.odd_feeds import CORRUPT_ACCESS_LINES, CORRUPT_BEHAVIOR_LINES


def create_lines_df(spark, lines):
    return create_df(spark, "line string", [(line,) for line in lines])


def test_behavior_parser_trims_and_casts_fields(spark):
    padding = "".join(map(chr, range(0x21)))
    expected = {
        "1,10,100,pv,1511658000": (1, 10, 100, "pv", 1511658000000),
        "+007, -20 ,\t0, PV ,0,extra,fields": (7, -20, 0, "PV", 0),
        "1,2,3,,4102444799": (1, 2, 3, "", 4102444799000),
        "1,2,3,pv\xa0,5,": (1, 2, 3, "pv\xa0", 5000),
        f"{-(2**63)},{'0' * 40}2,{2**31 - 1},\"pv\",-0": (
            -(2**63),
            2,
            2**31 - 1,
            '"pv"',
            0,
        ),
        ",".join(f"{padding}{field}{padding}" for field in "123x5"): (
            1,
            2,
            3,
            "x",
            5000,
        ),
    }
    parsed_df = parse_behavior_lines(create_lines_df(spark, expected))
    assert collect_rows(select_valid_rows(parsed_df)) == list(expected.values())


def test_access_parser_preserves_tokens_and_ignores_utc_offset(spark):
    lines = [
        "a - - 17/05/2015:10:05:03 +0800 GET /x?y=%20",
        " - ann 29/02/2024:23:59:59 UTC  /two words",
    ]
    assert collect_rows(
        select_valid_rows(parse_access_lines(create_lines_df(spark, lines)))
    ) == [
        ("a", "-", 1431857103000, "GET", "/x?y=%20", "+0800"),
        ("", "ann", 1709251199000, "", "/two", "UTC"),
    ]


def test_access_parser_uses_configured_time_zone(spark):
    lines_df = create_lines_df(spark, ["a - - 17/05/2015:10:05:03 +0000 GET /"])
    (row,) = parse_access_lines(lines_df, time_zone="Asia/Shanghai").collect()
    assert row.event_time_ms == 1431857103000 - 8 * 3_600_000


@pytest.mark.parametrize(
    ("parse", "corrupt"),
    [
        (parse_behavior_lines, CORRUPT_BEHAVIOR_LINES),
        (parse_access_lines, CORRUPT_ACCESS_LINES),
    ],
)
class TestCorruptLines:
    def test_rejected_with_first_failure_reason(self, spark, parse, corrupt):
        parsed_df = parse(create_lines_df(spark, corrupt))
        assert dict(collect_rows(select_rejected_lines(parsed_df))) == corrupt
        assert select_valid_rows(parsed_df).isEmpty()

    def test_strict_mode_raises_even_when_filtered_out(self, spark, parse, corrupt):
        parsed_df = parse(create_lines_df(spark, corrupt), strict=True)
        with pytest.raises(Exception, match="invalid line"):
            select_valid_rows(parsed_df).filter("event_time_ms = 1").count()


def test_filters_do_not_duplicate_split_expression(spark):
    lines_df = spark.range(3).selectExpr("concat(id, ',2,3,pv,5') AS line")
    views_df = select_valid_rows(parse_behavior_lines(lines_df)).filter(
        "behavior = 'pv' AND item_id > 0"
    )
    assert get_executed_plan(views_df).count("split(") == 1
