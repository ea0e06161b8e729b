"""Hot items: the most viewed items per one-hour sliding window, built from raw behavior logs.

Both jobs write ``reports`` and ``quarantine`` under their output path. The backfill also writes the
``ranking`` table that the reports are derived from.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import HOUR, MINUTE
from shopsignal.functions.text import format_template
from shopsignal.operators.ranking import RANK, format_ranking_reports
from shopsignal.operators.windows import (
    HOUR_BY_FIVE_MINUTES,
    WINDOW_END,
    SlidingWindows,
    count_levels,
    top_n_per_window,
)
from shopsignal.plans.leaderboards import Leaderboard
from shopsignal.plans.shoppers.actions import VIEW, is_action
from shopsignal.sources.feeds import BEHAVIOR_LINES
from shopsignal.sources.lines import (
    behavior_time_sort_key,
    parse_behavior_lines,
    read_lines,
    stream_lines,
    select_valid_rows,
)
from shopsignal.sources.sinks import read_table
from shopsignal.storage import join_path, create_scratch_dir
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.replay import ReplaySource, replay

TOP_ITEMS = 3

# The published report format: a label, a "time: <window end>" header, then
# "<rank>:item id=<id>views=<count>" per item.
REPORT_LABEL = "transStream"
REPORT_HEADER = "时间：{}"
REPORT_ENTRY = "{}:商品ID={}浏览量={}"

RANKING_SCHEMA = "window_end_ms bigint, rnk bigint, item_id bigint, cnt bigint"
REPORT_SCHEMA = "window_end_ms bigint, label string, report string"


def rank_items(
    views: DataFrame,
    windows: SlidingWindows = HOUR_BY_FIVE_MINUTES,
    top: int = TOP_ITEMS,
) -> DataFrame:
    """Return the ``top`` items per window. ``views`` needs ``item_id`` and ``event_time_ms``."""
    span_counts = count_levels(views, ["item_id"], "event_time_ms", windows)
    return top_n_per_window(span_counts, windows, "item_id", top)


def item_reports(ranking: DataFrame) -> DataFrame:
    """Format an item ranking as one labelled text report per window."""
    header = format_template(REPORT_HEADER, WINDOW_END)
    entry = format_template(REPORT_ENTRY, RANK, "item_id", "cnt")
    reports = format_ranking_reports(ranking, WINDOW_END, header, entry)
    return reports.select(WINDOW_END, F.lit(REPORT_LABEL).alias("label"), "report")


def in_time_order(lines: DataFrame) -> ReplaySource:
    """Build a source that replays behavior log lines in event-time order, so none arrives late."""
    keyed_lines = lines.select(
        "line", behavior_time_sort_key(F.col("line")).alias("time_order")
    )
    return ReplaySource(keyed_lines, "time_order", as_text=True)


def backfill_hot_items(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    top: int = TOP_ITEMS,
    window_seconds: int = HOUR,
    slide_seconds: int = 5 * MINUTE,
    input_format: str = "text",
    fail_on_invalid: bool = False,
) -> None:
    """Rank the most viewed items per window from historical logs, overwriting existing output."""
    parsed = parse_behavior_lines(read_lines(spark, input_path, input_format))
    _build_leaderboard(top, window_seconds, slide_seconds).backfill(
        parsed, output_path, fail_on_invalid
    )


def live_hot_items(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    top: int = TOP_ITEMS,
    window_seconds: int = HOUR,
    slide_seconds: int = 5 * MINUTE,
    delay_seconds: int = 0,
    fail_on_invalid: bool = False,
) -> LiveJob:
    """Stream behavior logs and report the most viewed items as each window closes.

    Every valid line advances the watermark, even if it is not a view. A late view is excluded from
    closed windows but still counts in open ones.
    """
    job = LiveJob(spark, checkpoint_path)
    parsed = parse_behavior_lines(
        stream_lines(spark, input_path), strict=fail_on_invalid
    )
    _build_leaderboard(top, window_seconds, slide_seconds).follow(
        job, parsed, output_path, delay_seconds
    )
    return job


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return its ranking table: the top three items per one-hour window."""
    output_path = create_scratch_dir(spark, "hot-items")
    backfill_hot_items(
        spark, BEHAVIOR_LINES.path(data_dir), output_path, input_format="parquet"
    )
    return read_table(spark, join_path(output_path, "ranking"), RANKING_SCHEMA)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text report of the three most viewed items for each one-hour sliding window."""
    actions = select_valid_rows(
        parse_behavior_lines(BEHAVIOR_LINES.load(spark, data_dir))
    )
    return item_reports(rank_items(actions.filter(is_action(VIEW))))


def stream_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logs in event-time order through the hot-items streaming job and return its reports."""
    output_path = replay(
        live_hot_items, in_time_order(BEHAVIOR_LINES.load(spark, data_dir))
    )
    return read_table(spark, join_path(output_path, "reports"), REPORT_SCHEMA)


def _build_leaderboard(
    top: int, window_seconds: int, slide_seconds: int
) -> Leaderboard:
    windows = SlidingWindows(window_seconds, slide_seconds)
    return Leaderboard("item_id", is_action(VIEW), windows, top, item_reports)
