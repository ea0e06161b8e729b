"""Hot URLs: the most requested URLs per sliding one-minute window, from raw web server logs.

All HTTP methods are counted, and URLs are matched exactly. Both jobs write ``reports`` and
``quarantine`` under their output path. The backfill also writes the ``ranking`` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import MINUTE, format_local_time
from shopsignal.functions.text import format_template
from shopsignal.operators.ranking import RANK, format_ranking_reports
from shopsignal.operators.windows import (
    MINUTE_BY_FIVE_SECONDS,
    WINDOW_END,
    SlidingWindows,
    count_levels,
    top_n_per_window,
)
from shopsignal.plans.leaderboards import Leaderboard
from shopsignal.plans.traffic.requests import WATERMARK_DELAY_SECONDS
from shopsignal.sources.feeds import ACCESS_LINES
from shopsignal.sources.lines import (
    access_time_sort_key,
    parse_access_lines,
    read_lines,
    stream_lines,
    select_valid_rows,
)
from shopsignal.sources.sinks import read_table
from shopsignal.storage import join_path, create_scratch_dir
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.replay import ReplaySource, replay

TOP_URLS = 5

# The published report format: "time:end", then "No<rank>: url=... traffic=..." per URL.
REPORT_HEADER = "时间:{}.0"
REPORT_ENTRY = "No{}: url={} 流量={}"

RANKING_SCHEMA = "window_end_ms bigint, rnk bigint, url string, cnt bigint"
REPORT_SCHEMA = "window_end_ms bigint, report string"


def rank_urls(
    hits: DataFrame,
    windows: SlidingWindows = MINUTE_BY_FIVE_SECONDS,
    top: int = TOP_URLS,
) -> DataFrame:
    """Return the ``top`` URLs per window. ``hits`` must have ``url`` and ``event_time_ms``."""
    count_spans = count_levels(hits, ["url"], "event_time_ms", windows)
    return top_n_per_window(count_spans, windows, "url", top)


def url_reports(ranking: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Format one text report per ranking window, with its end in ``time_zone`` as the header."""
    header = format_template(REPORT_HEADER, format_local_time(WINDOW_END, time_zone))
    return format_ranking_reports(
        ranking, WINDOW_END, header, format_template(REPORT_ENTRY, RANK, "url", "cnt")
    )


def in_time_order(lines: DataFrame) -> ReplaySource:
    """Build a source that replays log lines in event-time order, so none arrive late."""
    with_sort_key = lines.select(
        "line", access_time_sort_key(F.col("line")).alias("time_order")
    )
    return ReplaySource(with_sort_key, "time_order", as_text=True)


def backfill_hot_urls(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    top: int = TOP_URLS,
    window_seconds: int = MINUTE,
    slide_seconds: int = 5,
    time_zone: str = "UTC",
    input_format: str = "text",
    fail_on_invalid: bool = False,
) -> None:
    """Rank the most requested URLs per window in historical logs, overwriting existing output."""
    leaderboard = _build_leaderboard(top, window_seconds, slide_seconds, time_zone)
    parsed = parse_access_lines(
        read_lines(spark, input_path, input_format), time_zone=time_zone
    )
    leaderboard.backfill(parsed, output_path, fail_on_invalid)


def live_hot_urls(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    top: int = TOP_URLS,
    window_seconds: int = MINUTE,
    slide_seconds: int = 5,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    time_zone: str = "UTC",
    fail_on_invalid: bool = False,
) -> LiveJob:
    """Report the most requested URLs in a log stream as each window closes.

    A window closes ``delay_seconds`` of event time after its end. A late line is excluded from
    closed windows but counted in those still open.
    """
    job = LiveJob(spark, checkpoint_path)
    lines = stream_lines(spark, input_path)
    parsed = parse_access_lines(lines, time_zone=time_zone, strict=fail_on_invalid)
    leaderboard = _build_leaderboard(top, window_seconds, slide_seconds, time_zone)
    leaderboard.follow(job, parsed, output_path, delay_seconds)
    return job


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return the top five URLs per one-minute window."""
    output_path = create_scratch_dir(spark, "hot-urls")
    backfill_hot_urls(
        spark, ACCESS_LINES.path(data_dir), output_path, input_format="parquet"
    )
    return read_table(spark, join_path(output_path, "ranking"), RANKING_SCHEMA)


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text report of the top five URLs per one-minute window of historical logs."""
    hits = select_valid_rows(parse_access_lines(ACCESS_LINES.load(spark, data_dir)))
    return url_reports(rank_urls(hits))


def stream_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay log lines through the streaming job in event-time order and return the reports."""
    output_path = replay(
        live_hot_urls, in_time_order(ACCESS_LINES.load(spark, data_dir))
    )
    return read_table(spark, join_path(output_path, "reports"), REPORT_SCHEMA)


def _build_leaderboard(
    top: int, window_seconds: int, slide_seconds: int, time_zone: str
) -> Leaderboard:
    windows = SlidingWindows(window_seconds, slide_seconds)
    return Leaderboard(
        "url", F.lit(True), windows, top, partial(url_reports, time_zone=time_zone)
    )
