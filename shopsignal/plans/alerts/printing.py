"""Human-readable, labelled text output for the five main jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.joins import union_by_name
from shopsignal.plans.items import hot as hot_items
from shopsignal.plans.logins.adjacent_failures import live_login_fail_pattern
from shopsignal.plans.logins.repeated_failures import live_login_fail
from shopsignal.plans.logins.warnings import WARNING_SCHEMA, warning_lines
from shopsignal.plans.orders import timeouts
from shopsignal.plans.traffic import hot as hot_urls
from shopsignal.sources.feeds import (
    ACCESS_LINES,
    BEHAVIOR_LINES,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)
from shopsignal.sources.sinks import append_batch, to_labelled_lines, read_table
from shopsignal.storage import join_path, create_scratch_dir
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.replay import ReplaySource, replay


@dataclass(frozen=True)
class TextView:
    """A streaming job, its result table under the output path, and that table's text formatter."""

    build_job: Callable[..., LiveJob]
    table: str
    schema: str
    position: str
    as_lines: Callable[[DataFrame], DataFrame]

    def print_all(self, results: DataFrame, _batch_id: int) -> None:
        """Print all results untruncated, oldest first, collecting one partition at a time."""
        for row in self.as_lines(results.orderBy(self.position)).toLocalIterator():
            print(f"{row.line}\n", end="", flush=True)

    def show(self, spark: SparkSession, output_path: str, count: int) -> None:
        """Print the last ``count`` stored results, oldest first."""
        results = read_table(spark, join_path(output_path, self.table), self.schema)
        self.print_all(results.orderBy(F.desc(self.position)).limit(count), 0)

    def follow(self, spark: SparkSession, output_path: str) -> LiveJob:
        """Return a job that tails another process's output, printing existing and new results."""
        job = LiveJob(spark, create_scratch_dir(spark, "console"))
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        results = reader.parquet(join_path(output_path, self.table))
        job.for_each_batch("console", results, self.print_all)
        return job


_warning_view = partial(
    TextView,
    table="warnings",
    schema=WARNING_SCHEMA,
    position="last_seq",
    as_lines=warning_lines,
)

TEXT_VIEWS = {
    "hot-items": TextView(
        hot_items.live_hot_items,
        "reports",
        hot_items.REPORT_SCHEMA,
        "window_end_ms",
        lambda reports: to_labelled_lines(reports, F.col("report")),
    ),
    "hot-urls": TextView(
        hot_urls.live_hot_urls,
        "reports",
        hot_urls.REPORT_SCHEMA,
        "window_end_ms",
        lambda reports: reports.withColumnRenamed("report", "line"),
    ),
    "login-fail": _warning_view(live_login_fail),
    "login-fail-pattern": _warning_view(live_login_fail_pattern),
    "order-timeout": TextView(
        timeouts.live_order_timeout,
        "outcomes",
        timeouts.OUTCOME_SCHEMA,
        "create_seq",
        lambda creates: timeouts.format_outcome_lines(timeouts.label_outcomes(creates)),
    ),
}


def live_printed_results(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    transcript_path: str | None = None,
) -> LiveJob:
    """Run one of the five main streaming jobs and print each result as it is produced.

    The text goes to standard output. For output too large for a terminal, set ``transcript_path``:
    the executors then write it to a table with one ``line`` per result.
    """
    if job_name not in TEXT_VIEWS:
        raise ValueError(
            f"the job must be one of {', '.join(TEXT_VIEWS)}, not {job_name}"
        )
    view = TEXT_VIEWS[job_name]

    def append_transcript(results: DataFrame, batch_id: int) -> None:
        append_batch(view.as_lines(results).select("line"), transcript_path, batch_id)

    job = view.build_job(spark, input_path, output_path, checkpoint_path)
    job.listeners.append(append_transcript if transcript_path else view.print_all)
    return job


def stream_printed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feeds through the five main streaming jobs and return their text output."""
    logins = LOGIN_EVENTS.load(spark, data_dir)
    replay_sources = {
        "hot-items": hot_items.in_time_order(BEHAVIOR_LINES.load(spark, data_dir)),
        "hot-urls": hot_urls.in_time_order(ACCESS_LINES.load(spark, data_dir)),
        "login-fail": ReplaySource(logins, "seq"),
        "login-fail-pattern": ReplaySource(logins, "event_time"),
        "order-timeout": ReplaySource(ORDER_EVENTS.load(spark, data_dir), "event_time"),
    }

    # Run concurrently so each job can use the cores left idle while the others plan and commit.
    with ThreadPoolExecutor(len(replay_sources)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_read_printed_output),
                spark,
                name,
                source,
            )
            for name, source in replay_sources.items()
        ]
    return union_by_name(*(future.result() for future in futures))


def _read_printed_output(
    spark: SparkSession, job_name: str, recording: ReplaySource
) -> DataFrame:
    path = create_scratch_dir(spark, "transcript")

    def build_job(session: SparkSession, *paths: str) -> LiveJob:
        return live_printed_results(session, job_name, *paths, transcript_path=path)

    replay(build_job, recording)
    report_name = F.lit(f"stream_{job_name.replace('-', '_')}")
    return (
        read_table(spark, path, "line string")
        .select(report_name, "line")
        .toDF("job", "printed")
    )
