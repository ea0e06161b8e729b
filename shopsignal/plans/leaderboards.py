"""Shared pipeline for the hot-item and hot-URL jobs: log lines to one text report per window.

Each line is read and parsed once, then pre-aggregated into counts per key and slide, with invalid
lines retained. Both the quarantine output and the rankings are derived from these counts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.operators.contenders import filter_top_n_candidates
from shopsignal.operators.windows import SlidingWindows, count_levels, top_n_per_window
from shopsignal.sources.lines import (
    select_rejected_lines,
    quarantine_invalid_lines,
    select_valid_rows,
)
from shopsignal.sources.sinks import append_batch, overwrite_table
from shopsignal.storage import Workspace, join_path, create_directory
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.summaries import (
    EVENT_TIME_COL,
    make_window_finalizer,
    add_summary_query,
    sum_counts,
)


@dataclass(frozen=True)
class Leaderboard:
    """Ranks the ``top`` values of ``key`` per window, over lines matching the ``count`` predicate."""

    key: str
    count: Column
    windows: SlidingWindows
    top: int
    as_reports: Callable[[DataFrame], DataFrame]

    def backfill(
        self, parsed: DataFrame, output_path: str, fail_on_invalid: bool
    ) -> None:
        """Overwrite ``quarantine``, ``ranking`` and ``reports`` under the output path."""
        spark = parsed.sparkSession
        ranking_path = join_path(output_path, "ranking")
        with Workspace(spark, "leaderboard") as workspace:
            counts = workspace.table(self._tally(parsed))
            valid_counts = quarantine_invalid_lines(
                counts, join_path(output_path, "quarantine"), fail_on_invalid
            )
            ranking = self._rank(valid_counts.filter(all_not_null(self.key)))
            overwrite_table(ranking, ranking_path)
        stored_ranking = spark.read.schema(ranking.schema).parquet(ranking_path)
        overwrite_table(
            self.as_reports(stored_ranking), join_path(output_path, "reports")
        )

    def follow(
        self, job: LiveJob, parsed: DataFrame, output_path: str, delay_seconds: int
    ) -> None:
        """Add a streaming query that appends to ``quarantine`` and, as windows close, ``reports``."""
        quarantine_path = join_path(output_path, "quarantine")
        create_directory(job.spark, quarantine_path)

        def pre_aggregate(lines: DataFrame) -> DataFrame:
            # An invalid line can still have a parseable time, which must not advance the watermark.
            return self._tally(lines).withColumn(
                EVENT_TIME_COL, F.when(F.isnull("reason"), F.col(EVENT_TIME_COL))
            )

        def quarantine_invalid(counts: DataFrame, batch_id: int) -> DataFrame:
            append_batch(select_rejected_lines(counts), quarantine_path, batch_id)
            return select_valid_rows(counts)

        def build_reports(counts: DataFrame) -> DataFrame:
            return self.as_reports(self._rank(counts))

        finalize = make_window_finalizer([self.key], self.windows, build_reports)
        reports_path = join_path(output_path, "reports")
        add_summary_query(
            job,
            "reports",
            parsed,
            pre_aggregate,
            finalize,
            reports_path,
            delay_seconds,
            quarantine_invalid,
        )

    def _rank(self, counts: DataFrame) -> DataFrame:
        candidates = filter_top_n_candidates(
            counts, self.key, "event_time_ms", self.windows, self.top
        )
        span_counts = count_levels(
            candidates, [self.key], "event_time_ms", self.windows, sum_counts()
        )
        return top_n_per_window(span_counts, self.windows, self.key, self.top)

    def _tally(self, parsed: DataFrame) -> DataFrame:
        """Aggregate lines with the same key and windows into ``cnt`` and the latest event time.

        Valid lines that do not match the ``count`` predicate get a null key. Each invalid line is
        kept as a separate row.
        """
        is_invalid = all_not_null("reason")
        lines = parsed.select(
            F.when(~is_invalid & self.count, F.col(self.key)).alias(self.key),
            F.when(is_invalid, F.col("line")).alias("line"),
            F.when(is_invalid, F.monotonically_increasing_id()).alias("serial"),
            "reason",
            "event_time_ms",
        )
        group_cols = [self.key, "line", "reason"]
        counts = lines.groupBy(
            *group_cols, "serial", *self.windows.holding("event_time_ms")
        ).agg(F.max("event_time_ms").alias("event_time_ms"), F.count("*").alias("cnt"))
        return counts.select(*group_cols, "event_time_ms", "cnt")
