"""Keyed event-time aggregation using partial aggregates carried between micro-batches.

A native streaming aggregation reads, writes and evicts one state row per key and window, even for
windows that open and close within one micro-batch. Here, each batch is pre-aggregated once per key
and slide, the batch operators compute closed windows, and only open windows keep state.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import as_column, to_millis
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.windows import WINDOW_END, SlidingWindows
from shopsignal.storage import Workspace, join_path, create_directory
from shopsignal.streaming.job import END_OF_TIME, LiveJob
from shopsignal.streaming.tables import BatchStateStore

EVENT_TIME_COL = "event_time_ms"

_WATERMARK_COL = "_watermark_ms"
_MIN_TIME_MS = -END_OF_TIME * 1000


@dataclass(frozen=True)
class MicroBatchContext:
    """A micro-batch that advances the watermark from ``start_ms`` to ``end_ms``.

    ``summaries`` holds the partial aggregates from this batch and from saved state. ``work`` is a
    workspace scoped to the batch.
    """

    summaries: DataFrame
    start_ms: int
    end_ms: int
    work: Workspace

    def was_open(self, close_time_ms: Column | str) -> Column:
        """Return whether ``close_time_ms`` was ahead of the watermark before this batch."""
        return as_column(close_time_ms) > self.start_ms

    def stays_open(self, close_time_ms: Column | str) -> Column:
        """Return whether ``close_time_ms`` is still ahead of the watermark after this batch."""
        return as_column(close_time_ms) > self.end_ms


# Returns a batch's finalized results and the partial aggregates to keep as state.
FinalizeFn = Callable[[MicroBatchContext], tuple[DataFrame, DataFrame]]


def add_summary_query(
    job: LiveJob,
    name: str,
    stream_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    finalize: FinalizeFn,
    output_path: str,
    delay_seconds: int,
    filter_fn: Callable[[DataFrame, int], DataFrame] | None = None,
) -> None:
    """Add a query to ``job`` that appends each result of ``finalize`` to a table exactly once.

    ``stream_df`` must have an ``event_time_ms``, and each summary holds the maximum over its rows.
    The watermark lags the overall maximum by ``delay_seconds``. ``summarize`` must also cover rows
    whose other columns are null, such as the end-of-input sentinel, and ``finalize`` must skip them.

    ``filter_fn`` receives a batch's summaries and ID first, may write some to a side output, and
    returns the rest. Those it removes must have a null event time, or they would still advance
    the watermark.
    """
    events_df = union_by_name(
        stream_df,
        job.end_of_input().select(to_millis("event_time").alias(EVENT_TIME_COL)),
    )
    schema = (
        summarize(events_df).withColumn(_WATERMARK_COL, F.col(EVENT_TIME_COL)).schema
    )
    state_store = BatchStateStore(join_path(job.checkpoint_path, "open_rows"), schema)

    def compute_watermarks(
        state_df: DataFrame, batch_max_ms: int | None
    ) -> tuple[int, int]:
        start = F.coalesce(F.max(_WATERMARK_COL), F.lit(_MIN_TIME_MS))
        max_time = F.greatest(F.max(EVENT_TIME_COL), F.lit(batch_max_ms))
        return tuple(
            state_df.agg(
                start, F.greatest(start, max_time - delay_seconds * 1000)
            ).first()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state_df = state_store.before(spark, batch_id)
        with Workspace(spark, "summaries") as workspace:
            observation = Observation()
            new_df = workspace.table(
                summarize(batch_df).observe(
                    observation, F.max(EVENT_TIME_COL).alias(EVENT_TIME_COL)
                )
            )
            combined_df = union_by_name(
                filter_fn(new_df, batch_id) if filter_fn else new_df, state_df
            )
            ctx = MicroBatchContext(
                combined_df.drop(_WATERMARK_COL),
                *compute_watermarks(state_df, observation.get[EVENT_TIME_COL]),
                workspace
            )
            finalized_df, next_state_df = finalize(ctx)
            job.publish(finalized_df, output_path, batch_id)

            # Store the watermark as an extra state row.
            watermark = F.lit(ctx.end_ms).cast("bigint").alias(_WATERMARK_COL)
            watermark_df = spark.range(1, numPartitions=1).select(watermark)
            state_store.save(union_by_name(next_state_df, watermark_df), batch_id)

    create_directory(job.spark, output_path)
    job.for_each_batch(name, events_df, process_batch)


def add_window_count_query(
    job: LiveJob,
    name: str,
    stream_df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    build_report: Callable[[DataFrame], DataFrame],
    output_path: str,
    delay_seconds: int,
) -> None:
    """Add a query that counts rows by ``keys`` and appends each window's report when it closes.

    Rows whose first key is null only advance the watermark. See :func:`make_window_finalizer`.
    """

    def count_by_slide(batch_df: DataFrame) -> DataFrame:
        return _aggregate_by_slide(batch_df, keys, windows, F.count("*"))

    finalize = make_window_finalizer(keys, windows, build_report)
    add_summary_query(
        job,
        name,
        stream_df.select(*keys, EVENT_TIME_COL),
        count_by_slide,
        finalize,
        output_path,
        delay_seconds,
    )


def make_window_finalizer(
    keys: Sequence[str],
    windows: SlidingWindows,
    build_report: Callable[[DataFrame], DataFrame],
) -> FinalizeFn:
    """Build a finalizer for partial counts with ``keys``, ``event_time_ms`` and ``cnt`` columns.

    ``build_report`` turns partial counts into results with a ``window_end_ms``. It receives all
    counts in the windows closing in this batch, and only results for those windows are kept. A
    late row is therefore excluded from already closed windows but still counts in open ones.
    """
    first_window_end = windows.end_ms(windows.first_ending_after(EVENT_TIME_COL))
    last_window_end = windows.end_ms(windows.last_starting_by(EVENT_TIME_COL))

    def finalize(ctx: MicroBatchContext) -> tuple[DataFrame, DataFrame]:
        counts_df = ctx.summaries.filter(all_not_null(keys[0])).select(
            *keys, EVENT_TIME_COL, "cnt"
        )
        report_df = build_report(
            counts_df.filter(
                ctx.was_open(last_window_end) & ~ctx.stays_open(first_window_end)
            )
        )
        finalized_df = report_df.filter(
            ctx.was_open(WINDOW_END) & ~ctx.stays_open(WINDOW_END)
        )

        # A simple time predicate is pushed down to the scan, which skips pages of closed slides.
        first_open_window = windows.first_ending_after(F.lit(ctx.end_ms).cast("bigint"))
        open_counts_df = counts_df.filter(
            F.col(EVENT_TIME_COL)
            >= to_millis(first_open_window * windows.slide_seconds)
        )
        return finalized_df, _aggregate_by_slide(
            open_counts_df, keys, windows, F.sum("cnt")
        )

    return finalize


def sum_counts() -> dict[str, Column]:
    """Return the aggregate that sums partial counts into a total row count."""
    return {"cnt": F.sum("cnt")}


def _aggregate_by_slide(
    df: DataFrame, keys: Sequence[str], windows: SlidingWindows, count_expr: Column
) -> DataFrame:
    grouped = df.groupBy(*keys, *windows.holding(EVENT_TIME_COL))
    return grouped.agg(
        F.max(EVENT_TIME_COL).alias(EVENT_TIME_COL), count_expr.alias("cnt")
    ).select(*keys, EVENT_TIME_COL, "cnt")
