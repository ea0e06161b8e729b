"""Sweep-line aggregation over overlapping intervals (spans), without range joins.

A tick is any integer time step, such as a second or a sliding window index. A span is a row with
the inclusive bounds ``first_tick`` and ``last_tick``. It is converted to two boundary deltas, one
that adds its values and one that subtracts them, so its cost does not grow with its length.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.epoch import as_column, floor_div
from shopsignal.operators.joins import skew_aware_lookup_join, union_by_name
from shopsignal.operators.sizing import num_tasks_for_files

FIRST_TICK = "first_tick"
LAST_TICK = "last_tick"

_TICK = "_tick"
_BLOCK = "_block"
_TICKS_PER_BLOCK = 4_096


def span_columns(first_tick: Column | str, last_tick: Column | str) -> list[Column]:
    """Alias the given bounds as a span's ``first_tick`` and ``last_tick`` columns."""
    return [
        as_column(first_tick).alias(FIRST_TICK),
        as_column(last_tick).alias(LAST_TICK),
    ]


def is_nonempty_span() -> Column:
    """Return a predicate that is true for spans covering at least one tick."""
    return F.col(FIRST_TICK) <= F.col(LAST_TICK)


def sum_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each key's overlapping spans into disjoint spans with summed ``value_cols``.

    Spans in which all sums are 0 are dropped. ``spans`` should be pre-aggregated to a few rows per
    key and first tick. Each key is partitioned into blocks of ticks, so group size is bounded even
    for hot keys. The task count scales with the size of the input files.
    """
    partition_cols = [*keys, _BLOCK]
    num_tasks = num_tasks_for_files(spans)
    block_spans = _split_into_blocks(spans, _TICKS_PER_BLOCK)

    # Shuffling the spans, rather than their deltas, moves half as many rows.
    block_spans = (
        block_spans.repartition(num_tasks, *partition_cols)
        if num_tasks
        else block_spans.repartition(*partition_cols)
    )
    deltas = _to_boundary_deltas(block_spans, partition_cols, value_cols)
    tick_window = Window.partitionBy(*partition_cols).orderBy(_TICK)
    running_window = tick_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = deltas.select(
        *keys,
        *span_columns(_TICK, F.lead(_TICK).over(tick_window) - 1),
        *(F.sum(name).over(running_window).alias(name) for name in value_cols),
    )
    return totals.filter(
        is_nonempty_span() & reduce(or_, (F.col(name) != 0 for name in value_cols))
    )


def with_span_totals(
    df: DataFrame,
    tick_col: str,
    spans: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add to each row the sums of ``value_cols`` over its key's spans that cover its ``tick_col``.

    If all spans have the same length, the added ``latest_start`` is the maximum first tick among
    those that cover a row. ``spans`` should be pre-aggregated as for :func:`sum_overlapping_spans`.
    """
    block_spans = _split_into_blocks(
        spans.withColumn("start", F.col(FIRST_TICK)), _TICKS_PER_BLOCK
    )
    deltas = _to_boundary_deltas(block_spans, [*keys, _BLOCK, "start"], value_cols)
    probes = (
        df.select(*keys, F.col(tick_col).alias(_TICK))
        .distinct()
        .withColumns(
            {_BLOCK: floor_div(_TICK, _TICKS_PER_BLOCK), "is_probe": F.lit(True)}
        )
    )
    # The default frame includes all rows of the current tick, so a probe sees that tick's deltas.
    running_window = Window.partitionBy(*keys, _BLOCK).orderBy(_TICK)
    totals = union_by_name(deltas, probes).select(
        *keys,
        F.col(_TICK).alias(tick_col),
        "is_probe",
        F.max("start").over(running_window).alias("latest_start"),
        *(F.sum(name).over(running_window).alias(name) for name in value_cols),
    )
    probe_totals = totals.filter(F.col("is_probe") & F.isnotnull("latest_start")).drop(
        "is_probe"
    )
    return skew_aware_lookup_join(df, probe_totals, [*keys, tick_col]).fillna(
        0, list(value_cols)
    )


def merge_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], min_length: int
) -> DataFrame:
    """Merge each key's spans into disjoint spans covering the same ticks, for exact distinct counts.

    Every span must be at least ``min_length`` ticks long. In a block of that size each span then
    touches the start or the end, so their union is the longest prefix plus the longest suffix.
    That is a plain aggregation, so a hot key's rows are partially aggregated before the shuffle.
    """
    block_start = F.col(_BLOCK) * min_length
    is_head = F.col(FIRST_TICK) == block_start
    block_coverage = (
        _split_into_blocks(spans, min_length)
        .groupBy(*keys, _BLOCK)
        .agg(
            F.max(F.when(is_head, F.col(LAST_TICK))).alias("head_end"),
            F.min(F.when(~is_head, F.col(FIRST_TICK))).alias("tail_start"),
        )
    )
    tail_start = F.when(
        F.isnotnull("tail_start"), F.greatest("tail_start", F.col("head_end") + 1)
    )
    head = F.struct(*span_columns(block_start, F.col("head_end")))
    tail = F.struct(*span_columns(tail_start, block_start + (min_length - 1)))
    merged_spans = block_coverage.select(*keys, F.inline(F.array(head, tail)))
    return merged_spans.filter(is_nonempty_span())


def _to_boundary_deltas(
    spans: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Emit two rows per span: its ``value_cols`` at ``first_tick``, and their negation at ``last_tick + 1``."""
    start_delta = F.struct(F.col(FIRST_TICK).alias(_TICK), *value_cols)
    end_delta = F.struct(
        (F.col(LAST_TICK) + 1).alias(_TICK),
        *((-F.col(name)).alias(name) for name in value_cols),
    )
    return spans.select(*keys, F.inline(F.array(start_delta, end_delta)))


def _split_into_blocks(spans: DataFrame, block_size: int) -> DataFrame:
    block_ids = F.sequence(
        floor_div(FIRST_TICK, block_size), floor_div(LAST_TICK, block_size)
    )
    block_start = F.col(_BLOCK) * block_size
    return spans.withColumn(_BLOCK, F.explode(block_ids)).withColumns(
        {
            FIRST_TICK: F.greatest(FIRST_TICK, block_start),
            LAST_TICK: F.least(LAST_TICK, block_start + (block_size - 1)),
        }
    )
