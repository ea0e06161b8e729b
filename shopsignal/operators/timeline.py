"""Skew-resistant ordered scans over the rows of each key.

``lag(...).over(Window.partitionBy(key).orderBy(...))`` sorts all rows of a key in one task, which
stalls on hot keys such as crawlers or service accounts, and on any unpartitioned window. A
:class:`Timeline` produces identical results with bounded task sizes:

1. Hot keys are split into consecutive slices; see :mod:`shopsignal.operators.slicing`.
2. The window function is partitioned by key and slice. This is the only shuffle of the input rows,
   and its task count scales with the row count.
3. Each slice is pre-aggregated to one summary row, and the summaries of the key's other slices are
   merged into each row's result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from shopsignal.functions.epoch import as_column
from shopsignal.operators.sizing import num_tasks_for_rows
from shopsignal.operators.slicing import SLICE, Slicing, slice_hot_keys
from shopsignal.storage import materialize


@dataclass(frozen=True)
class Scan:
    """A running aggregate over each row's preceding rows, or its following rows if ``backward``.

    Attributes:
        value: the input expression, evaluated for each row.
        fold: the window function applied to the values earlier in scan order.
        summarize: aggregates a slice's values into a summary, given their sort keys.
        merge: combines the result within a row's slice with the result over the other slices.
        ignores_copies: whether the summary is unaffected by duplicate rows.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool = False
    ignores_copies: bool = True

    def in_order(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        """Return a window spec that sorts each partition in this scan's direction."""
        # Frames ending at UNBOUNDED FOLLOWING take quadratic time in Spark, so reverse the sort.
        direction = F.desc if self.backward else F.asc
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))

    def over_passed(
        self, values: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        """Apply ``fold`` to ``values`` over the partition's preceding rows, in scan order."""
        window = self.in_order(partition_cols, order_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self.fold(values).over(window)


def previous(*columns: Column | str, where: Column | None = None) -> Scan:
    """Scan for a struct of ``columns`` from the nearest earlier row matching ``where``, or null."""
    return _nearest_row_scan(columns, where, backward=False)


def following(*columns: Column | str, where: Column | None = None) -> Scan:
    """Scan for a struct of ``columns`` from the nearest later row matching ``where``, or null."""
    return _nearest_row_scan(columns, where, backward=True)


def max_before(value: Column | str) -> Scan:
    """Scan for the maximum ``value`` over all preceding rows, or null if there are none."""
    return Scan(as_column(value), F.max, lambda values, _: F.max(values), F.greatest)


def sum_before(value: Column | str) -> Scan:
    """Scan for the sum of ``value`` over all preceding rows, or 0 if there are none."""
    return Scan(
        value=as_column(value),
        fold=F.sum,
        summarize=lambda values, _: F.sum(values),
        merge=lambda local, carry: F.coalesce(local, F.lit(0))
        + F.coalesce(carry, F.lit(0)),
        ignores_copies=False,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create with :meth:`of` and read results from :attr:`rows`."""

    slicing: Slicing
    keys: tuple[str, ...]
    order: tuple[str, ...]
    stored_hot_rows: DataFrame | None = None
    is_spread: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "Timeline":
        """Order ``df`` by the non-null integer columns ``order_cols``, within ``keys`` if any.

        Rows of a key that tie on ``order_cols`` must be exact duplicates. ``df`` is read more than
        once, so materialize it first if it is expensive to compute.
        """
        return cls(slice_hot_keys(df, keys, order_cols), tuple(keys), tuple(order_cols))

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self.slicing.rows.drop(SLICE)

    def for_chained_scans(self) -> "Timeline":
        """Materialize hot-key rows once, so scans need not reread the input for slice summaries."""
        if not self.slicing.has_hot_keys:
            return self
        return replace(self, stored_hot_rows=materialize(self._hot_rows(), "hot-rows"))

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add row-level columns for use in a later scan."""
        return self._changed(lambda df: df.withColumns(columns))

    def with_weight(self, name: str) -> "Timeline":
        """Add the number of input rows each row represents, collapsing heavily duplicated input."""
        if self.slicing.has_hot_ties:
            row_count = F.count("*").alias(name)
            return self._changed(lambda df: df.groupBy(df.columns).agg(row_count))
        return self.with_columns(**{name: F.lit(1).cast("bigint")})

    def scan(self, **scans: Scan) -> "Timeline":
        """Add one column per scan. Successive calls share one shuffle."""
        return self._spread()._scan(scans, self._other_slices(scans))

    def scan_distinct(self, **scans: Scan) -> "Timeline":
        """Like :meth:`scan`, but deduplicate the rows first.

        Duplicates are adjacent after sorting, so they are dropped in the same pass. Only heavy
        duplication justifies an extra shuffle to remove them before they reach a single task.
        """
        if self.slicing.has_hot_ties or not all(
            scan.ignores_copies for scan in scans.values()
        ):
            return self._changed(lambda df: df.distinct()).scan(**scans)
        sort_key = F.struct(*self.order)
        window = next(iter(scans.values())).in_order([*self.keys, SLICE], self.order)
        is_duplicate = F.lag(sort_key).over(window).eqNullSafe(sort_key)
        flagged = self._spread().with_columns(_is_copy=is_duplicate)
        deduplicated = flagged._changed(
            lambda df: df.filter("NOT _is_copy").drop("_is_copy")
        )
        return deduplicated._scan(scans, self._other_slices(scans))

    def _spread(self) -> "Timeline":
        """Repartition the slices if the session's defaults would sort too many rows per task."""
        num_partitions = num_tasks_for_rows(
            self.slicing.rows.sparkSession, self.slicing.total
        )
        if self.is_spread or num_partitions is None:
            return self
        # Without hot keys the slice is a constant, which the optimizer removes from the window.
        partition_cols = [*self.keys, SLICE] if self.slicing.has_hot_keys else self.keys
        repartitioned = self._changed(
            lambda df: df.repartition(num_partitions, *partition_cols)
        )
        return replace(repartitioned, is_spread=True)

    def _scan(self, scans: dict[str, Scan], carry_df: DataFrame | None) -> "Timeline":
        partition_cols = [*self.keys, SLICE]
        local_cols = {
            name: s.over_passed(s.value, partition_cols, self.order)
            for name, s in scans.items()
        }
        scanned, carry_cols = self.with_columns(**local_cols), dict.fromkeys(
            scans, F.lit(None)
        )
        if carry_df is not None:
            join_condition = [
                F.col(name).eqNullSafe(F.col("_of")[name]) for name in partition_cols
            ]
            scanned = scanned._changed(
                lambda df: df.join(carry_df, join_condition, "left")
            )
            carry_cols = {name: F.col("_far")[name] for name in scans}
        merged_cols = {
            name: scan.merge(F.col(name), carry_cols[name])
            for name, scan in scans.items()
        }
        return scanned._changed(
            lambda df: df.withColumns(merged_cols).drop("_of", "_far")
        )

    def _other_slices(self, scans: dict[str, Scan]) -> DataFrame | None:
        """Compute the aggregates carried into each slice of a hot key from its other slices.

        A key with n split points has n + 1 slices, so the result has at most
        ``2 * slicing.MAX_CUTS`` rows. If all values are fixed-width, its size in bytes is bounded
        too and it is safe to broadcast. Otherwise it is materialized, and Spark broadcasts it only
        if its measured size allows.
        """
        if not self.slicing.has_hot_keys:
            return None
        sort_key = F.struct(*self.order)
        summaries = (
            self._hot_rows()
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    s.summarize(s.value, sort_key).alias(name)
                    for name, s in scans.items()
                )
            )
        )
        carry_cols = [
            scan.over_passed(F.col(name), self.keys, [SLICE]).alias(name)
            for name, scan in scans.items()
        ]
        carry_df = summaries.select(
            F.struct(*self.keys, SLICE), F.struct(*carry_cols)
        ).toDF("_of", "_far")
        if _has_fixed_width(carry_df.schema):
            return F.broadcast(carry_df)
        return materialize(carry_df, "slice-summaries")

    def _hot_rows(self) -> DataFrame:
        if self.stored_hot_rows is None:
            return self.slicing.rows.filter(F.isnotnull(SLICE))
        return self.stored_hot_rows

    def _changed(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        slicing = replace(self.slicing, rows=transform(self.slicing.rows))
        hot_rows = (
            None if self.stored_hot_rows is None else transform(self.stored_hot_rows)
        )
        return replace(self, slicing=slicing, stored_hot_rows=hot_rows)


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_width(field.dataType) for field in data_type)
    return isinstance(data_type, NumericType | BooleanType)


def _nearest_row_scan(
    columns: Sequence[Column | str], where: Column | None, backward: bool
) -> Scan:
    row = F.struct(*columns)
    agg_func = F.min_by if backward else F.max_by
    return Scan(
        value=row if where is None else F.when(where, row),
        fold=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: agg_func(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
        backward=backward,
    )
