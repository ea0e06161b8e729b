"""Running the patterns for stored events on streams, with the same code and the same result.

A keyed state function would hand all rows of a hot key to one task, and a pattern without a key to
one task altogether. Instead, each micro-batch is put together with what the one before it left
open, and goes through the batch operators, which split hot keys. Results are written when event
time has passed them, so each comes out exactly once and in its final form.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import as_column
from shopsignal.operators.joins import union_by_name
from shopsignal.storage import join_path
from shopsignal.streaming.job import END_OF_TIME, LiveJob, cached
from shopsignal.streaming.tables import BatchStateStore

_log = logging.getLogger(__name__)

_FEED = "_feed"
_CARRIED = "_carried"
_BEGINNING_OF_TIME = -END_OF_TIME


@dataclass(frozen=True)
class WatermarkStep:
    """One micro-batch, in which the watermark moves from ``start`` to ``end``.

    Every event before ``end`` is now known. None that ``arrived`` is before ``start``.
    ``events`` has the rows that arrived and those ``carried`` from the last step, in one scan.
    """

    batch_id: int
    events: DataFrame
    arrived: DataFrame
    carried: DataFrame
    start: int
    end: int
    cleanup: ExitStack

    def passes(self, second: Column | str) -> Column:
        """Whether this is the step in which event time passes ``second``."""
        return as_column(second).between(self.start, self.end - 1)

    def has_passed(self, second: Column | str) -> Column:
        """Whether event time is past ``second`` after this step."""
        return as_column(second) < self.end

    def cached(self, rows: DataFrame) -> DataFrame:
        """``rows``, kept in the cache until the step is over."""
        return self.cleanup.enter_context(cached(rows))


@dataclass(frozen=True)
class Pattern:
    """A computation that moves on with event time.

    Attributes:
        advance: gives the results that a step settles, and the rows that stay open after it.
        relevant: the events that it needs, if not all. The others only advance event time.
        state_columns: the schema of any columns that open rows have besides those of events.
    """

    advance: Callable[[WatermarkStep], tuple[DataFrame, DataFrame]]
    relevant: Column | None = None
    state_columns: str = ""


def build_lookback_pattern(
    find: Callable[[DataFrame], DataFrame],
    settled_at: Column | str,
    seconds: int,
    relevant: Column | None = None,
) -> Pattern:
    """A pattern that repeats ``find`` over the last few ``seconds`` of events.

    ``settled_at`` is the last event second that can change a result, and no event more than
    ``seconds`` before that may matter to it.
    """

    def advance(step: WatermarkStep) -> tuple[DataFrame, DataFrame]:
        recent = step.events.filter(~step.has_passed(F.col("event_time") + seconds))
        return find(step.events).filter(step.passes(settled_at)), recent

    return Pattern(advance, relevant)


def add_pattern_query(
    job: LiveJob,
    feeds: Sequence[DataFrame],
    pattern: Pattern,
    output_path: str,
    *,
    delay_seconds: int = 0,
    split_by: Sequence[str] = (),
    pending: DataFrame | None = None,
) -> None:
    """Add a query to ``job`` that appends the results of ``pattern`` to a table as they settle.

    ``feeds`` are streams with an ``event_time`` in epoch seconds. The watermark stands
    ``delay_seconds`` behind the greatest time of the slowest feed, and rows that arrive behind it
    are dropped and counted in the log. ``pending`` holds rows that a backfill left open.
    """
    bounded = (
        union_by_name(feed.filter(all_not_null("event_time")), job.end_of_input())
        for feed in feeds
    )
    events = union_by_name(
        *(feed.withColumn(_FEED, F.lit(number)) for number, feed in enumerate(bounded))
    )
    more_fields = (
        StructType.fromDDL(pattern.state_columns) if pattern.state_columns else []
    )
    schema = StructType([*events.schema, *more_fields])
    open_rows = BatchStateStore(
        join_path(job.checkpoint_path, "open_rows"), schema, pending
    )

    time = F.col("event_time")
    is_carried = F.col(_CARRIED)
    relevant = time < END_OF_TIME
    if pattern.relevant is not None:
        relevant &= pattern.relevant

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = open_rows.before(session, batch_id).withColumn(_CARRIED, F.lit(True))
        clocks_before = _read_max_event_times(before)
        start = min(clocks_before.values(), default=_BEGINNING_OF_TIME) - delay_seconds

        # Every row moves its feed's clock in passing, so only the relevant ones need to be kept.
        seen = Observation()
        moved = (
            _max_event_time(n, clocks_before.get(n)).alias(f"clock_{n}")
            for n in range(len(feeds))
        )
        observed = batch.observe(seen, F.count_if(time < start).alias("late"), *moved)
        timely = observed.filter(relevant & (time >= start)).withColumn(
            _CARRIED, F.lit(False)
        )
        known = union_by_name(timely, before.filter(F.isnull(_FEED))).drop(_FEED)
        with cached(known), ExitStack() as cleanup:
            # The one pass over the batch, which fills both the cache and the observation.
            known.write.format("noop").mode("append").save()
            clocks = [seen.get[f"clock_{n}"] for n in range(len(feeds))]
            end = min(clocks) - delay_seconds
            if late := seen.get["late"]:
                _log.warning("batch %d drops %d late rows", batch_id, late)

            arrived = known.filter(~is_carried).drop(_CARRIED)
            carried = known.filter(is_carried).drop(_CARRIED)
            step = WatermarkStep(
                batch_id, known.drop(_CARRIED), arrived, carried, start, end, cleanup
            )
            settled, still_open = pattern.advance(step)
            job.publish(settled, output_path, batch_id, split_by)

            # One more row per feed holds its clock.
            clock = F.posexplode(F.lit(clocks).cast("array<bigint>")).alias(
                _FEED, "event_time"
            )
            clock_rows = session.range(1, numPartitions=1).select(clock)
            open_rows.save(
                union_by_name(still_open, clock_rows).hint("rebalance"), batch_id
            )

    job.for_each_batch("pattern", events, handle)


def _read_max_event_times(open_rows: DataFrame) -> dict[int, int]:
    """Each feed's greatest event time as the last micro-batch saved it; empty for the first."""
    return dict(
        open_rows.filter(all_not_null(_FEED)).select(_FEED, "event_time").collect()
    )


def _max_event_time(feed: int, before: int | None) -> Column:
    """Aggregate: a feed's greatest event time, in a micro-batch or ``before`` it."""
    newest = F.max(F.when(F.col(_FEED) == feed, F.col("event_time")))
    return F.coalesce(F.greatest(newest, F.lit(before)), F.lit(_BEGINNING_OF_TIME))
