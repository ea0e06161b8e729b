"""Event-time progress as of each record's arrival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.sequences import ARRIVAL_ORDER
from shopsignal.operators.timeline import Timeline, max_before


def with_arrival_clock(
    df: DataFrame, time_col: str, feeds: Sequence[str] = ()
) -> DataFrame:
    """Add ``clock``, the maximum ``time_col`` over a record and all records with a smaller ``seq``.

    A record whose event time is below its clock arrived out of order. ``feeds`` are the partition
    columns that identify independent feeds. Duplicate records may be collapsed into one row, so
    count records by summing the added ``copies`` column.
    """
    timeline = Timeline.of(df, feeds, ARRIVAL_ORDER).with_weight("copies")
    return timeline.scan(clock=max_before(time_col)).rows.withColumn(
        "clock", F.greatest("clock", time_col)
    )
