"""Replay historical data through a streaming job to reproduce what it would have published."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.storage import join_path, create_directory, move, create_scratch_dir
from shopsignal.streaming.job import LiveJob


@dataclass(frozen=True)
class ReplaySource:
    """Historical rows for one input, replayed unchanged in batches ordered by ``position``.

    If ``as_text`` is set, the ``line`` column is written as text; otherwise rows are Parquet.
    """

    rows: DataFrame
    position: str
    as_text: bool = False

    def pack(self, batch_filters: list[Column], staging_dir: str) -> list[str]:
        """Stage all replay batches in a single pass and return the directory of each."""
        batch_index = F.coalesce(
            *(F.when(condition, i) for i, condition in enumerate(batch_filters))
        )
        batched_df = self.rows.withColumn("delivery", batch_index)
        if self.as_text:
            # Readers strip a byte order mark at the start of a file, so sort BOM lines last.
            lines_df = batched_df.select("line", "delivery")
            lines_df = lines_df.sortWithinPartitions(
                "delivery", F.col("line").startswith("\ufeff")
            )
            lines_df.write.partitionBy("delivery").text(staging_dir)
        else:
            batched_df.write.partitionBy("delivery").parquet(staging_dir)
        batch_dirs = [
            join_path(staging_dir, f"delivery={i}") for i in range(len(batch_filters))
        ]
        for batch_dir in batch_dirs:
            create_directory(self.rows.sparkSession, batch_dir)
        return batch_dirs


def build_batch_filters(df: DataFrame, position: str, count: int) -> list[Column]:
    """Return ``count`` filters that range-partition ``df`` by ``position`` into similar sizes.

    Every row matches exactly one filter; rows with a null position match the first.
    """
    if count == 1:
        return [F.lit(True)]
    fractions = [i / count for i in range(1, count)]
    approx_quantiles = F.percentile_approx(position, fractions, accuracy=100 * count)
    boundaries = df.agg(approx_quantiles).first()[0] or [0] * len(fractions)
    value = F.col(position)
    middle_filters = [
        (value >= start) & (value < end) for start, end in pairwise(boundaries)
    ]
    return [
        value.isNull() | (value < boundaries[0]),
        *middle_filters,
        value >= boundaries[-1],
    ]


def replay(
    build_job: Callable[..., LiveJob], *sources: ReplaySource, num_batches: int = 2
) -> str:
    """Replay ``sources`` through a streaming job in order, finish it and return its output path.

    ``build_job`` takes a session, one input path per source, an output path and a checkpoint
    path. The job restarts from its checkpoint for each batch, simulating scheduled runs. All
    sources are split at the boundaries computed from the first.
    """
    primary_source = sources[0]
    spark = primary_source.rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "replay")
    batch_filters = build_batch_filters(
        primary_source.rows, primary_source.position, num_batches
    )
    staged_batches = {
        join_path(scratch_dir, f"input_{i}"): source.pack(
            batch_filters, join_path(scratch_dir, f"waiting_{i}")
        )
        for i, source in enumerate(sources)
    }

    output_path = join_path(scratch_dir, "output")
    input_paths = [join_path(input_dir, "*") for input_dir in staged_batches]
    job = build_job(
        spark, *input_paths, output_path, join_path(scratch_dir, "checkpoint")
    )

    for batch_index in range(len(batch_filters)):
        if batch_index > 0:
            job.catch_up()
        for input_dir, batch_dirs in staged_batches.items():
            move(spark, batch_dirs[batch_index], join_path(input_dir, str(batch_index)))
    job.finish()
    return output_path
