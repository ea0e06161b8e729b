"""Parquet tables that persist state across batches with idempotent writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsignal.operators.joins import union_by_name
from shopsignal.sources.sinks import overwrite_table
from shopsignal.storage import join_path, glob_paths

_BATCH_DIR_PREFIX = "batch_id="


@dataclass(frozen=True)
class BatchStateStore:
    """A state snapshot that each micro-batch replaces. The first batch starts from ``initial``.

    Writes alternate between two directories, so a batch retried after a restart finds its input
    state intact and old snapshots do not accumulate.
    """

    path: str
    schema: StructType
    initial: DataFrame | None = None

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch, or the initial state for batch 0."""
        if batch_id > 0:
            return spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))
        empty_df = _create_empty_df(spark, self.schema)
        return (
            empty_df if self.initial is None else union_by_name(empty_df, self.initial)
        )

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        """Save ``state_df`` as the input state for the batch after ``batch_id``."""
        overwrite_table(state_df, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, "odd" if batch_id % 2 else "even")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by sequential batches of upserts.

    ``merge`` reduces rows of ``schema`` to one per key, and its result must not depend on how the
    rows are batched. Each batch is stored as a plain Parquet directory, and reads merge them all.
    Committed directories are immutable, so later batches never invalidate an existing read.
    """

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def batches_applied(self, spark: SparkSession) -> int:
        """Return the number of committed batches, based on their ``_SUCCESS`` markers."""
        markers = glob_paths(spark, join_path(self.path, "batch*", "_SUCCESS"))
        if not all(
            marker.split("/")[-2].startswith(_BATCH_DIR_PREFIX) for marker in markers
        ):
            raise ValueError(
                f"{self.path} has an older layout; build the table in a new folder"
            )
        return len(markers)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot by merging all committed batches."""
        batch_dirs = [
            self._folder(batch_id) for batch_id in range(self.batches_applied(spark))
        ]
        if not batch_dirs:
            return self.merge(_create_empty_df(spark, StructType.fromDDL(self.schema)))
        return self.merge(spark.read.schema(self.schema).parquet(*batch_dirs))

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply the changes for ``batch_id`` (zero-based). Retrying the last batch is a no-op."""
        num_applied = self.batches_applied(changes_df.sparkSession)
        if batch_id == num_applied - 1:
            return
        if batch_id != num_applied:
            raise ValueError(f"{self.path} expects batch {num_applied}, not {batch_id}")
        overwrite_table(self.merge(changes_df), self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, f"{_BATCH_DIR_PREFIX}{batch_id}")


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).filter(F.lit(False)).select(*null_cols)
