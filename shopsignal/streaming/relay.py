"""Pass micro-batches atomically between streaming queries through a shared directory."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopsignal.sources.sinks import overwrite_table
from shopsignal.storage import join_path, glob_paths, move, remove

# A reader may have already planned its next batch when new rows appear. The second batch reads
# them, and is committed by the time the third reports progress.
_BATCHES_UNTIL_READ = 3


class AtomicBatchWriter:
    """Stages each batch and then moves it into place, so readers never see a partial batch."""

    def __init__(self, path: str, schema: StructType | str):
        self._pending = join_path(path, "pending")
        self._ready = join_path(path, "ready")
        self._schema = schema
        # Maps each directory committed by this instance to the readers' batch IDs at the time.
        self._added: dict[str, list[int] | None] = {}

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame over the committed batches."""
        return spark.readStream.schema(self._schema).parquet(
            join_path(self._ready, "*")
        )

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether a retried batch was already committed before the failure."""
        return bool(glob_paths(spark, join_path(self._ready, str(batch_id))))

    @contextmanager
    def adding(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Stage a batch, yield a DataFrame over its files, and commit if the block succeeds."""
        spark = df.sparkSession
        batch_dir = join_path(self._ready, str(batch_id))
        overwrite_table(df, self._pending)
        yield spark.read.schema(self._schema).parquet(self._pending)
        move(spark, self._pending, batch_dir)
        self._added[batch_dir] = None

    def release_read(
        self, spark: SparkSession, readers: Sequence[StreamingQuery]
    ) -> None:
        """Delete batches written by this instance that all ``readers`` have read and committed."""
        progress_reports = [reader.lastProgress for reader in readers]
        if not progress_reports or any(
            progress is None for progress in progress_reports
        ):
            return
        current_ids = [progress.batchId for progress in progress_reports]
        for batch_dir, baseline_ids in list(self._added.items()):
            if baseline_ids is None:
                self._added[batch_dir] = current_ids
            elif all(
                current >= base + _BATCHES_UNTIL_READ
                for current, base in zip(current_ids, baseline_ids)
            ):
                remove(spark, batch_dir)
                del self._added[batch_dir]
