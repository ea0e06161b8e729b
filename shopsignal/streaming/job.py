"""Streaming job lifecycle: continuous runs, incremental catch-up and the final flush."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shopsignal.settings import temporary_settings
from shopsignal.sources.sinks import append_batch
from shopsignal.storage import join_path, create_directory
from shopsignal.streaming.relay import AtomicBatchWriter

# 3000-01-01 in epoch seconds: later than any window end or timeout of a real event.
END_OF_TIME = 32_503_680_000

# Called with a micro-batch DataFrame and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]

# Allow a final no-data micro-batch to emit the windows closed by the previous batch.
_NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

_STREAM_DEFAULTS = {
    # Keep state off-heap and checkpoint only the changes from each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Cached micro-batches are too short-lived to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Queries copy the session config at startup, so jobs must not modify it concurrently.
_start_lock = threading.Lock()


class LiveJob:
    """A group of streaming queries that share a checkpoint root directory.

    A job can be stopped at any time. When recreated with the same paths, it resumes from its
    checkpoint without losing or duplicating results. ``listeners`` receive each published batch
    at least once: the last batch may be redelivered after a failure.
    """

    def __init__(self, spark: SparkSession, checkpoint_path: str):
        self.spark = spark
        self.checkpoint_path = checkpoint_path
        self.listeners: list[BatchHandler] = []
        self._end_of_input_path = join_path(checkpoint_path, "end_of_input")
        self._relays: dict[str, DataStreamWriter] = {}
        self._writers: dict[str, DataStreamWriter] = {}
        self._relay_readers: list[StreamingQuery] = []

    def end_of_input(self) -> DataFrame:
        """Return a stream that is empty until :meth:`finish` emits a sentinel ``event_time``.

        Union it with the job's input to advance event time past all open windows and timeouts.
        """
        create_directory(self.spark, self._end_of_input_path)
        sentinel_df = self.spark.readStream.text(self._end_of_input_path)
        return sentinel_df.select(F.col("value").cast("bigint").alias("event_time"))

    def relay(
        self,
        name: str,
        rows: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame],
        schema: StructType | str,
        write_side_output: BatchHandler | None = None,
        *,
        cache_batch: bool = False,
    ) -> DataFrame:
        """Apply ``transform(batch_df, batch_id)`` to each micro-batch and stream the results.

        Use this to run a batch step, such as pre-aggregating a hot key, before a stateful one.
        ``write_side_output`` receives the transformed rows first. They are then published
        atomically, so one part of a batch cannot advance the watermark past another.
        Set ``cache_batch`` if ``transform`` would otherwise scan the batch's files repeatedly.
        """
        batch_writer = AtomicBatchWriter(
            join_path(self.checkpoint_path, f"{name}_relay"), schema
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not batch_writer.has(batch_df.sparkSession, batch_id):
                with (
                    cached(batch_df) if cache_batch else nullcontext(),
                    batch_writer.adding(
                        transform(batch_df, batch_id), batch_id
                    ) as staged_df,
                ):
                    if write_side_output:
                        write_side_output(staged_df, batch_id)
                batch_writer.release_read(batch_df.sparkSession, self._relay_readers)

        self._relays[name] = rows.writeStream.foreachBatch(process_batch)
        return batch_writer.read_stream(self.spark)

    def append(
        self, name: str, rows: DataFrame, path: str, split_by: Sequence[str] = ()
    ) -> None:
        """Register a query that appends a stream to a Parquet table with exactly-once semantics."""
        writer = rows.writeStream.format("parquet").option("path", path)
        self._writers[name] = writer.partitionBy(*split_by) if split_by else writer

    def append_batches(
        self,
        name: str,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        path: str,
    ) -> None:
        """Like :meth:`append`, but apply a batch-only ``transform`` to each micro-batch first."""
        create_directory(self.spark, path)
        self.for_each_batch(
            name, rows, lambda df, batch_id: self.publish(transform(df), path, batch_id)
        )

    def for_each_batch(self, name: str, rows: DataFrame, handler: BatchHandler) -> None:
        """Register a query that calls ``handler`` with each micro-batch and its batch ID.

        The last batch is reprocessed after a restart, so ``handler`` must be idempotent.
        """
        self._writers[name] = rows.writeStream.foreachBatch(handler)

    def publish(
        self, results: DataFrame, path: str, batch_id: int, split_by: Sequence[str] = ()
    ) -> None:
        """Append a micro-batch's results to a table, then pass them to the listeners."""
        with cached(results) if self.listeners else nullcontext():
            append_batch(results, path, batch_id, split_by)
            for listener in self.listeners:
                listener(results, batch_id)

    def start(self, trigger_seconds: int = 0) -> list[StreamingQuery]:
        """Start the job in the background and return its queries, upstream queries first."""
        trigger = f"{trigger_seconds} seconds"
        queries = self._start(self._relays | self._writers, {}, processingTime=trigger)
        self._relay_readers = queries[len(self._relays) :]
        return queries

    def run(self, trigger_seconds: int = 0) -> None:
        """Process input continuously, blocking until the job is interrupted or fails."""
        _await_all(self.start(trigger_seconds))

    def catch_up(self) -> None:
        """Process all available files, then stop without flushing pending state."""
        for writers in (self._relays, self._writers):
            _await_all(self._start(writers, {}, availableNow=True))

    def finish(self) -> None:
        """Process the rest of a bounded input, then flush all open windows and timeouts.

        This permanently advances the checkpoint's watermark: any further row would be late.
        """
        _await_all(self._start(self._relays, {}, availableNow=True))
        sentinel_df = self.spark.range(1, numPartitions=1).select(
            F.lit(str(END_OF_TIME))
        )
        sentinel_df.write.mode("append").text(self._end_of_input_path)
        _await_all(self._start(self._writers, _NO_DATA_BATCHES_CONF, availableNow=True))

    def _start(
        self,
        writers: Mapping[str, DataStreamWriter],
        required: Mapping[str, str],
        **trigger,
    ) -> list[StreamingQuery]:
        queries = []
        try:
            with (
                _start_lock,
                temporary_settings(self.spark, _STREAM_DEFAULTS, required),
            ):
                for name, writer in writers.items():
                    writer = writer.option(
                        "checkpointLocation", join_path(self.checkpoint_path, name)
                    )
                    queries.append(writer.trigger(**trigger).start())
        except BaseException:
            _stop_all(queries)
            raise
        return queries


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        _stop_all(active_queries)


def _stop_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
