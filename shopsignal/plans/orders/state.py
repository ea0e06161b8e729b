"""Maintain a lookup table of each order's current state from the order event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.plans.orders.payments import (
    CREATE,
    PAY,
    is_event_type,
    filter_valid_order_events,
)
from shopsignal.sources.feeds import ORDER_EVENTS
from shopsignal.sources.sinks import overwrite_table
from shopsignal.storage import join_path
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.replay import ReplaySource, replay
from shopsignal.streaming.tables import UpsertTable

_STATE_SCHEMA = (
    "order_id bigint, first_create_time bigint, first_pay_time bigint, "
    "last struct<event_time: bigint, seq: bigint, event_type: string>, event_count bigint"
)


def live_order_states(
    spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str
) -> LiveJob:
    """Upsert each micro-batch of order events into the state table.

    Late events are never dropped and never overwrite newer state. Read the table with
    :func:`read_order_states`. Reads remain valid while the job continues to run.
    """
    job = LiveJob(spark, checkpoint_path)
    changes = filter_valid_order_events(
        ORDER_EVENTS.read_stream(spark, input_path)
    ).select(
        "order_id",
        F.when(is_event_type(CREATE), F.col("event_time")).alias("first_create_time"),
        F.when(is_event_type(PAY), F.col("event_time")).alias("first_pay_time"),
        F.struct("event_time", "seq", "event_type").alias("last"),
        F.lit(1).cast("bigint").alias("event_count"),
    )
    table = UpsertTable(output_path, _STATE_SCHEMA, _merge_states)
    job.for_each_batch("states", changes, table.upsert)
    return job


def read_order_states(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per order from the table :func:`live_order_states` maintains at ``path``."""
    states = UpsertTable(path, _STATE_SCHEMA, _merge_states).read(spark)
    return states.select(
        "order_id",
        "first_create_time",
        "first_pay_time",
        F.col("last.event_type").alias("last_event_type"),
        F.col("last.event_time").alias("last_event_time"),
        "event_count",
    )


def export_order_states(spark: SparkSession, table_path: str, output_path: str) -> None:
    """Export the current order states to ``order_states``, a plain table that any tool can read."""
    overwrite_table(
        read_order_states(spark, table_path), join_path(output_path, "order_states")
    )


def stream_order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through the streaming job in arrival order and return each order's state."""
    source = ReplaySource(ORDER_EVENTS.load(spark, data_dir), "seq")
    return read_order_states(spark, replay(live_order_states, source))


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("order_id").agg(
        F.min("first_create_time").alias("first_create_time"),
        F.min("first_pay_time").alias("first_pay_time"),
        F.max("last").alias("last"),
        F.sum("event_count").alias("event_count"),
    )
