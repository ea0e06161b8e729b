"""Streaming jobs that ingest raw feeds into clean tables as new files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import DAY, to_millis
from shopsignal.operators.joins import union_by_name
from shopsignal.plans.feeds.loading import with_event_date
from shopsignal.sources.feeds import ACCESS_LINES, BEHAVIOR_EVENTS, BEHAVIOR_LINES
from shopsignal.sources.lines import (
    parse_access_lines,
    parse_behavior_lines,
    select_rejected_lines,
    stream_lines,
    select_valid_rows,
)
from shopsignal.sources.sinks import append_batch, read_table
from shopsignal.storage import join_path
from shopsignal.streaming.event_time import EVENT_TIMESTAMP, with_watermark
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.replay import ReplaySource, replay
from shopsignal.streaming.tables import BatchStateStore

QUARANTINE_SCHEMA = "feed string, line string, reason string"
CLEAN_ACTION_SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string, event_time bigint"


def live_line_landing(
    spark: SparkSession,
    behavior_path: str,
    access_path: str,
    output_path: str,
    checkpoint_path: str,
) -> LiveJob:
    """Ingest both text feeds into typed tables and quarantine the rejected lines.

    The tables are ``behavior``, ``access`` and ``quarantine`` under the output path. Each line is
    written to one of them exactly once, however late it arrives.
    """
    job = LiveJob(spark, checkpoint_path)
    feeds = {
        "behavior": parse_behavior_lines(stream_lines(spark, behavior_path)),
        "access": parse_access_lines(stream_lines(spark, access_path)).drop(
            "utc_offset"
        ),
    }
    for name, parsed in feeds.items():
        valid = with_event_date(select_valid_rows(parsed))
        job.append(name, valid, join_path(output_path, name), split_by=["event_date"])
    rejected = (
        select_rejected_lines(parsed).withColumn("feed", F.lit(n))
        for n, parsed in feeds.items()
    )
    job.append(
        "quarantine", union_by_name(*rejected), join_path(output_path, "quarantine")
    )
    return job


def live_behavior_dedup(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    delay_seconds: int = 2 * DAY,
) -> LiveJob:
    """Deduplicate shopper actions, appending each to the ``actions`` table on first arrival.

    Resent and redelivered duplicates are dropped regardless of ``seq``. Deduplication state is
    retained for ``delay_seconds`` of event time. Older records cannot be checked for duplicates, so
    they are written to the ``overdue`` table.
    """
    job = LiveJob(spark, checkpoint_path)
    actions = BEHAVIOR_EVENTS.read_stream(spark, input_path).filter(
        all_not_null("event_time")
    )
    max_time_store = BatchStateStore(
        join_path(checkpoint_path, "clock"), actions.select("event_time").schema
    )

    def deduplicate_and_flag_late(batch: DataFrame, batch_id: int) -> DataFrame:
        (max_event_time,) = max_time_store.before(
            batch.sparkSession, batch_id
        ).first() or (None,)
        is_late = F.col("event_time") + delay_seconds < F.lit(max_event_time)
        return batch.distinct().withColumn("is_overdue", is_late.eqNullSafe(True))

    def save_late_rows_and_max_time(batch: DataFrame, batch_id: int) -> None:
        late_rows = batch.filter("is_overdue").drop("is_overdue")
        append_batch(late_rows, join_path(output_path, "overdue"), batch_id)
        event_times = union_by_name(
            max_time_store.before(batch.sparkSession, batch_id), batch
        )
        max_time_store.save(
            event_times.agg(F.max("event_time").alias("event_time")), batch_id
        )

    schema = f"{CLEAN_ACTION_SCHEMA}, is_overdue boolean"
    flagged = job.relay(
        "merged",
        actions.drop("seq"),
        deduplicate_and_flag_late,
        schema,
        save_late_rows_and_max_time,
    )
    on_time = flagged.filter("NOT is_overdue").drop("is_overdue")
    deduplicated = with_watermark(
        on_time, to_millis("event_time"), delay_seconds
    ).dropDuplicates()
    job.append(
        "actions", deduplicated.drop(EVENT_TIMESTAMP), join_path(output_path, "actions")
    )
    return job


def stream_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both text feeds through the landing job and return rejected lines with reasons."""
    replay_sources = (
        ReplaySource(feed.load(spark, data_dir), "seq", as_text=True)
        for feed in (BEHAVIOR_LINES, ACCESS_LINES)
    )
    output_path = replay(live_line_landing, *replay_sources)
    return read_table(spark, join_path(output_path, "quarantine"), QUARANTINE_SCHEMA)


def stream_dedup_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay shopper actions through the streaming deduplication job and return its output."""
    replay_source = ReplaySource(BEHAVIOR_EVENTS.load(spark, data_dir), "event_time")
    output_path = replay(live_behavior_dedup, replay_source)
    return read_table(spark, join_path(output_path, "actions"), CLEAN_ACTION_SCHEMA)
