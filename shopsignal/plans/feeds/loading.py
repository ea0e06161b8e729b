"""Batch ingestion of feeds into typed tables partitioned by UTC date.

Each job overwrites ``events`` and ``quarantine`` under its output path. Every input record goes to
exactly one of the two. No shuffle is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import to_millis, to_seconds, utc_date
from shopsignal.operators.joins import union_by_name
from shopsignal.sources.feeds import (
    ACCESS_LINES,
    BEHAVIOR_LINES,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)
from shopsignal.sources.lines import (
    parse_access_lines,
    parse_behavior_lines,
    read_lines,
    quarantine_invalid_lines,
)
from shopsignal.sources.sinks import read_table, overwrite_table
from shopsignal.storage import join_path, create_scratch_dir

BEHAVIOR_SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string, event_time_ms bigint"
ACCESS_SCHEMA = (
    "ip string, user_name string, event_time_ms bigint, http_method string, url string"
)
TYPED_EVENT_SCHEMA = "feed string, seq bigint, entity_id bigint, ip string, event_type string, event_time_ms bigint"


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column used by the typed tables."""
    return df.withColumn("event_date", utc_date(to_seconds("event_time_ms")))


def combine_typed_feeds(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Union logins and orders into a common schema, with the user or order ID as ``entity_id``."""
    combined = union_by_name(
        logins.withColumnRenamed("user_id", "entity_id").withColumn(
            "feed", F.lit("login")
        ),
        orders.withColumnRenamed("order_id", "entity_id").withColumn(
            "feed", F.lit("order")
        ),
    )
    event_time_ms = to_millis("event_time").alias("event_time_ms")
    return combined.select(
        "feed", "seq", "entity_id", "ip", "event_type", event_time_ms
    )


def load_behavior_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    input_format: str = "text",
    fail_on_invalid: bool = False,
) -> None:
    """Parse shopper CSV files once, so downstream jobs can read typed columns by date."""
    parsed = parse_behavior_lines(read_lines(spark, input_path, input_format))
    _load_parsed_lines(parsed, output_path, fail_on_invalid)


def load_access_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    time_zone: str = "UTC",
    input_format: str = "text",
    fail_on_invalid: bool = False,
) -> None:
    """Parse web server logs once, so downstream jobs can read typed columns by date."""
    parsed = parse_access_lines(
        read_lines(spark, input_path, input_format), time_zone=time_zone
    )
    _load_parsed_lines(parsed.drop("utc_offset"), output_path, fail_on_invalid)


def load_typed_events(
    spark: SparkSession, login_path: str, order_path: str, output_path: str
) -> None:
    """Load logins and orders into one table, quarantining records with a null ID or event time.

    Input that does not match its feed's schema is rejected before anything is written.
    """
    records = combine_typed_feeds(
        LOGIN_EVENTS.read_checked(spark, login_path),
        ORDER_EVENTS.read_checked(spark, order_path),
    )
    is_complete = all_not_null("entity_id", "event_time_ms")
    reason = F.when(F.isnull("entity_id"), "no_id").otherwise("no_time")
    incomplete = records.filter(~is_complete).withColumn("reason", reason)
    overwrite_table(incomplete, join_path(output_path, "quarantine"))
    complete = with_event_date(records.filter(is_complete))
    overwrite_table(
        complete, join_path(output_path, "events"), split_by=["feed", "event_date"]
    )


def ingest_behavior_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid shopper CSV lines into a typed table and return it."""
    output_path = create_scratch_dir(spark, "behavior-table")
    load_behavior_lines(
        spark, BEHAVIOR_LINES.path(data_dir), output_path, input_format="parquet"
    )
    return read_table(spark, join_path(output_path, "events"), BEHAVIOR_SCHEMA)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid access log lines into a typed table and return it."""
    output_path = create_scratch_dir(spark, "access-table")
    load_access_lines(
        spark, ACCESS_LINES.path(data_dir), output_path, input_format="parquet"
    )
    return read_table(spark, join_path(output_path, "events"), ACCESS_SCHEMA)


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the login and order feeds into one event-time table and return it."""
    output_path = create_scratch_dir(spark, "typed-events")
    load_typed_events(
        spark, LOGIN_EVENTS.path(data_dir), ORDER_EVENTS.path(data_dir), output_path
    )
    return read_table(spark, join_path(output_path, "events"), TYPED_EVENT_SCHEMA)


def _load_parsed_lines(
    parsed: DataFrame, output_path: str, fail_on_invalid: bool
) -> None:
    valid = quarantine_invalid_lines(
        parsed, join_path(output_path, "quarantine"), fail_on_invalid
    )
    overwrite_table(
        with_event_date(valid),
        join_path(output_path, "events"),
        split_by=["event_date"],
    )
