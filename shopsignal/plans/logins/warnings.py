"""Warning schema and formatting shared by both login detectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.text import format_template
from shopsignal.sources.sinks import to_labelled_lines

WARNING_SCHEMA = (
    "last_seq bigint, user_id bigint, first_fail_time bigint, last_fail_time bigint, "
    "warning_msg string, label string"
)

# Published text format of a warning: user ID, first failure time, last failure time, message.
WARNING_TEXT = "Warning({},{},{},{})"


def to_warnings(
    pairs: DataFrame, user_id_column: str, message: str, label: str
) -> DataFrame:
    """Convert :func:`~shopsignal.operators.sequences.match_strict_sequence` matches to warnings."""
    return pairs.select(
        F.col("seq").alias("last_seq"),
        F.col(user_id_column).alias("user_id"),
        F.col("first.event_time").alias("first_fail_time"),
        F.col("event_time").alias("last_fail_time"),
        F.lit(message).alias("warning_msg"),
        F.lit(label).alias("label"),
    )


def warning_lines(warnings: DataFrame) -> DataFrame:
    """Format warnings as labelled lines of text."""
    text = format_template(
        WARNING_TEXT, "user_id", "first_fail_time", "last_fail_time", "warning_msg"
    )
    return to_labelled_lines(warnings, text)
