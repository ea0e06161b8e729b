"""Login attempt outcomes. Matching is exact; any other value is neither a success nor a failure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null

# The values of the feed's event_type column.
FAIL = "fail"
SUCCESS = "success"

# Failures less than this many seconds apart are considered too fast for a human.
RAPID_FAILURE_SECONDS = 2


def is_failure() -> Column:
    """Return a null-safe predicate that matches failed attempts."""
    return F.col("event_type").eqNullSafe(FAIL)


def is_success() -> Column:
    """Return a null-safe predicate that matches successful attempts."""
    return F.col("event_type").eqNullSafe(SUCCESS)


def filter_valid_attempts(logins: DataFrame) -> DataFrame:
    """Return the attempts with a non-null ``user_id`` and ``event_time``."""
    return logins.filter(all_not_null("user_id", "event_time"))
