"""Date and time arithmetic on epoch timestamps.

The feeds store time as epoch seconds or milliseconds. Working on those integers keeps every result
in UTC, regardless of the Spark session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Valid timestamps range from 1970-01-01 through the last second of 2099.
FIRST_VALID_SECOND = 0
LAST_VALID_SECOND = 4_102_444_799


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for any bigint."""
    return F.call_function("div", floor_to_multiple(value, divisor), F.lit(divisor))


def ceil_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    return floor_div(as_column(value) + (divisor - 1), divisor)


def to_millis(seconds: Column | str) -> Column:
    """Convert epoch seconds to epoch milliseconds."""
    return as_column(seconds) * 1000


def to_seconds(millis: Column | str) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(millis, 1000)


def is_valid_second(seconds: Column | str) -> Column:
    """Check that a value is in the valid epoch-second range, to catch millisecond timestamps."""
    return as_column(seconds).between(FIRST_VALID_SECOND, LAST_VALID_SECOND)


def utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def hour_of_day(seconds: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return F.pmod(floor_div(seconds, HOUR), F.lit(24))


def format_local_time(millis: Column | str, time_zone: str = "UTC") -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in ``time_zone``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("SECOND", to_seconds(millis), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp).cast(
        "string"
    )


def local_time_to_epoch(seconds: Column, time_zone: str) -> Column:
    """Convert ``seconds``, a local time in ``time_zone`` parsed as UTC, to true epoch seconds."""
    if time_zone == "UTC":
        return seconds
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(seconds), time_zone))
