"""Parsers that convert the two raw text feeds into typed rows, in batch or streaming queries.

A parsed DataFrame keeps every input ``line``, its typed columns and a rejection ``reason`` that is
null for valid lines. Each line therefore appears in exactly one of :func:`select_valid_rows` and
:func:`select_rejected_lines`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    DAY,
    HOUR,
    MINUTE,
    is_valid_second,
    to_millis,
    local_time_to_epoch,
)
from shopsignal.functions.text import format_template
from shopsignal.sources.sinks import overwrite_table

# Any character up to U+0020 may pad a field of a behavior line. A no-break space is not padding.
_PADDING = "".join(map(chr, range(0x21)))
_INTEGER = r"[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+"
_BEHAVIOR_PATTERN = rf"^{_INTEGER},{_INTEGER},{_INTEGER},[^,]*+,{_INTEGER}(?:,|\z)"

# Log timestamps are zero-padded dd/MM/yyyy:HH:mm:ss. Offsets are [+-]HHmm, with HH at most 14.
_LOG_TIME_PATTERN = (
    r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_LOG_OFFSET_PATTERN = r"^[+-](?:0[0-9]|1[0-4])[0-5][0-9]\z"

_INVALID_LINE_MESSAGE = "invalid line ({}): {}"


class InvalidLineError(ValueError):
    """Raised when a job configured to fail on invalid input encounters an invalid line."""


def read_lines(spark: SparkSession, path: str, input_format: str = "text") -> DataFrame:
    """Read a ``line`` column from headerless text files or from a table of archived lines."""
    if input_format == "text":
        return spark.read.text(path).select(F.col("value").alias("line"))
    return (
        spark.read.schema("line string").format(input_format).load(path).select("line")
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream a ``line`` column from text files as they arrive in the directory ``path``."""
    return spark.readStream.text(path).select(F.col("value").alias("line"))


def parse_behavior_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse ``user,item,category,behavior,epoch seconds``.

    Quoting is not supported, and fields after the fifth are ignored. A line is rejected as
    ``short`` (fewer than five fields), ``bad_number`` (not an integer that fits its column type) or
    ``bad_time`` (outside 1970-2099). With ``strict``, an invalid line fails the query instead.
    """
    fields = lines.select(
        "line",
        F.split("line", ",", 6).alias("fields"),
        F.col("line").rlike(_BEHAVIOR_PATTERN).alias("well_formed"),
    )

    def parse_number(position: int, data_type: str) -> Column:
        return F.when(
            F.col("well_formed"), F.get("fields", position).try_cast(data_type)
        )

    typed_df = fields.select(
        "line",
        (F.size("fields") < 5).alias("short"),
        parse_number(0, "bigint").alias("user_id"),
        parse_number(1, "bigint").alias("item_id"),
        parse_number(2, "int").alias("category_id"),
        F.btrim(F.get("fields", 3), F.lit(_PADDING)).alias("behavior"),
        parse_number(4, "bigint").alias("seconds"),
    )
    has_invalid_number = (
        F.isnull("user_id")
        | F.isnull("item_id")
        | F.isnull("category_id")
        | F.isnull("seconds")
    )
    reason = (
        F.when(F.col("short"), "short")
        .when(has_invalid_number, "bad_number")
        .when(~is_valid_second("seconds"), "bad_time")
    )
    event_time_ms = F.when(is_valid_second("seconds"), to_millis("seconds")).alias(
        "event_time_ms"
    )
    columns = ["user_id", "item_id", "category_id", "behavior", event_time_ms]
    return _with_rejection_reason(typed_df, reason, columns, strict)


def parse_access_lines(
    lines: DataFrame, *, time_zone: str = "UTC", strict: bool = False
) -> DataFrame:
    """Parse ``ip - user dd/MM/yyyy:HH:mm:ss offset method url``, splitting on each space.

    The timestamp is interpreted in ``time_zone``; the line's own offset is returned as
    ``utc_offset`` but not applied. Tokens after the seventh are ignored. A line is rejected as
    ``short`` (no URL) or ``bad_time`` (not a valid, zero-padded timestamp in 1970-2099). With
    ``strict``, an invalid line fails the query instead.
    """
    tokens = lines.select("line", F.split("line", " ", 8).alias("tokens")).select(
        "line",
        F.get("tokens", 0).alias("ip"),
        F.get("tokens", 2).alias("user_name"),
        F.get("tokens", 3).alias("written_time"),
        F.get("tokens", 4).alias("utc_offset"),
        F.get("tokens", 5).alias("http_method"),
        F.get("tokens", 6).alias("url"),
    )
    typed_df = tokens.withColumn(
        "seconds", _parse_log_time_seconds(F.col("written_time"))
    )
    is_missing_url = F.isnull("url") | (F.col("url") == "")
    has_invalid_time = F.isnull("seconds") | ~is_valid_second("seconds")
    reason = F.when(is_missing_url, "short").when(has_invalid_time, "bad_time")
    epoch_seconds = local_time_to_epoch(F.col("seconds"), time_zone)
    event_time_ms = to_millis(epoch_seconds).alias("event_time_ms")
    columns = ["ip", "user_name", event_time_ms, "http_method", "url", "utc_offset"]
    return _with_rejection_reason(typed_df, reason, columns, strict)


def behavior_time_sort_key(line: Column) -> Column:
    """Return a behavior line's numeric event-time sort key; arbitrary or null for invalid lines."""
    return _extract_field(line, ",", 5).try_cast("bigint")


def access_time_sort_key(line: Column) -> Column:
    """Return an access line's numeric local-time sort key; arbitrary or null for invalid lines."""
    log_time = _extract_field(line, " ", 4)
    month_to_second = (log_time.substr(position, 2) for position in (4, 1, 12, 15, 18))
    return F.concat(log_time.substr(7, 4), *month_to_second).try_cast("bigint")


def parse_offset_seconds(utc_offset: Column) -> Column:
    """Parse a UTC offset such as ``-0330`` into signed seconds, or 0 if it is malformed."""
    abs_seconds = (
        _parse_two_digits(utc_offset, 2) * HOUR
        + _parse_two_digits(utc_offset, 4) * MINUTE
    )
    signed_seconds = F.when(utc_offset.startswith("-"), -abs_seconds).otherwise(
        abs_seconds
    )
    return F.when(utc_offset.rlike(_LOG_OFFSET_PATTERN), signed_seconds).otherwise(0)


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of the valid lines."""
    return parsed_df.filter(F.isnull("reason")).drop("line", "reason")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw invalid lines, each with its first matching rejection reason."""
    return parsed_df.filter(F.isnotnull("reason")).select("line", "reason")


def quarantine_invalid_lines(
    parsed_df: DataFrame, quarantine_path: str, fail_on_invalid: bool
) -> DataFrame:
    """Write a batch DataFrame's invalid lines to a quarantine table and return its valid rows.

    With ``fail_on_invalid``, an invalid line raises before anything is written, so the previous
    run's output is preserved.
    """
    rejected_df = select_rejected_lines(parsed_df)
    if fail_on_invalid:
        first_rejected = rejected_df.first()
        if first_rejected is not None:
            raise InvalidLineError(
                _INVALID_LINE_MESSAGE.format(first_rejected.reason, first_rejected.line)
            )
        rejected_df = rejected_df.filter(F.lit(False))
    overwrite_table(rejected_df, quarantine_path)
    return select_valid_rows(parsed_df)


def _extract_field(line: Column, separator: str, field_number: int) -> Column:
    return F.substring_index(
        F.substring_index(line, separator, field_number), separator, -1
    )


def _parse_two_digits(text: Column, position: int) -> Column:
    return text.substr(position, 2).try_cast("bigint")


def _parse_log_time_seconds(text: Column) -> Column:
    date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    day_start_seconds = F.unix_date(date.try_cast("date")).cast("bigint") * DAY
    second_of_day = (
        _parse_two_digits(text, 12) * HOUR
        + _parse_two_digits(text, 15) * MINUTE
        + _parse_two_digits(text, 18)
    )
    return F.when(text.rlike(_LOG_TIME_PATTERN), day_start_seconds + second_of_day)


def _with_rejection_reason(
    typed_df: DataFrame, reason: Column, columns: list[Column | str], strict: bool
) -> DataFrame:
    if strict:
        error = F.raise_error(format_template(_INVALID_LINE_MESSAGE, reason, "line"))
        reason = F.when(reason.isNotNull(), error.cast("string"))
    # The generator blocks predicate pushdown, so downstream filters do not each reparse the line.
    return typed_df.select(
        "line", F.inline(F.array(F.struct(reason.alias("reason"), *columns)))
    )
