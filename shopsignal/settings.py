"""Performance tuning settings. They are read from the Spark session and never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Rows of a single key per task in an ordered scan. The default is derived from the input size.
SLICE_ROWS = "spark.shopsignal.sliceRows"

# Approximate number of input rows per task in a large sort or aggregation.
TASK_ROWS = "spark.shopsignal.taskRows"


def get_positive_int_setting(spark: SparkSession, key: str) -> int | None:
    """Return the value of a positive integer setting, or None if it is unset."""
    raw_value = spark.conf.get(key, None)
    if raw_value is None:
        return None
    if int(raw_value) < 1:
        raise ValueError(f"{key} must be at least 1, not {raw_value}")
    return int(raw_value)


def is_local_mode(spark: SparkSession) -> bool:
    """Check whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str], required: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``required`` and any ``defaults`` not already set, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in (*defaults, *required)}
    overrides = {
        key: value for key, value in defaults.items() if original_values[key] is None
    }
    overrides.update(required)
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])
