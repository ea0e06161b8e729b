"""Partition sizing that scales the task count of sorts and aggregations with their input.

A session has a fixed number of shuffle partitions, and Spark sizes scans and coalesces partitions
by compressed bytes. Events expand to tens of times that size once a task sorts or hashes them.
"""

import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from shopsignal.settings import TASK_ROWS, get_positive_int_setting, temporary_settings
from shopsignal.storage import materialize, get_input_size_bytes

DEFAULT_TASK_ROWS = 500_000

# A low estimate of the compressed row size. Larger rows only lead to more tasks.
_BYTES_PER_ROW = 8


def num_tasks_for_rows(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for ``row_count`` rows, or None if Spark already keeps tasks small."""
    required_tasks = math.ceil(row_count / _get_rows_per_task(spark))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(required_tasks, shuffle_partitions)


def num_tasks_for_files(df: DataFrame) -> int | None:
    """Like :func:`num_tasks_for_rows`, but estimate from input file sizes without scanning ``df``."""
    return num_tasks_for_rows(
        df.sparkSession, get_input_size_bytes(df) // _BYTES_PER_ROW
    )


def limit_task_size(df: DataFrame) -> AbstractContextManager:
    """Return a context manager that sizes all scan and shuffle partitions for ``df``'s input files."""
    spark = df.sparkSession
    num_tasks = num_tasks_for_files(df)
    if num_tasks is None:
        return nullcontext()
    task_bytes = str(_get_rows_per_task(spark) * _BYTES_PER_ROW)
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    return temporary_settings(spark, {}, settings)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` if it needs :func:`limit_task_size`; otherwise return it unchanged."""
    if num_tasks_for_files(df) is None:
        return df
    with limit_task_size(df):
        return materialize(df, label)


def _get_rows_per_task(spark: SparkSession) -> int:
    return get_positive_int_setting(spark, TASK_ROWS) or DEFAULT_TASK_ROWS
