"""Idempotent sinks: rerunning a step never writes duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsignal.functions.text import prefix_with_label


def overwrite_table(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> None:
    """Overwrite an entire Parquet table with ``df``, partitioned by ``split_by``.

    Partitioning by a label routes rows to multiple outputs in a single pass.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*split_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, split_by: Sequence[str]) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*split_by).parquet(path)


def append_batch(
    df: DataFrame, path: str, batch_id: int, split_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a table. A replayed batch overwrites its own partitions."""
    overwrite_partitions(
        df.withColumn("batch_id", F.lit(batch_id)), path, [*split_by, "batch_id"]
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a job's output table, which may be empty."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def to_labelled_lines(results: DataFrame, text: Column) -> DataFrame:
    """Return each result's ``label`` and an output ``line`` of ``text`` prefixed with that label."""
    return results.select("label", prefix_with_label("label", text).alias("line"))


def overwrite_labelled_text(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with :func:`to_labelled_lines` output as text, partitioned by label."""
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("label").text(path)


def read_labelled_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``label`` and ``line`` columns written by :func:`overwrite_labelled_text`."""
    lines = spark.read.schema("line string").text(path)
    label = F.col("label") if "label" in lines.columns else F.lit(None)
    return lines.select(label.cast("string").alias("label"), "line")
