"""Schema validation for every Parquet file in a directory, using Spark's built-in readers.

Executors compare the file footers and skip nearly all of the data.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# A rarely occurring value for each type, so that filtering on it skips almost all data.
_SENTINEL_VALUES = {
    "bigint": f"{1 - 2**63}L",
    "int": f"{1 - 2**31}",
    "string": "'\U0010ffff'",
    "boolean": "true",
}


def find_schema_mismatch(spark: SparkSession, path: str, schema: str) -> str | None:
    """Describe how a file at ``path`` differs from ``schema``, or return None if all files match."""
    df = spark.read.schema(schema).parquet(path)
    if mismatch := _find_merged_schema_mismatch(df, path):
        return mismatch
    if incomplete_file := _find_files_missing_columns(df, path).first():
        return f"{incomplete_file.file_path} lacks a column"

    # Files with no rows do not appear in a scan, so check their schemas individually.
    file_path = F.col("_metadata.file_path")
    files = spark.read.format("binaryFile").load(path).select(file_path, "path")
    empty_files = files.join(df.select(file_path).distinct(), "file_path", "left_anti")
    mismatches = (
        _find_merged_schema_mismatch(df, row.path)
        for row in empty_files.toLocalIterator()
    )
    return next(filter(None, mismatches), None)


def _find_merged_schema_mismatch(df: DataFrame, path: str) -> str | None:
    """Detect extra columns, type mismatches and columns missing from every file."""
    try:
        merged_df = df.sparkSession.read.option("mergeSchema", True).parquet(path)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return f"the files of {path} disagree on the type of a column"
    return (
        None
        if dict(merged_df.dtypes) == dict(df.dtypes)
        else f"{path} has {merged_df.dtypes}"
    )


def _find_files_missing_columns(df: DataFrame, path: str) -> DataFrame:
    """Find files with missing columns by comparing reads with and without sentinel defaults.

    The reader fills a missing column with its default, so only those files differ between reads.
    """
    sentinels = {name: _SENTINEL_VALUES[data_type] for name, data_type in df.dtypes}
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
        for field in df.schema
    ]
    filled_df = df.sparkSession.read.schema(StructType(fields)).parquet(path)
    has_sentinel = " OR ".join(f"{name} = {value}" for name, value in sentinels.items())
    with_defaults, without_defaults = (
        source_df.filter(has_sentinel).select("*", "_metadata.file_path")
        for source_df in (filled_df, df)
    )
    return with_defaults.subtract(without_defaults)
