"""Scratch directories on the cluster's shared storage.

Intermediate tables are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import tempfile
import uuid
from pathlib import Path
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shopsignal.settings import is_local_mode, temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def join_path(base_dir: str, *names: str) -> str:
    """Join ``names`` onto ``base_dir``, which may be a local path or a URI."""
    return "/".join([str(base_dir).rstrip("/"), *names])


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory within one file system. ``new_path`` must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {new_path}")


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory that the caller created in this application."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``, or 0 if it is not file-based."""
    files = (
        _resolve_hadoop_path(rows.sparkSession, unquote(uri))
        for uri in rows.inputFiles()
    )
    return sum(
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in files
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = join_path(_get_shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a scan of that table.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    return _write_table(
        rows, join_path(create_scratch_dir(rows.sparkSession, purpose), "rows")
    )


class Workspace:
    """Context manager that holds a computation's intermediate tables and deletes them on exit.

    A result that is read after the ``with`` block must be stored with :func:`materialize` inside it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = create_scratch_dir(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        remove(self._spark, self._folder)

    def table(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the table is scoped to the ``with`` block."""
        path = join_path(self._folder, uuid.uuid4().hex)
        table = _write_table(rows, path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given workspace tables early. They must not be read afterwards."""
        for table in tables:
            remove(self._spark, self._paths.pop(table))


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF, {}):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        own_folder = Path(tempfile.mkdtemp(prefix="shopsignal-")).as_uri()
        file_system, hadoop_path = _resolve_hadoop_path(spark, own_folder)
        file_system.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(own_folder)
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
