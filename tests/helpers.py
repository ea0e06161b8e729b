"""Helpers for writing small test feeds and for collecting and comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopsignal.sources.feeds import Feed

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_feeds(data_dir: Path, feeds: Mapping[Feed, Sequence]) -> str:
    """Write each feed as two interleaved Parquet files to expose any reliance on file order."""
    for feed, rows in feeds.items():
        feed_dir = Path(feed.path(str(data_dir)))
        feed_dir.mkdir(parents=True)
        for i in range(2):
            pq.write_table(
                create_arrow_table(feed.schema, rows[i::2]), feed_dir / f"{i}.parquet"
            )
    return str(data_dir)


class InputDirectory:
    """A source directory to which tests atomically add input files, one at a time."""

    def __init__(self, directory: Path):
        directory.mkdir()
        self.path = str(directory)

    def add(self, feed: Feed, rows: Iterable[Sequence]) -> None:
        self._publish(
            lambda path: pq.write_table(create_arrow_table(feed.schema, rows), path)
        )

    def add_lines(self, lines: Iterable[str]) -> None:
        self._publish(
            lambda path: path.write_text("\n".join([*lines, ""]), encoding="utf-8")
        )

    def _publish(self, write_file) -> None:
        name = uuid.uuid4().hex
        temp_path = Path(self.path, f".{name}")
        write_file(temp_path)
        temp_path.rename(temp_path.with_name(name))


def list_subdirs(*path_parts: str) -> list[str]:
    return sorted(entry.name for entry in Path(*path_parts).glob("*") if entry.is_dir())


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_row_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as an unordered multiset, with floats rounded to nine significant digits."""
    rows = collect_rows(result) if isinstance(result, DataFrame | pa.Table) else result
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def collect_stage_metrics(spark: SparkSession, action: Callable[[], None]) -> Counter:
    """Run ``action`` and sum the input and shuffle metrics of its stages.

    Cache reads count toward ``bytes_read`` but barely affect ``rows_read``.
    """
    jvm_sc = spark._jsc.sc()

    def get_next_job_id() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.dagScheduler().numTotalJobs()

    first_job_id = get_next_job_id()
    action()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, get_next_job_id()),
    )
    metrics = Counter()
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics["rows_read"] += stage.inputRecords()
        metrics["bytes_read"] += stage.inputBytes()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
    return metrics


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
