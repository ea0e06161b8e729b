"""Helpers for running Arrow and NumPy kernels over a column in slices of bounded size."""

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopsignal.llm.columns import carried

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21

# Maximum text bytes or list elements per kernel call. An oversized row gets its own slice.
SLICE_SIZE = 2 * BATCH_BYTES

# Takes a slice of a column and returns one array per result column, with a value for every row.
Kernel = Callable[[pa.Array], list]


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    output_ddl: str,
    kernel_factory: Callable[[], Kernel],
) -> DataFrame:
    """Add the columns in the ``output_ddl`` schema to ``df``, replacing any with the same names.

    Each task creates one kernel, which may hold a model or cache. Only ``input_col`` is sent from
    the JVM to Python.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))
    set_default_arrow_batch_size(df.sparkSession)

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in iter_slices(batch):
                arrays = map(_as_arrow, kernel(batch[row_slice]), fields)
                yield pa.StructArray.from_arrays(list(arrays), fields=fields)

        # The Python worker is reused across tasks and would otherwise retain the kernel's memory.
        del kernel
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Mark the UDF as non-deterministic so the optimizer does not re-evaluate it for a filter.
    result = compute.asNondeterministic()(input_col).alias("result")
    return df.select(carried(df, *schema.names), result).select("carried.*", "result.*")


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is explicitly configured.

    Several copies of each batch are held off-heap, so with long texts the default size exceeds an
    executor's typical memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield contiguous slices of a string or list array, each about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a numeric list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all ``(start, length)`` pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_by_segment(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def _as_arrow(values, field: pa.Field) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )
