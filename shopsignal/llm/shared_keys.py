"""Count how many of each row's hashed keys also occur in another row.

Most keys in a corpus are unique, and a row with too few shared keys cannot have a near duplicate.
To check this cheaply, keys are packed into blocks and shuffled to hash buckets, where duplicates
are detected. A key that repeats within one slice of a task is already known to be shared. Only one
copy of it is sent to the key's bucket, so hot keys do not cause skew.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import (
    to_list_array,
    set_default_arrow_batch_size,
    iter_slices,
    flatten_list_array,
)
from shopsignal.llm.words import mix64

KEYS_PER_BUCKET = 500_000

# Maps a column slice to per-row offsets and uniformly distributed unsigned 64-bit keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BLOCK_SCHEMA = (
    "bucket bigint, keys array<int>, owners array<bigint>, known array<boolean>"
)


def count_shared_keys(
    df: DataFrame, extract_keys: KeyExtractor, total_keys: int
) -> DataFrame:
    """Return the ``id`` and ``shared`` key count of every row that has shared keys.

    ``df`` must have a unique ``id`` and a ``source`` column to extract keys from. ``total_keys``
    only sizes the buckets, so an estimate is enough. There are no false negatives. Only 32 bits are
    compared within a bucket, giving a false positive rate of about 1 in 10,000 unshared keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(num_partitions, math.ceil(total_keys / KEYS_PER_BUCKET))
    set_default_arrow_batch_size(df.sparkSession)

    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["source"]):
                offsets, keys = extract_keys(batch["source"][row_slice])
                owner_ids = np.repeat(
                    batch["id"][row_slice].to_numpy(), np.diff(offsets)
                )
                yield _build_bucket_blocks(keys, owner_ids, buckets)

    # Sorting makes slicing deterministic, so a retried task produces the same blocks.
    blocks = (
        df.select("id", "source")
        .sortWithinPartitions("id")
        .mapInArrow(bucket_keys, _BLOCK_SCHEMA)
    )
    owners_df = blocks.groupBy("bucket").applyInArrow(
        _find_shared_key_owners, "id bigint"
    )
    return owners_df.groupBy("id").agg(F.count("*").alias("shared"))


def _build_bucket_blocks(
    keys: np.ndarray, owner_ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Build one block per bucket. Repeats of a key are only counted, so route them by owner id."""
    is_known_shared, is_first = _flag_duplicates(keys)
    routing_keys = keys.copy()
    routing_keys[~is_first] = mix64(owner_ids[~is_first].view(np.uint64))
    key_buckets = (routing_keys >> 32) % np.uint64(buckets)
    order = np.argsort(key_buckets.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket_ids, starts = np.unique(
        key_buckets[order].astype(np.int64), return_index=True
    )
    columns = keys.astype(np.int32), owner_ids, is_known_shared
    list_arrays = [
        to_list_array(np.append(starts, len(keys)), column[order]) for column in columns
    ]
    return pa.record_batch(
        [bucket_ids, *list_arrays], names=["bucket", "keys", "owners", "known"]
    )


def _find_shared_key_owners(blocks: pa.Table) -> pa.Table:
    keys, owner_ids, is_known_shared = (
        flatten_list_array(blocks[name].combine_chunks())[1]
        for name in ("keys", "owners", "known")
    )
    return pa.table({"id": owner_ids[is_known_shared | _flag_duplicates(keys)[0]]})


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for duplicated keys and for the first occurrence of each key."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return np.bincount(codes)[codes] > 1, is_first
