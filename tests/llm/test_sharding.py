"""Tests that shards are complete, balanced and have contiguous slots, even with skewed input."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopsignal.llm.queries import document_shards
from shopsignal.llm.sharding import assign_shards, write_shards
from tests.helpers import (
    to_row_multiset,
    list_subdirs,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_and_check_passthrough,
)


def assert_contiguous_positions(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_hot_key_across_shards_and_colocates_small_groups(spark):
    rng = random.Random(1)
    other_texts = [generate_text(rng, rng.randint(1, 19)) for _ in range(2_000)]
    hot_text = generate_text(rng, 10)
    rows = list(enumerate(other_texts * 2 + [hot_text] * 2_000))
    result_df = assign_shards(documents(spark, rows), 8).select(
        "doc_id", "text", "shard", "slot"
    )
    actual = collect_rows(result_df)

    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for _, text, shard, _ in actual:
        shard_sizes[shard] += len(text) + 1
        shards_by_text[text].add(shard)
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=1 / 64
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]
    assert_contiguous_positions(row[2:] for row in actual)

    assert "Python" not in get_physical_plan(result_df)
    reordered_df = assign_shards(documents(spark, rows[::-1], partitions=5), 8)
    assert to_row_multiset(reordered_df.select(result_df.columns)) == to_row_multiset(
        actual
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(20, "same")] * 30,
        (21, "long " * 200_000),
    ]
    actual = collect_and_check_passthrough(
        assign_shards(documents(spark, rows).withColumn("Shard", F.lit("old")), 4)
    )
    assert to_row_multiset(
        (row["doc_id"], row["text"]) for row in actual
    ) == to_row_multiset(rows)
    assert list(actual[0]) == ["doc_id", "text", "shard", "slot"]
    assert_contiguous_positions((row["shard"], row["slot"]) for row in actual)


def test_empty_input_and_null_sizes(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
    null_size_df = assign_shards(
        documents(spark, [(1, "a"), (2, "b")]), 8, size=F.lit(None)
    )
    assert to_row_multiset(null_size_df.select("shard", "slot")) == to_row_multiset(
        [(0, 0), (0, 1)]
    )


def test_output_is_partitioned_by_shard(spark, output):
    write_shards(documents(spark, ((n, f"{n:03}") for n in range(30))), output, 3)
    assert list_subdirs(output) == ["shard=0", "shard=1", "shard=2"]
    assert to_row_multiset(
        spark.read.parquet(output).groupBy("shard").count().select("count")
    ) == {(10,): 3}


def test_query_returns_metadata_for_every_document(spark, sample_dir):
    texts = dict(
        collect_rows(run_sql(sample_dir, "SELECT doc_id, encode(text) FROM documents"))
    )
    actual = collect_rows(document_shards(spark, sample_dir))
    expected = (
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    )
    assert to_row_multiset(row[:4] for row in actual) == to_row_multiset(expected)
    assert_contiguous_positions(row[4:6] for row in actual)


def test_query_computes_checksums_after_shuffle(spark, small_dir):
    after_shuffle, before_shuffle = get_physical_plan(
        document_shards(spark, small_dir)
    ).split("Exchange hashpartitioning", 1)
    assert "crc32(" in after_shuffle and "crc32(" not in before_shuffle
