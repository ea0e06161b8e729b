"""Test upsert tables, replay batch filters and scratch directories."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopsignal import storage
from shopsignal.streaming.replay import build_batch_filters
from shopsignal.streaming.tables import UpsertTable
from tests.helpers import (
    to_row_multiset,
    configured,
    list_subdirs,
    create_df,
    collect_rows,
)

SCHEMA = "key bigint, total bigint"


@pytest.fixture
def totals(output):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return UpsertTable(output, SCHEMA, sum_by_key)


def test_upserts_accumulate_and_preserve_earlier_snapshots(spark, totals):
    expected, snapshots = Counter(), []
    for batch_id in range(11):
        changes = [(0, 1), (batch_id % 4, 10)]
        for _ in range(2):
            totals.upsert(create_df(spark, SCHEMA, changes), batch_id)
        for key, amount in changes:
            expected[key] += amount
        snapshots.append((totals.read(spark), to_row_multiset(expected.items())))
        assert all(
            to_row_multiset(df) == expected_rows for df, expected_rows in snapshots
        )
    assert len(list_subdirs(totals.path)) == 11


def test_table_stores_each_change_once_as_plain_parquet(spark, totals):
    for batch_id in range(3):
        totals.upsert(create_df(spark, SCHEMA, [(1, 1), (1, 10)]), batch_id)
    assert collect_rows(totals.merge(spark.read.parquet(totals.path))) == [(1, 33)]


def test_legacy_table_layout_is_rejected(spark, totals):
    create_df(spark, SCHEMA, [(1, 1)]).write.parquet(f"{totals.path}/batches_1_0")
    with pytest.raises(ValueError, match="older layout"):
        totals.read(spark)


def test_batch_is_visible_only_after_commit(spark, totals):
    changes_df = create_df(spark, SCHEMA, [(1, 1)])
    totals.upsert(changes_df, 0)
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        totals.upsert(changes_df, 1)
    assert collect_rows(totals.read(spark)) == [(1, 1)]
    totals.upsert(changes_df, 1)
    assert collect_rows(totals.read(spark)) == [(1, 2)]


def test_out_of_order_batch_is_rejected(spark, totals):
    with pytest.raises(ValueError, match="expects batch 0"):
        totals.upsert(create_df(spark, SCHEMA, []), 3)


@pytest.mark.parametrize("count", [1, 4])
def test_batch_filters_select_each_row_once_in_order(spark, count):
    positions = [None, *[3] * 40, *range(5, 60)]
    df = create_df(spark, "position bigint", [(position,) for position in positions])
    predicates = build_batch_filters(df, "position", count)
    assert len(predicates) == count
    assert [
        row.position
        for predicate in predicates
        for row in df.filter(predicate).collect()
    ] == positions


def test_scratch_dir_is_created_under_shared_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    assert storage.create_scratch_dir(spark, "trial").startswith(f"{tmp_path}/trial-")


def test_workspace_deletes_only_its_own_tables(spark):
    external_df = storage.materialize(spark.range(3), "kept")
    with storage.Workspace(spark, "trial") as workspace:
        files = workspace.table(external_df).inputFiles()
        with pytest.raises(KeyError):
            workspace.release(external_df)
    assert not any(storage.glob_paths(spark, file) for file in files)
    assert external_df.count() == 3


def test_scratch_dir_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.shopsignal.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        storage.create_scratch_dir(spark, "trial")
