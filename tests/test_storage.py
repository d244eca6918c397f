"""Tests for atomic, idempotent table commits and scratch storage in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from servocast.operators.execution import create_local_dataframe
from servocast.storage.folders import Folder
from servocast.storage.scratch import checkpoint_folder, materialize, scratch_folder
from servocast.storage.tables import AppendTable, SnapshotTable, UpsertTable

SCHEMA = "key long, value string"


def make_key_value_df(spark, **values):
    return create_local_dataframe(
        spark, [(ord(key), value) for key, value in values.items()], SCHEMA
    )


def collect_key_values(df):
    return sorted((chr(key), value) for key, value in df.collect())


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_key_values(table.read()) == []
    assert [
        table.append(make_key_value_df(spark, a=str(batch_id)), batch_id)
        for batch_id in (0, 0, 1)
    ] == [True, False, True]
    assert collect_key_values(table.read()) == [("a", "0"), ("a", "1")]


def test_append_does_not_list_table_directory(spark, tmp_path, monkeypatch):
    for batch_id in range(20):
        (tmp_path / f"batch={batch_id:010d}").mkdir()
    monkeypatch.delattr(Folder, "names_descending")
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert [
        table.append(make_key_value_df(spark, a=str(batch_id)), batch_id)
        for batch_id in (19, 20, None, 21)
    ] == [False, True, True, False]
    assert collect_key_values(table.read()) == [("a", "20"), ("a", "None")]


def test_failed_write_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(4).select(
        F.col("id").alias("key"), F.assert_true(F.col("id") < 3).alias("value")
    )
    with pytest.raises(PySparkException):
        table.append(
            failing_df.withColumn("value", F.col("value").isNull().cast("string")),
            batch=0,
        )
    assert table.append(make_key_value_df(spark, a="1"), batch=0)
    assert (
        collect_key_values(table.read())
        == collect_key_values(spark.read.parquet(str(tmp_path)).drop("batch"))
        == [("a", "1")]
    )


def test_replace_supersedes_snapshots_and_expires_only_those_from_current_run(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        make_key_value_df(spark, a="earlier run")
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(1, 6):
        table.replace(make_key_value_df(spark, b=str(batch_id)))
    assert collect_key_values(table.read()) == [("b", "5")]
    assert collect_key_values(table.read(before=5)) == [("b", "4")]
    assert list(table.batches()) == [5, 4, 3, 0]


@pytest.mark.parametrize("compact_every", [1, 2, 64])
def test_upsert_results_are_independent_of_compaction(spark, tmp_path, compact_every):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every)
    table.upsert(make_key_value_df(spark, a="0", b="0", c="0"))
    table.upsert(
        make_key_value_df(spark, a="1", d="1"),
        removed=make_key_value_df(spark, b=None, c=None),
    )
    table.upsert(make_key_value_df(spark, a=None, b="2"))
    table.upsert(make_key_value_df(spark, d="3"))
    assert not table.upsert(make_key_value_df(spark, d="again"), batch=3)
    assert collect_key_values(table.read()) == [("a", None), ("b", "2"), ("d", "3")]
    assert collect_key_values(table.read(before=2)) == [("a", "1"), ("d", "1")]


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert checkpoint_dir in scratch_folder(spark, "test")
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialized_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_expires_only_its_own_in_place_commits(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    folder = Folder(spark, str(tmp_path))
    commit_dirs = []
    for _ in range(3):
        with folder.commit_in_place() as commit_dir:
            commit_dir.create()
        commit_dirs.append(commit_dir)
    folder.expire_own_commits(keep=1)
    assert [commit_dir.exists() for commit_dir in commit_dirs] == [
        False,
        False,
        True,
    ] and (tmp_path / "foreign").exists()
