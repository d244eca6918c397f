"""Tests for partitioning training blocks across Spark tasks."""

from pyspark.sql import functions as F

from servocast.model import training
from servocast.model.training import TrainingSet
from tests.support.compare import collect_column
from tests.support.settings import setting


def test_blocks_are_balanced_across_cores_regardless_of_shuffle_partitions(spark):
    num_cores = spark.sparkContext.defaultParallelism
    blocks_df = spark.range(8000).selectExpr(
        "id % 7 AS asset_id", "id AS block_no", "array(1D) AS x", "array(2D) AS y"
    )
    with setting(
        spark, "spark.sql.shuffle.partitions", str(num_cores + 1)
    ), TrainingSet(blocks_df) as training_set:
        partition_sizes = collect_column(
            training_set._rows.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert len(partition_sizes) == num_cores
    assert max(partition_sizes) < 1.2 * min(partition_sizes)


def test_partition_count_is_multiple_of_cores_when_blocks_exceed_task_limit(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(training, "_MAX_BLOCKS_PER_TASK", 7900 // num_cores)
    blocks_df = spark.range(8000).selectExpr(
        "id % 7 AS asset_id", "id AS block_no", "array(1D) AS x", "array(2D) AS y"
    )
    with setting(
        spark, "spark.sql.shuffle.partitions", str(9 * num_cores)
    ), TrainingSet(blocks_df) as training_set:
        partition_sizes = collect_column(
            training_set._rows.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert len(partition_sizes) == 3 * num_cores
    assert max(partition_sizes) < 1.2 * min(partition_sizes)
