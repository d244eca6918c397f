"""Tests for load balancing of assets that are each trained within a single Spark task."""

from pyspark.sql import functions as F

from servocast.model.network import Network
from servocast.model.per_asset import fit_per_asset
from tests.support.builders import make_tiny_model
from tests.support.compare import collect_column


def test_tasks_are_balanced_regardless_of_large_asset_ids(spark):
    asset_blocks_df = spark.range(64).selectExpr(
        "id AS asset_id", "explode(sequence(1L, if(id % 4 = 0, 50, 1))) AS block_no"
    )
    blocks_df = asset_blocks_df.selectExpr("*", "array(1D) AS x", "array(2D) AS y")
    models_df = fit_per_asset(
        blocks_df, make_tiny_model(Network.random(3, seed=0), periods=1), updates=1
    )
    blocks_per_task = collect_column(
        models_df.groupBy(F.input_file_name()).agg(F.sum("blocks").alias("blocks")),
        "blocks",
    )
    assert sorted(collect_column(models_df, "asset_id")) == list(range(64))
    assert len(blocks_per_task) >= spark.sparkContext.defaultParallelism
    assert max(blocks_per_task) == min(blocks_per_task)
