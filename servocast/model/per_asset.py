"""Train a separate network for each robot.

Robots with few blocks are each trained entirely within a single task, thousands at a time. Larger
robots have their blocks distributed across the cluster and are trained in batches (the ``wave`` column).
"""

from __future__ import annotations

import math
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from servocast.model.store import MODEL_SCHEMA, Model
from servocast.model.training import TrainingSet, TrainingState
from servocast.operators.execution import compute_partitions, join_lookup
from servocast.operators.matrices import to_matrix
from servocast.operators.ordering import number_globally
from servocast.storage.scratch import materialize, scratch_folder

# Up to the lower bound, a single task finishes faster than a hundred Spark jobs can be scheduled.
# The upper bound (32 MB of blocks) caps single-task training regardless of fleet size.
_SINGLE_TASK_LIMIT_FLOOR = 400
_NEVER_ONE_TASK = 20_000

# Limits the weights sent to executors and the gradients collected on the driver per update.
ASSETS_PER_WAVE = 128

# Several tasks per core mitigate skew: cores that get the largest robots pick up the lightest tasks afterwards.
_TASKS_PER_CORE = 4


def _result_row(
    asset_id: int, blocks: int, start: Model, state: TrainingState
) -> pa.Table:
    row = replace(
        start, step=start.step + state.updates, network=state.network
    ).to_arrow()
    summary = {
        "asset_id": asset_id,
        "blocks": blocks,
        "start_sse": state.losses[0],
        "sse": state.losses[-1],
        "diverged": state.diverged,
    }
    for name, value in summary.items():
        row = row.append_column(name, pa.array([value]))
    return row


def _fit_in_tasks(blocks: DataFrame, start: Model, updates: int) -> DataFrame:
    """Train each robot within a single task, assigned round-robin by ``size_rank`` to balance the load."""

    def fit_asset(table: pa.Table) -> pa.Table:
        table = table.sort_by("block_no")
        inputs = to_matrix(table["x"])
        labels = to_matrix(table["y"])
        state = TrainingState.starting_from(start.network)
        for _ in range(updates):
            loss_and_grad = state.network.loss_and_gradient(inputs, labels)
            state = state.with_loss(loss_and_grad[0]).updated(loss_and_grad[1:])
        state = state.with_loss(state.network.loss(inputs, labels))
        return _result_row(table["asset_id"][0].as_py(), len(inputs), start, state)

    summary_schema = StructType.fromDDL(
        "asset_id long, blocks long, start_sse double, sse double, diverged boolean"
    )
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * max(
        math.ceil(compute_partitions(blocks.sparkSession) / num_cores), _TASKS_PER_CORE
    )
    return (
        blocks.selectExpr(
            "asset_id", "block_no", "x", "y", f"int(size_rank % {num_tasks}) AS task"
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", "asset_id")
        .applyInArrow(fit_asset, StructType([*MODEL_SCHEMA, *summary_schema]))
    )


def _fit_asset_batch(blocks: DataFrame, start: Model, updates: int) -> DataFrame:
    block_counts = dict(blocks.groupBy("asset_id").count().collect())
    with TrainingSet(blocks, per_asset=True) as dataset:
        states = dataset.fit_many(
            dict.fromkeys(block_counts, TrainingState.starting_from(start.network)),
            updates,
        )
    rows = [
        _result_row(asset_id, block_counts[asset_id], start, state)
        for asset_id, state in states.items()
    ]
    return blocks.sparkSession.createDataFrame(pa.concat_tables(rows))


def _single_task_block_limit(blocks: DataFrame) -> int:
    """Return the maximum blocks per robot that a single task can train on without becoming a straggler."""
    quarter_core_load = blocks.count() // (
        4 * blocks.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(quarter_core_load, _SINGLE_TASK_LIMIT_FLOOR), _NEVER_ONE_TASK)


def fit_per_asset(
    blocks: DataFrame,
    start: Model,
    updates: int,
    max_blocks_in_one_task: int | None = None,
) -> DataFrame:
    """Train a copy of ``start`` on each robot's blocks.

    Returns one row per robot: the columns of a saved model, ``asset_id``, the number of ``blocks``,
    the sum of squared errors before (``start_sse``) and after (``sse``) training, and whether training
    ``diverged``. Divergence for one robot does not affect the others.
    """
    spark = blocks.sparkSession
    scratch = scratch_folder(spark, "per-asset")
    blocks = materialize(blocks.select("asset_id", "block_no", "x", "y"))
    is_large = F.col("count") > (
        max_blocks_in_one_task or _single_task_block_limit(blocks)
    )

    block_counts, _ = number_globally(
        blocks.groupBy("asset_id").count(), [F.desc("count"), "asset_id"]
    )
    blocks = join_lookup(
        blocks,
        block_counts.selectExpr("asset_id", "count", "seq - 1 AS size_rank"),
        ["asset_id"],
    )
    num_large_assets = block_counts.filter(is_large).count()
    if num_large_assets:
        large_blocks = blocks.filter(is_large).withColumn(
            "wave", F.expr(f"size_rank div {ASSETS_PER_WAVE}")
        )
        large_blocks.repartitionByRange("asset_id", "block_no").write.partitionBy(
            "wave"
        ).parquet(f"{scratch}/blocks")

    _fit_in_tasks(blocks.filter(~is_large), start, updates).write.parquet(
        f"{scratch}/models"
    )
    for batch_id in range(math.ceil(num_large_assets / ASSETS_PER_WAVE)):
        batch_blocks = spark.read.parquet(f"{scratch}/blocks/wave={batch_id}")
        _fit_asset_batch(batch_blocks, start, updates).write.parquet(
            f"{scratch}/models", mode="append"
        )
    return spark.read.parquet(f"{scratch}/models")
