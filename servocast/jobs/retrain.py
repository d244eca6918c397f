"""Incremental training from saved weights: resumable runs and walk-forward backtests."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.model.backtests import block_error
from servocast.model.per_asset import fit_per_asset
from servocast.model.scoring import forecast_with_row_model
from servocast.model.store import Model, ModelStore, model_verdict
from servocast.model.training import TrainingCheckpoint, TrainingSet, TrainingState
from servocast.operators.ordering import number_globally
from servocast.operators.series import get_latest_windows, training_blocks


@dataclass(frozen=True)
class RetrainingReport:
    """The training state at the end of a run, and the number of labels its losses are summed over."""

    state: TrainingState
    labels: int


class FoldResult(NamedTuple):
    """Train and test errors after training on all folds before ``fold``."""

    fold: int
    train_blocks: int
    test_blocks: int
    train_mse: float
    test_mse: float


def continue_training(
    series: DataFrame,
    base_model: Model,
    updates: int,
    run_dir: str,
    save_every: int = 50,
    stop_after: int | None = None,
) -> RetrainingReport:
    """Train ``base_model`` for ``updates`` more steps and save the result under ``run_dir/models``.

    The training state is checkpointed to ``run_dir/state`` every ``save_every`` updates. If a checkpoint
    exists, the state is restored entirely from it. ``stop_after`` stops the run early at that update count,
    for example to fit a maintenance window.
    """
    spark = series.sparkSession
    checkpoint = TrainingCheckpoint(spark, f"{run_dir}/state")
    state = checkpoint.load() or TrainingState.starting_from(base_model.network)
    target_updates = updates if stop_after is None else min(updates, stop_after)
    with TrainingSet(
        training_blocks(series, base_model.periods, base_model.horizon)
    ) as training_set:
        if state.updates < target_updates:
            for completed, states in enumerate(
                training_set.progress({0: state}, target_updates - state.updates)
            ):
                state = states[0]
                if completed and (
                    completed % save_every == 0 or state.updates == target_updates
                ):
                    checkpoint.save(state)
    if state.updates == updates:
        ModelStore(spark, f"{run_dir}/models").save(
            replace(base_model, step=base_model.step + updates, network=state.network)
        )
    return RetrainingReport(state, training_set.blocks * base_model.periods)


def train_each_asset(
    series: DataFrame, base_model: Model, updates: int, model_dir: str
) -> DataFrame:
    """Train a model for each robot with at least one training block and save it to ``model_dir/asset_id=N``.

    Returns each robot's error before and after training, and the next forecast from its model. If training
    diverges, the robot still gets a row, with non-finite values, but its model is not saved.
    """
    models = fit_per_asset(
        training_blocks(series, base_model.periods, base_model.horizon),
        base_model,
        updates,
    )
    usable_models = models.filter(
        ~F.col("diverged") & (model_verdict() == "usable")
    ).drop("blocks", "start_sse", "sse", "diverged")
    ModelStore(series.sparkSession, model_dir).save_rows(usable_models, "asset_id")
    label_count = F.col("blocks") * base_model.periods
    return models.join(
        get_latest_windows(series, base_model.periods), "asset_id"
    ).select(
        "asset_id",
        "blocks",
        (F.col("start_sse") / label_count).alias("start_mse"),
        (F.col("sse") / label_count).alias("mse"),
        forecast_with_row_model("totals").alias("forecast"),
    )


def walk_forward(
    series: DataFrame, base_model: Model, num_folds: int, updates: int
) -> list[FoldResult]:
    """Backtest periodic retraining on the fleet's blocks, split chronologically into ``num_folds`` equal folds.

    Before each fold except the first, the model is trained for ``updates`` more steps on all earlier folds.
    Returns an empty list if there are fewer blocks than folds.
    """
    blocks, block_count = number_globally(
        training_blocks(series, base_model.periods, base_model.horizon),
        ["labelled_ts", "asset_id", "block_no"],
    )
    if block_count < num_folds:
        return []
    block_fold = F.expr(f"{num_folds} * (seq - 1) div {block_count}")
    network, results = base_model.network, []
    for fold in range(1, num_folds):
        with TrainingSet(blocks.filter(block_fold < fold)) as training_set:
            state = training_set.fit(TrainingState.starting_from(network), updates)
        network = state.network
        test_metrics = block_error(blocks.filter(block_fold == fold), network).first()
        train_mse = state.losses[-1] / (training_set.blocks * base_model.periods)
        results.append(
            FoldResult(
                fold,
                training_set.blocks,
                test_metrics.blocks,
                train_mse,
                test_metrics.mse,
            )
        )
    return results
