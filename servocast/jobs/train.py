"""Train a fleet model from random weights and evaluate it on the end of each series."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.channels import PERIODS, TRAINING_INPUTS, InputConfig
from servocast.jobs.quarantine import scan_exports
from servocast.model.network import Network
from servocast.model.scoring import forecast_holdout
from servocast.model.store import Model, ModelStore
from servocast.model.training import LEARNING_RATE, TrainingSet, TrainingState
from servocast.operators.series import (
    build_series,
    holdout_examples,
    number_points,
    to_points,
    training_blocks,
    drop_holdout,
)
from servocast.sources.archive import frame_archive
from servocast.sources.csv_history import is_valid_line
from servocast.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. Given several ``hidden_sizes``, the one with the lowest test error is saved.

    The test set is the last ``periods`` points of each series. ``exclude_holdout`` excludes them from
    training to avoid data leakage; otherwise the model is trained on all the data. If ``start`` is set,
    it replaces the randomly initialised networks.
    """

    inputs: InputConfig = TRAINING_INPUTS
    hidden_sizes: Sequence[int] = (100,)
    periods: int = PERIODS
    horizon: int = 1
    epochs: int = 100
    learning_rate: float = LEARNING_RATE
    seed: int = 0
    exclude_holdout: bool = True
    start: Network | None = None

    def __post_init__(self) -> None:
        if (
            not self.hidden_sizes
            or min(*self.hidden_sizes, self.periods, self.horizon, self.epochs) < 1
        ):
            raise ValueError("sizes, periods, horizon and epochs must be positive")


@dataclass(frozen=True)
class TrainingReport:
    """The saved model, its input ``series`` and its training metrics.

    ``loss_history`` holds every tenth epoch with its sum of squared errors. ``holdout`` holds the
    forecasts for each hidden size (``hidden``, ``chosen``) alongside the ``actual`` test values.
    """

    model: Model
    series: DataFrame
    points: int
    blocks: int
    loss_history: list[tuple[int, float]]
    train_mse: float
    holdout: DataFrame


def train_on_series(
    series: DataFrame, model_dir: str, settings: TrainingSettings
) -> TrainingReport:
    """Fit one network per hidden size on the blocks of all robots, and save the best as step ``epochs``.

    Raises ``NoTrainingBlocksError`` if every series is too short, and ``TrainingDivergedError``
    if the loss becomes non-finite.
    """
    train_series = (
        drop_holdout(series, settings.periods) if settings.exclude_holdout else series
    )
    initial_networks = (
        [settings.start]
        if settings.start
        else [Network.random(size, settings.seed) for size in settings.hidden_sizes]
    )
    initial_states = {
        network.hidden: TrainingState.starting_from(network)
        for network in initial_networks
    }
    point_count = series.count()
    with TrainingSet(
        training_blocks(train_series, settings.periods, settings.horizon)
    ) as training_set:
        log.info(
            "training on %d blocks from %d points", training_set.blocks, point_count
        )
        states = training_set.fit_many(
            initial_states, settings.epochs, settings.learning_rate
        )

    test_set = materialize(holdout_examples(series, settings.periods, settings.horizon))
    networks = {size: state.network for size, state in states.items()}
    best_size = _select_best_hidden_size(test_set, networks)

    store = ModelStore(series.sparkSession, model_dir)
    store.save(
        Model(
            settings.epochs,
            networks[best_size],
            settings.inputs,
            settings.periods,
            settings.horizon,
        )
    )
    model = store.load(settings.epochs)
    log.info(
        "saved a network of %d units as step %d in %s", best_size, model.step, model_dir
    )

    holdout = _forecast_test_set(test_set, {**networks, best_size: model.network})
    return TrainingReport(
        model=model,
        series=series,
        points=point_count,
        blocks=training_set.blocks,
        loss_history=states[best_size].loss_history(),
        train_mse=states[best_size].losses[-1]
        / (training_set.blocks * settings.periods),
        holdout=holdout.withColumn("chosen", F.col("hidden") == best_size),
    )


def train_from_exports(
    lines: DataFrame,
    model_dir: str,
    quarantine_dir: str,
    settings: TrainingSettings,
    time_formats: Sequence[str] = (),
) -> TrainingReport:
    """Train on the data lines of CSV exports, quarantining invalid lines."""
    frames = scan_exports(lines, quarantine_dir, time_formats).filter(is_valid_line())
    return train_on_series(
        build_series(frames, settings.inputs, ["file_id", "line_no"]),
        model_dir,
        settings,
    )


def train_from_archive(
    spark: SparkSession, archive_dir: str, model_dir: str, settings: TrainingSettings
) -> TrainingReport:
    """Train on the CSV archive written by a monitor."""
    # A range sort reads its input twice, so materialize the narrow points table to parse the text only once.
    points = materialize(
        to_points(
            frame_archive(spark, archive_dir).read(), settings.inputs, ["message_id"]
        )
    )
    return train_on_series(number_points(points, ["message_id"]), model_dir, settings)


def _forecast_test_set(test_set: DataFrame, networks: dict[int, Network]) -> DataFrame:
    forecasts = [
        forecast_holdout(test_set, networks[size]).withColumn("hidden", F.lit(size))
        for size in networks
    ]
    return reduce(DataFrame.union, forecasts)


def _select_best_hidden_size(test_set: DataFrame, networks: dict[int, Network]) -> int:
    if len(networks) == 1:
        return next(iter(networks))
    error = F.col("actual") - F.col("forecast")
    mse_by_size = (
        _forecast_test_set(test_set, networks)
        .groupBy("hidden")
        .agg(F.avg(error * error).alias("mse"))
    )
    return mse_by_size.orderBy("mse", "hidden").first().hidden
