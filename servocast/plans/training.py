"""Forecaster training and retraining. Plans return no rows if no series is long enough for a training block."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from servocast.jobs import train
from servocast.jobs.retrain import continue_training, train_each_asset, walk_forward
from servocast.jobs.train import TrainingSettings, train_from_exports, train_on_series
from servocast.model.backtests import score_blocks
from servocast.model.linear import fit_linear
from servocast.model.scoring import predict_sequences
from servocast.model.store import UNTRAINED_STEP
from servocast.model.training import NoTrainingBlocksError
from servocast.operators.deliveries import split_by_arrival
from servocast.operators.execution import create_local_dataframe
from servocast.operators.series import build_series, get_latest_windows, training_blocks
from servocast.plans.inputs import export_lines, load_saved_model, stored_series
from servocast.sources.catalog import read_table, scan_table
from servocast.sources.wire import valid_frames
from servocast.storage.scratch import materialize, scratch_folder
from servocast.streaming.intake import Archiver
from servocast.streaming.replay import replay

Plan = Callable[[SparkSession, str], DataFrame]

EPOCHS = 100
HIDDEN_SIZES = (25, 50, 100)
LONG_HORIZON = 10
FINE_TUNING_UPDATES = 30
FOLDS = 4
UPDATES_PER_FOLD = 50

_HOLDOUT_SCHEMA = (
    "asset_id long, seq long, actual double, naive double, forecast double"
)


def _with_output_schema(schema: str) -> Callable[[Plan], Plan]:
    """Decorate a plan to select the schema's columns, or return an empty DataFrame if there are no training blocks."""

    def decorator(plan: Plan) -> Plan:
        @wraps(plan)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return plan(spark, data_dir).select(*StructType.fromDDL(schema).names)
            except NoTrainingBlocksError:
                return create_local_dataframe(spark, [], schema)

        return wrapper

    return decorator


def _train_and_test(
    spark: SparkSession, data_dir: str, settings: TrainingSettings
) -> DataFrame:
    return train_on_series(
        stored_series(spark, data_dir), scratch_folder(spark, "models"), settings
    ).holdout


@_with_output_schema(
    "asset_id long, seq long, actual double, forecast double, train_mse double"
)
def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full CSV history, save the model and compare its forecasts with the latest actual totals."""
    folder = scratch_folder(spark, "training")
    settings = TrainingSettings(exclude_holdout=False)
    report = train_from_exports(
        export_lines(spark, data_dir),
        f"{folder}/models",
        f"{folder}/quarantine",
        settings,
    )
    return report.holdout.withColumn("train_mse", F.lit(report.train_mse))


@_with_output_schema(_HOLDOUT_SCHEMA)
def train_without_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with each series' last 100 points held out, then forecast them to measure out-of-sample error."""
    return _train_and_test(spark, data_dir, TrainingSettings())


@_with_output_schema(_HOLDOUT_SCHEMA)
def train_longer_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a ten-record horizon for earlier warnings, and forecast the holdout set."""
    return _train_and_test(spark, data_dir, TrainingSettings(horizon=LONG_HORIZON))


@_with_output_schema(
    "hidden int, asset_id long, seq long, actual double, forecast double, chosen boolean"
)
def search_hidden_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train networks with 25, 50 and 100 hidden units, and save the one with the lowest holdout error."""
    return _train_and_test(spark, data_dir, TrainingSettings(hidden_sizes=HIDDEN_SIZES))


@_with_output_schema("epoch int, n long, sse double, mse double")
def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train reproducibly from the saved initial weights, and report the loss every ten epochs."""
    initial_model = load_saved_model(spark, data_dir, UNTRAINED_STEP)
    report = continue_training(
        stored_series(spark, data_dir),
        initial_model,
        EPOCHS,
        scratch_folder(spark, "training"),
    )
    rows = [(epoch, report.labels, sse) for epoch, sse in report.state.loss_history()]
    return create_local_dataframe(
        spark, rows, "epoch int, n long, sse double"
    ).selectExpr("*", "sse / n AS mse")


@_with_output_schema("updates int, n long, sse double, mse double")
def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the served model on the topic's frames with a restart halfway, and return the loss per update."""
    initial_model = load_saved_model(spark, data_dir)
    folder = scratch_folder(spark, "training")
    frames_df = materialize(
        valid_frames(
            read_table(spark, data_dir, "sensor_messages"),
            initial_model.inputs.features,
        )
    )
    series_df = build_series(frames_df, initial_model.inputs, ["message_id"])
    continue_training(
        series_df,
        initial_model,
        FINE_TUNING_UPDATES,
        folder,
        stop_after=FINE_TUNING_UPDATES // 2,
    )
    report = continue_training(series_df, initial_model, FINE_TUNING_UPDATES, folder)
    rows = [
        (updates, report.labels, sse) for updates, sse in enumerate(report.state.losses)
    ]
    return create_local_dataframe(
        spark, rows, "updates int, n long, sse double"
    ).selectExpr("*", "sse / n AS mse")


@_with_output_schema(
    "asset_id long, archived long, blocks long, mse double, forecast double"
)
def train_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as the monitor does, train on the archive and return each robot's error and next forecast."""
    message_batches = split_by_arrival(
        scan_table(spark, data_dir, "sensor_messages"), "message_id"
    )
    archive = replay(message_batches, lambda folder: Archiver(spark, folder)).archive
    settings = TrainingSettings(
        exclude_holdout=False,
        start=load_saved_model(spark, data_dir, UNTRAINED_STEP).network,
    )
    report = train.train_from_archive(
        spark, archive.folder.path, scratch_folder(spark, "models"), settings
    )
    network = report.model.network
    errors_df = (
        score_blocks(training_blocks(report.series), network)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("blocks"), (F.avg("sse") / settings.periods).alias("mse")
        )
    )
    return (
        errors_df.join(
            archive.read().groupBy("asset_id").agg(F.count("*").alias("archived")),
            "asset_id",
        )
        .join(get_latest_windows(report.series, settings.periods), "asset_id")
        .withColumn("forecast", F.element_at(predict_sequences(network, "totals"), -1))
    )


def train_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one forecaster per robot, and return each robot's next forecast."""
    initial_model = load_saved_model(spark, data_dir, UNTRAINED_STEP)
    return train_each_asset(
        stored_series(spark, data_dir),
        initial_model,
        EPOCHS,
        scratch_folder(spark, "models"),
    )


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest periodic retraining over four walk-forward folds, training on past data and testing on the next period."""
    initial_model = load_saved_model(spark, data_dir, UNTRAINED_STEP)
    results = walk_forward(
        stored_series(spark, data_dir), initial_model, FOLDS, UPDATES_PER_FOLD
    )
    schema = "fold int, train_blocks long, test_blocks long, train_mse double, test_mse double"
    return create_local_dataframe(spark, results, schema)


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on the windows and return its coefficients by lag and its MSE. Lag 0 is the intercept."""
    fit = fit_linear(stored_series(spark, data_dir))
    coefficients = [fit.constant, *fit.weights] if fit else []
    rows = [
        (lag, coefficient, fit.examples, fit.mse)
        for lag, coefficient in enumerate(coefficients)
    ]
    return create_local_dataframe(
        spark, rows, "lag_steps int, coefficient double, n long, mse double"
    )
