"""Batch scoring of the sensor history with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.channels import WIRE_INPUTS
from servocast.functions.alerts import SAFE_BAND
from servocast.jobs import backfill
from servocast.jobs.model_transfer import transfer_models
from servocast.model import backtests, outlook
from servocast.model.scoring import (
    forecast_holdout,
    make_approximate_forecaster,
    with_forecasts,
)
from servocast.model.store import CANDIDATE_STEP, SERVED_STEP, ModelStore
from servocast.operators.series import (
    holdout_examples,
    get_latest_points,
    to_points,
    training_blocks,
)
from servocast.plans.inputs import (
    history,
    load_saved_model,
    saved_models,
    stored_series,
)
from servocast.storage.scratch import scratch_folder

ROLLOUT_STEPS = 20
SCREENING_TOLERANCE = 0.5


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved models, copy the valid ones to a new store and fingerprint the reloaded copies."""
    return transfer_models(
        saved_models(spark, data_dir),
        ModelStore(spark, scratch_folder(spark, "models")),
    )


def backfill_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill forecasts and statuses for the full history, using the served model's own features and idle filter."""
    model = saved_models(spark, data_dir).load(SERVED_STEP)
    return backfill.backfill_forecasts(
        history(spark, data_dir), model, scratch_folder(spark, "forecasts")
    )


def rescore_late_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast table without late-arriving frames, refresh it with them and return the changes."""
    model = load_saved_model(spark, data_dir)
    points_df = to_points(history(spark, data_dir), model.inputs, ["row_id"])
    table = backfill.ForecastTable(spark, scratch_folder(spark, "forecasts"), model)
    table.refresh(backfill.filter_in_order_points(points_df))
    return (
        table.refresh(points_df)
        .filter(F.col("forecast").isNotNull())
        .selectExpr(
            "row_id", "asset_id", "seq", "is_new AS late", "old_forecast", "forecast"
        )
    )


def approx_alert_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the full history for alerts using cheaper approximate forecasts with an error tolerance of 0.5."""
    forecaster = make_approximate_forecaster(
        load_saved_model(spark, data_dir).network, SCREENING_TOLERANCE
    )
    series_df = stored_series(spark, data_dir).select("asset_id", "seq", "ts", "total")
    return (
        with_forecasts(series_df, {"forecast": forecaster})
        .filter(F.col("forecast").isNotNull())
        .select(
            "asset_id",
            "seq",
            "ts",
            "forecast",
            SAFE_BAND.status(F.col("forecast")).alias("status"),
        )
    )


def next_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each robot's next total and flag forecasts outside the safe band."""
    return outlook.forecast_next_step(
        history(spark, data_dir), load_saved_model(spark, data_dir)
    )


def forecast_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each robot's next 20 totals autoregressively and report how soon they would breach the band."""
    return outlook.forecast_multi_step(
        history(spark, data_dir), load_saved_model(spark, data_dir), ROLLOUT_STEPS
    )


def score_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's predictions and error per training block to find where it fits worst."""
    blocks_df = training_blocks(stored_series(spark, data_dir))
    return backtests.score_blocks(
        blocks_df, load_saved_model(spark, data_dir).network
    ).selectExpr(
        "asset_id",
        "block_no",
        "outputs",
        "element_at(outputs, -1) AS last_output",
        "sse",
    )


def warm_up_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's error at context lengths 1 to 100 to determine the required warm-up."""
    blocks_df = training_blocks(stored_series(spark, data_dir))
    return backtests.error_by_context(
        blocks_df, load_saved_model(spark, data_dir).network
    )


def holdout_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model's predictions with each robot's last 100 actual totals."""
    model = load_saved_model(spark, data_dir)
    examples_df = holdout_examples(
        get_latest_points(history(spark, data_dir), model.periods + 1)
    )
    return forecast_holdout(examples_df, model.network).selectExpr(
        "asset_id",
        "period_no",
        "seq",
        "ts",
        "actual",
        "forecast",
        "actual - forecast AS residual",
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each valid model with its own input config and compare its error with the persistence baseline."""
    return backtests.compare_models(
        history(spark, data_dir), saved_models(spark, data_dir)
    )


def model_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the historical alerts that the candidate model would keep, drop or add, for review before promotion."""
    candidate = load_saved_model(spark, data_dir, CANDIDATE_STEP)
    return backtests.compare_alerts(
        history(spark, data_dir), load_saved_model(spark, data_dir), candidate.network
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-robot training-serving skew when a model trained on a subset scores all channels and frames."""
    return backtests.measure_input_skew(
        history(spark, data_dir), load_saved_model(spark, data_dir), WIRE_INPUTS
    )
