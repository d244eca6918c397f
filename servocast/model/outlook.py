"""Forecasts from the end of each robot's stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.functions.alerts import SAFE_BAND, Band
from servocast.model.scoring import predict_sequences, predict_rollout
from servocast.model.store import Model
from servocast.operators.series import get_latest_windows, get_latest_points


def _last_windows(history: DataFrame, model: Model) -> DataFrame:
    return get_latest_windows(
        get_latest_points(history, model.periods, model.inputs), model.periods
    )


def forecast_next_step(
    history: DataFrame, model: Model, band: Band = SAFE_BAND
) -> DataFrame:
    """Forecast each robot's next total and its status, which is ``warmup`` if the series is too short."""
    full_window = F.when(F.col("last_seq") >= model.periods, F.col("totals"))
    latest_forecasts = _last_windows(history, model).select(
        "asset_id",
        F.col("last_seq").alias("points"),
        F.element_at("times", -1).alias("last_ts"),
        F.element_at("totals", -1).alias("last_total"),
        F.element_at(predict_sequences(model.network, full_window), -1).alias(
            "forecast"
        ),
    )
    return (
        history.select("asset_id")
        .distinct()
        .join(latest_forecasts, "asset_id", "left")
        .fillna(0, ["points"])
        .withColumn("status", band.status(F.col("forecast")))
    )


def forecast_multi_step(
    history: DataFrame, model: Model, steps: int, band: Band = SAFE_BAND
) -> DataFrame:
    """Forecast 1 to ``steps`` records ``ahead`` per robot, with the first out-of-band step as ``first_alert``."""
    model.require_next_step("feeding forecasts back in")
    first_alert = F.array_position(F.transform("forecasts", band.excludes), True).cast(
        "int"
    )
    steps_ahead = F.col("position") + 1
    return (
        _last_windows(history, model)
        .filter(F.col("last_seq") >= model.periods)
        .withColumn("forecasts", predict_rollout(model.network, "totals", steps))
        .withColumn("first_alert", F.nullif(first_alert, F.lit(0)))
        .select("*", F.posexplode("forecasts").alias("position", "forecast"))
        .select(
            "asset_id",
            steps_ahead.alias("ahead"),
            (F.col("last_seq") + steps_ahead).alias("target_seq"),
            "forecast",
            band.status(F.col("forecast")).alias("status"),
            "first_alert",
        )
    )
