"""Backtesting of saved models on historical data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.channels import InputConfig
from servocast.functions.alerts import SAFE_BAND, Band
from servocast.model.network import Network
from servocast.model.scoring import predict_sequences, squared_error, with_forecasts
from servocast.model.store import Model
from servocast.operators.series import build_series, training_blocks
from servocast.storage.scratch import materialize


def score_blocks(blocks: DataFrame, network: Network) -> DataFrame:
    """Add the network's ``outputs`` and their sum of squared errors, ``sse``, to each training block."""
    return blocks.withColumn("outputs", predict_sequences(network, "x")).withColumn(
        "sse", squared_error("outputs", "y")
    )


def block_error(blocks: DataFrame, network: Network) -> DataFrame:
    """Return one row with the network's error over all blocks and the MSE of a naive no-change baseline."""
    label_count = F.sum(F.size("y"))
    return score_blocks(blocks, network).agg(
        F.count("*").alias("blocks"),
        F.coalesce(label_count, F.lit(0)).alias("n"),
        F.sum("sse").alias("sse"),
        (F.sum("sse") / label_count).alias("mse"),
        (F.sum(squared_error("x", "y")) / label_count).alias("naive_mse"),
    )


def error_by_context(blocks: DataFrame, network: Network) -> DataFrame:
    """Return the network's MSE by context length: the number of records ``seen`` since its initial zero state."""
    error = F.col("y") - F.col("outputs")
    naive_error = F.col("y") - F.col("x")
    return (
        score_blocks(blocks, network)
        .select(
            F.posexplode(F.arrays_zip("x", "y", "outputs")).alias("position", "step")
        )
        .select((F.col("position") + 1).alias("seen"), "step.*")
        .groupBy("seen")
        .agg(
            F.count("*").alias("n"),
            F.avg(error * error).alias("mse"),
            F.avg(naive_error * naive_error).alias("naive_mse"),
        )
    )


def compare_models(history: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Return each model's :func:`block_error` by ``step``, on blocks built with that model's training settings.

    Models with the same input config share a series, and also share blocks if their periods and horizon match.
    """

    @cache
    def get_series(inputs: InputConfig) -> DataFrame:
        return build_series(history, inputs)

    @cache
    def get_blocks(inputs: InputConfig, periods: int, horizon: int) -> DataFrame:
        return materialize(
            training_blocks(get_series(inputs), periods, horizon).select("x", "y")
        )

    error_dfs = [
        block_error(
            get_blocks(model.inputs, model.periods, model.horizon), model.network
        ).select(F.lit(model.step).cast("long").alias("step"), "*")
        for model in models
    ]
    if not error_dfs:
        raise ValueError("there is no model to compare")
    return reduce(DataFrame.union, error_dfs)


def compare_alerts(
    history: DataFrame, served_model: Model, candidate: Network, band: Band = SAFE_BAND
) -> DataFrame:
    """Return the alerts ``candidate`` would have ``kept``, ``dropped`` or ``raised`` on the served model's inputs."""
    forecasters = {
        "old_forecast": served_model.network.forecast,
        "new_forecast": candidate.forecast,
    }
    old_alert = band.excludes(F.col("old_forecast"))
    new_alert = band.excludes(F.col("new_forecast"))
    effect = (
        F.when(old_alert & new_alert, "kept")
        .when(new_alert, "raised")
        .otherwise("dropped")
    )
    series = build_series(history, served_model.inputs).select(
        "asset_id", "seq", "ts", "total"
    )
    return (
        with_forecasts(series, forecasters, served_model.periods)
        .filter(old_alert | new_alert)
        .select("asset_id", "seq", "ts", *forecasters, effect.alias("effect"))
    )


def measure_input_skew(
    history: DataFrame,
    model: Model,
    serving_inputs: InputConfig,
    band: Band = SAFE_BAND,
) -> DataFrame:
    """Measure training-serving skew per robot.

    Compares the forecasts and alerts produced from ``serving_inputs`` with those from the model's training inputs.
    """

    def compute_forecasts(output_col: str, inputs: InputConfig) -> DataFrame:
        series = build_series(history, inputs).select(
            "asset_id", "row_id", "seq", "total"
        )
        scored_df = with_forecasts(
            series, {output_col: model.network.forecast}, model.periods
        )
        return scored_df.filter(F.col(output_col).isNotNull()).select(
            "asset_id", "row_id", output_col
        )

    serving_alert = band.excludes(F.col("serving"))
    training_alert = band.excludes(F.col("training"))
    return (
        compute_forecasts("serving", serving_inputs)
        .join(
            compute_forecasts("training", model.inputs).hint("merge"),
            ["asset_id", "row_id"],
        )
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("compared"),
            F.avg(F.col("serving") - F.col("training")).alias("mean_shift"),
            F.count_if(serving_alert & training_alert).alias("both_alert"),
            F.count_if(serving_alert & ~training_alert).alias("serving_only"),
            F.count_if(~serving_alert & training_alert).alias("training_only"),
        )
    )
