"""Forecast accuracy metrics that compare logged forecasts with the values observed later.

A monitor log has one row per ``run_id`` and ``seq``, with the observed ``metric`` and the value
``predicted`` for the next row. Rows may be duplicated or missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servocast.functions.alerts import SAFE_BAND, Band
from servocast.functions.times import utc_epoch_day
from servocast.functions.values import finite
from servocast.operators.chunks import CHUNK, overlapping_chunks
from servocast.operators.execution import join_lookup
from servocast.operators.ordering import number_rows
from servocast.operators.profiles import BODY_ACCURACY
from servocast.storage.scratch import materialize


def match_forecasts(log: DataFrame, horizon: int = 1) -> DataFrame:
    """Match each finite ``forecast`` to the ``actual`` value and ``target_ts`` exactly ``horizon`` steps later.

    ``previous`` is the metric at the time of the forecast, and ``residual`` is actual minus forecast.
    Each row is exploded into a forecast for a later ``seq`` and an actual for its own, so a single
    aggregation both deduplicates and matches the rows, with one scan and one shuffle.
    """
    is_forecast = F.col("ahead") == horizon
    return (
        log.withColumn("ahead", F.explode(F.lit([0, horizon])))
        .groupBy(
            "run_id", (F.col("seq") + F.col("ahead")).alias("target_seq"), "asset_id"
        )
        .agg(
            F.max(F.when(~is_forecast, F.col("ts"))).alias("target_ts"),
            F.max(F.when(is_forecast, finite("predicted"))).alias("forecast"),
            F.max(F.when(~is_forecast, finite("metric"))).alias("actual"),
            F.max(F.when(is_forecast, finite("metric"))).alias("previous"),
        )
        .filter(F.col("forecast").isNotNull())
        .withColumn("residual", F.col("actual") - F.col("forecast"))
    )


def _matched_forecasts(log: DataFrame, horizon: int = 1) -> DataFrame:
    return match_forecasts(log, horizon).filter(F.col("actual").isNotNull())


def error_summary(log: DataFrame, horizon: int = 1) -> DataFrame:
    """Compute per-robot error metrics at ``horizon``, with the fleet MSE and naive (no-change) MSE as baselines."""
    error = F.col("residual")
    naive_error = F.col("actual") - F.col("previous")
    per_asset = materialize(
        _matched_forecasts(log, horizon)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(error * error).alias("sse"),
            F.avg(error * error).alias("mse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.avg(naive_error * naive_error).alias("naive_mse"),
        )
    )
    return per_asset.withColumn(
        "fleet_mse", per_asset.agg(F.sum("sse") / F.sum("n")).scalar()
    )


def error_drift(log: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute each robot's daily MSE and its ratio to the pooled MSE of the previous ``lookback_days`` days."""
    daily = (
        _matched_forecasts(log)
        .filter(F.col("target_ts").isNotNull())
        .groupBy("asset_id", utc_epoch_day("target_ts").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("residual") * F.col("residual")).alias("sse"),
        )
    )
    # Window partitions stay small because each robot is already aggregated to one row per day.
    lookback_window = (
        Window.partitionBy("asset_id").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    return daily.select(
        "asset_id",
        F.date_from_unix_date("day").alias("log_date"),
        "n",
        (F.col("sse") / F.col("n")).alias("mse"),
        F.coalesce(F.sum("n").over(lookback_window), F.lit(0)).alias("prior_n"),
        (F.sum("sse").over(lookback_window) / F.sum("n").over(lookback_window)).alias(
            "prior_mse"
        ),
    ).withColumn("drift", F.try_divide("mse", "prior_mse"))


def find_residual_anomalies(
    log: DataFrame, lookback: int = 100, factor: float = 8.0, band: Band = SAFE_BAND
) -> DataFrame:
    """Return rows whose absolute residual exceeds ``factor`` times the rolling median absolute residual.

    The median covers the previous ``lookback`` residuals in the same run.
    """
    run_keys = ["asset_id", "run_id"]
    abs_residual = F.abs("residual")
    numbered = number_rows(
        _matched_forecasts(log).select(
            *run_keys, "target_seq", "target_ts", "actual", "residual"
        ),
        run_keys,
        ["target_seq"],
    )
    lookback_window = (
        Window.partitionBy(*run_keys, CHUNK).orderBy("seq").rowsBetween(-lookback, -1)
    )
    # Context rows never have a full lookback window, so the size filter also excludes them.
    return (
        overlapping_chunks(numbered, before=lookback)
        .withColumn("sizes", F.collect_list(abs_residual).over(lookback_window))
        .filter(F.size("sizes") == lookback)
        .select(
            "run_id",
            F.col("target_seq").alias("seq"),
            "asset_id",
            F.col("target_ts").alias("ts"),
            F.col("actual").alias("metric"),
            "residual",
            F.get(F.sort_array("sizes"), (lookback - 1) // 2).alias("usual_error"),
            (~band.excludes(F.col("actual"))).alias("in_band"),
        )
        .filter(abs_residual > factor * F.col("usual_error"))
    )


def error_intervals(log: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Compute each robot's approximate central error interval and the exact number of errors within it."""
    errors = materialize(_matched_forecasts(log).select("asset_id", "residual"))
    bounds = F.percentile_approx(
        "residual", [(1 - coverage) / 2, (1 + coverage) / 2], BODY_ACCURACY
    )
    intervals = errors.groupBy("asset_id").agg(
        F.count("*").alias("n"),
        bounds[0].alias("error_low"),
        bounds[1].alias("error_high"),
    )
    return (
        join_lookup(errors, intervals, ["asset_id"])
        .groupBy(*intervals.columns)
        .agg(
            F.count_if(
                F.col("residual").between(F.col("error_low"), F.col("error_high"))
            ).alias("covered")
        )
    )


def sweep_band_margins(
    log: DataFrame, margins: Sequence[int], band: Band = SAFE_BAND
) -> DataFrame:
    """Compute the alert confusion matrix, precision and recall for each margin.

    Alerts use ``band`` widened by the margin and are scored against breaches of the original band.
    """
    is_breach = band.excludes(F.col("actual"))
    outcomes = []
    for margin in margins:
        is_alert = band.widened(margin).excludes(F.col("forecast"))
        counts = F.count_if(is_alert).alias("alerts"), F.count_if(
            is_alert & is_breach
        ).alias("hits")
        outcomes.append(F.struct(F.lit(margin).alias("margin"), *counts))
    return (
        _matched_forecasts(log)
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(is_breach).alias("breaches"),
            F.array(*outcomes).alias("outcomes"),
        )
        .select("pairs", "breaches", F.inline("outcomes"))
        .selectExpr(
            "margin",
            "hits",
            "alerts - hits AS false_alarms",
            "breaches - hits AS misses",
            "pairs - alerts - breaches + hits AS quiet",
            "try_divide(hits, alerts) AS alert_precision",
            "try_divide(hits, breaches) AS alert_recall",
        )
    )
