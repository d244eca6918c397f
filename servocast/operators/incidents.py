"""Alert reports for a monitor log: statuses, episodes, warning lead times and robot rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servocast.functions.alerts import SAFE_BAND, Band, status_message, whole_number
from servocast.functions.times import micros_between, utc_date
from servocast.functions.values import finite
from servocast.operators.chunks import CHUNK, IS_CONTEXT, overlapping_chunks
from servocast.operators.ordering import with_consecutive_group_id
from servocast.storage.scratch import materialize

RUN_KEYS = ["asset_id", "run_id"]


def status_reports(log: DataFrame, band: Band = SAFE_BAND) -> DataFrame:
    """Return the ``status`` and formatted ``message`` for each deduplicated log row."""
    predicted = F.col("predicted")
    message = status_message(F.col("seq"), F.col("metric"), predicted, band)
    return log.dropDuplicates(["run_id", "seq"]).select(
        "run_id",
        "seq",
        "asset_id",
        band.status(predicted).alias("status"),
        message.alias("message"),
    )


def latest_reports(status: DataFrame, band: Band = SAFE_BAND) -> DataFrame:
    """Return the ``message`` for each robot's latest record in a monitor's status table."""
    latest = status.groupBy("asset_id").agg(
        F.max(F.struct("seq", "total", "forecast")).alias("record")
    )
    message = status_message(
        F.col("record.seq"), F.col("record.total"), F.col("record.forecast"), band
    )
    return latest.select("asset_id", message.alias("message"))


def chart_points(log: DataFrame) -> DataFrame:
    """Return two integer points per log row: the observed total and the forecast (0 during warm-up)."""
    return log.dropDuplicates(["run_id", "seq"]).select(
        "run_id",
        F.col("seq").alias("x1"),
        "asset_id",
        whole_number(F.col("metric")).alias("y1"),
        (F.col("seq") + 1).alias("x2"),
        whole_number(F.coalesce("predicted", F.lit(0.0))).alias("y2"),
    )


def alert_episodes(log: DataFrame, band: Band = SAFE_BAND) -> DataFrame:
    """Group consecutive alerts into one row per episode; ``peak`` is the forecast farthest outside the band."""
    alerts = log.filter(band.excludes(F.col("predicted"))).distinct()
    predicted = finite("predicted")
    severity = F.when(
        predicted.isNotNull(), F.struct(band.excess(predicted), -F.col("seq"))
    )
    return (
        with_consecutive_group_id(alerts, RUN_KEYS)
        .groupBy(*RUN_KEYS, "stretch")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("alerts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by(predicted, severity).alias("peak"),
        )
        .select(
            "run_id",
            "first_seq",
            "asset_id",
            "last_seq",
            "alerts",
            "first_ts",
            "last_ts",
            "peak",
        )
    )


def warning_times(
    log: DataFrame, band: Band = SAFE_BAND, lookback: int = 10
) -> DataFrame:
    """Return each breach onset with the lead time of the earliest alert in the previous ``lookback`` steps.

    An onset is a row whose metric is outside the band, with no breach in its lookback window.
    """
    is_breach = band.excludes(finite("metric"))
    is_alert = band.excludes(F.col("predicted"))
    lookback_window = (
        Window.partitionBy(*RUN_KEYS, CHUNK).orderBy("seq").rangeBetween(-lookback, -1)
    )
    return (
        overlapping_chunks(log.filter(is_breach | is_alert).distinct(), before=lookback)
        .withColumn("recent_breaches", F.count_if(is_breach).over(lookback_window))
        .withColumn(
            "warning",
            F.min(F.when(is_alert, F.struct("seq", "ts"))).over(lookback_window),
        )
        .filter(is_breach & (F.col("recent_breaches") == 0) & ~F.col(IS_CONTEXT))
        .select(
            "run_id",
            "seq",
            "asset_id",
            "ts",
            "metric",
            F.col("warning.seq").alias("warned_seq"),
            (F.col("seq") - F.col("warning.seq")).alias("lead_records"),
            micros_between("warning.ts", "ts").alias("lead_us"),
        )
    )


def rank_alerting_assets(
    log: DataFrame, top_n: int, band: Band = SAFE_BAND
) -> DataFrame:
    """Return the ``top_n`` robots by alert count for each UTC date, with their share of the fleet's alerts."""
    daily = materialize(
        log.filter(F.col("ts").isNotNull() & F.col("predicted").isNotNull())
        .dropDuplicates(["run_id", "seq"])
        .groupBy(utc_date("ts").alias("log_date"), "asset_id")
        .agg(
            F.count("*").alias("forecasts"),
            F.count_if(band.excludes(F.col("predicted"))).alias("alerts"),
        )
        .filter(F.col("alerts") > 0)
    )
    rank_window = Window.partitionBy("log_date").orderBy(F.desc("alerts"), "asset_id")
    return (
        daily.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(
            daily.groupBy("log_date").agg(F.sum("alerts").alias("fleet_alerts")),
            "log_date",
        )
        .selectExpr(
            "log_date",
            "place",
            "asset_id",
            "forecasts",
            "alerts",
            "alerts / forecasts AS alert_rate",
            "alerts / fleet_alerts AS fleet_share",
        )
    )
