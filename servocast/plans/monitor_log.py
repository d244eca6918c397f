"""Reports on the logs of previous monitor runs. Duplicate log lines are always counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servocast.operators import accuracy, incidents
from servocast.sources.catalog import read_table
from servocast.storage.scratch import scratch_folder
from servocast.storage.tables import SnapshotTable

BAND_MARGINS = range(-200, 201, 25)
ALERT_RANKING_TOP_N = 5


def _read_monitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_log")


def band_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the logged forecasts against the safe band and store a status message for each record."""
    schema = "run_id long, seq long, asset_id long, status string, message string"
    table = SnapshotTable(spark, scratch_folder(spark, "status"), schema)
    table.replace(incidents.status_reports(_read_monitor_log(spark, data_dir)))
    return table.read()


def forecast_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged totals and forecasts as integer points for a live chart."""
    return incidents.chart_points(_read_monitor_log(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated alerts into one episode per incident."""
    return incidents.alert_episodes(_read_monitor_log(spark, data_dir))


def breach_warning_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert lead time for each actual breach of the safe band."""
    return incidents.warning_times(_read_monitor_log(spark, data_dir))


def daily_alert_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five robots with the most alerts each day to prioritize maintenance."""
    return incidents.rank_alerting_assets(
        _read_monitor_log(spark, data_dir), ALERT_RANKING_TOP_N
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged forecast with the actual value observed afterwards."""
    return accuracy.match_forecasts(_read_monitor_log(spark, data_dir)).drop("previous")


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged forecasts' error with the persistence baseline, per robot and fleet-wide."""
    return accuracy.error_summary(_read_monitor_log(spark, data_dir))


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each robot's daily forecast error with its previous week to detect when retraining is needed."""
    return accuracy.error_drift(_read_monitor_log(spark, data_dir))


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with unusually large residuals, which can reveal faults even inside the safe band."""
    return accuracy.find_residual_anomalies(_read_monitor_log(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision and recall for band margins from -200 to 200."""
    return accuracy.sweep_band_margins(_read_monitor_log(spark, data_dir), BAND_MARGINS)


def approx_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the interval covering 90% of each robot's forecast errors, for use as error bars."""
    return accuracy.error_intervals(_read_monitor_log(spark, data_dir))
