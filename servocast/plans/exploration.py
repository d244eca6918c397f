"""Exploratory analysis of the sensor history: previews, charts, profiles and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servocast.channels import TRAINING_CHANNELS, TRAINING_INPUTS
from servocast.functions.values import is_idle
from servocast.jobs.history import export_in_time_order
from servocast.operators import profiles, recording, sessions
from servocast.operators.correlation import autocorrelate, correlate_channels
from servocast.operators.series import to_points
from servocast.operators.thinning import downsample_series
from servocast.operators.trends import roll_up_trends, trend_points
from servocast.plans.inputs import history, stored_series
from servocast.storage.scratch import scratch_folder

PREVIEW_FRAMES = 5
CHART_TOLERANCE = 40.0


def time_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all frames to CSV, globally sorted by timestamp, and return each frame's sort position."""
    exported_df = export_in_time_order(
        history(spark, data_dir), scratch_folder(spark, "export")
    )
    return exported_df.select("sort_no", "row_id", "asset_id", "ts")


def head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest frames with their training channels."""
    return recording.earliest_frames(
        history(spark, data_dir), PREVIEW_FRAMES, TRAINING_CHANNELS
    )


def latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each robot's latest frame and its staleness."""
    return recording.latest_frames(history(spark, data_dir))


def idle_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each robot's history into moving and idle intervals to show what the idle filter removes."""
    return recording.segment_by_idle_state(history(spark, data_dir))


def resample_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each session to whole seconds with forward fill, so all robots share one sampling interval."""
    return sessions.resample(history(spark, data_dir))


def cycle_length_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's cycle length with the robot's first to detect slowdowns before a band breach."""
    return sessions.cycle_drift(history(spark, data_dir))


def sensor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of the four charted channels and the total in long format."""
    return trend_points(history(spark, data_dir))


def trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the charted channels by minute, hour and day for plotting long histories at any zoom level."""
    return roll_up_trends(history(spark, data_dir))


def thin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series for charting, with a maximum linear interpolation error of 40."""
    return downsample_series(stored_series(spark, data_dir), CHART_TOLERANCE)


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each robot's channels to detect dead, stuck or noisy sensors."""
    return profiles.profile_channels(history(spark, data_dir))


def channel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise channel correlations over non-idle frames to find redundant channels."""
    return correlate_channels(
        history(spark, data_dir).filter(~is_idle(TRAINING_INPUTS.gate))
    )


def total_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each robot's total at lags 1 to 100, for choosing window size and horizon."""
    return autocorrelate(stored_series(spark, data_dir))


def breach_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing channels for each frame outside the band, to guide maintenance."""
    return profiles.explain_breaches(history(spark, data_dir))


def zero_fill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how zero-filling missing values shifts each robot's totals and introduces or masks breaches."""
    return profiles.zero_fill_effect(history(spark, data_dir))


def approx_band_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-robot band limits from quantiles of the totals, and report the fraction outside the fixed band."""
    return profiles.suggest_bands(to_points(history(spark, data_dir), TRAINING_INPUTS))


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet-wide quantiles for each channel to detect sensor drift."""
    return profiles.daily_channel_quantiles(history(spark, data_dir))
