"""Transformation of stored frames into series, labels, training blocks and forecast windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servocast.channels import PERIODS
from servocast.operators import series
from servocast.operators.recording import stage_counts, window_gaps
from servocast.plans.inputs import history, stored_series

HORIZONS = (1, 10, 100)


def training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each robot's series of totals with sequence numbers. This is the forecaster's only input."""
    return stored_series(spark, data_dir).select(
        "asset_id", "seq", "row_id", "ts", "total"
    )


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each point with the totals 1, 10 and 100 records ahead and the time to each target."""
    return series.lead_targets(stored_series(spark, data_dir), HORIZONS)


def training_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into non-overlapping training examples of 100 inputs and 100 labels."""
    return series.training_blocks(stored_series(spark, data_dir)).drop("labelled_ts")


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecaster's input window of the latest 100 totals at each point in the sensor history."""
    return series.sliding_windows(stored_series(spark, data_dir))


def tail_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each robot's holdout example and count the labels that leak when training on the full series."""
    latest_points_df = series.get_latest_points(history(spark, data_dir), PERIODS + 1)
    return series.holdout_examples(latest_points_df).selectExpr(
        "asset_id",
        "last_seq AS points",
        "x",
        "y",
        "element_at(x, -1) AS last_x",
        "element_at(y, -1) AS last_y",
        f"int({PERIODS} - (last_seq - 1) % {PERIODS}) AS leaked",
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each robot's frames remaining at each pipeline stage, from stored rows to blocks and windows."""
    return stage_counts(history(spark, data_dir))


def window_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each robot's forecast windows that span a recording gap."""
    return window_gaps(stored_series(spark, data_dir))
