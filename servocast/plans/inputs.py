"""Input loaders shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servocast.channels import TRAINING_INPUTS, InputConfig
from servocast.model.store import SERVED_STEP, Model, ModelStore
from servocast.operators.series import build_series
from servocast.sources.catalog import read_table, table_path
from servocast.sources.csv_history import data_lines


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the frames from the sensor history table."""
    return read_table(spark, data_dir, "sensor_history")


def stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each robot's series of training totals, with sequence numbers."""
    return build_series(history(spark, data_dir))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data lines of all CSV exports."""
    return data_lines(read_table(spark, data_dir, "history_files"))


def saved_models(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return the model store in the data directory."""
    return ModelStore(spark, table_path(data_dir, "saved_models"))


def load_saved_model(
    spark: SparkSession,
    data_dir: str,
    step: int = SERVED_STEP,
    inputs: InputConfig = TRAINING_INPUTS,
) -> Model:
    """Load and validate a model, and configure it for windows of 100 totals from the given inputs."""
    return saved_models(spark, data_dir).load(step).fed_with(inputs)
