"""Schemas and readers for the Parquet tables in a telemetry data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servocast.channels import CHANNELS
from servocast.operators.execution import repartition_small_scan

CHANNEL_COLUMNS = ", ".join(f"{channel} double" for channel in CHANNELS)

_DELIVERED_FILE = "file_id long, asset_id long, file_name string, landed_at timestamp"

SCHEMAS = {
    "tag_logs": f"{_DELIVERED_FILE}, xml_text string",
    "history_files": f"{_DELIVERED_FILE}, csv_text string",
    "tag_readings": (
        "file_id long, record_no long, asset_id long, time_stamp string, tag_name string, tag_value string"
    ),
    "sensor_messages": "message_id long, asset_id long, published_at timestamp, payload string",
    "sensor_history": f"row_id long, asset_id long, ts timestamp, file_name string, {CHANNEL_COLUMNS}",
    "monitor_log": "run_id long, seq long, asset_id long, ts timestamp, metric double, predicted double",
}

# Raw text compresses well and is expensive to parse, so even a small file is worth repartitioning.
_RAW_TEXT_TABLES = ("tag_logs", "history_files", "tag_readings", "sensor_messages")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory without repartitioning it."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, repartitioning raw text across all cores for parsing."""
    df = scan_table(spark, data_dir, table_name)
    return repartition_small_scan(df) if table_name in _RAW_TEXT_TABLES else df
