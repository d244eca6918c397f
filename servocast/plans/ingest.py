"""Ingestion of XML logs, CSV exports and sensor topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.channels import CHANNELS
from servocast.functions.values import row_total
from servocast.jobs import ingest
from servocast.jobs.history import FrameTable, append_messages
from servocast.jobs.quarantine import scan_exports, scan_logs
from servocast.operators.deliveries import split_by_arrival
from servocast.operators.execution import join_lookup
from servocast.operators.messages import audit_delivery, check_messages
from servocast.plans.inputs import export_lines, history
from servocast.sources.catalog import read_table, scan_table
from servocast.sources.csv_history import (
    data_lines,
    infer_column_types,
    inferred_totals,
)
from servocast.sources.topic import FolderTopic
from servocast.sources.wire import decode_messages
from servocast.sources.xml_logs import check_logs
from servocast.storage.scratch import scratch_folder


def ingest_logs_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON record per timestamp in each valid XML log, and read the frames back from the topic."""
    folder = scratch_folder(spark, "ingest")
    topic = FolderTopic(spark, f"{folder}/topic")
    ingest.ingest_logs(
        read_table(spark, data_dir, "tag_logs"), topic, f"{folder}/quarantine"
    )
    return decode_messages(topic.read()).selectExpr(
        "asset_id", "file_name", "time_stamp", *CHANNELS
    )


def xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the XML logs into raw records annotated with their source file, and quarantine malformed files."""
    return scan_logs(
        read_table(spark, data_dir, "tag_logs"), scratch_folder(spark, "quarantine")
    )


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return each XML log's validation result with its supporting counts."""
    return check_logs(read_table(spark, data_dir, "tag_logs")).select(
        "file_id",
        "asset_id",
        "verdict",
        "records",
        "readings",
        "frames",
        "bad_values",
        "conflicts",
        "absent_tags",
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV data line into a typed frame, or report its quarantine reason."""
    return scan_exports(
        export_lines(spark, data_dir), scratch_folder(spark, "quarantine")
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export's column types to show which channels schema inference would lose."""
    return infer_column_types(export_lines(spark, data_dir))


def inferred_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CSV frame's total over inferred floating-point columns with its total over all channels."""
    return inferred_totals(export_lines(spark, data_dir))


def publish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored frames so that a monitor can catch up, and read the messages back."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    ingest.publish_history(history(spark, data_dir), topic)
    messages_df = topic.read()
    # Each robot's messages are published contiguously, so their IDs are consecutive.
    first_ids_df = messages_df.groupBy("asset_id").agg(
        F.min("message_id").alias("first_id")
    )
    return decode_messages(join_lookup(messages_df, first_ids_df, ["asset_id"])).select(
        "asset_id",
        (F.col("message_id") - F.col("first_id") + 1).alias("send_no"),
        "payload",
        "ts",
        "file_name",
        row_total(CHANNELS).alias("total"),
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the wire schema to detect faulty producers and schema drift."""
    return check_messages(read_table(spark, data_dir, "sensor_messages"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each robot's invalid, duplicate and out-of-order messages, for choosing the allowed lateness."""
    return audit_delivery(read_table(spark, data_dir, "sensor_messages"))


def append_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's frames to the sensor history, matching columns by name and keeping duplicates."""
    messages_df = read_table(spark, data_dir, "sensor_messages")
    combined_df = append_messages(
        history(spark, data_dir), messages_df, scratch_folder(spark, "history")
    )
    return combined_df.selectExpr(
        "row_id", "message_id", "asset_id", "ts", "file_name", *CHANNELS, "total"
    )


def upsert_history_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV exports into the sensor history in two batches, keeping one frame per robot and timestamp."""
    table = FrameTable(spark, scratch_folder(spark, "frames"))
    table.start_from(history(spark, data_dir))
    for files_df in split_by_arrival(
        scan_table(spark, data_dir, "history_files"), "file_id"
    ):
        table.merge_exports(data_lines(files_df))
    return table.read()
