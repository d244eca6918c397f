"""End-to-end job that ingests XML logs into a topic and computes a monitoring status for every frame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from servocast.functions.alerts import SAFE_BAND, Band
from servocast.jobs.ingest import ingest_logs
from servocast.model.store import Model
from servocast.sources.topic import FolderTopic
from servocast.streaming.monitor import Monitor


class LogMonitor(Monitor):
    """A monitor whose status rows include lineage columns for the source log file and timestamp string."""

    lineage = {"file_id": "long", "time_stamp": "string"}


def alert_on_logs(
    logs: DataFrame, model: Model, folder: str, band: Band = SAFE_BAND
) -> DataFrame:
    """Publish the logs, run the monitor on all available messages and return its status table.

    Calling this again with the same folder and new logs continues each robot's time series.
    """
    spark = logs.sparkSession
    topic = FolderTopic(spark, f"{folder}/topic")
    ingest_logs(logs, topic, f"{folder}/quarantine")
    monitor = LogMonitor(spark, f"{folder}/monitor", model, band)
    monitor.catch_up(topic)
    return monitor.status.read()
