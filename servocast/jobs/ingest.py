"""Jobs that publish frames from XML logs or stored history to the sensor topic."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.channels import CHANNELS
from servocast.functions.values import row_total
from servocast.jobs.quarantine import Quarantine
from servocast.sources.catalog import SCHEMAS
from servocast.sources.topic import Topic
from servocast.sources.wire import encode_frame
from servocast.sources.xml_logs import (
    LogFormat,
    check_logs,
    explode_frames,
    is_rejected,
    pivoted_frames,
)
from servocast.storage.scratch import materialize

log = logging.getLogger(__name__)

# Sort keys for publishing frames from multiple files.
ARRIVAL_ORDER = ("file_id", "ts", "time_stamp")
EVENT_TIME_ORDER = ("ts", "file_id", "time_stamp")

LEDGER_SCHEMA = (
    "file_id long, asset_id long, file_name string, rejected boolean, messages long, "
    "first_ts timestamp, last_ts timestamp, max_total double"
)


@dataclass(frozen=True)
class IngestReport:
    """Ingestion result: the ``published`` message count, the ``frames`` and a ``ledger`` with one row per file."""

    published: int
    frames: DataFrame
    ledger: DataFrame


def ingest_logs(
    logs: DataFrame,
    topic: Topic,
    quarantine_dir: str,
    log_format: LogFormat = LogFormat(),
    order_cols: Sequence[str] = ARRIVAL_ORDER,
    idempotency_key: tuple[str, int] | None = None,
) -> IngestReport:
    """Publish one wire record per timestamp in each XML log, in time order within each file.

    A file is quarantined in full if it is malformed or contains an invalid value or a conflict. Streaming
    callers pass their name and batch ID as ``idempotency_key`` so that a replayed batch writes no duplicates.
    """
    files = materialize(
        check_logs(logs, log_format).select(
            "file_id",
            "asset_id",
            "file_name",
            "landed_at",
            "verdict",
            F.when(is_rejected(), F.col("xml_text")).alias("xml_text"),
            pivoted_frames().alias("frames"),
        )
    )
    quarantine = Quarantine(logs.sparkSession, quarantine_dir, SCHEMAS["tag_logs"])
    quarantine.add(
        files, is_rejected(), idempotency_key[1] if idempotency_key else None
    )

    frames = explode_frames(files, "frames")
    published_count = topic.publish(
        frames, order_cols, encode_frame("time_stamp"), idempotency_key
    )
    log.info("published %d messages", published_count)

    file_stats = frames.groupBy("file_id", "file_name").agg(
        F.count("*").alias("messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(row_total(CHANNELS)).alias("max_total"),
    )
    file_statuses = files.select(
        "file_id", "asset_id", "file_name", is_rejected().alias("rejected")
    )
    ledger = file_statuses.join(file_stats, ["file_id", "file_name"], "left").fillna(
        0, ["messages"]
    )
    return IngestReport(published_count, frames, ledger)


def publish_history(history: DataFrame, topic: Topic) -> int:
    """Publish stored frames with a non-null timestamp, ordered by robot and time, and return the message count."""
    timestamped_frames = history.filter(F.col("ts").isNotNull())
    published_count = topic.publish(
        timestamped_frames, ["asset_id", "ts", "row_id"], encode_frame("ts")
    )
    log.info("published %d messages", published_count)
    return published_count
