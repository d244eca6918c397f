"""Streaming jobs that move data between files, topics and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.channels import CHANNELS, InputConfig
from servocast.functions.values import row_total
from servocast.jobs.ingest import EVENT_TIME_ORDER, LEDGER_SCHEMA, ingest_logs
from servocast.jobs.quarantine import Quarantine
from servocast.operators.execution import join_lookup
from servocast.sources.archive import frame_archive
from servocast.sources.catalog import SCHEMAS
from servocast.sources.topic import FolderTopic, Topic
from servocast.sources.wire import decode_messages, is_valid_message, valid_frames
from servocast.sources.xml_logs import LogFormat
from servocast.storage.scratch import materialize
from servocast.storage.tables import AppendTable
from servocast.streaming.job import StreamJob

# Wrapping the join key in a struct makes the comparison null-safe when the file name is null.
_FRAME_KEY_EXPR = "struct(file_name, ts) AS frame"


class LogIngest(StreamJob):
    """Publishes frames from XML logs as the files arrive and records each file in a ``ledger``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        log_format: LogFormat = LogFormat(),
    ) -> None:
        super().__init__(spark, folder)
        self.topic = topic
        self.ledger = AppendTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)
        self._log_format = log_format

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Ingest the files in this micro-batch. Each file is one row, so no state is needed.

        Files discovered together, such as a copied backlog, are published in event-time order.
        """
        quarantine_dir = f"{self.folder}/quarantine"
        report = ingest_logs(
            batch,
            self.topic,
            quarantine_dir,
            self._log_format,
            EVENT_TIME_ORDER,
            self.origin(batch_id),
        )
        self.ledger.append(report.ledger, batch_id)


class MessageJob(StreamJob):
    """Base class for sensor topic consumers, with a ``quarantine`` and an optional CSV ``archive``."""

    def __init__(self, spark: SparkSession, folder: str, archive: bool = False) -> None:
        super().__init__(spark, folder)
        self.quarantine = Quarantine(
            spark, f"{folder}/quarantine", SCHEMAS["sensor_messages"]
        )
        self.archive = frame_archive(spark, f"{folder}/archive") if archive else None

    def take_frames(
        self, messages: DataFrame, batch_id: int, inputs: InputConfig | None = None
    ) -> DataFrame:
        """Decode a micro-batch once, quarantine invalid messages and return the valid frames.

        If a model's ``inputs`` are given, only their channels are decoded, unless archiving requires all channels.
        """
        required_channels = (
            CHANNELS
            if self.archive or inputs is None
            else (*inputs.features, inputs.gate)
        )
        decoded = decode_messages(
            messages, [name for name in CHANNELS if name in required_channels]
        )
        decoded = materialize(
            decoded.withColumn("payload", F.when(~is_valid_message(), F.col("payload")))
        )
        self.quarantine.add(decoded, ~is_valid_message(), batch_id)
        frames = decoded.filter(is_valid_message())
        if self.archive:
            self.archive.append(
                frames.withColumn("total", row_total(CHANNELS)), batch_id
            )
        return frames


class Archiver(MessageJob):
    """Appends every valid message, with its channel total, to a CSV ``archive``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, archive=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Archive the frames in this micro-batch."""
        self.take_frames(batch, batch_id)


class Deduplicator(StreamJob):
    """Forwards the first message of each frame, unchanged, to a ``clean`` topic.

    The deduplication key is the robot, file name and timestamp, and state holds only that key and the first
    message ID. By default state is retained indefinitely. ``lateness``, such as ``"7 days"``, sets a watermark
    that bounds it: older frames are evicted, and messages behind the watermark go to the ``late`` table.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clean_topic: FolderTopic,
        lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.clean = clean_topic
        self.late = AppendTable(spark, f"{folder}/late", SCHEMAS["sensor_messages"])
        self._lateness = lateness

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union the messages with the first message ID of each frame they belong to."""
        frames = valid_frames(stream, channels=())
        frames = (
            frames.withWatermark("ts", self._lateness) if self._lateness else frames
        )
        # dropDuplicates would keep an arbitrary duplicate within a micro-batch.
        first_ids = frames.groupBy("asset_id", "file_name", "ts").agg(
            F.min("message_id").alias("first_id")
        )
        return stream.unionByName(
            first_ids.selectExpr("asset_id", _FRAME_KEY_EXPR, "first_id"),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Forward each message in this micro-batch that is the first for its frame."""
        batch = materialize(batch)
        first_ids = batch.filter(F.col("first_id").isNotNull()).selectExpr(
            "asset_id", "frame", "first_id AS message_id"
        )
        messages = batch.filter(F.col("first_id").isNull()).drop("frame", "first_id")
        if self._lateness:
            frames = (
                decode_messages(messages, channels=())
                .filter(is_valid_message())
                .selectExpr("*", _FRAME_KEY_EXPR)
            )
            self.late.append(
                join_lookup(
                    frames, first_ids, ["asset_id", "frame"], "left_anti", row_bytes=300
                ),
                batch_id,
            )
        self.clean.forward(
            messages.join(first_ids, ["message_id", "asset_id"], "left_semi"),
            self.origin(batch_id),
        )
