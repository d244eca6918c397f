"""The sensor topic, backed by a directory of gzipped JSON Lines files or by Kafka.

Each message has a ``message_id`` that increases monotonically per robot, the robot's ``asset_id``
as its key, ``published_at``, the ``payload`` and, if it came from a log file, a ``file_id``.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator, Mapping, Sequence
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.functions.times import MICROSECOND_TEXT_OPTIONS
from servocast.operators.ordering import number_globally, number_rows
from servocast.sources.catalog import SCHEMAS
from servocast.storage.folders import Folder
from servocast.storage.scratch import scratch_folder

MESSAGE_SCHEMA = f"{SCHEMAS['sensor_messages']}, file_id long"

_SEGMENT_PREFIX = "segment_"

# Maximum messages per robot (about 300 MB) that a single task sends to Kafka.
KAFKA_SLICE_MESSAGES = 200_000

# Maximum messages per FolderTopic file (about 70 MB uncompressed). Each file is read by a single task.
FILE_MESSAGES = 50_000


class StreamSource(Protocol):
    """A source that a streaming job can consume."""

    def read_stream(self) -> DataFrame:
        """Stream the rows, starting from the earliest on a job's first run."""


class Topic(StreamSource, Protocol):
    """A message stream that also supports publishing."""

    def publish(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        payload: Column,
        batch_key: tuple[str, int] | None = None,
    ) -> int:
        """Publish one message per row, sorted by ``order_by`` per robot, and return the message count.

        ``batch_key`` is a (producer, batch ID) pair used to detect replayed batches.
        """


def _source_file_id(df: DataFrame) -> Column:
    """Return the ``file_id`` column, or null if the rows didn't come from log files."""
    return (
        F.col("file_id") if "file_id" in df.columns else F.lit(None).cast("long")
    ).alias("file_id")


def _list_segment_files(segment: Folder) -> list[Folder]:
    """List a segment's part files in partition order."""

    def get_sort_key(name: str) -> tuple[int, ...]:
        return tuple(map(int, re.match(r"part-(\d+)-.*c(\d+)\.", name).groups()))

    return [
        segment.child(name)
        for name in sorted(segment.names_descending("part-"), key=get_sort_key)
    ]


class FolderStream:
    """A directory where rows are committed in segments for Spark's file source to consume.

    ``max_files_per_batch`` limits the micro-batch size. Files are then consumed in commit order
    and, within a segment, in partition order.
    """

    write_options: ClassVar[dict[str, str]] = MICROSECOND_TEXT_OPTIONS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        max_files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = schema
        self._format = file_format
        self._max_files_per_batch = max_files_per_batch

    def read_stream(self) -> DataFrame:
        """Stream the committed rows, starting from the earliest on a job's first run."""
        reader = self.spark.readStream
        if self._max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._max_files_per_batch)
        return reader.load(
            f"{self.folder.path}/{_SEGMENT_PREFIX}*", self._format, self._schema
        )

    def read(self) -> DataFrame:
        """Read all committed rows as a batch."""
        return self._load(f"{self.folder.path}/{_SEGMENT_PREFIX}*")

    def deliver(self, df: DataFrame, batch_key: tuple[str, int] | None = None) -> None:
        """Commit the rows as the next segment, unless the producer has already committed this batch."""
        if self._has_delivery(batch_key):
            return
        producer, batch_id = batch_key or ("anonymous", 0)
        last_segment = next(self.folder.names_descending(_SEGMENT_PREFIX), None)
        segment_index = int(last_segment.split("_")[1]) + 1 if last_segment else 0
        previous_mtime = (
            _list_segment_files(self.folder.child(last_segment))[-1].modified_at()
            if last_segment
            else 0
        )
        with self.folder.commit(
            f"{_SEGMENT_PREFIX}{segment_index:010d}_{batch_id}_{producer}"
        ) as staging:
            df.write.save(staging.path, self._format, **self.write_options)
            # Set modification times explicitly: the file source sorts by them, and tasks finish in any order.
            first_mtime = max(previous_mtime + 1, time.time_ns() // 1_000_000)
            for mtime, file in enumerate(_list_segment_files(staging), first_mtime):
                file.touch(mtime)

    def _has_delivery(self, batch_key: tuple[str, int] | None) -> bool:
        if batch_key is None:
            return False
        for name in self.folder.names_descending(_SEGMENT_PREFIX):
            _, _, batch_id, producer = name.split("_", 3)
            if producer == batch_key[0]:
                return int(batch_id) >= batch_key[1]
        return False

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.load(path, self._format, self._schema)


class FolderTopic(FolderStream):
    """A topic backed by JSON Lines files, with exactly-once delivery. Supports one producer at a time.

    Files are gzipped because every message repeats all tag names. Uncompressed segments can also be read.
    """

    write_options = {
        **MICROSECOND_TEXT_OPTIONS,
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": str(FILE_MESSAGES),
    }

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_batch: int | None = None
    ) -> None:
        super().__init__(spark, path, MESSAGE_SCHEMA, "json", max_files_per_batch)

    def publish(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        payload: Column,
        batch_key: tuple[str, int] | None = None,
    ) -> int:
        """Publish one message per row, sorted by ``order_by``, and return the count (0 for a replayed batch)."""
        if self._has_delivery(batch_key):
            return 0
        numbered_df, count = number_globally(df, order_by)
        messages_df = numbered_df.select(
            (F.col("seq") + self._last_message_id()).alias("message_id"),
            "asset_id",
            F.current_timestamp().alias("published_at"),
            payload.alias("payload"),
            _source_file_id(df),
        )
        self.deliver(messages_df, batch_key)
        return count

    def forward(
        self, messages_df: DataFrame, batch_key: tuple[str, int] | None = None
    ) -> None:
        """Forward messages from another topic unchanged, preserving their IDs."""
        self.deliver(messages_df.orderBy("message_id"), batch_key)

    def _last_message_id(self) -> int:
        for segment in self.folder.names_descending(_SEGMENT_PREFIX):
            last_file = _list_segment_files(self.folder.child(segment))[-1]
            last_id = self._load(last_file.path).agg(F.max("message_id")).first()[0]
            if last_id is not None:
                return last_id
        return 0


class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector, with at-least-once delivery.

    Kafka preserves per-key order only within a single producer, so messages are sorted and encoded in
    parallel, then sent in sequential slices with a bounded number of messages per robot. A task retry
    resends only its slice; the deduplicator drops these duplicates upstream of the monitor.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read_stream(self) -> DataFrame:
        """Stream the messages, starting from the earliest offset on a job's first run."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        return self.to_messages(self.spark.readStream.load(format="kafka", **options))

    def publish(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        payload: Column,
        batch_key: tuple[str, int] | None = None,
    ) -> int:
        """Publish one message per row, sorted by ``order_by`` per robot, and return the message count."""
        slices, count = self.to_slices(df, order_by, payload)
        for slice_df in slices:
            slice_df.write.save(format="kafka", topic=self.name, **self.options)
        return count

    @staticmethod
    def to_messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages.

        Each robot maps to one partition, so offsets define its message order. Each non-numeric key
        is treated as a separate robot, as are the null-key records of each partition. These robots
        get negative IDs that are stable across runs.
        """
        key = F.col("key").cast("string")
        hashed_id = F.when(key.isNotNull(), F.xxhash64(key).bitwiseOR(-(2**63)))
        return records_df.select(
            F.col("offset").alias("message_id"),
            F.coalesce(key.try_cast("long"), hashed_id, -1 - F.col("partition")).alias(
                "asset_id"
            ),
            F.col("timestamp").alias("published_at"),
            F.col("value").cast("string").alias("payload"),
        )

    @staticmethod
    def to_slices(
        df: DataFrame,
        order_by: Sequence[str],
        payload: Column,
        size: int = KAFKA_SLICE_MESSAGES,
    ) -> tuple[Iterator[DataFrame], int]:
        """Return sorted slices of Kafka records, each with up to ``size`` rows per robot, and the total row count."""
        spark = df.sparkSession
        staging_dir = scratch_folder(spark, "outgoing")
        numbered_df = number_rows(df, ["asset_id"], order_by)
        count, max_seq = numbered_df.agg(F.count("*"), F.max("seq")).first()
        records_df = numbered_df.select(
            F.col("asset_id").cast("string").alias("key"), payload.alias("value"), "seq"
        )
        records_df.withColumn(
            "slice", F.expr(f"(seq - 1) div {size}")
        ).write.partitionBy("slice").parquet(staging_dir)
        slices = (
            spark.read.parquet(f"{staging_dir}/slice={start // size}")
            for start in range(0, max_seq or 0, size)
        )
        return (
            slice_df.repartition("key").sortWithinPartitions("seq").drop("seq")
            for slice_df in slices
        ), count
