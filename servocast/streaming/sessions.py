"""Sessionization that handles arbitrarily late frames.

Spark's streaming session windows either close sessions permanently at the watermark or re-emit all
of them in every batch. Here the session table is the state: each micro-batch is merged with only
the sessions it could affect, and may extend a session or merge two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servocast.functions.times import floor_time, to_micros, micros_between
from servocast.sources.wire import valid_frames
from servocast.storage.scratch import materialize
from servocast.storage.tables import UpsertTable
from servocast.streaming.job import StreamJob

_SESSION_KEYS = ["asset_id", "first_ts"]


def _with_silence_duration(intervals_df: DataFrame) -> DataFrame:
    """Add ``silence_us``: the gap since the latest end of the robot's preceding intervals.

    Intervals are pre-aggregated by time bucket, so the size of each window partition is bounded by
    the time range rather than the robot's message count.
    """
    preceding_window = (
        Window.partitionBy("asset_id")
        .orderBy("first_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals_df.withColumn(
        "silence_us",
        micros_between(F.max("last_ts").over(preceding_window), "first_ts"),
    )


class SessionTracker(StreamJob):
    """Groups each robot's messages into sessions that are at least ``gap`` apart."""

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(seconds=60)
    ) -> None:
        super().__init__(spark, folder)
        schema = "asset_id long, first_ts timestamp, last_ts timestamp, frames long"
        self._table = UpsertTable(spark, f"{folder}/table", schema, _SESSION_KEYS)
        self._gap = gap

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge this micro-batch into the session table."""
        # Messages in the same gap-sized time bucket always belong to the same session.
        intervals_df = materialize(
            valid_frames(batch_df, channels=())
            .groupBy("asset_id", floor_time("ts", self._gap).alias("period"))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("frames"),
            )
            .drop("period")
        )
        earliest_ts_df = intervals_df.groupBy("asset_id").agg(
            F.min("first_ts").alias("earliest_ts")
        )
        candidate_sessions_df = materialize(
            self._table.read(before=batch_id)
            .join(earliest_ts_df, "asset_id")
            .filter(micros_between("last_ts", "earliest_ts") < to_micros(self._gap))
            .drop("earliest_ts")
        )
        boundary_count = F.count_if(F.col("silence_us") >= to_micros(self._gap))
        merged_df = materialize(
            _with_silence_duration(intervals_df.unionByName(candidate_sessions_df))
            .withColumn(
                "session",
                boundary_count.over(Window.partitionBy("asset_id").orderBy("first_ts")),
            )
            .groupBy("asset_id", "session")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("frames").alias("frames"),
            )
        )
        self._table.upsert(
            merged_df,
            batch_id,
            removed=candidate_sessions_df.join(merged_df, _SESSION_KEYS, "left_anti"),
        )

    def sessions(self) -> DataFrame:
        """Return all sessions, with ``silence_us`` as the gap since the robot's previous session."""
        return _with_silence_duration(self._table.read())
