"""Detect robots that have stopped sending messages and would therefore never trigger an alert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.functions.times import to_micros
from servocast.operators.ordering import range_partition_and_sort, with_preceding_max
from servocast.sources.wire import decode_messages, is_valid_message
from servocast.storage.scratch import materialize
from servocast.storage.tables import AppendTable, SnapshotTable, UpsertTable
from servocast.streaming.job import StreamJob

_NOTICE_SCHEMA = (
    "notice string, last_message_id long, asset_id long, last_heard timestamp, noticed_at timestamp, "
    "resumed_message_id long, silence_us long"
)
_HEARTBEAT_COLUMNS = ["message_id", "clock", "noticed"]


def _with_fleet_max(
    df: DataFrame, order_cols: list[str], **values: Column
) -> DataFrame:
    """Apply ``with_preceding_max`` globally, across all robots."""
    sorted_df = range_partition_and_sort(
        df.withColumn("fleet", F.lit(0)), ["fleet"], order_cols
    )
    return with_preceding_max(sorted_df, ["fleet"], order_cols, **values)


class SilenceDetector(StreamJob):
    """Appends a ``silent`` notification to ``outbox`` when a robot times out, and ``resumed`` when it recovers.

    The clock is the maximum broker timestamp across all robots, so a replay produces the same
    notifications as the live topic. Every valid message counts as a heartbeat. A robot's state is
    its last heartbeat: the message id, the ``clock`` on arrival and the time its silence was detected
    (``noticed``), both in microseconds. Message ids must define a total order over the topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(seconds=60),
    ) -> None:
        super().__init__(spark, folder)
        self.outbox = AppendTable(spark, f"{folder}/outbox", _NOTICE_SCHEMA)
        schema = "asset_id long, message_id long, clock long, noticed long"
        self._hearings = UpsertTable(spark, f"{folder}/hearings", schema, ["asset_id"])
        self._clock = SnapshotTable(spark, f"{folder}/clock", "clock long")
        self._patience_us = to_micros(timeout)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Detect the silences that start or end in this micro-batch."""
        ticks_df = materialize(self._ticks(batch_df, batch_id))
        self._clock.replace(
            ticks_df.agg(
                F.greatest(F.max("clock"), self._now(batch_id)).alias("clock")
            ),
            batch_id,
        )
        is_timed_out = F.col("noticed").isNull() & (
            self._now(batch_id + 1) - F.col("clock") >= self._patience_us
        )

        valid_df = ticks_df.filter("valid").drop("valid")
        senders_df = (
            valid_df.select("asset_id").distinct().withColumn("has_sent", F.lit(True))
        )
        state_df = self._hearings.read(before=batch_id)
        affected_state_df = state_df.join(senders_df, "asset_id", "left").filter(
            F.col("has_sent") | is_timed_out
        )
        heartbeats_df = range_partition_and_sort(
            valid_df.unionByName(affected_state_df, allowMissingColumns=True),
            ["asset_id"],
            ["message_id"],
        )
        latest_df = (
            heartbeats_df.groupBy("asset_id")
            .agg(F.max(F.struct(*_HEARTBEAT_COLUMNS)).alias("last"))
            .select("asset_id", "last.*")
        )
        closed_silences_df = (
            with_preceding_max(
                heartbeats_df,
                ["asset_id"],
                ["message_id"],
                last=F.struct(*_HEARTBEAT_COLUMNS),
            )
            .selectExpr(
                "asset_id",
                "last.*",
                "message_id AS resumed_message_id",
                "clock - last.clock AS silence_us",
            )
            .filter(F.col("silence_us") >= self._patience_us)
        )
        silences_df = closed_silences_df.unionByName(
            latest_df.filter(is_timed_out), allowMissingColumns=True
        )
        silences_df = materialize(self._with_notice_time(silences_df, ticks_df))

        self.outbox.append(self._notices(silences_df), batch_id)
        open_silences_df = silences_df.filter("resumed_message_id IS NULL").select(
            "asset_id", "noticed"
        )
        self._hearings.upsert(
            latest_df.drop("noticed").join(open_silences_df, "asset_id", "left"),
            batch_id,
        )

    def silences(self) -> DataFrame:
        """Return one row per silence, measuring open silences up to the current clock value."""
        elapsed_us = self._now() - F.unix_micros("last_heard")
        return (
            self.outbox.read()
            .groupBy("last_message_id", "asset_id", "last_heard", "noticed_at")
            .agg(
                F.max("resumed_message_id").alias("resumed_message_id"),
                F.max("silence_us").alias("silence_us"),
            )
            .withColumn("silence_us", F.coalesce("silence_us", elapsed_us))
        )

    def _now(self, before: int | None = None) -> Column:
        return self._clock.read(before).scalar()

    def _ticks(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return every message with its ``clock`` value on arrival and a ``valid`` flag."""
        messages_df = decode_messages(batch_df, channels=()).select(
            "asset_id",
            "message_id",
            F.unix_micros("published_at").alias("clock"),
            is_valid_message().alias("valid"),
        )
        return _with_fleet_max(
            materialize(messages_df), ["message_id"], earlier=F.col("clock")
        ).select(
            "asset_id",
            "message_id",
            F.greatest("clock", "earlier", self._now(batch_id)).alias("clock"),
            "valid",
        )

    def _with_notice_time(
        self, silences_df: DataFrame, ticks_df: DataFrame
    ) -> DataFrame:
        """Flag new silences with ``is_new`` and set ``noticed`` to the first clock value at or after their deadline.

        This is a forward as-of join: deadlines and clock values are sorted together in descending
        order, and each deadline takes the nearest preceding clock value.
        """
        deadlines_df = silences_df.withColumn(
            "countdown", -(F.col("clock") + self._patience_us)
        )
        clock_values_df = ticks_df.select(
            (-F.col("clock")).alias("countdown")
        ).distinct()
        events_df = deadlines_df.unionByName(clock_values_df, allowMissingColumns=True)
        return (
            _with_fleet_max(
                events_df,
                ["countdown", "asset_id"],
                reached=F.when(F.isnull("asset_id"), F.col("countdown")),
            )
            .filter("asset_id IS NOT NULL")
            .withColumns(
                {
                    "is_new": F.isnull("noticed"),
                    "noticed": F.coalesce("noticed", -F.col("reached")),
                }
            )
            .select(*silences_df.columns, "is_new")
        )

    @staticmethod
    def _notices(silences_df: DataFrame) -> DataFrame:
        formatted_df = silences_df.withColumnRenamed(
            "message_id", "last_message_id"
        ).withColumns(
            {
                "last_heard": F.timestamp_micros("clock"),
                "noticed_at": F.timestamp_micros("noticed"),
            }
        )
        silent_df = formatted_df.filter("is_new").withColumn("notice", F.lit("silent"))
        resumed_df = formatted_df.filter("resumed_message_id IS NOT NULL").withColumn(
            "notice", F.lit("resumed")
        )
        return resumed_df.unionByName(
            silent_df.drop("resumed_message_id", "silence_us"), allowMissingColumns=True
        )
