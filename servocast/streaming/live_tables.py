"""Tables maintained by streaming aggregations.

By default there is no watermark: late rows are always aggregated and state is never evicted. For
event-time aggregations, ``lateness`` (e.g. ``"3 days"``) bounds the state; rows that arrive later
than that are counted but not aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.channels import CHANNELS
from servocast.functions.alerts import SAFE_BAND, Band
from servocast.functions.values import is_idle, row_total
from servocast.operators.pivot import numeric_channel_readings
from servocast.sources.catalog import CHANNEL_COLUMNS
from servocast.sources.wire import valid_frames
from servocast.streaming.job import AggregationJob, EventTimeAggregation


class LatestStatus(AggregationJob):
    """Tracks each robot's latest monitor log record, status and last alert timestamp."""

    def __init__(
        self, spark: SparkSession, folder: str, band: Band = SAFE_BAND
    ) -> None:
        schema = (
            "asset_id long, run_id long, seq long, ts timestamp, metric double, predicted double, "
            "status string, last_alert_ts timestamp"
        )
        super().__init__(spark, folder, schema, ["asset_id"])
        self._band = band

    def transform(self, stream: DataFrame) -> DataFrame:
        """Keep each robot's latest record by ``ts``, ``run_id`` and ``seq``, regardless of arrival order."""
        predicted = F.col("predicted")
        return (
            stream.filter(F.col("ts").isNotNull())
            .groupBy("asset_id")
            .agg(
                F.max(F.struct("ts", "run_id", "seq", "metric", predicted)).alias(
                    "line"
                ),
                F.max(F.when(self._band.excludes(predicted), F.col("ts"))).alias(
                    "last_alert_ts"
                ),
            )
            .select("asset_id", "line.*", "last_alert_ts")
            .withColumn("status", self._band.status(predicted))
        )


class TrendWindows(EventTimeAggregation):
    """Aggregates each robot's totals over sliding event-time windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "60 seconds",
        slide: str = "15 seconds",
        band: Band = SAFE_BAND,
        lateness: str | None = None,
    ) -> None:
        schema = (
            "asset_id long, window_start timestamp, frames long, idle long, breaches long, "
            "low double, high double, mean double"
        )
        super().__init__(spark, folder, schema, "window_start", lateness)
        self._window = F.window("ts", length, slide)
        self._band = band

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate the valid messages by robot and window."""
        total = F.col("total")
        points_df = valid_frames(stream).select(
            "asset_id",
            "ts",
            is_idle("speed").alias("is_idle"),
            row_total(CHANNELS).alias("total"),
        )
        return self.aggregate(
            points_df,
            self._window,
            F.count("*").alias("frames"),
            F.count_if("is_idle").alias("idle"),
            F.count_if(self._band.excludes(total)).alias("breaches"),
            F.min(total).alias("low"),
            F.max(total).alias("high"),
            F.avg(total).alias("mean"),
        ).withColumn("window_start", F.col("window.start"))


class FrameAssembler(EventTimeAggregation):
    """Pivots individual readings into frames; a channel is null until a numeric reading arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, lateness: str | None = None
    ) -> None:
        super().__init__(
            spark,
            folder,
            f"asset_id long, ts timestamp, {CHANNEL_COLUMNS}",
            "ts",
            lateness,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Keep each channel's latest value by ``file_id`` and ``record_no``, regardless of arrival order."""
        latest_value_exprs = [
            F.expr(
                f"max(if(channel = {index}, struct(file_id, record_no, number), NULL)).number AS {name}"
            )
            for index, name in enumerate(CHANNELS)
        ]
        return self.aggregate(
            numeric_channel_readings(stream), F.col("ts"), *latest_value_exprs
        )
