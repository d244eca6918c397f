"""Coverage of each robot's stored history: counts, the latest frame, idle segments and recording gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servocast.channels import CHANNELS, PERIODS
from servocast.functions.times import micros_between
from servocast.functions.values import is_idle, row_total
from servocast.operators.chunks import CHUNK, IS_CONTEXT, overlapping_chunks
from servocast.operators.execution import evaluate_once, join_lookup
from servocast.operators.ordering import lower_median, number_rows
from servocast.storage.scratch import materialize


def fleet_order() -> list[Column]:
    """Return the fleet-wide sort order for frames: timestamp (nulls last), robot, then load order."""
    return [F.asc_nulls_last("ts"), F.asc("asset_id"), F.asc("row_id")]


def earliest_frames(
    history: DataFrame, limit: int, channels: Sequence[str]
) -> DataFrame:
    """Return the fleet's first ``limit`` frames, numbered by ``row_no``."""
    first_frames = (
        history.select("row_id", "asset_id", "ts", *channels)
        .orderBy(*fleet_order())
        .limit(limit)
    )
    return first_frames.select(
        F.row_number().over(Window.orderBy(*fleet_order())).alias("row_no"), "*"
    )


def latest_frames(history: DataFrame) -> DataFrame:
    """Return each robot's latest frame, with its lag behind the fleet's latest frame as ``age_us``."""
    frame = F.struct("row_id", "ts", "file_name", "speed", "total")
    latest = materialize(
        evaluate_once(
            history.filter(F.col("ts").isNotNull()), total=row_total(CHANNELS)
        )
        .groupBy("asset_id")
        .agg(F.max_by(frame, F.struct("ts", "row_id")).alias("frame"))
        .select("asset_id", "frame.*")
    )
    return latest.withColumn(
        "age_us", micros_between("ts", latest.agg(F.max("ts")).scalar())
    )


def stage_counts(
    history: DataFrame, gate_channel: str | None = "speed", periods: int = PERIODS
) -> DataFrame:
    """Count each robot's stored frames and the series points, training blocks and full windows they yield."""
    has_timestamp = F.col("ts").isNotNull()
    points = F.col("points")
    return (
        history.groupBy("asset_id")
        .agg(
            F.count("*").alias("frames"),
            F.count_if(~has_timestamp).alias("untimed"),
            F.count_if(has_timestamp & is_idle(gate_channel)).alias("idle"),
            F.count_if(has_timestamp & ~is_idle(gate_channel)).alias("points"),
        )
        .withColumn("blocks", F.expr(f"greatest(points - 1, 0) div {periods}"))
        .withColumn("unused", points - periods * F.col("blocks"))
        .withColumn("full_windows", F.greatest(points - (periods - 1), F.lit(0)))
    )


def segment_by_idle_state(history: DataFrame, gate_channel: str = "speed") -> DataFrame:
    """Split each robot's frames, in time order, into alternating moving and idle segments."""
    frames = history.filter(F.col("ts").isNotNull()).select(
        "asset_id", "ts", "row_id", is_idle(gate_channel).alias("idle")
    )
    chunk_window = Window.partitionBy("asset_id", CHUNK).orderBy("seq")
    idle = F.col("idle")
    is_start = ~idle.eqNullSafe(F.lag(idle).over(chunk_window))
    is_end = ~idle.eqNullSafe(F.lead(idle).over(chunk_window))

    # Each segment yields exactly two boundary rows, so segment k consists of rows 2k - 1 and 2k.
    boundaries = (
        overlapping_chunks(
            number_rows(frames, ["asset_id"], ["ts", "row_id"]), before=1, after=1
        )
        .withColumn("is_edge", F.array(is_start, is_end))
        .withColumn("is_edge", F.explode("is_edge"))
        .filter(F.col("is_edge") & ~F.col(IS_CONTEXT))
        .select("asset_id", "ts", idle, F.col("seq").alias("frame_no"))
    )
    return (
        number_rows(boundaries, ["asset_id"], ["frame_no"])
        .groupBy("asset_id", F.expr("(seq + 1) div 2").alias("stretch_no"), idle)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            (F.max("frame_no") - F.min("frame_no") + 1).alias("frames"),
        )
    )


def window_gaps(
    series: DataFrame, periods: int = PERIODS, gap_factor: int = 10
) -> DataFrame:
    """Count each robot's recording gaps and the forecast windows that span one.

    A gap is an interval between consecutive points that exceeds ``gap_factor`` times the median interval.
    """
    chunk_window = Window.partitionBy("asset_id", CHUNK).orderBy("seq")
    interval, seq = F.col("step_us"), F.col("seq")
    intervals = overlapping_chunks(
        series.select("asset_id", "seq", "ts"), before=max(periods - 1, 1)
    ).withColumn("step_us", micros_between(F.lag("ts").over(chunk_window), "ts"))
    median_intervals = lower_median(
        intervals.filter(~F.col(IS_CONTEXT) & (interval > 0)), ["asset_id"], "step_us"
    )

    is_gap = interval > gap_factor * F.col("median")
    return (
        join_lookup(intervals, median_intervals, ["asset_id"])
        .withColumn("last_gap", F.max(F.when(is_gap, seq)).over(chunk_window))
        .filter(~F.col(IS_CONTEXT))
        .groupBy("asset_id", F.col("median").alias("usual_step_us"))
        .agg(
            F.count_if(is_gap).alias("gaps"),
            F.max(interval).alias("longest_step_us"),
            F.count_if(seq >= periods).alias("full_windows"),
            F.count_if(
                (seq >= periods) & (seq - F.col("last_gap") < periods - 1)
            ).alias("windows_with_gap"),
        )
    )
