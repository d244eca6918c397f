"""Sessionize stored history, resample frames to a regular grid and measure robot cycle times."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servocast.channels import CHANNELS
from servocast.functions.times import floor_time, to_micros, micros_between
from servocast.functions.values import finite, finite_sql, is_idle
from servocast.operators.execution import join_lookup
from servocast.operators.ordering import (
    lower_median,
    range_partition_and_sort,
    with_preceding_max,
)
from servocast.storage.scratch import materialize

SESSION_KEYS = ["asset_id", "first_ts"]
SESSION_GAP = timedelta(seconds=60)


def sessionize_frames(
    history: DataFrame, channels: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Deduplicate frames by robot and timestamp, and add the session start as ``first_ts``.

    The last loaded frame is kept, with missing values as null. An interval of ``gap`` or more starts a
    new session. No such interval fits inside a time bucket of length ``gap``, so sessions are detected
    on one aggregated row per robot and bucket.
    """
    frames = materialize(
        history.filter(F.col("ts").isNotNull())
        .groupBy("asset_id", "ts")
        .agg(
            *[
                F.expr(f"max_by({finite_sql(name)}, row_id) AS {name}")
                for name in channels
            ]
        )
        .withColumn("period", floor_time("ts", gap))
    )
    bucket_window = Window.partitionBy("asset_id").orderBy("period")
    is_same_session = micros_between(
        F.lag("latest").over(bucket_window), "earliest"
    ) < to_micros(gap)
    bucket_sessions = (
        frames.groupBy("asset_id", "period")
        .agg(F.min("ts").alias("earliest"), F.max("ts").alias("latest"))
        .withColumn("opens", F.when(is_same_session, None).otherwise(F.col("earliest")))
        .select(
            "asset_id", "period", F.max("opens").over(bucket_window).alias("first_ts")
        )
    )
    return join_lookup(frames, bucket_sessions, ["asset_id", "period"]).drop("period")


def resample(
    history: DataFrame,
    step: timedelta = timedelta(seconds=1),
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Forward-fill channels to every multiple of ``step`` in a session, adding the latest frame's ``age_us``.

    Each frame emits the grid timestamps after the previous frame, up to and including its own timestamp.
    """
    frames = range_partition_and_sort(
        sessionize_frames(history, channels), SESSION_KEYS, ["ts"]
    )
    last_value_exprs = {
        f"_{name}": F.expr(f"if({name} IS NULL, NULL, struct(ts, {name} AS value))")
        for name in channels
    }
    current_us = F.unix_micros("ts")
    step_us = F.lit(to_micros(step))
    previous_us = F.coalesce(F.unix_micros("previous_ts"), current_us - 1)
    first_grid_us = previous_us - F.pmod(previous_us, step_us) + step_us
    return (
        with_preceding_max(
            frames, SESSION_KEYS, ["ts"], previous_ts=F.col("ts"), **last_value_exprs
        )
        .withColumn(
            "grid_us",
            F.explode(
                F.when(
                    first_grid_us <= current_us,
                    F.sequence(first_grid_us, current_us, step_us),
                )
            ),
        )
        .withColumn("is_own", F.col("grid_us") == current_us)
        .selectExpr(
            "asset_id",
            "timestamp_micros(grid_us) AS grid_ts",
            "if(is_own, 0, grid_us - unix_micros(previous_ts)) AS age_us",
            *[
                f"coalesce(if(is_own, {name}, NULL), _{name}.value) AS {name}"
                for name in channels
            ],
        )
    )


def _compute_cycle_durations(frames: DataFrame) -> DataFrame:
    """Compute the ``seconds`` between consecutive upward crossings of the session's median ``position``.

    Cycles that contain an idle frame are excluded.
    """
    position = F.col("position")
    median = F.col("median")
    idle = is_idle("speed")
    with_previous = with_preceding_max(
        frames,
        SESSION_KEYS,
        ["ts"],
        previous=F.struct("ts", position),
        idled=F.when(idle, F.col("ts")),
    )
    fraction = (median - F.col("previous.position")) / (
        position - F.col("previous.position")
    )
    crossing_us = micros_between("first_ts", "previous.ts") + fraction * micros_between(
        "previous.ts", "ts"
    )
    upward_crossings = materialize(
        join_lookup(
            with_previous,
            lower_median(frames.filter(~idle), SESSION_KEYS, "position"),
            SESSION_KEYS,
        )
        .filter((F.col("previous.position") < median) & (median <= position))
        .select(
            *SESSION_KEYS,
            "ts",
            crossing_us.alias("crossing"),
            F.when(idle, F.col("ts")).otherwise(F.col("idled")).alias("idled"),
        )
    )
    return (
        with_preceding_max(
            range_partition_and_sort(upward_crossings, SESSION_KEYS, ["ts"]),
            SESSION_KEYS,
            ["ts"],
            start=F.struct("ts", "crossing"),
        )
        .filter("start IS NOT NULL AND (idled IS NULL OR idled < start.ts)")
        .select(
            *SESSION_KEYS,
            ((F.col("crossing") - F.col("start.crossing")) / 1e6).alias("seconds"),
        )
    )


def cycle_drift(history: DataFrame, channel: str = "j1_actual_position") -> DataFrame:
    """Compute each session's median cycle time, median speed and drift from the robot's first measured session.

    ``same_speed_drift`` uses the first measured session at the same speed as its baseline, which
    distinguishes wear from a change in the speed setting.
    """
    frames = sessionize_frames(
        history.filter(finite(channel).isNotNull()), [channel, "speed"]
    )
    frames = range_partition_and_sort(
        frames.withColumnRenamed(channel, "position"), SESSION_KEYS, ["ts"]
    )
    cycles = materialize(_compute_cycle_durations(frames))
    durations = lower_median(cycles, SESSION_KEYS, "seconds").withColumnRenamed(
        "median", "cycle_seconds"
    )
    speeds = lower_median(
        frames.filter("speed != 0"), SESSION_KEYS, "speed"
    ).withColumnRenamed("median", "speed")

    # The per-robot windows below run on just one row per session.
    cycle_seconds = F.col("cycle_seconds")
    baseline = F.min_by(
        cycle_seconds, F.when(cycle_seconds.isNotNull(), F.col("first_ts"))
    )
    same_speed_baseline = F.when(
        F.col("speed").isNotNull(),
        baseline.over(Window.partitionBy("asset_id", "speed")),
    )
    return (
        frames.select(*SESSION_KEYS)
        .distinct()
        .join(
            cycles.groupBy(*SESSION_KEYS).agg(F.count("*").alias("cycles")),
            SESSION_KEYS,
            "left",
        )
        .join(durations, SESSION_KEYS, "left")
        .join(speeds, SESSION_KEYS, "left")
        .fillna(0, ["cycles"])
        .withColumn(
            "drift",
            F.try_divide(cycle_seconds, baseline.over(Window.partitionBy("asset_id"))),
        )
        .withColumn(
            "same_speed_drift", F.try_divide(cycle_seconds, same_speed_baseline)
        )
    )
