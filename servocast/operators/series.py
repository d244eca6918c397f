"""Build numbered series of totals from frames, and derive windows and training examples from them.

A series has the columns ``asset_id``, ``seq``, ``last_seq``, ``ts`` and ``total``. A period is one
record, not a duration: nothing is resampled, and recording gaps are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servocast.channels import PERIODS, TRAINING_INPUTS, InputConfig
from servocast.functions.times import micros_between
from servocast.functions.values import is_idle, row_total
from servocast.operators.chunks import CHUNK, IS_CONTEXT, overlapping_chunks
from servocast.operators.ordering import number_rows


def to_points(
    frames: DataFrame, inputs: InputConfig, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``total`` of each timestamped, non-idle frame, passing ``extra_cols`` through."""
    active = frames.filter(F.col("ts").isNotNull() & ~is_idle(inputs.gate))
    return active.select(
        "asset_id", "ts", *extra_cols, row_total(inputs.features).alias("total")
    )


def number_points(points: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Assign per-robot sequence numbers to the output of :func:`to_points`."""
    return number_rows(points, ["asset_id"], ["ts", *tie_breakers])


def build_series(
    frames: DataFrame,
    inputs: InputConfig = TRAINING_INPUTS,
    tie_breakers: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Build each robot's series, numbered by timestamp and then by ``tie_breakers``."""
    return number_points(to_points(frames, inputs, tie_breakers), tie_breakers)


def get_latest_points(
    frames: DataFrame, length: int, inputs: InputConfig = TRAINING_INPUTS
) -> DataFrame:
    """Return the last ``length`` points of each robot's series, avoiding a full sort.

    Spark's window group limit runs in every scan task, so each task shuffles at most ``length`` rows
    per robot. Limits above that optimization's threshold fall back to a range-partitioned sort.
    """
    if length > int(
        frames.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return build_series(frames, inputs).filter(
            F.col("seq") > F.col("last_seq") - length
        )

    points = to_points(frames, inputs, ["row_id"])
    recency_window = Window.partitionBy("asset_id").orderBy(
        F.desc("ts"), F.desc("row_id")
    )
    return (
        points.withColumn("_rank", F.row_number().over(recency_window))
        .filter(F.col("_rank") <= length)
        .join(
            points.groupBy("asset_id").agg(F.count("*").alias("last_seq")), "asset_id"
        )
        .withColumn("seq", F.col("last_seq") + 1 - F.col("_rank"))
        .drop("_rank")
    )


def get_latest_windows(series: DataFrame, length: int) -> DataFrame:
    """Return one row per robot with ``last_seq`` and the ``times`` and ``totals`` of up to ``length`` latest points."""
    return (
        series.filter(F.col("seq") > F.col("last_seq") - length)
        .groupBy("asset_id", "last_seq")
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", "ts", "total"))).alias("points")
        )
        .selectExpr(
            "asset_id", "last_seq", "points.ts AS times", "points.total AS totals"
        )
    )


def holdout_examples(
    series: DataFrame, periods: int = PERIODS, horizon: int = 1
) -> DataFrame:
    """Build one holdout example for each series that is long enough.

    ``y`` holds the last ``periods`` totals, ``times`` their timestamps, and ``x`` the totals lagged
    by ``horizon`` records.
    """
    return (
        get_latest_windows(
            series.filter(F.col("last_seq") >= periods + horizon), periods + horizon
        )
        .withColumn("x", F.slice("totals", 1, periods))
        .withColumn("y", F.slice("totals", 1 + horizon, periods))
        .withColumn("times", F.slice("times", 1 + horizon, periods))
        .drop("totals")
    )


def drop_holdout(series: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Drop the last ``periods`` points of each robot's series."""
    return series.filter(F.col("seq") <= F.col("last_seq") - periods)


def training_blocks(
    series: DataFrame, periods: int = PERIODS, horizon: int = 1
) -> DataFrame:
    """Split each series, from its first point, into blocks of inputs ``x`` and labels ``y``.

    A label is the total ``horizon`` records after its input. An incomplete trailing block is dropped.
    ``first_ts`` and ``last_ts`` bound the inputs, and ``labelled_ts`` is the timestamp of the last label.
    """
    points = F.col("points")
    return (
        overlapping_chunks(series, after=horizon, size=periods)
        .groupBy("asset_id", F.col(CHUNK).alias("block_no"))
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", "ts", "total"))).alias("points")
        )
        .filter(F.size(points) == periods + horizon)
        .select(
            "asset_id",
            "block_no",
            F.get(points, 0)["ts"].alias("first_ts"),
            F.get(points, periods - 1)["ts"].alias("last_ts"),
            F.get(points, periods + horizon - 1)["ts"].alias("labelled_ts"),
            F.slice(points["total"], 1, periods).alias("x"),
            F.slice(points["total"], 1 + horizon, periods).alias("y"),
        )
    )


def sliding_windows(
    series: DataFrame, periods: int = PERIODS, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``totals`` and ``first_ts`` of each full sliding window, keyed by its last point.

    Points are shuffled once, in chunks. The windows are ``periods`` times as large, so they are built afterwards.
    """
    start = F.col("start")
    return (
        overlapping_chunks(series, before=periods - 1)
        .groupBy("asset_id", CHUNK)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("seq", "ts", "total", *extra_cols))
            ).alias("points")
        )
        .withColumn("chunk_totals", F.col("points.total"))
        .select(
            "*",
            F.posexplode(F.slice("points", periods, F.size("points"))).alias(
                "start", "point"
            ),
        )
        .select(
            "asset_id",
            "point.seq",
            *[F.col("point")[name].alias(name) for name in extra_cols],
            F.col("points")[start]["ts"].alias("first_ts"),
            "point.ts",
            F.slice("chunk_totals", start + 1, periods).alias("totals"),
        )
    )


def lead_targets(series: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """For each of the ``horizons``, pair every point with the ``target`` total that many records ahead."""
    chunk_window = Window.partitionBy("asset_id", CHUNK).orderBy("seq")
    labels = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.lead("total", horizon).over(chunk_window).alias("target"),
            micros_between("ts", F.lead("ts", horizon).over(chunk_window)).alias(
                "elapsed_us"
            ),
        )
        for horizon in horizons
    ]
    return (
        overlapping_chunks(series, after=max(horizons))
        .withColumn("labels", F.array(*labels))
        .filter(~F.col(IS_CONTEXT))
        .select("asset_id", "seq", "total", F.inline("labels"))
        .filter(F.col("target").isNotNull())
        .select("asset_id", "horizon", "seq", "total", "target", "elapsed_us")
    )
