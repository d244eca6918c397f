"""Time series tables of channels and totals for charting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.channels import CHART_CHANNELS, TRAINING_INPUTS, InputConfig
from servocast.functions.times import floor_time
from servocast.functions.values import finite, is_idle, row_total

GRAINS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}


def trend_points(
    history: DataFrame,
    channels: Sequence[str] = CHART_CHANNELS,
    inputs: InputConfig = TRAINING_INPUTS,
) -> DataFrame:
    """Unpivot to one ``reading`` per timestamped frame and ``channel``, plus a ``total`` for non-idle frames."""
    total = F.when(~is_idle(inputs.gate), row_total(inputs.features))
    return (
        history.filter(F.col("ts").isNotNull())
        .select(
            "row_id",
            "asset_id",
            "ts",
            *[finite(name).alias(name) for name in channels],
            total.alias("total"),
        )
        .unpivot(
            ["row_id", "asset_id", "ts"], [*channels, "total"], "channel", "reading"
        )
        .filter((F.col("channel") != "total") | F.col("reading").isNotNull())
        .select("row_id", "channel", "asset_id", "ts", "reading")
    )


def roll_up_trends(
    history: DataFrame, channels: Sequence[str] = CHART_CHANNELS
) -> DataFrame:
    """Compute each channel's count and first, last, min, max and mean value by minute, hour and day.

    Frames are scanned once; hourly and daily aggregates are rolled up from the minute aggregates.
    """
    timestamped_value = F.struct("ts", "row_id", "value")
    minute_stats = (
        history.filter(F.col("ts").isNotNull())
        .unpivot(["row_id", "asset_id", "ts"], list(channels), "channel", "value")
        .filter(finite("value").isNotNull())
        .groupBy(
            "asset_id", "channel", floor_time("ts", GRAINS["minute"]).alias("minute")
        )
        .agg(
            F.count("*").alias("points"),
            F.sum("value").alias("sum"),
            F.min(timestamped_value).alias("opening"),
            F.max(timestamped_value).alias("closing"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    buckets = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("minute", period).alias("bucket_start"),
        )
        for grain, period in GRAINS.items()
    ]
    return (
        minute_stats.select("*", F.inline(F.array(*buckets)))
        .groupBy("asset_id", "channel", "grain", "bucket_start")
        .agg(
            F.sum("points").alias("points"),
            F.min("opening")["value"].alias("opening"),
            F.max("closing")["value"].alias("closing"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            (F.sum("sum") / F.sum("points")).alias("mean"),
        )
    )
