"""Distribution statistics for channels and totals, used to select features and a safe band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servocast.channels import CHANNELS, TRAINING_INPUTS, InputConfig
from servocast.functions.alerts import SAFE_BAND, Band
from servocast.functions.times import utc_date
from servocast.functions.values import (
    channel_name,
    channel_values,
    finite_sql,
    is_idle,
    row_total,
)
from servocast.operators.execution import join_lookup
from servocast.operators.ordering import (
    lower_median,
    range_partition_and_sort,
    with_preceding_max,
)

# The rank error of an approximate quantile is at most n / accuracy.
TAIL_ACCURACY = 10_000
BODY_ACCURACY = 1_000


def _unpivot_channels(frames: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot to one row per frame and channel ``index``, with a null ``value`` where it is missing."""
    return frames.select(
        *id_cols, F.posexplode(channel_values(CHANNELS)).alias("index", "value")
    )


def profile_channels(history: DataFrame) -> DataFrame:
    """Compute counts, range, mean and sample standard deviation per robot and channel."""
    value = F.col("value")
    profiles = (
        _unpivot_channels(history, "asset_id")
        .groupBy("asset_id", F.col("index").alias("channel"))
        .agg(
            F.count(value).alias("present"),
            F.count_if(value.isNull()).alias("missing"),
            F.count_if(value == 0).alias("zeros"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std_dev"),
        )
    )
    return profiles.withColumn("channel", channel_name("channel"))


def daily_channel_quantiles(history: DataFrame) -> DataFrame:
    """Compute approximate fleet-wide 5th, 50th and 95th percentiles per channel and UTC date."""
    dated_frames = history.filter(F.col("ts").isNotNull()).withColumn(
        "frame_date", utc_date("ts")
    )
    return (
        _unpivot_channels(dated_frames, "frame_date")
        .filter(F.col("value").isNotNull())
        .groupBy("frame_date", "index")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", [0.05, 0.5, 0.95], BODY_ACCURACY).alias("q"),
        )
        .withColumn("channel", channel_name("index"))
        .selectExpr(
            "frame_date", "channel", "n", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def suggest_bands(points: DataFrame, band: Band = SAFE_BAND) -> DataFrame:
    """Compute the 1st, 50th and 99th percentiles of each robot's totals and the fraction outside ``band``."""
    return (
        points.groupBy("asset_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(band.excludes(F.col("total"))).alias("outside"),
            F.percentile_approx("total", [0.01, 0.5, 0.99], TAIL_ACCURACY).alias("q"),
        )
        .selectExpr(
            "asset_id",
            "n",
            "outside / n AS outside_share",
            "q[0] AS low",
            "q[1] AS middle",
            "q[2] AS high",
        )
    )


def explain_breaches(
    history: DataFrame,
    inputs: InputConfig = TRAINING_INPUTS,
    band: Band = SAFE_BAND,
    top_n: int = 3,
) -> DataFrame:
    """For each frame outside the band, return the ``top_n`` channels that deviate most from the robot's median.

    Channels are ranked by signed deviation in the direction of the breach. Ties are broken by channel order.
    """
    total = F.col("total")
    frames = history.filter(F.col("ts").isNotNull() & ~is_idle(inputs.gate))
    values = channel_values(inputs.features, missing="0D")

    unpivoted = frames.select("asset_id", F.posexplode(values).alias("index", "value"))
    medians = (
        lower_median(unpivoted, ["asset_id", "index"], "value")
        .groupBy("asset_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "median")))["median"].alias(
                "usual"
            )
        )
    )

    def score_channel(value: Column, index: Column) -> Column:
        deviation = value - F.col("usual")[index]
        sort_key = F.when(total > band.high, -deviation).otherwise(deviation)
        return F.struct(
            sort_key.alias("rank"), index.alias("index"), deviation.alias("deviation")
        )

    top_contributors = F.slice(
        F.sort_array(F.transform("values", score_channel)), 1, top_n
    )
    with_totals = frames.withColumns(
        {"total": row_total(inputs.features), "values": values}
    )
    return (
        join_lookup(
            with_totals.filter(band.excludes(total)),
            medians,
            ["asset_id"],
            row_bytes=300,
        )
        .select("*", F.posexplode(top_contributors).alias("position", "culprit"))
        .select(
            "row_id",
            (F.col("position") + 1).alias("place"),
            "asset_id",
            "ts",
            total,
            channel_name("culprit.index", inputs.features).alias("channel"),
            "culprit.deviation",
        )
    )


def zero_fill_effect(
    history: DataFrame, inputs: InputConfig = TRAINING_INPUTS, band: Band = SAFE_BAND
) -> DataFrame:
    """Measure how each robot's totals change when missing values are forward-filled instead of zero-filled.

    ``false_breaches`` are outside the band only with zero fill, and ``hidden_breaches`` only with forward fill.
    """
    order_cols = ["ts", "row_id"]
    features = inputs.features
    frames = history.filter(F.col("ts").isNotNull() & ~is_idle(inputs.gate)).selectExpr(
        "asset_id", *order_cols, *[f"{finite_sql(name)} AS {name}" for name in features]
    )
    last_value_exprs = {
        f"last_{name}": F.expr(f"if({name} IS NULL, NULL, struct(ts, row_id, {name}))")
        for name in features
    }
    totals = (
        with_preceding_max(
            range_partition_and_sort(frames, ["asset_id"], order_cols),
            ["asset_id"],
            order_cols,
            **last_value_exprs,
        )
        .withColumn(
            "incomplete", F.size(F.array_compact(F.array(*features))) < len(features)
        )
        .withColumn("zeroed", row_total(features))
        .withColumns(
            {name: F.expr(f"coalesce({name}, last_{name}.{name})") for name in features}
        )
        .withColumn("carried", row_total(features))
    )
    zero_filled = F.col("zeroed")
    forward_filled = F.col("carried")
    return totals.groupBy("asset_id").agg(
        F.count("*").alias("points"),
        F.count_if("incomplete").alias("incomplete"),
        F.max(F.abs(zero_filled - forward_filled)).alias("max_shift"),
        F.count_if(band.excludes(zero_filled) & ~band.excludes(forward_filled)).alias(
            "false_breaches"
        ),
        F.count_if(band.excludes(forward_filled) & ~band.excludes(zero_filled)).alias(
            "hidden_breaches"
        ),
    )
