"""Pivot long-format readings into wide-format frames.

Each channel is one conditional aggregate, so readings are partially aggregated into frames before
the shuffle and duplicate readings take no extra space.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from servocast.channels import CHANNELS, TAG_PREFIX, TAGS
from servocast.functions.values import channel_name, is_bad_text
from servocast.operators.execution import evaluate_once, create_local_dataframe
from servocast.operators.ordering import number_rows, with_consecutive_group_id
from servocast.operators.readings import parse_reading_timestamps, parse_reading_values

FRAME_KEYS = ("asset_id", "file_id", "ts")


def _last_values(columns: Sequence[str]) -> list[Column]:
    """Build one aggregate per column, selecting the last ``number`` whose ``channel`` is that column's index."""
    return [
        F.expr(f"max_by(number, if(channel = {index}, record_no, NULL)) AS `{name}`")
        for index, name in enumerate(columns)
    ]


def _usable_readings(records: DataFrame) -> DataFrame:
    return parse_reading_values(records).filter(
        ~is_bad_text(F.col("tag_value"), F.col("number"))
    )


def pivot_per_file(records: DataFrame) -> DataFrame:
    """Pivot to one frame per file and timestamp, keeping each tag's last record and filling nulls with 0."""
    return (
        _usable_readings(records)
        .groupBy(*FRAME_KEYS)
        .agg(*_last_values(CHANNELS))
        .fillna(0.0, list(CHANNELS))
    )


def numeric_channel_readings(records: DataFrame) -> DataFrame:
    """Return the readings that have a numeric value for a known channel."""
    return parse_reading_values(records).filter(
        (F.col("channel") >= 0) & F.col("number").isNotNull()
    )


def pivot_across_files(records: DataFrame) -> DataFrame:
    """Pivot to one frame per robot and timestamp, filling nulls with 0.

    Each channel keeps its last numeric value, ordered by file and then by record.
    """
    per_file = (
        numeric_channel_readings(records)
        .groupBy(*FRAME_KEYS)
        .agg(*_last_values(CHANNELS))
    )
    latest_values = [
        F.expr(f"max_by({name}, if({name} IS NULL, NULL, file_id)) AS {name}")
        for name in CHANNELS
    ]
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in CHANNELS)
    return (
        per_file.groupBy("asset_id", "ts")
        .agg(F.count("*").alias("files"), *latest_values)
        .selectExpr("asset_id", "ts", "files", f"{null_count_sql} AS filled", *CHANNELS)
        .fillna(0.0, list(CHANNELS))
    )


def build_column_names(tags: Sequence[str]) -> dict[str, str]:
    """Map each tag to a unique, sanitized column name. Known tags come first and use their channel name.

    Tags may differ only in case or whitespace, but Spark and Parquet column names must not.
    """
    names = {tag: channel for channel, tag in TAGS.items() if tag in tags}
    used_names = {*FRAME_KEYS, *CHANNELS}
    for tag in sorted(set(tags) - set(names)):
        base_name = "tag_" + re.sub(
            r"[^a-z0-9]+", "_", tag.removeprefix(TAG_PREFIX).lower()
        ).strip("_")
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        names[tag] = next(name for name in candidates if name not in used_names)
        used_names.add(names[tag])
    return names


def pivot_all_tags(records: DataFrame) -> DataFrame:
    """Pivot like :func:`pivot_per_file`, with a column for every tag in the data.

    Each column stores its original tag in the ``tag`` metadata field. As with any Spark pivot,
    exceeding ``spark.sql.pivotMaxValues`` tags raises an error. The cost per reading is independent
    of the tag count: readings are aggregated into sparse cells, and only the aggregated frames are
    expanded into columns.
    """
    max_tags = int(records.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    tag_rows = (
        parse_reading_timestamps(records)
        .select("tag_name")
        .distinct()
        .head(max_tags + 1)
    )
    if len(tag_rows) > max_tags:
        raise ValueError(
            f"more than {max_tags} distinct tags; raise spark.sql.pivotMaxValues to pivot them"
        )
    names = build_column_names([row.tag_name for row in tag_rows])
    tag_positions = create_local_dataframe(
        records.sparkSession, enumerate(names), "place int, tag_name string"
    )

    def left_pad_with_zeros(cell: Column, index: Column) -> Column:
        gap_size = cell["place"] - F.coalesce(
            F.get("cells", index - 1)["place"] + 1, F.lit(0)
        )
        return F.array_append(F.array_repeat(F.lit(0.0), gap_size), cell["number"])

    frames = (
        _usable_readings(records)
        .join(F.broadcast(tag_positions), "tag_name")
        .groupBy(*FRAME_KEYS, "place")
        .agg(F.max_by("number", "record_no").alias("number"))
        .groupBy(*FRAME_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("place", "number"))).alias("cells"))
    )
    pivoted = evaluate_once(
        frames, numbers=F.flatten(F.transform("cells", left_pad_with_zeros))
    ).selectExpr(
        *FRAME_KEYS,
        *[
            f"coalesce(get(numbers, {index}), 0D) AS {name}"
            for index, name in enumerate(names.values())
        ],
    )
    tag_fields = [
        StructField(name, DoubleType(), metadata={"tag": tag})
        for tag, name in names.items()
    ]
    return pivoted.to(StructType([*frames.select(*FRAME_KEYS).schema, *tag_fields]))


def zero_fill_report(records: DataFrame) -> DataFrame:
    """Report the number of frames a pivot would zero-fill and the longest dropout, per robot and channel."""
    # Reduce each frame to two bitmasks: channels that were logged and channels with a numeric value.
    channel_bit = F.expr("if(channel < 0, 0, shiftleft(1, channel))")
    masks = (
        parse_reading_values(records)
        .groupBy(*FRAME_KEYS)
        .agg(
            F.bit_or(channel_bit).alias("logged"),
            F.bit_or(
                F.when(F.col("number").isNotNull(), channel_bit).otherwise(0)
            ).alias("numbered"),
        )
    )
    frames = number_rows(masks, ["asset_id"], ["ts", "file_id"])

    def explode_channels(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "channel", F.explode(F.sequence(F.lit(0), F.lit(len(CHANNELS) - 1)))
        )

    def find_missing_channels(df: DataFrame, mask_col: str) -> DataFrame:
        return explode_channels(df).filter(F.bit_get(mask_col, "channel") == 0)

    keys = ["asset_id", "channel"]
    dropouts = (
        with_consecutive_group_id(
            find_missing_channels(frames, "numbered").select(*keys, "seq"), keys
        )
        .groupBy(*keys, "stretch")
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("filled"), F.max("count").alias("longest_dropout"))
    )
    per_file = frames.groupBy("asset_id", "file_id").agg(
        F.bit_or("logged").alias("logged"), F.count("*").alias("frames")
    )
    coverage = (
        explode_channels(per_file)
        .groupBy(*keys)
        .agg(
            F.sum("frames").alias("frames"),
            F.count_if(F.bit_get("logged", "channel") == 0).alias("files_without"),
        )
    )
    return (
        coverage.join(dropouts, keys, "left")
        .fillna(0, ["filled", "longest_dropout"])
        .withColumn("channel", channel_name("channel"))
        .select(*keys, "frames", "filled", "longest_dropout", "files_without")
    )
