"""Clean and profile raw gateway records, each of which holds one tag value at one timestamp.

A *reading* is a record with a valid timestamp and a tag name, whether or not the tag maps to a channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servocast.functions.times import parse_time
from servocast.functions.values import (
    channel_index,
    channel_name,
    is_missing_text,
    parse_number,
)
from servocast.operators.execution import evaluate_once
from servocast.storage.scratch import materialize

RAW_TEXTS = ("time_stamp", "tag_name", "tag_value")
INVALID_VERDICTS = ("bad_time", "no_tag", "bad_value")

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def parse_reading_timestamps(records: DataFrame) -> DataFrame:
    """Parse timestamps into ``ts``, dropping records that lack a tag name or a valid timestamp."""
    tagged = records.filter(F.col("tag_name") != "")
    return evaluate_once(tagged, ts=parse_time(F.col("time_stamp"))).filter(
        F.col("ts").isNotNull()
    )


def parse_reading_values(records: DataFrame) -> DataFrame:
    """Return readings with ``ts``, ``number`` (null if unparseable) and ``channel`` index (-1 if unmapped)."""
    return evaluate_once(
        parse_reading_timestamps(records),
        number=parse_number(F.col("tag_value")),
        channel=channel_index(F.col("tag_name")),
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """Deduplicate each file's records on their raw text, adding the first position and the number of copies."""
    return (
        records.groupBy("asset_id", "file_id", *RAW_TEXTS)
        .agg(
            F.min("record_no").alias("first_record"),
            F.count_distinct("record_no").alias("copies"),
        )
        .select("file_id", "first_record", "asset_id", *RAW_TEXTS, "copies")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse distinct records, adding ``ts``, ``reading`` (0 if missing, null if invalid) and a ``verdict``."""
    value = F.col("tag_value")
    parsed = evaluate_once(
        records.distinct(),
        ts=parse_time(F.col("time_stamp")),
        number=parse_number(value),
    )
    verdict = (
        F.when(F.col("ts").isNull(), "bad_time")
        .when(F.coalesce("tag_name", F.lit("")) == "", "no_tag")
        .when(F.col("number").isNotNull(), "ok")
        .when(is_missing_text(value), "filled")
        .otherwise("bad_value")
    )
    reading = F.when(is_missing_text(value), 0.0).otherwise(F.col("number"))
    return parsed.withColumns({"reading": reading, "verdict": verdict}).drop("number")


def find_conflicts(records: DataFrame) -> DataFrame:
    """Find (timestamp, tag) pairs with conflicting raw values within a file, and report their numeric range."""
    key_cols = ["asset_id", "file_id", "time_stamp", "tag_name"]
    variants = records.select(
        *key_cols, F.coalesce("tag_value", F.lit("")).alias("text")
    ).distinct()
    variant_stats = (
        evaluate_once(variants, number=parse_number(F.col("text")))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("variants"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
            F.every(F.col("number").isNotNull()).alias("all_numbers"),
        )
    )
    numerically_equal = F.col("all_numbers") & (F.col("low") == F.col("high"))
    return parse_reading_timestamps(variant_stats.filter(F.col("variants") > 1)).select(
        *key_cols, "variants", "low", "high", numerically_equal.alias("spelling_only")
    )


def summarize_tags(records: DataFrame) -> DataFrame:
    """Summarize each logged tag with its mapped channel (if any), coverage and value range."""
    per_file = (
        parse_reading_values(records.distinct())
        .groupBy("tag_name", "channel", "asset_id", "file_id")
        .agg(
            F.count("*").alias("readings"),
            F.count("number").alias("numbers"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return per_file.groupBy("tag_name", channel_name("channel").alias("channel")).agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("asset_id").alias("assets"),
        F.count_distinct("file_id").alias("files"),
        F.sum("numbers").alias("numbers"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def estimate_frames(records: DataFrame) -> DataFrame:
    """Estimate each robot's frame and cell counts after pivoting, using HyperLogLog in a single pass."""

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    per_asset = materialize(
        parse_reading_timestamps(records)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("raw_rows"),
            estimate_distinct("ts").alias("frames"),
            estimate_distinct("ts", "tag_name").alias("cells"),
        )
    )
    # Each frame belongs to one robot, so the per-robot counts are additive.
    return per_asset.withColumn("fleet_frames", per_asset.agg(F.sum("frames")).scalar())
