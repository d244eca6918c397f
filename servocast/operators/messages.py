"""Data quality checks for messages on the sensor topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.channels import CHANNELS
from servocast.functions.times import micros_between
from servocast.operators.ordering import range_partition_and_sort, with_preceding_max
from servocast.sources.wire import decode_messages
from servocast.storage.scratch import materialize


def check_messages(messages: DataFrame) -> DataFrame:
    """Validate each message against the wire schema, counting missing and extra fields for JSON objects."""
    is_object = F.col("verdict").isin("valid", "bad_time")
    missing_count = len(CHANNELS) - F.size(F.array_compact(F.array(*CHANNELS)))
    return decode_messages(messages, count_extra=True).select(
        "message_id",
        "asset_id",
        "verdict",
        "ts",
        F.when(is_object, missing_count).alias("missing_channels"),
        "extra_fields",
    )


def audit_delivery(messages: DataFrame) -> DataFrame:
    """Count invalid, duplicate and out-of-order messages per robot, and report maximum lateness and delay.

    Lateness is how far a message's event time lags behind the latest event time already received.
    """
    ts = F.col("ts")
    decoded = decode_messages(messages, channels=()).select(
        "asset_id", "message_id", "published_at", "file_name", ts
    )
    # Range partitioning reads its input twice, so materialize it to parse the payloads only once.
    in_arrival_order = range_partition_and_sort(
        materialize(decoded), ["asset_id"], ["message_id"]
    )
    arrivals = with_preceding_max(
        in_arrival_order, ["asset_id"], ["message_id"], newest_ts=ts
    )
    lateness = F.when(
        ts.isNotNull(), F.greatest(micros_between(ts, "newest_ts"), F.lit(0))
    )
    frame_stats = arrivals.groupBy("asset_id", "ts", "file_name").agg(
        F.count("*").alias("copies"),
        F.count_if(lateness > 0).alias("out_of_order"),
        F.max(lateness).alias("lateness_us"),
        F.max(micros_between(ts, "published_at")).alias("delay_us"),
    )
    return frame_stats.groupBy("asset_id").agg(
        F.sum("copies").alias("messages"),
        F.sum(F.when(ts.isNull(), F.col("copies")).otherwise(0)).alias("invalid"),
        F.sum(F.when(ts.isNotNull(), F.col("copies") - 1).otherwise(0)).alias(
            "repeats"
        ),
        F.sum("out_of_order").alias("out_of_order"),
        F.max("lateness_us").alias("max_lateness_us"),
        F.max("delay_us").alias("max_delay_us"),
    )
