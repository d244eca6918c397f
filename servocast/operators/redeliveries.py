"""Detect redelivered log files, whose timestamps duplicate those of earlier files.

A self-join on timestamp would be quadratic in the number of copies. Instead, each file is checked
against the one earlier file that could be the source of all its duplicate timestamps. This resolves
copies, subsets and timestamps split across files with one lookup per timestamp. Only files with
multiple sources are compared against more candidates. Among candidates that have the same hot
timestamps, such as those produced by stuck clocks, only the earliest is considered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servocast.operators.execution import join_lookup
from servocast.operators.readings import parse_reading_timestamps
from servocast.storage.scratch import materialize

_FILE_KEYS = ["asset_id", "file_id"]
_TIMESTAMP_KEYS = ["asset_id", "ts"]


def find_redeliveries(records: DataFrame) -> DataFrame:
    """Find files that share a timestamp with an earlier file from the same robot.

    ``original_file_id`` is the earlier file with the most shared timestamps, with ties broken by lowest ID.
    ``redelivered`` is true if all of the file's timestamps appear in earlier files.
    """
    file_timestamps = materialize(
        parse_reading_timestamps(records).select(*_FILE_KEYS, "ts").distinct()
    )
    timestamp_stats = file_timestamps.groupBy(*_TIMESTAMP_KEYS).agg(
        F.min("file_id").alias("first_file"), F.count("*").alias("holders")
    )
    # Materialize both sides so adaptive query execution can split join partitions skewed by a hot timestamp.
    moments = materialize(
        file_timestamps.join(materialize(timestamp_stats), _TIMESTAMP_KEYS)
    )
    moments = moments.withColumn("seen", F.col("first_file") < F.col("file_id"))
    files = materialize(_probe_single_source(moments))

    single_source = files.filter("settled").withColumnRenamed(
        "source", "original_file_id"
    )
    multi_source = files.join(_find_best_sources(moments, files), _FILE_KEYS)
    return (
        single_source.unionByName(multi_source, allowMissingColumns=True)
        .filter(F.col("seen_frames") > 0)
        .withColumn("redelivered", F.col("seen_frames") == F.col("frames"))
        .select(*_FILE_KEYS, "frames", "seen_frames", "original_file_id", "redelivered")
    )


def _select_source_timestamps(moments: DataFrame) -> DataFrame:
    return moments.select(
        *_TIMESTAMP_KEYS, F.col("file_id").alias("source"), F.lit(1).alias("shared")
    )


def _probe_single_source(moments: DataFrame) -> DataFrame:
    """Return one row per file, marked ``settled`` if ``source`` contains all its previously seen timestamps.

    A file that contains them all cannot precede the first occurrence of any of them, so ``source`` is
    the latest file to introduce one. If it contains them all, it is the earliest file with maximal overlap.
    """
    is_seen = F.col("seen")
    is_shared = F.col("holders") > 1
    files = moments.groupBy(*_FILE_KEYS).agg(
        F.count("*").alias("frames"),
        F.count_if(is_seen).alias("seen_frames"),
        F.max(F.when(is_seen, F.col("first_file"))).alias("source"),
        F.count_if(is_shared).alias("common_frames"),
    )
    return (
        join_lookup(moments, files, _FILE_KEYS, salts=1)
        .withColumn("source", F.coalesce("source", "file_id"))
        .join(_select_source_timestamps(moments), [*_TIMESTAMP_KEYS, "source"], "left")
        .groupBy(*files.columns)
        .agg(F.every(~is_seen | F.col("shared").isNotNull()).alias("settled"))
    )


def _nominations(moments: DataFrame, files: DataFrame) -> DataFrame:
    """Pair each unresolved file with earlier candidate ``source`` files, which include its best source.

    Timestamps are bucketed into tiers by log2 of the number of files that contain them. Consider the lowest
    tier in which a file overlaps its best source. Any file identical to that source from this tier up has at
    least as much overlap, so the source is the earliest of them. Each tier therefore contributes only the
    earliest file of each such group as a candidate.
    """
    tier = F.floor(F.log2("holders")).alias("tier")
    # Skip resolved files that introduce no shared timestamp: their source covers all their overlap with other files.
    eligible_files = files.filter(
        ~F.col("settled") | (F.col("seen_frames") < F.col("common_frames"))
    )
    eligible_timestamps = moments.join(eligible_files, _FILE_KEYS, "left_semi").select(
        *_FILE_KEYS, "ts", tier
    )
    tier_desc_window = Window.partitionBy(*_FILE_KEYS).orderBy(F.desc("tier"))
    hash_exprs = {f"hash_{salt}": F.xxhash64(F.lit(salt), "ts") for salt in (1, 2)}
    earliest_files = (
        eligible_timestamps.groupBy(*_FILE_KEYS, "tier")
        .agg(
            *[
                F.bit_xor(hash_expr).alias(name)
                for name, hash_expr in hash_exprs.items()
            ]
        )
        .withColumns(
            {name: F.bit_xor(name).over(tier_desc_window) for name in hash_exprs}
        )
        .groupBy("asset_id", "tier", *hash_exprs)
        .agg(F.min("file_id").alias("file_id"))
    )
    candidates = materialize(
        _select_source_timestamps(
            eligible_timestamps.join(earliest_files, [*_FILE_KEYS, "tier"], "left_semi")
        )
    )
    duplicates = moments.filter("seen").join(
        files.filter(~F.col("settled")), _FILE_KEYS, "left_semi"
    )
    return (
        duplicates.join(candidates, _TIMESTAMP_KEYS)
        .filter(F.col("source") < F.col("file_id"))
        .select(*_FILE_KEYS, "source")
    )


def _find_best_sources(moments: DataFrame, files: DataFrame) -> DataFrame:
    """Find each unresolved file's ``original_file_id``, probing from the smaller file of each candidate pair."""
    shared_timestamps = moments.filter("holders > 1")
    shared_counts = files.select(*_FILE_KEYS, "common_frames")
    candidate_pairs = (
        _nominations(shared_timestamps, files)
        .distinct()
        .join(shared_counts, _FILE_KEYS)
        .join(
            shared_counts.toDF("asset_id", "source", "source_frames"),
            ["asset_id", "source"],
        )
        .selectExpr(
            *_FILE_KEYS,
            "source",
            "if(common_frames <= source_frames, file_id, source) AS smaller",
            "if(common_frames <= source_frames, source, file_id) AS larger",
        )
    )
    file_timestamps = shared_timestamps.select(*_FILE_KEYS, "ts")
    return (
        candidate_pairs.join(
            file_timestamps.toDF("asset_id", "smaller", "ts"), ["asset_id", "smaller"]
        )
        .join(
            file_timestamps.toDF("asset_id", "larger", "ts"),
            ["asset_id", "larger", "ts"],
            "left_semi",
        )
        .groupBy(*_FILE_KEYS, "source")
        .count()
        .groupBy(*_FILE_KEYS)
        .agg(
            F.min_by("source", F.struct(-F.col("count"), "source")).alias(
                "original_file_id"
            )
        )
    )
