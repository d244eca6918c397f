"""Cleaning, pivoting and auditing of raw gateway records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servocast.jobs.quarantine import scan_records
from servocast.operators import pivot
from servocast.operators.readings import (
    dedupe_records,
    estimate_frames,
    find_conflicts,
    summarize_tags,
)
from servocast.operators.redeliveries import find_redeliveries
from servocast.sources.catalog import read_table, scan_table
from servocast.storage.scratch import scratch_folder


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_readings")


def _scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records without repartitioning, for plans whose initial deduplication shuffles them anyway."""
    return scan_table(spark, data_dir, "tag_readings")


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw records within each log file and count each record's occurrences."""
    return dedupe_records(_scan_records(spark, data_dir))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records into typed readings, zero-fill missing values, and flag and quarantine invalid records."""
    return scan_records(
        _scan_records(spark, data_dir), scratch_folder(spark, "quarantine")
    )


def pivot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that can't be pivoted because a file has conflicting values for the same timestamp and tag."""
    return find_conflicts(_scan_records(spark, data_dir))


def pivot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each file's records into zero-filled frames, keeping the last record on conflict."""
    return pivot.pivot_per_file(_read_records(spark, data_dir))


def frames_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one frame per robot and timestamp, merging frames split across files and deduplicating redeliveries."""
    return pivot.pivot_across_files(_read_records(spark, data_dir))


def discover_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged tag's coverage and range. Tags with no channel are omitted from the wire format."""
    return summarize_tags(_scan_records(spark, data_dir))


def pivot_discovered_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each file's records into zero-filled frames with a column per observed tag, including unmapped tags."""
    return pivot.pivot_all_tags(_read_records(spark, data_dir))


def zero_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data the pivot zero-fills per robot and channel, and the longest dropout."""
    return pivot.zero_fill_report(_read_records(spark, data_dir))


def redelivered_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files that duplicate frames from earlier files, which would shift the forecast windows."""
    return find_redeliveries(_read_records(spark, data_dir))


def approx_frame_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frame and cell counts per robot to size a backfill without pivoting."""
    return estimate_frames(_read_records(spark, data_dir))
