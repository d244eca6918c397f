"""CSV archive with options for lossless round trips."""

from __future__ import annotations

from pyspark.sql import SparkSession

from servocast.functions.times import MICROSECOND_TEXT_OPTIONS
from servocast.sources.catalog import CHANNEL_COLUMNS
from servocast.storage.tables import AppendTable

# Use RFC 4180 quoting, preserve whitespace and line breaks in names, and validate headers on read.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    **MICROSECOND_TEXT_OPTIONS,
}

ARCHIVE_SCHEMA = f"message_id long, asset_id long, file_name string, ts timestamp, {CHANNEL_COLUMNS}, total double"


def frame_archive(spark: SparkSession, path: str) -> AppendTable:
    """Return the CSV archive table for frames consumed from the topic."""
    return AppendTable(spark, path, ARCHIVE_SCHEMA, "csv", LOSSLESS_CSV)
