"""Readers that parse raw inputs and quarantine invalid records.

Each input is parsed once. The parsed rows are materialized and then split between the caller and a
quarantine table, which stores the raw text and the rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.operators.readings import INVALID_VERDICTS, parse_records
from servocast.sources.catalog import SCHEMAS
from servocast.sources.csv_history import is_valid_line, parse_lines
from servocast.sources.xml_logs import parse_logs
from servocast.storage.scratch import materialize
from servocast.storage.tables import AppendTable

LINE_SCHEMA = "file_id long, line_no long, asset_id long, line string"


class Quarantine:
    """A table of rejected inputs, with the columns of ``schema`` plus a ``reason`` column."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._table = AppendTable(spark, path, f"{schema}, reason string")

    def add(
        self, df: DataFrame, reject_condition: Column, batch_id: int | None = None
    ) -> None:
        """Append the rows matching ``reject_condition``, with their ``verdict`` as the reason.

        The write is idempotent: streaming batches are deduplicated by ``batch_id``, and without one
        the rows are deduplicated against the existing table.
        """
        rejected_rows = df.filter(reject_condition).withColumnRenamed(
            "verdict", "reason"
        )
        if batch_id is None and self._table.folder.exists():
            rejected_rows = rejected_rows.select(*self._table.schema.names).subtract(
                self.read()
            )
        self._table.append(rejected_rows, batch_id)

    def read(self) -> DataFrame:
        """Return all quarantined rows."""
        return self._table.read()


def scan_logs(logs: DataFrame, quarantine_dir: str) -> DataFrame:
    """Extract raw records from XML logs, with their source file metadata. Malformed files are quarantined."""
    is_malformed = F.col("raw_records").isNull()
    files = materialize(
        parse_logs(logs).withColumns(
            {
                "xml_text": F.when(is_malformed, F.col("xml_text")),
                "verdict": F.lit("malformed"),
            }
        )
    )
    Quarantine(logs.sparkSession, quarantine_dir, SCHEMAS["tag_logs"]).add(
        files, is_malformed
    )
    return files.select("file_id", "asset_id", "file_name", F.inline("raw_records"))


def scan_exports(
    lines: DataFrame,
    quarantine_dir: str,
    time_formats: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse and return all data lines of CSV exports. Invalid lines are also written to the quarantine table."""
    parsed = materialize(parse_lines(lines, time_formats, extra_columns))
    Quarantine(lines.sparkSession, quarantine_dir, LINE_SCHEMA).add(
        parsed, ~is_valid_line()
    )
    return parsed.drop("line")


def scan_records(records: DataFrame, quarantine_dir: str) -> DataFrame:
    """Return all gateway records as typed rows. Invalid records are also written to the quarantine table."""
    parsed = materialize(parse_records(records))
    quarantine = Quarantine(
        records.sparkSession, quarantine_dir, SCHEMAS["tag_readings"]
    )
    quarantine.add(parsed, F.col("verdict").isin(*INVALID_VERDICTS))
    return parsed.select(
        "file_id", "record_no", "asset_id", "ts", "tag_name", "reading", "verdict"
    )
