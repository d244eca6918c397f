"""Jobs that load, merge and export historical frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.channels import CHANNELS
from servocast.functions.values import finite_sql, row_total
from servocast.jobs.quarantine import scan_exports
from servocast.operators.ordering import number_globally
from servocast.operators.recording import fleet_order
from servocast.sources.archive import LOSSLESS_CSV
from servocast.sources.catalog import CHANNEL_COLUMNS
from servocast.sources.csv_history import is_valid_line
from servocast.sources.wire import valid_frames
from servocast.storage.tables import SnapshotTable, UpsertTable

_FRAME_KEYS = ["asset_id", "ts"]


def _deduplicate_frames(frames: DataFrame, *order_cols: str) -> DataFrame:
    """Keep one frame per robot and timestamp: the row that ranks highest by ``order_cols``."""
    latest_frame = F.max_by(F.struct(*order_cols, *CHANNELS), F.struct(*order_cols))
    return (
        frames.groupBy(*_FRAME_KEYS)
        .agg(latest_frame.alias("frame"))
        .select(*_FRAME_KEYS, "frame.*")
    )


def load_exports(
    lines: DataFrame,
    folder: str,
    time_formats: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the ``frames`` table with the valid CSV export lines and return it. Invalid lines are quarantined."""
    parsed = scan_exports(lines, f"{folder}/quarantine", time_formats, extra_columns)
    frames = parsed.filter(is_valid_line()).drop("verdict")
    table = SnapshotTable(
        lines.sparkSession, f"{folder}/frames", frames.schema.toNullable().toDDL()
    )
    table.replace(frames)
    return table.read()


class FrameTable:
    """A table with one frame per robot and timestamp, upserted from CSV exports.

    Each row tracks its source file and line, and is only overwritten by a later line. The result
    is therefore the same regardless of how the files are batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"asset_id long, ts timestamp, origin string, file_id long, line_no long, {CHANNEL_COLUMNS}"
        self.quarantine_dir = f"{folder}/quarantine"
        self._table = UpsertTable(spark, f"{folder}/frames", schema, _FRAME_KEYS)

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from ``history``, keeping the last loaded frame per key. No-op if the table exists."""
        initial_frames = _deduplicate_frames(
            history.filter(F.col("ts").isNotNull()), "row_id"
        ).selectExpr(
            *_FRAME_KEYS,
            "'kept' AS origin",
            "bigint(NULL) AS file_id",
            "bigint(NULL) AS line_no",
            *[f"{finite_sql(name)} AS {name}" for name in CHANNELS],
        )
        # Sort by timestamp so that a merge can skip row groups outside its time range.
        self._table.upsert(initial_frames.sortWithinPartitions("ts"), batch=0)

    def merge_exports(self, lines: DataFrame, time_formats: Sequence[str] = ()) -> None:
        """Upsert the valid data lines of CSV exports in a single commit and quarantine the invalid ones."""
        valid_lines = scan_exports(lines, self.quarantine_dir, time_formats).filter(
            is_valid_line()
        )
        min_ts_us, max_ts_us = valid_lines.agg(
            F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
        ).first()
        if min_ts_us is None:
            return
        existing = (
            self._table.read()
            .filter(
                F.col("ts").between(
                    F.timestamp_micros(F.lit(min_ts_us)),
                    F.timestamp_micros(F.lit(max_ts_us)),
                )
            )
            .select(
                *_FRAME_KEYS,
                "origin",
                F.struct("file_id", "line_no").alias("current_line"),
            )
        )
        origin = F.col("origin")
        changes = (
            _deduplicate_frames(valid_lines, "file_id", "line_no")
            .join(existing, _FRAME_KEYS, "left")
            .filter(
                F.col("current_line.file_id").isNull()
                | (F.struct("file_id", "line_no") > F.col("current_line"))
            )
            .withColumn(
                "origin",
                F.when(origin.isin("kept", "updated"), "updated").otherwise("inserted"),
            )
        )
        self._table.upsert(changes)

    def read(self) -> DataFrame:
        """Return the frames with their ``origin`` (``kept``, ``inserted`` or ``updated``) and source ``file_id``."""
        return self._table.read().drop("line_no")


def append_messages(history: DataFrame, messages: DataFrame, path: str) -> DataFrame:
    """Write ``history`` to a new table, append the frames from valid messages and return the table.

    Schemas are merged by column name, with nulls for missing columns. Rows are not deduplicated.
    """
    history.write.parquet(path)
    frames = valid_frames(messages.select("message_id", "asset_id", "payload"))
    frames.withColumn("total", row_total(CHANNELS)).write.parquet(path, mode="append")
    return history.sparkSession.read.parquet(path, mergeSchema=True)


def export_in_time_order(history: DataFrame, path: str) -> DataFrame:
    """Export all frames to CSV, sorted by time across the fleet, with file names in the same order.

    Returns the frames with their global row number as ``sort_no``.
    """
    sorted_frames, _ = number_globally(history, fleet_order())
    sorted_frames.drop("seq").write.options(**LOSSLESS_CSV).csv(path)
    return sorted_frames.withColumnRenamed("seq", "sort_no")
