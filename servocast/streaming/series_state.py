"""Per-robot time series state, persisted across micro-batches.

Keyed state would route all messages for a high-volume robot through a single task. Instead, each
series' minimal state (its sequence number and latest totals) is stored in a table. For the robots in
a micro-batch, the stored totals are prepended to the new points so that the batch operators apply,
with their slicing and chunking. Robots with no new messages are neither sorted nor rewritten.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.channels import InputConfig
from servocast.operators.ordering import number_rows
from servocast.operators.series import get_latest_windows
from servocast.storage.folders import Folder
from servocast.storage.tables import UpsertTable

_SCHEMA = "asset_id long, last_seq long, totals array<double>"

# Compact frequently, since most active robots are updated in every micro-batch.
_COMPACT_EVERY = 8


def _ensure_compatible_state(folder: Folder, inputs: InputConfig, periods: int) -> None:
    """Check that a state folder is compatible with ``inputs`` and ``periods``, and write markers for both.

    Totals from different inputs must never be mixed in a window, and reusing state from shorter windows
    for longer ones would force every robot to warm up again.
    """
    inputs_marker = (
        f"_inputs-{zlib.crc32(repr((inputs.features, inputs.gate)).encode()):08x}"
    )
    if next(folder.names_descending("_inputs-"), inputs_marker) != inputs_marker:
        raise ValueError(
            f"{folder.path} holds totals of other features or another gate; use a new folder"
        )
    min_periods = min(
        (int(name.split("-")[1]) for name in folder.names_descending("_periods-")),
        default=periods,
    )
    if min_periods < periods:
        raise ValueError(
            f"{folder.path} holds windows of {min_periods}, not {periods}; warm-start a new folder"
        )
    folder.child(inputs_marker).create()
    folder.child(f"_periods-{periods}").create()


class SeriesState:
    """Stores each robot's sequence number ``last_seq`` and the latest ``totals`` needed for a window of ``periods``.

    Batch ``n`` of the table is the state at the start of micro-batch ``n``, so a retried micro-batch
    starts from the same state as its first attempt. ``spare`` is the number of extra totals to retain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inputs: InputConfig,
        periods: int,
        spare: int = 0,
    ) -> None:
        _ensure_compatible_state(Folder(spark, path), inputs, periods)
        self.keep = max(periods - 1 + spare, 1)
        self._table = UpsertTable(spark, path, _SCHEMA, ["asset_id"], _COMPACT_EVERY)

    def is_started(self) -> bool:
        """Return whether the state has been seeded or updated by a micro-batch."""
        return self._table.next_batch() > 0

    def seed(self, series_df: DataFrame) -> None:
        """Seed the state from the tail of a numbered series."""
        self._table.upsert(get_latest_windows(series_df, self.keep), batch=0)

    def continued(
        self, points_df: DataFrame, order_col: str, batch_id: int
    ) -> DataFrame:
        """Return the stored points followed by the new ones, with sequence numbers and an ``is_new`` flag."""
        stored_points_df = (
            self._table.read(before=batch_id + 1)
            .join(points_df.select("asset_id").distinct(), "asset_id", "left_semi")
            .selectExpr(
                "asset_id",
                "last_seq - size(totals) AS _skipped",
                "posexplode(totals) AS (_index, total)",
            )
        )
        combined_df = points_df.unionByName(stored_points_df, allowMissingColumns=True)
        series_df = number_rows(
            combined_df,
            ["asset_id"],
            [F.asc_nulls_last("_index"), order_col],
            skipped="_skipped",
        )
        return series_df.withColumn("is_new", F.col("_index").isNull()).drop(
            "_index", "_skipped"
        )

    def advance(self, points_df: DataFrame, order_col: str, batch_id: int) -> DataFrame:
        """Return the result of :meth:`continued` and save its tail for the next micro-batch."""
        series_df = self.continued(points_df, order_col, batch_id)
        self.remember(series_df, batch_id)
        return series_df

    def remember(self, series_df: DataFrame, batch_id: int) -> None:
        """Upsert the tail of a numbered series as the state for the next micro-batch."""
        self._table.upsert(get_latest_windows(series_df, self.keep), batch_id + 1)

    def read(self) -> DataFrame:
        """Return the current state."""
        return self._table.read()
