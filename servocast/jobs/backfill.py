"""Batch scoring of historical data and incremental forecast updates for late-arriving frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.functions.alerts import SAFE_BAND, Band
from servocast.model.scoring import with_forecasts
from servocast.model.store import Model
from servocast.operators.execution import join_lookup
from servocast.operators.ordering import (
    number_rows,
    range_partition_and_sort,
    with_preceding_max,
)
from servocast.operators.series import build_series
from servocast.storage.scratch import materialize
from servocast.storage.tables import SnapshotTable, UpsertTable

BACKFILL_SCHEMA = "row_id long, asset_id long, ts timestamp, seq long, total double, target_seq long, forecast double, status string"


def backfill_forecasts(
    history: DataFrame, model: Model, table_dir: str, band: Band = SAFE_BAND
) -> DataFrame:
    """Score all history using the model's input config, overwrite the table and return its contents."""
    series = build_series(history, model.inputs).select(
        "row_id", "asset_id", "ts", "seq", "total"
    )
    scored = with_forecasts(
        series, {"forecast": model.network.forecast}, model.periods
    ).withColumns(
        {
            "target_seq": F.col("seq") + model.horizon,
            "status": band.status(F.col("forecast")),
        }
    )
    table = SnapshotTable(history.sparkSession, table_dir, BACKFILL_SCHEMA)
    table.replace(scored)
    return table.read()


def filter_in_order_points(points: DataFrame) -> DataFrame:
    """Drop out-of-order points: those loaded after a point with a later timestamp for the same robot."""
    in_load_order = range_partition_and_sort(points, ["asset_id"], ["row_id"])
    with_max_ts = with_preceding_max(
        in_load_order, ["asset_id"], ["row_id"], newest_ts=F.col("ts")
    )
    return with_max_ts.filter(F.col("ts") >= F.coalesce("newest_ts", "ts")).select(
        *points.columns
    )


class ForecastTable:
    """An incrementally updated table of one model's forecasts for all points, keyed by ``row_id``.

    ``seq`` is not stored because a late point renumbers all subsequent points. Only forecasts whose
    window contains the late point change, so only those are rescored and rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, model: Model) -> None:
        self._model = model
        self._table = UpsertTable(
            spark,
            path,
            "row_id long, asset_id long, ts timestamp, forecast double",
            ["row_id"],
        )

    def refresh(self, points: DataFrame) -> DataFrame:
        """Update the table from the full set of ``points`` and return the upserted rows.

        ``is_new`` flags points that were not yet in the table, and ``old_forecast`` holds the
        previous forecast.
        """
        existing = self.read().select(
            "row_id",
            F.col("forecast").alias("old_forecast"),
            F.lit(False).alias("is_new"),
        )
        joined = materialize(
            points.join(existing, "row_id", "left").fillna(True, ["is_new"])
        )
        affected_asset_points = join_lookup(
            joined, joined.filter("is_new").select("asset_id").distinct(), ["asset_id"]
        )
        scored = with_forecasts(
            number_rows(affected_asset_points, ["asset_id"], ["ts", "row_id"]),
            {"forecast": self._model.network.forecast},
            self._model.periods,
            touching="is_new",
        )
        changes = materialize(
            scored.filter(F.col("is_new") | F.col("forecast").isNotNull())
        )
        self._table.upsert(changes)
        return changes

    def read(self) -> DataFrame:
        """Return all stored forecasts. The forecast is null for points in the warm-up period."""
        return self._table.read()
