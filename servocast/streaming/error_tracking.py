"""Stateful join of forecasts to actuals over monitor log records that may arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from servocast.functions.times import floor_time
from servocast.functions.values import finite
from servocast.storage.scratch import materialize
from servocast.storage.tables import UpsertTable
from servocast.streaming.job import StreamJob

# State is keyed by run and by page of this many records, which splits a long run into many small groups.
_PAGE_RECORDS = 4096
_PAGE_KEYS = ["asset_id", "run_id", "page"]

# A join side is a record's actual (ahead=0) or its forecast (ahead=1); slot is its offset within the page.
_JOIN_SIDE_COLUMNS = ["ahead", "slot", "value", "window_us"]
_JOIN_SIDE_SCHEMA = (
    "ahead array<int>, slot array<long>, value array<double>, window_us array<long>"
)
_STATE_SCHEMA = f"paired binary, {_JOIN_SIDE_SCHEMA}"
_ERROR_SCHEMA = "asset_id long, window_us long, error double"
_WINDOW_KEYS = ["asset_id", "window_start"]


def _pack_by_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch and pack it into one row per page before the shuffle."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        pages = distinct.group_by(_PAGE_KEYS, use_threads=False).aggregate(
            [(name, "list") for name in _JOIN_SIDE_COLUMNS]
        )
        yield from pages.rename_columns([*_PAGE_KEYS, *_JOIN_SIDE_COLUMNS]).to_batches()


def _join_forecasts_to_actuals(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the error for each record in a page once, as soon as both its forecast and actual have arrived.

    A matched record is stored as a single bit, which is enough to ignore its duplicates indefinitely. Only
    unmatched forecasts and actuals are buffered in full.
    """
    # Row 0 holds the page's actuals and row 1 its forecasts.
    values = np.full((2, _PAGE_RECORDS), np.nan)
    windows = np.zeros((2, _PAGE_RECORDS), dtype=np.int64)
    matched = np.zeros(_PAGE_RECORDS, dtype=bool)

    def update_buffers(
        ahead: ArrayLike, slot: ArrayLike, value: ArrayLike, window_us: ArrayLike
    ) -> None:
        values[ahead, slot], windows[ahead, slot] = value, window_us

    if state.exists:
        bitmap, *join_sides = state.get
        matched = np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8)).astype(bool)
        update_buffers(*join_sides)
    for pdf in arrivals:
        for join_sides in zip(*(pdf[name] for name in _JOIN_SIDE_COLUMNS)):
            update_buffers(*join_sides)

    errors = values[0] - values[1]
    newly_matched = ~np.isnan(errors) & ~matched
    matched |= newly_matched
    unmatched = np.nonzero(~np.isnan(values) & ~matched)
    join_sides = [
        column.tolist()
        for column in (*unmatched, values[unmatched], windows[unmatched])
    ]
    state.update((np.packbits(matched).tobytes(), *join_sides))
    yield pd.DataFrame(
        {
            "asset_id": key[0],
            "window_us": windows[0, newly_matched],
            "error": errors[newly_matched],
        }
    )


class ErrorTracker(StreamJob):
    """Tracks each robot's forecast error per tumbling ``window``, based on the event time of the actuals."""

    def __init__(
        self, spark: SparkSession, folder: str, window: timedelta = timedelta(minutes=5)
    ) -> None:
        super().__init__(spark, folder)
        schema = (
            "asset_id long, window_start timestamp, n long, sse double, worst double"
        )
        self._table = UpsertTable(spark, f"{folder}/table", schema, _WINDOW_KEYS)
        self._window = window

    def transform(self, stream: DataFrame) -> DataFrame:
        """Split each record into an actual and a forecast for the next record, then join forecasts to actuals."""
        is_forecast = F.col("ahead") == 1
        target_seq = F.col("seq") + F.col("ahead")
        join_sides = (
            stream.withColumn("ahead", F.explode(F.lit([0, 1])))
            .withColumn("slot", F.pmod(target_seq, F.lit(_PAGE_RECORDS)))
            .withColumn("page", target_seq - F.col("slot"))
            .withColumn(
                "value",
                finite(
                    F.when(is_forecast, F.col("predicted")).otherwise(F.col("metric"))
                ),
            )
            .withColumn(
                "window_us",
                F.when(is_forecast, 0).otherwise(
                    F.unix_micros(floor_time("ts", self._window))
                ),
            )
            .select(*_PAGE_KEYS, *_JOIN_SIDE_COLUMNS)
            .dropna()
            .mapInArrow(
                _pack_by_page,
                f"asset_id long, run_id long, page long, {_JOIN_SIDE_SCHEMA}",
            )
        )
        return join_sides.groupBy(*_PAGE_KEYS).applyInPandasWithState(
            _join_forecasts_to_actuals,
            _ERROR_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the errors of newly matched records into the stored window aggregates."""
        error = F.col("error")
        batch_stats = materialize(
            batch.groupBy(
                "asset_id", F.timestamp_micros("window_us").alias("window_start")
            ).agg(
                F.count("*").alias("n"),
                F.sum(error * error).alias("sse"),
                F.max(F.abs(error)).alias("worst"),
            )
        )
        stored_stats = self._table.read(before=batch_id).join(
            batch_stats, _WINDOW_KEYS, "left_semi"
        )
        aggregates = (
            F.sum("n").alias("n"),
            F.sum("sse").alias("sse"),
            F.max("worst").alias("worst"),
        )
        self._table.upsert(
            stored_stats.unionByName(batch_stats)
            .groupBy(*_WINDOW_KEYS)
            .agg(*aggregates),
            batch_id,
        )

    def errors(self) -> DataFrame:
        """Return the match count, mean squared error and maximum absolute error per robot and window."""
        return self._table.read().selectExpr(
            *_WINDOW_KEYS, "n", "sse / n AS mse", "worst"
        )
