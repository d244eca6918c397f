"""Streaming monitors that compute a forecast and a status for every frame on the sensor topic."""

from __future__ import annotations

from datetime import timedelta
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from servocast.channels import PERIODS, WIRE_INPUTS, InputConfig
from servocast.functions.alerts import SAFE_BAND, Band
from servocast.functions.times import to_micros, micros_between
from servocast.functions.values import is_idle, row_total
from servocast.model.scoring import with_forecasts, with_per_asset_forecasts
from servocast.model.store import LATEST_STEP, Model, ModelStore
from servocast.operators.accuracy import error_summary
from servocast.operators.execution import join_lookup
from servocast.operators.ordering import (
    SLICE,
    range_partition_and_sort,
    with_preceding_max,
)
from servocast.operators.series import get_latest_points, sliding_windows, to_points
from servocast.sources.topic import StreamSource
from servocast.storage.folders import Folder
from servocast.storage.scratch import materialize
from servocast.storage.tables import AppendTable, UpsertTable
from servocast.streaming.intake import MessageJob
from servocast.streaming.series_state import SeriesState

STATUS_SCHEMA = (
    "message_id long, asset_id long, ts timestamp, seq long, total double, "
    "model_step long, forecast double, status string"
)

# Compact frequently, since these tables are updated for most robots in each micro-batch.
_COMPACT_EVERY = 8


def _pending_frames_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{folder}/waiting",
        f"{STATUS_SCHEMA}, idle boolean",
        ["asset_id", "ts"],
        _COMPACT_EVERY,
    )


def read_status(spark: SparkSession, folder: str) -> DataFrame:
    """Read all statuses stored by a monitor; ``provisional`` marks frames still buffered for out-of-order data."""
    final_df = (
        AppendTable(spark, f"{folder}/status", STATUS_SCHEMA)
        .read()
        .withColumn("provisional", F.lit(False))
    )
    pending_df = (
        _pending_frames_table(spark, folder).read().filter(~F.col("idle")).drop("idle")
    )
    return final_df.unionByName(pending_df.withColumn("provisional", F.lit(True)))


class WindowEmitter(MessageJob):
    """Writes every full window of totals, in arrival order, to ``windows`` for downstream scoring."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inputs: InputConfig = WIRE_INPUTS,
        periods: int = PERIODS,
    ) -> None:
        super().__init__(spark, folder)
        schema = "asset_id long, seq long, message_id long, ts timestamp, totals array<double>"
        self.windows = AppendTable(spark, f"{folder}/windows", schema)
        self.state = SeriesState(spark, f"{folder}/series", inputs, periods)
        self._inputs = inputs
        self._periods = periods

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the windows that end at a message in this micro-batch."""
        points_df = to_points(
            self.take_frames(batch_df, batch_id), self._inputs, ["message_id"]
        )
        series_df = self.state.advance(points_df, "message_id", batch_id)
        self.windows.append(
            sliding_windows(series_df, self._periods, ["message_id", "is_new"]).filter(
                "is_new"
            ),
            batch_id,
        )


class Monitor(MessageJob):
    """Forecasts each robot's next total, in arrival order, and appends the result to ``status``.

    Features are built from the model's ``inputs`` and ``periods``. The state holds only totals,
    so the job can be restarted with different weights without another warm-up.
    """

    # Extra columns to copy from the decoded messages to the status table, mapped to their types.
    lineage: ClassVar[dict[str, str]] = {}
    # Extra status table columns produced by scoring.
    outcomes: ClassVar[dict[str, str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        band: Band = SAFE_BAND,
        archive: bool = False,
    ) -> None:
        super().__init__(spark, folder, archive)
        self.model = model
        self.band = band
        schema = ", ".join(
            [
                STATUS_SCHEMA,
                *(
                    f"{name} {data_type}"
                    for name, data_type in (self.lineage | self.outcomes).items()
                ),
            ]
        )
        self.status = AppendTable(spark, f"{folder}/status", schema)
        self.state = SeriesState(spark, f"{folder}/series", model.inputs, model.periods)

    @classmethod
    def from_store(
        cls,
        spark: SparkSession,
        folder: str,
        model_dir: str,
        step: int | None = LATEST_STEP,
        inputs: InputConfig | None = None,
        periods: int | None = None,
        **options: Any,
    ) -> Monitor:
        """Create a monitor from a validated saved model, defaulting to its training ``inputs`` and ``periods``."""
        model = ModelStore(spark, model_dir).load(step)
        return cls(
            spark,
            folder,
            model.fed_with(inputs or model.inputs, periods or model.periods),
            **options,
        )

    def warm_start(self, history_df: DataFrame) -> None:
        """Seed sequence numbers and windows from historical frames. No-op if the job already has state."""
        if not self.state.is_started():
            self.state.seed(
                get_latest_points(history_df, self.state.keep, self.model.inputs)
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the frames of this micro-batch."""
        self.status.append(
            self._score(self._advance(batch_df, batch_id), self.model), batch_id
        )

    def log(self) -> DataFrame:
        """Return the status table as a monitor log for accuracy and incident reports, with one run per robot."""
        self.model.require_next_step("a monitor log")
        return self._lines()

    def errors(self) -> DataFrame:
        """Return each robot's forecast error to date, evaluated at the model's horizon."""
        return error_summary(self._lines(), self.model.horizon)

    def _lines(self) -> DataFrame:
        return self.status.read().selectExpr(
            "asset_id AS run_id",
            "seq",
            "asset_id",
            "ts",
            "total AS metric",
            "forecast AS predicted",
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        frames_df = self.take_frames(batch_df, batch_id, self.model.inputs)
        points_df = to_points(
            frames_df, self.model.inputs, ["message_id", *self.lineage]
        )
        return self.state.advance(points_df, "message_id", batch_id)

    def _score(self, series_df: DataFrame, model: Model) -> DataFrame:
        scored_df = with_forecasts(
            series_df, {"forecast": model.network.forecast}, model.periods
        ).filter("is_new")
        return scored_df.withColumns(
            {
                "model_step": F.lit(model.step).cast("long"),
                "status": self.band.status(F.col("forecast")),
            }
        )


class PerAssetMonitor(Monitor):
    """A monitor that uses per-robot models, falling back to the fleet model when no usable one exists.

    ``own_models_dir`` is a model store partitioned by robot. It is read once at startup, and only models with the
    same input configuration as the fleet model are used. ``model_source`` in the status table is ``own`` or ``fleet``.
    """

    outcomes = {"model_source": "string"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        own_models_dir: str,
        band: Band = SAFE_BAND,
        archive: bool = False,
    ) -> None:
        super().__init__(spark, folder, model, band, archive)
        self._own_models = materialize(
            ModelStore(spark, own_models_dir).newest_per_asset(like=model)
        )

    def _score(self, series_df: DataFrame, model: Model) -> DataFrame:
        scored_df = with_per_asset_forecasts(
            series_df, self._own_models, model.network, model.periods
        ).filter("is_new")
        return scored_df.withColumns(
            {
                "model_step": F.coalesce("own_step", F.lit(model.step)),
                "model_source": F.when(F.col("own_step").isNull(), "fleet").otherwise(
                    "own"
                ),
                "status": self.band.status(F.col("forecast")),
            }
        )


class AlertNotifier(Monitor):
    """A monitor that also appends a notification to ``outbox`` when a robot's alert is raised or cleared."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        band: Band = SAFE_BAND,
        archive: bool = False,
    ) -> None:
        super().__init__(spark, folder, model, band, archive)
        schema = "message_id long, asset_id long, seq long, ts timestamp, notice string, forecast double, alerts long"
        self.outbox = AppendTable(spark, f"{folder}/outbox", schema)
        self._last_calm = UpsertTable(
            spark,
            f"{folder}/last_calm",
            "asset_id long, calm_seq long",
            ["asset_id"],
            _COMPACT_EVERY,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score this micro-batch and detect alert transitions from the consecutive alerts before each record."""
        is_alert = F.col("status") == "alert"
        seq = F.col("seq")
        scored_df = materialize(
            self._score(self._advance(batch_df, batch_id), self.model)
        )
        self.status.append(scored_df, batch_id)

        # Prepend the last non-alert record from earlier batches as a separate slice.
        initial_state_df = scored_df.groupBy("asset_id").agg(
            (F.min(seq) - 1).alias("calm_seq")
        )
        previous_state_df = (
            self._last_calm.read(before=batch_id)
            .join(initial_state_df, "asset_id", "left_semi")
            .unionByName(initial_state_df)
            .groupBy("asset_id")
            .agg(F.min("calm_seq").alias("calm_seq"), F.lit(-1).alias(SLICE))
        )
        combined_df = scored_df.withColumn(
            "calm_seq", F.when(~is_alert, seq)
        ).unionByName(previous_state_df, allowMissingColumns=True)

        preceding_alert_count = seq - 1 - F.col("last_calm")
        notifications_df = (
            with_preceding_max(
                combined_df, ["asset_id"], ["seq"], last_calm=F.col("calm_seq")
            )
            .filter(is_alert == (preceding_alert_count == 0))
            .withColumn("notice", F.when(is_alert, "raised").otherwise("cleared"))
            .withColumn("alerts", F.when(~is_alert, preceding_alert_count))
        )
        self.outbox.append(notifications_df, batch_id)
        self._last_calm.upsert(
            combined_df.groupBy("asset_id").agg(F.max("calm_seq").alias("calm_seq")),
            batch_id,
        )


class EventTimeMonitor(Monitor):
    """A monitor that buffers out-of-order data and scores each robot's frames in event-time order.

    Each robot has its own watermark: its maximum event time minus ``allowed_lateness``. Spark's
    watermark is global, so one robot running ahead would make all others late. Messages older than
    their robot's watermark go to the ``late`` table. The rest are deduplicated by timestamp, keeping
    the first arrival, and buffered until the watermark passes them, then written to ``status``.

    A robot that faults and stops no longer advances its watermark, so its last frames stay buffered. Pending
    frames are therefore scored immediately and stored with that provisional status in the ``waiting`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        band: Band = SAFE_BAND,
        archive: bool = False,
        allowed_lateness: timedelta = timedelta(seconds=10),
    ) -> None:
        super().__init__(spark, folder, model, band, archive)
        schema = "message_id long, asset_id long, ts timestamp, total double, lateness_us long"
        self.late = AppendTable(spark, f"{folder}/late", schema)
        self.waiting = _pending_frames_table(spark, folder)
        self._finished = Folder(spark, f"{folder}/finished")
        self._allowance_us = to_micros(allowed_lateness)

    def start(
        self, source: StreamSource, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Raise ``ValueError`` if its stream is marked as finished."""
        if self.is_finished():
            raise ValueError(f"the stream of {self.folder} has ended; use a new folder")
        return super().start(source, interval)

    def is_finished(self) -> bool:
        """Return whether :meth:`finish` has been called."""
        return self._finished.exists()

    def finish(self) -> None:
        """Flush pending frames to ``status``. Idempotent; call after the stream has ended and is fully processed."""
        self._finished.create()
        batch_id = self.waiting.next_batch()
        pending_df = self.waiting.read()
        self.status.append(pending_df.filter(~F.col("idle")), batch_id)
        self.waiting.upsert(pending_df.limit(0), batch_id, removed=pending_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score new and pending frames for the robots in this micro-batch. Other robots are unaffected."""
        is_final, idle = F.col("is_final"), F.col("idle")
        frames_df = materialize(self._punctual_frames(batch_df, batch_id))
        series_df = self.state.continued(frames_df.filter(~idle), "ts", batch_id)
        scored_df = materialize(self._score(series_df, self.model))
        self.status.append(scored_df.filter(is_final), batch_id)

        final_df = series_df.filter(is_final | ~F.col("is_new")).drop("last_seq")
        last_seq_df = final_df.groupBy("asset_id").agg(F.max("seq").alias("last_seq"))
        self.state.remember(join_lookup(final_df, last_seq_df, ["asset_id"]), batch_id)
        pending_df = scored_df.unionByName(
            frames_df.filter(idle), allowMissingColumns=True
        ).filter(~is_final)
        self.waiting.upsert(
            pending_df,
            batch_id,
            removed=frames_df.filter(is_final & F.col("has_waited")),
        )

    def _punctual_frames(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write late messages to ``late``; return the first on-time or pending frame per robot and timestamp."""
        total = row_total(self.model.inputs.features)
        idle = is_idle(self.model.inputs.gate)
        incoming_df = self.take_frames(batch_df, batch_id).select(
            "message_id",
            "asset_id",
            "ts",
            total.alias("total"),
            idle.alias("idle"),
            F.lit(False).alias("has_waited"),
        )
        # A robot's latest frame is always pending, so the buffer also provides its maximum event time.
        pending_df = self.waiting.read(before=batch_id).join(
            incoming_df.select("asset_id").distinct(), "asset_id", "left_semi"
        )
        pending_df = pending_df.withColumn("has_waited", F.lit(True)).select(
            *incoming_df.columns
        )
        sorted_df = range_partition_and_sort(
            incoming_df.union(pending_df), ["asset_id"], ["message_id"]
        )
        max_event_time_df = sorted_df.groupBy("asset_id").agg(
            F.max("ts").alias("clock")
        )
        arrivals_df = with_preceding_max(
            sorted_df, ["asset_id"], ["message_id"], clock_on_arrival=F.col("ts")
        )
        lateness_df = materialize(
            join_lookup(arrivals_df, max_event_time_df, ["asset_id"])
            .withColumn(
                "lateness_us",
                micros_between("ts", F.coalesce("clock_on_arrival", "ts")),
            )
            .withColumn("is_final", micros_between("ts", "clock") > self._allowance_us)
        )
        is_late = F.col("lateness_us") > self._allowance_us
        self.late.append(lateness_df.filter(is_late), batch_id)

        first_arrival_exprs = [
            F.min_by(name, "message_id").alias(name)
            for name in ("message_id", "total", "idle", "has_waited")
        ]
        return (
            lateness_df.filter(~is_late)
            .groupBy("asset_id", "ts", "is_final")
            .agg(*first_arrival_exprs)
        )
