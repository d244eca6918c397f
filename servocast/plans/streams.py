"""Plans that replay the recorded tables through the streaming jobs.

Each plan replays its table in arrival order as several batches and stops the job between them, so
the result reflects a job that has been restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.channels import CHANNELS, PERIODS, WIRE_INPUTS
from servocast.functions.values import row_total
from servocast.jobs.retrain import train_each_asset
from servocast.jobs.train import TrainingSettings, train_from_exports, train_on_series
from servocast.model.store import LATEST_STEP, SERVED_STEP, UNTRAINED_STEP
from servocast.operators.deliveries import split_by_arrival, split_in_half
from servocast.plans.inputs import (
    export_lines,
    history,
    load_saved_model,
    saved_models,
    stored_series,
)
from servocast.plans.training import LONG_HORIZON
from servocast.sources.catalog import read_table, scan_table
from servocast.sources.topic import FolderTopic
from servocast.sources.wire import valid_frames
from servocast.storage.scratch import scratch_folder
from servocast.streaming.end_to_end import alert_on_logs
from servocast.streaming.error_tracking import ErrorTracker
from servocast.streaming.intake import Archiver, Deduplicator, LogIngest
from servocast.streaming.live_tables import FrameAssembler, LatestStatus, TrendWindows
from servocast.streaming.monitor import (
    AlertNotifier,
    EventTimeMonitor,
    Monitor,
    PerAssetMonitor,
    WindowEmitter,
    read_status,
)
from servocast.streaming.online_training import LearningMonitor
from servocast.streaming.replay import replay
from servocast.streaming.sessions import SessionTracker
from servocast.streaming.silences import SilenceDetector

_OUTCOME_COLUMNS = ("seq", "total", "forecast", "status")


def _read_deliveries(
    spark: SparkSession, data_dir: str, table: str, arrival: str, parts: int = 2
) -> list[DataFrame]:
    return split_by_arrival(scan_table(spark, data_dir, table), arrival, parts)


def _read_message_deliveries(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> list[DataFrame]:
    return _read_deliveries(spark, data_dir, "sensor_messages", "message_id", parts)


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each XML log once as it arrives, and return the ingestion ledger."""
    log_batches = _read_deliveries(spark, data_dir, "tag_logs", "file_id")
    return replay(
        log_batches,
        lambda folder: LogIngest(spark, folder, FolderTopic(spark, f"{folder}/topic")),
    ).ledger.read()


def stream_archive_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid message, with its total, to a CSV archive, and read the archive back."""
    return replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: Archiver(spark, folder),
    ).archive.read()


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each frame exactly once to a deduplicated topic, so that retries don't shift the windows."""
    deduped_topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: Deduplicator(spark, folder, deduped_topic),
    )
    total_col = row_total(CHANNELS).alias("total")
    return valid_frames(deduped_topic.read()).select(
        "message_id", "asset_id", "file_name", "ts", total_col
    )


def stream_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit every full sliding window of each robot's latest 100 totals from the topic, for downstream scoring."""
    return replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: WindowEmitter(spark, folder),
    ).windows.read()


def monitor_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each frame on the topic, forecast the total of all channels and alert on forecasts outside the band."""
    model_dir = saved_models(spark, data_dir).path
    monitor = replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: Monitor.from_store(
            spark, folder, model_dir, SERVED_STEP, WIRE_INPUTS, PERIODS, archive=True
        ),
    )
    return monitor.status.read().select(
        "message_id", "asset_id", "ts", *_OUTCOME_COLUMNS
    )


def logs_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and monitoring end to end, returning a forecast and status for each frame in the XML logs."""
    model = load_saved_model(spark, data_dir, inputs=WIRE_INPUTS)
    status_df = alert_on_logs(
        read_table(spark, data_dir, "tag_logs"), model, scratch_folder(spark, "alerts")
    )
    return status_df.select(
        "file_id", "time_stamp", "asset_id", "ts", *_OUTCOME_COLUMNS
    )


def train_then_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV history, then monitor the topic with the saved model's features and idle filter."""
    model_dir = scratch_folder(spark, "models")
    quarantine_dir = scratch_folder(spark, "quarantine")
    settings = TrainingSettings(exclude_holdout=False)
    train_from_exports(
        export_lines(spark, data_dir), model_dir, quarantine_dir, settings
    )
    monitor = replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: Monitor.from_store(spark, folder, model_dir),
    )
    return monitor.status.read().select("message_id", "asset_id", *_OUTCOME_COLUMNS)


def horizon_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with a ten-record horizon, monitor the topic and return each robot's error at that horizon."""
    model_dir = scratch_folder(spark, "models")
    train_on_series(
        stored_series(spark, data_dir),
        model_dir,
        TrainingSettings(horizon=LONG_HORIZON),
    )
    return replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: Monitor.from_store(spark, folder, model_dir),
    ).errors()


def monitor_restart_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the monitor after half the messages and restart it with the latest valid model, keeping window state."""
    model_dir = saved_models(spark, data_dir).path
    model_steps = iter([SERVED_STEP, LATEST_STEP])
    message_batches = split_in_half(
        scan_table(spark, data_dir, "sensor_messages"), "message_id"
    )
    monitor = replay(
        message_batches,
        lambda folder: Monitor.from_store(
            spark, folder, model_dir, next(model_steps), WIRE_INPUTS, PERIODS
        ),
    )
    return monitor.status.read().drop("ts")


def monitor_per_asset_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train per-robot models and monitor the topic, falling back to the fleet model for robots without one."""
    fleet_model_dir = saved_models(spark, data_dir).path
    asset_models_dir = scratch_folder(spark, "models")
    initial_model = load_saved_model(spark, data_dir, UNTRAINED_STEP)
    train_each_asset(
        stored_series(spark, data_dir),
        initial_model,
        TrainingSettings.epochs,
        asset_models_dir,
    )

    def create_monitor(folder: str) -> Monitor:
        return PerAssetMonitor.from_store(
            spark,
            folder,
            fleet_model_dir,
            SERVED_STEP,
            initial_model.inputs,
            PERIODS,
            own_models_dir=asset_models_dir,
        )

    status_df = replay(
        _read_message_deliveries(spark, data_dir), create_monitor
    ).status.read()
    return status_df.select(
        "message_id", "asset_id", "seq", "total", "model_source", "forecast", "status"
    )


def stream_silent_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of a minute or more in each robot's messages, and return their detection and end times."""
    return replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: SilenceDetector(spark, folder),
    ).silences()


def stream_warm_start_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the monitor from the sensor history, so that known robots get forecasts immediately."""
    model = load_saved_model(spark, data_dir)

    def create_monitor(folder: str) -> Monitor:
        monitor = Monitor(spark, folder, model)
        monitor.warm_start(history(spark, data_dir))
        return monitor

    return (
        replay(_read_message_deliveries(spark, data_dir), create_monitor)
        .status.read()
        .select("message_id", "asset_id", *_OUTCOME_COLUMNS)
    )


def stream_event_time_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor in event-time order with ten seconds of allowed lateness, dropping duplicate and late frames."""
    model = load_saved_model(spark, data_dir)
    monitor = replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: EventTimeMonitor(spark, folder, model),
    )
    return read_status(spark, monitor.folder).select(
        "message_id", "asset_id", "ts", *_OUTCOME_COLUMNS
    )


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification only when a robot's alert is raised or cleared, rather than for every record."""
    model = load_saved_model(spark, data_dir, inputs=WIRE_INPUTS)
    return replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: AlertNotifier(spark, folder, model),
    ).outbox.read()


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topic while fine-tuning the model on it; ``model_step`` tracks each model update."""
    model = saved_models(spark, data_dir).load(SERVED_STEP)
    monitor = replay(
        _read_message_deliveries(spark, data_dir, parts=3),
        lambda folder: LearningMonitor(spark, folder, model),
    )
    return monitor.status.read()


def stream_trend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each robot's total over one-minute windows that slide by 15 seconds, for a live chart."""
    return replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: TrendWindows(spark, folder),
    ).table.read()


def stream_recording_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each robot's messages on gaps of a minute or more, and return the sessions and gaps."""
    return replay(
        _read_message_deliveries(spark, data_dir),
        lambda folder: SessionTracker(spark, folder),
    ).sessions()


def stream_pivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot individual readings into frames, updating each frame as late readings arrive."""
    record_batches = _read_deliveries(spark, data_dir, "tag_readings", "file_id")
    frames_df = replay(
        record_batches, lambda folder: FrameAssembler(spark, folder)
    ).table.read()
    channel_count = F.size(F.array_compact(F.array(*CHANNELS)))
    return frames_df.select(
        "asset_id",
        "ts",
        channel_count.alias("channels"),
        "speed",
        row_total(CHANNELS).alias("total"),
    )


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each robot's latest total, forecast and status from the monitor's output."""
    log_batches = _read_deliveries(spark, data_dir, "monitor_log", "seq")
    return replay(log_batches, lambda folder: LatestStatus(spark, folder)).table.read()


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each robot's forecast error in five-minute windows as forecasts and actuals arrive."""
    log_batches = _read_deliveries(spark, data_dir, "monitor_log", "seq")
    return replay(log_batches, lambda folder: ErrorTracker(spark, folder)).errors()
