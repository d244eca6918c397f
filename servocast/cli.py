"""Ingest robot telemetry, train a forecaster on it and alert when a forecast leaves the safe band."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from servocast.channels import WIRE_INPUTS
from servocast.functions.alerts import SAFE_BAND, Band
from servocast.jobs.backfill import backfill_forecasts
from servocast.jobs.history import FrameTable, load_exports
from servocast.jobs.ingest import publish_history
from servocast.jobs.retrain import train_each_asset
from servocast.jobs.train import (
    TrainingSettings,
    train_from_archive,
    train_from_exports,
)
from servocast.model.store import ModelStore, UnusableModelError
from servocast.model.training import NoTrainingBlocksError, TrainingDivergedError
from servocast.operators.incidents import latest_reports
from servocast.operators.series import build_series
from servocast.plans.listing import all_plans
from servocast.session import build_session
from servocast.sources.files import XmlLogFolder, asset_from_path, read_csv_lines
from servocast.sources.topic import FolderTopic, KafkaTopic, Topic
from servocast.sources.xml_logs import LogFormat
from servocast.storage.tables import SnapshotTable
from servocast.streaming.intake import Deduplicator, LogIngest
from servocast.streaming.monitor import (
    AlertNotifier,
    EventTimeMonitor,
    Monitor,
    PerAssetMonitor,
    read_status,
)
from servocast.streaming.online_training import LearningMonitor
from servocast.streaming.silences import SilenceDetector

MONITORS = {
    "arrival": Monitor,
    "event-time": EventTimeMonitor,
    "notify": AlertNotifier,
    "learn": LearningMonitor,
    "per-asset": PerAssetMonitor,
}


def _create_topic(
    spark: SparkSession, uri: str, batch_limit: int | None = None
) -> Topic:
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        options = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
        return KafkaTopic(spark, parsed_uri.netloc, parsed_uri.path.strip("/"), options)
    return FolderTopic(spark, uri, batch_limit)


def _asset_id_column(args: Namespace) -> Column:
    return (
        asset_from_path(args.asset_pattern)
        if args.asset_pattern
        else F.lit(args.asset_id)
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the frames of XML logs to the topic, each file once."""
    log_format = LogFormat(
        tuple(args.record_elements), tuple(args.time_formats), require_times=True
    )
    job = LogIngest(spark, args.folder, _create_topic(spark, args.topic), log_format)
    job.start(
        XmlLogFolder(spark, args.logs, _asset_id_column(args)), args.every
    ).awaitTermination()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored frames to the topic, so that a monitor can catch up on them."""
    publish_history(spark.read.parquet(args.history), _create_topic(spark, args.topic))


def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Copy each frame of a topic to a clean topic exactly once."""
    job = Deduplicator(
        spark, args.folder, FolderTopic(spark, args.clean_topic), args.lateness
    )
    job.start(
        _create_topic(spark, args.topic, args.batch_limit), args.every
    ).awaitTermination()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV exports into a table of one frame per robot and time."""
    table = FrameTable(spark, args.folder)
    table.start_from(spark.read.parquet(args.history))
    table.merge_exports(
        read_csv_lines(spark, args.exports, _asset_id_column(args)), args.time_formats
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into a typed table with one frame per good line."""
    load_exports(
        read_csv_lines(spark, args.exports, _asset_id_column(args)),
        args.folder,
        args.time_formats,
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a forecaster on CSV exports or a monitor's archive, save it and store its forecasts for the last points."""
    settings = TrainingSettings(
        hidden_sizes=args.hidden,
        periods=args.periods,
        horizon=args.horizon,
        epochs=args.epochs,
        seed=args.seed,
        exclude_holdout=not args.train_on_holdout,
    )
    if args.archive:
        holdout = train_from_archive(spark, args.archive, args.models, settings).holdout
    else:
        lines = read_csv_lines(spark, args.exports, _asset_id_column(args))
        holdout = train_from_exports(
            lines, args.models, f"{args.folder}/quarantine", settings, args.time_formats
        ).holdout
    SnapshotTable(spark, f"{args.folder}/holdout", holdout.schema.toDDL()).replace(
        holdout
    )


def specialise(spark: SparkSession, args: Namespace) -> None:
    """Train a copy of a saved model for each robot on its own stored frames, and store their errors."""
    base_model = ModelStore(spark, args.models).load(args.step)
    series = build_series(spark.read.parquet(args.history), base_model.inputs)
    error_metrics = train_each_asset(
        series, base_model, args.epochs, f"{args.folder}/models"
    )
    SnapshotTable(spark, f"{args.folder}/errors", error_metrics.schema.toDDL()).replace(
        error_metrics
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic's frames, forecast each robot's next total and record its status."""
    input_config = WIRE_INPUTS if args.all_channels else None
    options = {"own_models_dir": args.own_models} if args.own_models else {}
    job = MONITORS[args.mode].from_store(
        spark,
        args.folder,
        args.models,
        args.step,
        input_config,
        band=Band(*args.band),
        archive=True,
        **options,
    )
    if args.warm_start:
        job.warm_start(spark.read.parquet(args.warm_start))
    if not (args.finish and job.is_finished()):
        job.start(
            _create_topic(spark, args.topic, args.batch_limit), args.every
        ).awaitTermination()
    if args.finish:
        job.finish()


def silences(spark: SparkSession, args: Namespace) -> None:
    """Write a notice when a robot has been silent for a minute, and when it sends again."""
    SilenceDetector(spark, args.folder).start(
        _create_topic(spark, args.topic, args.batch_limit), args.every
    ).awaitTermination()


def status(spark: SparkSession, args: Namespace) -> None:
    """Print a monitor's report on the latest record of each robot."""
    records = read_status(spark, args.folder)
    for report in (
        latest_reports(records, Band(*args.band)).orderBy("asset_id").toLocalIterator()
    ):
        print(f"Robot {report.asset_id}\n{report.message}\n")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Score all stored frames and replace the forecast table."""
    model = ModelStore(spark, args.models).load(args.step)
    backfill_forecasts(
        spark.read.parquet(args.history),
        model,
        f"{args.folder}/forecasts",
        Band(*args.band),
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder; write its result, or show the first rows."""
    result = all_plans()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_DEFAULTS = TrainingSettings()

_OPTIONS = {
    "name": {
        "choices": list(all_plans()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--output": {"help": "new folder for the result, as Parquet"},
    "--logs": {"required": True, "help": "folder of XML logs"},
    "--exports": {"required": True, "help": "folder of CSV exports"},
    "--archive": {"help": "instead, the CSV archive of a monitor"},
    "--history": {"required": True, "help": "Parquet table of stored frames"},
    "--topic": {"required": True, "help": "a folder, or kafka://SERVERS/NAME"},
    "--clean-topic": {"required": True, "help": "folder for the topic without repeats"},
    "--models": {"required": True, "help": "the model store"},
    "--folder": {
        "required": True,
        "help": "where this job keeps its tables and its position",
    },
    "--asset-id": {
        "type": int,
        "default": 1,
        "help": "the robot that all files come from",
    },
    "--asset-pattern": {
        "help": r"instead, a pattern that finds the robot in a path, such as 'cell_(\d+)'"
    },
    "--record-elements": {
        "nargs": "+",
        "default": (),
        "help": "the XML elements that are records; by default all",
    },
    "--time-formats": {
        "nargs": "+",
        "default": (),
        "help": "patterns besides ISO 8601, such as 'M/d/yyyy HH:mm:ss'",
    },
    "--every": {
        "help": "keep running at this interval, such as '30 seconds', instead of stopping when caught up"
    },
    "--batch-limit": {
        "type": int,
        "help": "the most files, or Kafka messages, to take in one micro-batch",
    },
    "--lateness": {
        "help": "forget frames older than this, such as '7 days', and set later messages aside"
    },
    "--hidden": {
        "type": int,
        "nargs": "+",
        "default": _DEFAULTS.hidden_sizes,
        "help": "network sizes to try",
    },
    "--periods": {
        "type": int,
        "default": _DEFAULTS.periods,
        "help": "records in a window",
    },
    "--horizon": {
        "type": int,
        "default": _DEFAULTS.horizon,
        "help": "records to look ahead",
    },
    "--epochs": {
        "type": int,
        "default": _DEFAULTS.epochs,
        "help": "updates, and the step to save under",
    },
    "--seed": {
        "type": int,
        "default": _DEFAULTS.seed,
        "help": "seed of the random start",
    },
    "--train-on-holdout": {
        "action": "store_true",
        "help": "also learn from the points that are tested on",
    },
    "--step": {
        "type": int,
        "help": "the model to serve; by default the newest usable one",
    },
    "--band": {
        "type": float,
        "nargs": 2,
        "default": (SAFE_BAND.low, SAFE_BAND.high),
        "help": "the safe range",
    },
    "--mode": {
        "choices": list(MONITORS),
        "default": "arrival",
        "help": "the kind of monitor",
    },
    "--own-models": {
        "help": "for --mode per-asset, the models that the command specialise has saved"
    },
    "--finish": {
        "action": "store_true",
        "help": "for --mode event-time: the stream has ended, make all frames final",
    },
    "--all-channels": {
        "action": "store_true",
        "help": "feed all 28 channels and idle frames, whatever was trained",
    },
    "--warm-start": {
        "help": "Parquet table of stored frames to take the first windows from"
    },
}

_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    ingest: "--logs --topic --folder --asset-id --asset-pattern --record-elements --time-formats --every",
    publish: "--history --topic",
    dedupe: "--topic --clean-topic --folder --lateness --every --batch-limit",
    merge: "--history --exports --folder --asset-id --asset-pattern --time-formats",
    load: "--exports --folder --asset-id --asset-pattern --time-formats",
    train: "--exports|--archive --models --folder --asset-id --asset-pattern --time-formats --hidden --periods"
    " --horizon --epochs --seed --train-on-holdout",
    specialise: "--history --models --folder --step --epochs",
    monitor: "--topic --models --folder --step --band --mode --own-models --finish --all-channels --warm-start"
    " --every --batch-limit",
    silences: "--topic --folder --every --batch-limit",
    status: "--folder --band",
    backfill: "--history --models --folder --step --band",
    query: "name --data --output",
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command line. ``command`` is the handler to call with a SparkSession and the parsed arguments."""
    parser = ArgumentParser(prog="servocast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for flag in option.split("|"):
                    exclusive_group.add_argument(flag, help=_OPTIONS[flag]["help"])
            else:
                subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if args.command is monitor and (args.mode == "per-asset") != bool(args.own_models):
        parser.error("--mode per-asset and --own-models go together")
    if (
        args.command is monitor
        and args.finish
        and (args.mode != "event-time" or args.every)
    ):
        parser.error("--finish needs --mode event-time and no --every")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("servocast").setLevel(logging.INFO)
    try:
        args.command(build_session(f"servocast {args.command.__name__}"), args)
    except (UnusableModelError, NoTrainingBlocksError, TrainingDivergedError) as exc:
        raise SystemExit(f"servocast: {exc}") from exc
