"""End-to-end CLI tests, from input files to alerts, using synthetic logs and exports."""

import shlex

import pytest
from pyspark.sql import functions as F

from servocast.cli import parse_arguments
from servocast.sources.files import XmlLogFolder
from servocast.sources.topic import FolderTopic
from servocast.sources.wire import valid_frames
from tests.support.builders import SPEED_TAG, timestamp_at, make_sine_wave, make_xml_log
from tests.support.compare import collect_column


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command_line):
        args = parse_arguments(shlex.split(command_line.replace("~", str(tmp_path))))
        args.command(spark, args)

    return run_command


def write_export(export_dir):
    lines = [
        f"{timestamp_at(seconds).isoformat()},{speed}"
        for seconds, speed in enumerate(make_sine_wave(40))
    ]
    export_dir.mkdir()
    (export_dir / "export.csv").write_text(
        "\n".join([f"TimeStamp,{SPEED_TAG}", *lines])
    )


def test_train_ingest_and_monitor(spark, tmp_path, run, capsys):
    write_export(tmp_path / "exports")
    run(
        "train --exports ~/exports --models ~/models --folder ~/training --hidden 3 --periods 4 --epochs 2"
    )
    assert spark.read.parquet(str(tmp_path / "training" / "holdout")).count() == 4

    (tmp_path / "logs" / "cell_7").mkdir(parents=True)
    for file_no in range(2):
        records = [
            (timestamp_at(3 * file_no + n).isoformat(), SPEED_TAG, "5")
            for n in range(3)
        ]
        (tmp_path / "logs" / "cell_7" / f"{file_no}.xml").write_text(
            make_xml_log(*records)
        )
        run(
            r"ingest --logs ~/logs --topic ~/topic --folder ~/ingest --asset-pattern 'cell_(\d+)'"
        )
        run(
            "dedupe --topic ~/topic --clean-topic ~/clean --folder ~/dedupe --batch-limit 2"
        )
        run(
            "monitor --topic ~/clean --models ~/models --folder ~/monitor --band 1000 2000"
        )

    status_df = (
        spark.read.parquet(str(tmp_path / "monitor" / "status"))
        .filter("asset_id = 7")
        .orderBy("seq")
    )
    assert collect_column(status_df, "status") == ["warmup"] * 3 + ["alert"] * 3

    run("status --folder ~/monitor --band 1000 2000")
    report = capsys.readouterr().out.strip().splitlines()
    assert report[:2] == ["Robot 7", "Metric at time 6: 5.00"]
    assert report[-1].endswith("Alert Sent!")

    run(
        "train --archive ~/monitor/archive --models ~/next --folder ~/again --hidden 3 --periods 2 --epochs 1"
    )
    assert collect_column(
        spark.read.parquet(str(tmp_path / "again" / "holdout")), "actual"
    ) == [5.0, 5.0]
    run(
        "monitor --topic ~/clean --models ~/models --folder ~/ordered --mode event-time --finish"
    )
    assert spark.read.parquet(str(tmp_path / "ordered" / "status")).count() == 6


def test_ingest_supports_custom_encodings_record_names_and_time_formats(
    spark, tmp_path, run
):
    (tmp_path / "logs").mkdir()
    for speed, (declared_encoding, actual_encoding) in enumerate(
        [("UTF-16", "utf-16"), ("ISO-8859-1", "latin-1"), ("UTF-8", "latin-1")]
    ):
        log = make_xml_log(
            (f"1/1/2024 00:00:0{speed}", SPEED_TAG, str(speed), "Prüfung")
        )
        (tmp_path / "logs" / f"{speed}.xml").write_text(
            f'<?xml version="1.0" encoding="{declared_encoding}"?>{log}',
            actual_encoding,
        )
    (tmp_path / "logs" / "undated.xml").write_text(
        make_xml_log(("2024.01.01", SPEED_TAG, "9"))
    )
    run(
        "ingest --logs ~/logs --topic ~/topic --folder ~/ingest --time-formats 'M/d/yyyy HH:mm:ss'"
    )

    frames_df = valid_frames(
        FolderTopic(spark, str(tmp_path / "topic")).read()
    ).orderBy("speed")
    assert collect_column(frames_df, "ts") == [timestamp_at(0), timestamp_at(1)]
    assert sorted(
        collect_column(
            spark.read.parquet(str(tmp_path / "ingest" / "quarantine")), "reason"
        )
    ) == ["bad_time", "malformed"]
    assert (
        XmlLogFolder(spark, str(tmp_path / "logs"), F.lit(1))
        .read()
        .filter("xml_text LIKE '%Prüfung%'")
        .count()
        == 2
    )


def test_load_and_train_support_quoted_exports_with_custom_time_format(
    spark, tmp_path, run
):
    lines = [
        f'"a ""note"",\nin two lines","1/1/2024 00:00:{n:02}","{n + 1}"'
        for n in range(12)
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join([f'"note","TimeStamp","{SPEED_TAG}"', *lines])
    )
    source_args = "--exports ~/export.csv --time-formats 'M/d/yyyy HH:mm:ss'"
    run(f"load {source_args} --folder ~/loaded")
    run(
        f"train {source_args} --models ~/models --folder ~/training --hidden 2 --periods 3 --epochs 1"
    )
    assert spark.read.parquet(str(tmp_path / "loaded" / "frames")).count() == 12
    assert sorted(
        collect_column(
            spark.read.parquet(str(tmp_path / "training" / "holdout")), "actual"
        )
    ) == [10, 11, 12]


def test_commands_on_stored_history(spark, tmp_path, run, awkward_dir):
    history_args = f"--history {awkward_dir}/sensor_history.parquet"
    write_export(tmp_path / "exports")
    run(
        f"backfill {history_args} --models {awkward_dir}/saved_models.parquet --folder ~/backfill"
    )
    run(f"publish {history_args} --topic ~/topic")
    run(f"merge {history_args} --exports ~/exports --folder ~/merged --asset-id 55")
    model_args = f"--models {awkward_dir}/saved_models.parquet --step 100"
    run(f"specialise {history_args} {model_args} --folder ~/own --epochs 1")
    run(
        f"monitor --topic ~/topic {model_args} --folder ~/monitor --mode per-asset --own-models ~/own/models"
    )
    run("silences --topic ~/topic --folder ~/silences")
    run(f"query head_preview --data {awkward_dir} --output ~/preview")

    timestamped_count = (
        spark.read.parquet(f"{awkward_dir}/sensor_history.parquet")
        .filter("ts IS NOT NULL")
        .count()
    )
    assert (
        spark.read.parquet(str(tmp_path / "backfill" / "forecasts")).count()
        == timestamped_count
    )
    assert spark.read.text(str(tmp_path / "topic" / "*")).count() == timestamped_count
    assert (
        spark.read.parquet(str(tmp_path / "merged" / "frames" / "changes")).count()
        == 40
    )
    assert set(
        collect_column(
            spark.read.parquet(str(tmp_path / "monitor" / "status")), "model_step"
        )
    ) == {100, 101}
    assert spark.read.parquet(str(tmp_path / "silences" / "outbox")).count() == 0
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 5
