"""Tests for the output files and reports of the batch jobs. Malformed inputs are synthetic."""

import csv
import json

import numpy as np
from pyspark.sql import functions as F

from servocast.channels import TRAINING_INPUTS, WIRE_INPUTS
from servocast.jobs.backfill import ForecastTable, backfill_forecasts
from servocast.jobs.history import FrameTable, export_in_time_order
from servocast.jobs.ingest import ingest_logs
from servocast.jobs.quarantine import scan_logs, scan_records
from servocast.jobs.retrain import continue_training, train_each_asset
from servocast.jobs.train import TrainingSettings, train_from_exports, train_on_series
from servocast.model.store import ModelStore
from servocast.operators.series import to_points
from servocast.sources.catalog import read_table
from servocast.sources.csv_history import data_lines
from servocast.sources.topic import FolderTopic
from tests.support import brute_force as slow
from tests.support.builders import (
    POSITION_TAG,
    RECURRENT_NETWORK,
    SPEED_TAG,
    timestamp_at,
    make_sine_wave,
    make_files_df,
    history,
    series,
    table,
    make_tiny_model,
    make_xml_log,
)
from tests.support.compare import assert_same_rows, collect_column, collect_rows


def make_csv_export(*readings):
    return "\n".join(
        [
            f"TimeStamp,{SPEED_TAG}",
            *(
                f"{timestamp_at(seconds).isoformat()},{speed}"
                for seconds, speed in readings
            ),
        ]
    )


def read_sorted_rows(spark, path, *columns):
    return sorted(spark.read.parquet(str(path)).select(*columns).collect())


def test_ingest_publishes_in_time_order_and_quarantines_whole_files(spark, tmp_path):
    first_ts = "2024-01-01T09:00:00+10:00"
    second_ts = "2024-01-01T00:00:00"
    valid_log = make_xml_log(
        (second_ts, SPEED_TAG, "5"),
        (first_ts, POSITION_TAG, "1.5"),
        (first_ts, POSITION_TAG, "1.5"),
        (first_ts, SPEED_TAG, None),
    )
    invalid_logs = {
        "malformed": valid_log[:-3],
        "bad_value": valid_log.replace(">5<", ">?<"),
    }
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    report = ingest_logs(
        make_files_df(spark, "tag_logs", [valid_log, *invalid_logs.values()]),
        topic,
        str(tmp_path / "quarantine"),
    )

    records = [
        json.loads(payload)
        for payload in collect_column(topic.read().orderBy("message_id"), "payload")
    ]
    assert report.published == 2
    values = [
        (record["TimeStamp"], record[POSITION_TAG], record[SPEED_TAG])
        for record in records
    ]
    assert values == [(first_ts, 1.5, 0), (second_ts, 0, 5)]
    assert all(len(record) == 30 for record in records)
    assert read_sorted_rows(
        spark, tmp_path / "quarantine", "reason", "xml_text"
    ) == sorted(invalid_logs.items())


def test_scans_quarantine_raw_text_idempotently(spark, tmp_path):
    timestamp = timestamp_at(0).isoformat()
    raw_readings = [
        ("?", SPEED_TAG, "1"),
        (timestamp, "", "1"),
        (timestamp, SPEED_TAG, "1,5"),
        (timestamp, SPEED_TAG, ""),
    ]
    readings_df = table(
        spark,
        "tag_readings",
        [(1, n, 1, *reading) for n, reading in enumerate(raw_readings)],
    )
    for _ in range(2):
        scan_logs(
            make_files_df(spark, "tag_logs", [None, "<Log/>"]), str(tmp_path / "logs")
        )
        scan_records(readings_df, str(tmp_path / "raw"))
    assert read_sorted_rows(spark, tmp_path / "logs", "file_id", "reason") == [
        (1, "malformed")
    ]
    quarantined_rows = read_sorted_rows(spark, tmp_path / "raw", "reason", "tag_value")
    assert quarantined_rows == [
        ("bad_time", "1"),
        ("bad_value", "1,5"),
        ("no_tag", "1"),
    ]


def test_merge_exports_is_order_independent_and_idempotent(spark, tmp_path):
    exports = {
        1: make_csv_export((1, 10), (2, 10), (3, "?")),
        2: make_csv_export((1, 20), (1, ""), (2, 20)),
    }
    for name, load_order in {"in_order": [1, 2], "repeated": [2, 1, 2, 1]}.items():
        frame_table = FrameTable(spark, str(tmp_path / name))
        for file_id in load_order:
            frame_table.start_from(
                history(spark, [(1, 0, 1.0), (1, 0, 2.0), (1, 1, 3.0)])
            )
            frame_table.merge_exports(
                data_lines(
                    make_files_df(spark, "history_files", [exports[file_id]], file_id)
                )
            )
        rows = (
            frame_table.read()
            .orderBy("ts")
            .select("origin", "file_id", "speed")
            .collect()
        )
        assert rows == [
            ("kept", None, 2.0),
            ("updated", 2, None),
            ("inserted", 2, 20.0),
        ]
        assert read_sorted_rows(
            spark, frame_table.quarantine_dir, "file_id", "line_no", "reason"
        ) == [(1, 4, "bad_value")]


def test_export_files_sorted_by_name_are_in_time_order(spark, tmp_path, awkward_dir):
    frames = collect_rows(
        export_in_time_order(
            read_table(spark, awkward_dir, "sensor_history"), str(tmp_path / "export")
        )
    )
    part_files = sorted(tmp_path.glob("export/*.csv"))
    csv_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines(keepends=True))
    ]
    frames.sort(key=lambda frame: frame["sort_no"])
    assert len(part_files) > 1
    assert [int(row["row_id"]) for row in csv_rows] == [
        frame["row_id"] for frame in frames
    ]
    assert [slow.instant(row["ts"]) for row in csv_rows] == [
        frame["ts"] for frame in frames
    ]


def test_backfill_overwrites_previous_output(spark, tmp_path):
    backfill_forecasts(
        history(spark, [(2, n, 1.0) for n in range(5)]),
        make_tiny_model(),
        str(tmp_path),
    )
    frames_df = history(spark, [(1, n, 300.0 * n) for n in range(3)])
    result_df = backfill_forecasts(
        frames_df, make_tiny_model(periods=2), str(tmp_path)
    ).orderBy("seq")
    assert result_df.select("forecast", "status").collect() == [
        (None, "warmup"),
        (300, "ok"),
        (600, "alert"),
    ]


def test_incremental_refresh_rewrites_only_affected_windows_and_matches_full_refresh(
    spark, tmp_path
):
    points_df = to_points(
        history(spark, [(1, n, float(n * n)) for n in range(12)]),
        WIRE_INPUTS,
        ["row_id"],
    )
    incremental_table, full_table = (
        ForecastTable(spark, str(tmp_path / name), make_tiny_model(RECURRENT_NETWORK))
        for name in "ab"
    )
    incremental_table.refresh(points_df.filter(~F.col("row_id").isin(0, 6)))
    full_table.refresh(points_df)

    assert sorted(collect_column(incremental_table.refresh(points_df), "row_id")) == [
        0,
        2,
        6,
        7,
        8,
    ]
    assert_same_rows(incremental_table.read(), full_table.read())
    assert incremental_table.refresh(points_df).isEmpty()


def test_training_reports_counts_and_losses_and_saves_input_config(spark, tmp_path):
    lines_df = data_lines(
        make_files_df(
            spark,
            "history_files",
            [make_csv_export(*enumerate(make_sine_wave(31)), (40, 0), (41, "?"))],
        )
    )
    settings = TrainingSettings(
        hidden_sizes=[4], periods=5, horizon=2, epochs=11, exclude_holdout=False
    )
    report = train_from_exports(
        lines_df, str(tmp_path / "models"), str(tmp_path / "quarantine"), settings
    )

    model = ModelStore(spark, str(tmp_path / "models")).load()
    assert (model.step, model.inputs, model.periods, model.horizon) == (
        11,
        TRAINING_INPUTS,
        5,
        2,
    )
    assert (report.points, report.blocks, report.holdout.count()) == (31, 5, 5)
    assert [epoch for epoch, _ in report.loss_history] == [0, 10]
    assert read_sorted_rows(spark, tmp_path / "quarantine", "line_no", "reason") == [
        (34, "bad_value")
    ]


def test_holdout_values_do_not_leak_into_training(spark, tmp_path):
    settings = TrainingSettings(hidden_sizes=[3], periods=5, horizon=2, epochs=2)
    first_report, second_report = (
        train_on_series(
            series(spark, {1: [*make_sine_wave(22), *[holdout_value] * 5]}),
            str(tmp_path / str(holdout_value)),
            settings,
        )
        for holdout_value in (0, 900)
    )
    assert np.array_equal(
        first_report.model.network.vector(), second_report.model.network.vector()
    )


def test_resumed_training_exactly_matches_uninterrupted_run(spark, tmp_path):
    points_df = series(spark, {1: make_sine_wave(31)})
    initial_model = make_tiny_model(RECURRENT_NETWORK)
    uninterrupted_run = continue_training(
        points_df, initial_model, 4, str(tmp_path / "unbroken")
    )
    continue_training(
        points_df, initial_model, 4, str(tmp_path / "broken"), stop_after=2
    )
    assert not (tmp_path / "broken" / "models").exists()

    assert (
        continue_training(
            points_df, initial_model, 4, str(tmp_path / "broken")
        ).state.losses
        == uninterrupted_run.state.losses
    )
    saved_model = ModelStore(spark, str(tmp_path / "broken" / "models")).load(104)
    assert np.array_equal(
        saved_model.network.vector(), uninterrupted_run.state.network.vector()
    )


def test_each_asset_model_is_saved_to_separate_store(spark, tmp_path):
    totals = {
        7: make_sine_wave(10),
        8: make_sine_wave(20, phase=9),
        9: make_sine_wave(3),
    }
    report = collect_rows(
        train_each_asset(
            series(spark, totals),
            make_tiny_model(RECURRENT_NETWORK, step=0),
            2,
            str(tmp_path),
        )
    )
    assert sorted(row["asset_id"] for row in report) == [7, 8]
    for row in report:
        model = ModelStore(spark, str(tmp_path / f"asset_id={row['asset_id']}")).load(2)
        assert (
            model.network.forecast(totals[row["asset_id"]][None, -3:])
            == row["forecast"]
        )
