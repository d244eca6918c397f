"""Compare streaming monitors, including mid-stream restarts, with a single pass over all messages."""

from datetime import timedelta

import numpy as np

from servocast.channels import CHANNELS
from servocast.model.network import Network
from servocast.plans import streams
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows, collect_rows

OUTCOME_COLUMNS = ("seq", "total", "forecast", "status")


def compute_expected_monitor_points(data_dir, step=100):
    series = slow.build_series(
        slow.read_message_frames(data_dir), order=[], channels=CHANNELS, gate=None
    )
    return slow.score_series(series, slow.load_weights(data_dir, step))


def test_monitor_topic(spark, any_data_dir):
    expected = slow.project_rows(
        compute_expected_monitor_points(any_data_dir),
        "message_id",
        "asset_id",
        "ts",
        *OUTCOME_COLUMNS,
    )
    assert_same_rows(streams.monitor_topic(spark, any_data_dir), expected)


def test_logs_to_alerts(spark, data_dir):
    series = slow.build_series(
        slow.read_log_frames(data_dir),
        ["file_id", "ts", "time_stamp"],
        CHANNELS,
        gate=None,
    )
    points = slow.score_series(series, slow.load_weights(data_dir, 100))
    expected = slow.project_rows(
        points, "file_id", "time_stamp", "asset_id", "ts", *OUTCOME_COLUMNS
    )
    assert_same_rows(streams.logs_to_alerts(spark, data_dir), expected)


def test_monitor_restart_new_model(spark, data_dir):
    message_ids = sorted(
        message["message_id"] for message in slow.read(data_dir, "sensor_messages")
    )
    latest_step = max(
        checkpoint["step"] for checkpoint in slow.read_usable_checkpoints(data_dir)
    )
    points = [
        (
            {**old, "model_step": 100}
            if old["message_id"] < message_ids[len(message_ids) // 2]
            else {**new, "model_step": latest_step}
        )
        for old, new in zip(
            compute_expected_monitor_points(data_dir),
            compute_expected_monitor_points(data_dir, latest_step),
        )
    ]
    expected = slow.project_rows(
        points,
        "message_id",
        "asset_id",
        "seq",
        "total",
        "model_step",
        "forecast",
        "status",
    )
    assert_same_rows(streams.monitor_restart_new_model(spark, data_dir), expected)


def test_monitor_per_asset_models(spark, data_dir):
    blocks_by_asset = slow.group_by(
        slow.build_training_blocks(slow.read_history_series(data_dir)), "asset_id"
    )
    points = []
    for asset_id, asset_points in slow.build_series(
        slow.read_message_frames(data_dir), order=[]
    ).items():
        model_source, weights = "fleet", slow.load_weights(data_dir, 100)
        if asset_id in blocks_by_asset:
            model_source, weights = (
                "own",
                slow.train(
                    slow.load_weights(data_dir, 0), blocks_by_asset[asset_id], 100
                )[0],
            )
        points += [
            {**point, "model_source": model_source}
            for point in slow.score_series({asset_id: asset_points}, weights)
        ]
    expected = slow.project_rows(
        points,
        "message_id",
        "asset_id",
        "seq",
        "total",
        "model_source",
        "forecast",
        "status",
    )
    assert_same_rows(
        streams.monitor_per_asset_models(spark, data_dir), expected, tolerance=1e-6
    )


def test_stream_warm_start_monitor(spark, data_dir):
    history_points = [
        point
        for points in slow.read_history_series(data_dir).values()
        for point in points
    ]
    series = slow.build_series(
        history_points + slow.read_message_frames(data_dir), order=[]
    )
    points = [
        point
        for point in slow.score_series(series, slow.load_weights(data_dir, 100))
        if "message_id" in point
    ]
    expected = slow.project_rows(points, "message_id", "asset_id", *OUTCOME_COLUMNS)
    assert_same_rows(streams.stream_warm_start_monitor(spark, data_dir), expected)


def test_stream_event_time_monitor(spark, data_dir):
    max_ts_by_asset, deduplicated_frames = {}, {}
    for frame in slow.read_message_frames(data_dir):
        max_ts = max_ts_by_asset[frame["asset_id"]] = max(
            max_ts_by_asset.get(frame["asset_id"], frame["ts"]), frame["ts"]
        )
        if max_ts - frame["ts"] <= timedelta(seconds=10):
            deduplicated_frames.setdefault((frame["asset_id"], frame["ts"]), frame)
    points = slow.score_series(
        slow.build_series(deduplicated_frames.values(), order=["ts"]),
        slow.load_weights(data_dir, 100),
    )
    expected = slow.project_rows(
        points, "message_id", "asset_id", "ts", *OUTCOME_COLUMNS
    )
    assert_same_rows(streams.stream_event_time_monitor(spark, data_dir), expected)


def test_stream_alert_changes(spark, data_dir):
    transitions = []
    for points in slow.group_by(
        compute_expected_monitor_points(data_dir), "asset_id"
    ).values():
        consecutive_alerts = 0
        for point in points:
            is_alert = point["status"] == "alert"
            if is_alert != (consecutive_alerts > 0):
                transitions.append(
                    {
                        **point,
                        "notice": "raised" if is_alert else "cleared",
                        "alerts": consecutive_alerts or None,
                    }
                )
            consecutive_alerts = consecutive_alerts + 1 if is_alert else 0
    expected = slow.project_rows(
        transitions,
        "message_id",
        "asset_id",
        "seq",
        "ts",
        "notice",
        "forecast",
        "alerts",
    )
    assert_same_rows(streams.stream_alert_changes(spark, data_dir), expected)


def test_train_then_monitor(spark, data_dir):
    series = slow.build_series(slow.read_message_frames(data_dir), order=[])
    rows = collect_rows(streams.train_then_monitor(spark, data_dir))

    columns = ["message_id", "asset_id", "seq", "total"]
    assert_same_rows(
        slow.project_rows(rows, *columns),
        slow.project_rows(sum(series.values(), []), *columns),
    )
    assert all((row["forecast"] is None) == (row["seq"] < 100) for row in rows)
    assert all(row["status"] == slow.status(row["forecast"]) for row in rows)
    if (
        len(
            slow.build_training_blocks(
                slow.build_series(slow.read_export_frames(data_dir), order=["ts"])
            )
        )
        >= 10
    ):
        eval_rows = [
            row for row in rows if 100 <= row["seq"] < len(series[row["asset_id"]])
        ]
        actual = np.array(
            [series[row["asset_id"]][row["seq"]]["total"] for row in eval_rows]
        )
        assert (
            np.mean((actual - [row["forecast"] for row in eval_rows]) ** 2)
            < actual.var()
        )


def test_horizon_forecast_error(spark, data_dir):
    train_series = {
        asset_id: points[:-100]
        for asset_id, points in slow.read_history_series(data_dir).items()
    }
    weights, _ = slow.train(
        slow.extract_weights(vars(Network.random(100, seed=0))),
        slow.build_training_blocks(train_series, horizon=10),
        100,
    )
    points = slow.score_series(
        slow.build_series(slow.read_message_frames(data_dir), order=[]), weights
    )
    expected = []
    for asset_id, asset_points in slow.group_by(points, "asset_id").items():
        pairs = zip(asset_points[99:], asset_points[109:])
        if residuals := [
            (target["total"] - origin["forecast"], target["total"] - origin["total"])
            for origin, target in pairs
        ]:
            mse, naive_mse = np.square(residuals).mean(axis=0)
            expected.append(
                {
                    "asset_id": asset_id,
                    "n": len(residuals),
                    "mse": mse,
                    "naive_mse": naive_mse,
                }
            )
    result_df = streams.horizon_forecast_error(spark, data_dir).select(*expected[0])
    assert_same_rows(result_df, expected, tolerance=1e-6)


def test_stream_online_training(spark, data_dir):
    points = slow.score_series(
        slow.build_series(slow.read_message_frames(data_dir), order=[]),
        slow.load_weights(data_dir, 100),
    )
    rows = sorted(
        collect_rows(streams.stream_online_training(spark, data_dir)),
        key=lambda row: row["message_id"],
    )

    columns = ["message_id", "asset_id", "ts", "seq", "total"]
    assert_same_rows(
        slow.project_rows(rows, *columns), slow.project_rows(points, *columns)
    )
    steps = [row["model_step"] for row in rows]
    assert steps == sorted(steps)
    assert steps[0] == 100 < steps[-1]
    initial_model_points = sorted(points, key=lambda point: point["message_id"])[
        : steps.count(100)
    ]
    expected = slow.project_rows(initial_model_points, "message_id", *OUTCOME_COLUMNS)
    assert_same_rows(
        slow.project_rows(rows[: len(expected)], "message_id", *OUTCOME_COLUMNS),
        expected,
    )
