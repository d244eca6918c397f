"""Compare batch scoring with a reference implementation that scores each window independently."""

import math

import numpy as np

from servocast.channels import CHANNELS
from servocast.plans import forecasting
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows


def compute_expected_forecasts(data_dir, step=100):
    return slow.score_series(
        slow.read_history_series(data_dir), slow.load_weights(data_dir, step)
    )


def test_model_store_roundtrip(spark, any_data_dir):
    latest_step = max(
        checkpoint["step"] for checkpoint in slow.read_usable_checkpoints(any_data_dir)
    )
    expected = []
    for checkpoint in slow.read(any_data_dir, "saved_models"):
        fingerprint = dict.fromkeys(["parameters", "weight_norm", "probe"])
        if slow.validate_checkpoint(checkpoint) == "usable":
            weights = slow.extract_weights(checkpoint)
            fingerprint = {
                "parameters": sum(tensor.size for tensor in weights.values()),
                "weight_norm": math.sqrt(
                    sum((tensor**2).sum() for tensor in weights.values())
                ),
                "probe": slow.outputs(weights, [[4, 8, -4]])[0, -1],
            }
        step = checkpoint["step"]
        expected.append(
            {
                "step": step,
                "verdict": slow.validate_checkpoint(checkpoint),
                **fingerprint,
                "newest": step == latest_step,
            }
        )
    assert_same_rows(forecasting.model_store_roundtrip(spark, any_data_dir), expected)


def test_backfill_forecasts(spark, any_data_dir):
    points = [
        {**point, "target_seq": point["seq"] + 1}
        for point in compute_expected_forecasts(any_data_dir)
    ]
    expected = slow.project_rows(
        points,
        "row_id",
        "asset_id",
        "ts",
        "seq",
        "total",
        "target_seq",
        "forecast",
        "status",
    )
    assert_same_rows(forecasting.backfill_forecasts(spark, any_data_dir), expected)


def test_next_forecast(spark, any_data_dir):
    default_row = {
        "points": 0,
        "last_ts": None,
        "last_total": None,
        "forecast": None,
        "status": "warmup",
    }
    latest_by_asset = {
        frame["asset_id"]: default_row
        for frame in slow.read(any_data_dir, "sensor_history")
    }
    for point in compute_expected_forecasts(any_data_dir):
        latest_by_asset[point["asset_id"]] = dict(
            zip(
                default_row,
                map(point.get, ["seq", "ts", "total", "forecast", "status"]),
            )
        )
    expected = [
        {"asset_id": asset_id, **row} for asset_id, row in latest_by_asset.items()
    ]
    assert_same_rows(forecasting.next_forecast(spark, any_data_dir), expected)


def test_forecast_rollout(spark, any_data_dir):
    weights = slow.load_weights(any_data_dir, 100)
    expected = []
    for asset_id, points in slow.read_history_series(any_data_dir).items():
        if len(points) < 100:
            continue
        totals = slow.totals_of(points)
        for _ in range(20):
            totals.append(slow.outputs(weights, [totals[-100:]])[0, -1])
        rows = [
            {
                "asset_id": asset_id,
                "ahead": horizon,
                "target_seq": len(points) + horizon,
            }
            | {"forecast": forecast, "status": slow.status(forecast)}
            for horizon, forecast in enumerate(totals[-20:], 1)
        ]
        first_alert = min(
            (row["ahead"] for row in rows if row["status"] == "alert"), default=None
        )
        expected += [{**row, "first_alert": first_alert} for row in rows]
    assert_same_rows(forecasting.forecast_rollout(spark, any_data_dir), expected)


def test_score_blocks(spark, any_data_dir):
    weights = slow.load_weights(any_data_dir, 100)
    blocks = slow.build_training_blocks(slow.read_history_series(any_data_dir))
    for block in blocks:
        outputs = slow.outputs(weights, [block["x"]])[0].tolist()
        block.update(
            outputs=outputs, last_output=outputs[-1], sse=slow.loss(weights, [block])
        )
    expected = slow.project_rows(
        blocks, "asset_id", "block_no", "outputs", "last_output", "sse"
    )
    assert_same_rows(forecasting.score_blocks(spark, any_data_dir), expected)


def test_warm_up_error(spark, any_data_dir):
    weights = slow.load_weights(any_data_dir, 100)
    blocks = slow.build_training_blocks(slow.read_history_series(any_data_dir))
    inputs, labels = (np.array([block[name] for block in blocks]) for name in "xy")
    mse, naive_mse = (
        ((labels - predictions) ** 2).mean(axis=0)
        for predictions in (slow.outputs(weights, inputs), inputs)
    )
    expected = [
        {"seen": n + 1, "n": len(blocks), "mse": mse[n], "naive_mse": naive_mse[n]}
        for n in range(100)
    ]
    assert_same_rows(forecasting.warm_up_error(spark, any_data_dir), expected)


def test_holdout_forecast_vs_actual(spark, any_data_dir):
    rows = slow.holdout(
        slow.read_history_series(any_data_dir), slow.load_weights(any_data_dir, 100)
    )
    expected = slow.project_rows(
        rows, "asset_id", "period_no", "seq", "ts", "actual", "forecast", "residual"
    )
    assert_same_rows(
        forecasting.holdout_forecast_vs_actual(spark, any_data_dir), expected
    )


def test_compare_saved_models(spark, any_data_dir):
    history = slow.read(any_data_dir, "sensor_history")
    expected = []
    for checkpoint in slow.read_usable_checkpoints(any_data_dir):
        blocks = slow.build_training_blocks(
            slow.build_series(
                history, channels=checkpoint["features"], gate=checkpoint["gate"]
            ),
            checkpoint["periods"],
        )
        n = len(blocks) * checkpoint["periods"]
        metrics = dict.fromkeys(["sse", "mse", "naive_mse"])
        if blocks:
            sse = slow.loss(slow.extract_weights(checkpoint), blocks)
            naive_residuals = np.array(
                [np.subtract(block["y"], block["x"]) for block in blocks]
            )
            metrics = {
                "sse": sse,
                "mse": sse / n,
                "naive_mse": (naive_residuals**2).mean(),
            }
        expected.append(
            {"step": checkpoint["step"], "blocks": len(blocks), "n": n, **metrics}
        )
    assert_same_rows(forecasting.compare_saved_models(spark, any_data_dir), expected)


def test_model_alert_changes(spark, any_data_dir):
    effects = {
        ("alert", "alert"): "kept",
        ("ok", "alert"): "raised",
        ("alert", "ok"): "dropped",
    }
    expected = [
        slow.project_row(old, "asset_id", "seq", "ts")
        | {"old_forecast": old["forecast"], "new_forecast": new["forecast"]}
        | {"effect": effects[old["status"], new["status"]]}
        for old, new in zip(
            compute_expected_forecasts(any_data_dir),
            compute_expected_forecasts(any_data_dir, 200),
        )
        if (old["status"], new["status"]) in effects
    ]
    assert_same_rows(forecasting.model_alert_changes(spark, any_data_dir), expected)


def test_train_serve_skew(spark, any_data_dir):
    serving_series = slow.build_series(
        slow.read(any_data_dir, "sensor_history"), channels=CHANNELS, gate=None
    )
    serving_points = {
        point["row_id"]: point
        for point in slow.score_series(
            serving_series, slow.load_weights(any_data_dir, 100)
        )
    }
    training_points = [
        point
        for point in compute_expected_forecasts(any_data_dir)
        if point["forecast"] is not None
    ]
    expected = []
    for asset_id, points in slow.group_by(training_points, "asset_id").items():
        statuses = [
            (serving_points[point["row_id"]]["status"], point["status"])
            for point in points
        ]
        expected.append(
            {
                "asset_id": asset_id,
                "compared": len(points),
                "mean_shift": np.mean(
                    [
                        serving_points[point["row_id"]]["forecast"] - point["forecast"]
                        for point in points
                    ]
                ),
                "both_alert": statuses.count(("alert", "alert")),
                "serving_only": statuses.count(("alert", "ok")),
                "training_only": statuses.count(("ok", "alert")),
            }
        )
    assert_same_rows(forecasting.train_serve_skew(spark, any_data_dir), expected)


def test_rescore_late_frames(spark, any_data_dir):
    series = slow.read_history_series(any_data_dir)
    weights = slow.load_weights(any_data_dir, 100)
    for points in series.values():
        max_event_time = points[0]["ts"]
        for point in sorted(points, key=lambda point: point["row_id"]):
            point["late"], max_event_time = point["ts"] < max_event_time, max(
                max_event_time, point["ts"]
            )
    on_time_series = {
        asset_id: [point for point in points if not point["late"]]
        for asset_id, points in series.items()
    }
    old_forecasts = {
        point["row_id"]: point["forecast"]
        for point in slow.score_series(on_time_series, weights)
    }

    rescored_points = [
        {**point, "old_forecast": old_forecasts.get(point["row_id"])}
        for point in slow.score_series(series, weights)
        if point["seq"] >= 100
        and any(
            window_point["late"]
            for window_point in series[point["asset_id"]][
                point["seq"] - 100 : point["seq"]
            ]
        )
    ]
    expected = slow.project_rows(
        rescored_points, "row_id", "asset_id", "seq", "late", "old_forecast", "forecast"
    )
    assert_same_rows(forecasting.rescore_late_frames(spark, any_data_dir), expected)
