"""Check that approximate plans stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from servocast.channels import CHANNELS
from servocast.plans import exploration, forecasting, monitor_log
from tests.support import brute_force as slow
from tests.support.compare import collect_rows


def assert_quantile(value, sorted_values, quantile, rank_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_band_limits(spark, any_data_dir):
    series = slow.read_history_series(any_data_dir)
    rows = collect_rows(exploration.approx_band_limits(spark, any_data_dir))
    assert sorted(row["asset_id"] for row in rows) == sorted(series)
    for row in rows:
        totals = sorted(slow.totals_of(series[row["asset_id"]]))
        assert row["n"] == len(totals)
        assert row["outside_share"] == pytest.approx(
            np.mean([slow.status(total) == "alert" for total in totals])
        )
        for name, quantile in {"low": 0.01, "middle": 0.5, "high": 0.99}.items():
            assert_quantile(row[name], totals, quantile, 0.001)


def test_approx_channel_quantiles(spark, any_data_dir):
    values = defaultdict(list)
    for frame in slow.read(any_data_dir, "sensor_history"):
        for name in CHANNELS:
            if frame["ts"] and slow.is_present(frame[name]):
                values[frame["ts"].date(), name].append(frame[name])
    rows = collect_rows(exploration.approx_channel_quantiles(spark, any_data_dir))
    assert sorted((row["frame_date"], row["channel"]) for row in rows) == sorted(values)
    for row in rows:
        sorted_values = sorted(values[row["frame_date"], row["channel"]])
        assert row["n"] == len(sorted_values)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_quantile(row[name], sorted_values, quantile, 0.005)


def test_approx_forecast_intervals(spark, any_data_dir):
    lines = {
        (line["asset_id"], line["run_id"], line["seq"]): line
        for line in slow.read(any_data_dir, "monitor_log")
    }
    errors = defaultdict(list)
    for (asset_id, run_id, seq), line in lines.items():
        actual = lines.get((asset_id, run_id, seq + 1), {}).get("metric")
        if slow.is_present(line["predicted"]) and slow.is_present(actual):
            errors[asset_id].append(actual - line["predicted"])
    rows = collect_rows(monitor_log.approx_forecast_intervals(spark, any_data_dir))
    assert sorted(row["asset_id"] for row in rows) == sorted(errors)
    for row in rows:
        sorted_errors = sorted(errors[row["asset_id"]])
        assert row["n"] == len(sorted_errors)
        assert_quantile(row["error_low"], sorted_errors, 0.05, 0.005)
        assert_quantile(row["error_high"], sorted_errors, 0.95, 0.005)
        assert row["covered"] == sum(
            row["error_low"] <= error <= row["error_high"] for error in sorted_errors
        )


def test_approx_alert_screen(spark, any_data_dir):
    points = slow.score_series(
        slow.read_history_series(any_data_dir), slow.load_weights(any_data_dir, 100)
    )
    exact_points = {
        (point["asset_id"], point["seq"]): point
        for point in points
        if point["seq"] >= 100
    }
    rows = collect_rows(forecasting.approx_alert_screen(spark, any_data_dir))
    assert sorted((row["asset_id"], row["seq"]) for row in rows) == sorted(exact_points)
    for row in rows:
        point = exact_points[row["asset_id"], row["seq"]]
        assert abs(row["forecast"] - point["forecast"]) <= 0.5
        assert (row["ts"], row["status"]) == (point["ts"], slow.status(row["forecast"]))


def test_thin_trend(spark, any_data_dir):
    downsampled_by_asset = slow.group_by(
        collect_rows(exploration.thin_trend(spark, any_data_dir)), "asset_id"
    )
    for asset_id, points in slow.read_history_series(any_data_dir).items():
        downsampled, totals = sorted(
            downsampled_by_asset[asset_id], key=lambda row: row["seq"]
        ), slow.totals_of(points)
        positions = [row["seq"] - 1 for row in downsampled]
        assert downsampled == slow.project_rows(
            [points[position] for position in sorted(set(positions))], *downsampled[0]
        )
        assert (positions[0], positions[-1]) == (0, len(points) - 1)
        interpolated = np.interp(
            range(len(points)), positions, slow.totals_of(downsampled)
        )
        assert np.abs(interpolated - totals).max() <= 40 + 1e-6
        assert (
            len(downsampled)
            <= 2 * slow.count_min_points(totals, 40) + len(points) / 1000
        )
