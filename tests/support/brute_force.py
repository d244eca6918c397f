"""Brute-force reference implementations of the jobs in plain Python, used to verify Spark results."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq

from servocast.channels import CHANNELS, TAGS, TRAINING_CHANNELS

INVALID = object()


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def project_row(row, *columns):
    return {name: row[name] for name in columns}


def project_rows(rows, *columns):
    return [project_row(row, *columns) for row in rows]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def instant(text):
    pattern = r"(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d)(\.\d{1,9})?(?:Z|([+-]\d\d:[0-5]\d))?"
    match = re.fullmatch(pattern, text, re.ASCII) if isinstance(text, str) else None
    if not match or (match[3] or "")[1:] > "18:00":
        return None
    try:
        return datetime.fromisoformat(
            match[1] + (match[2] or ".").ljust(7, "0")[:7] + (match[3] or "+00:00")
        )
    except ValueError:
        return None


def number(text):
    """Parse a finite decimal number, returning None for missing values and INVALID for anything else."""
    text = (text or "").strip(" ")
    if text in ("", "NaN"):
        return None
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_decimal and math.isfinite(float(text)) else INVALID


def is_present(value):
    return type(value) in (int, float) and math.isfinite(value)


def total(frame, channels):
    result = 0.0
    for name in CHANNELS:
        if name in channels and is_present(frame.get(name)):
            result += frame[name]
    return result


def status(forecast):
    return (
        "warmup" if forecast is None else "ok" if -200 <= forecast <= 450 else "alert"
    )


def log_records(document):
    """Return the non-empty records of an XML log, or None if it is malformed."""
    try:
        root = ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return None
    field_maps = [{field.tag: field.text for field in record} for record in root]
    records = [
        (fields.get("TimeStamp"), fields.get("TagName"), fields.get("TagValue"))
        for fields in field_maps
    ]
    return [record for record in records if any(record)]


def checked_log(file):
    """Validate a ``tag_logs`` row and return it with its verdict, counts and publishable frames."""
    counts = dict.fromkeys(
        ["records", "readings", "frames", "bad_values", "conflicts", "absent_tags"]
    )
    records = log_records(file["xml_text"])
    if records is None:
        return {**file, **counts, "verdict": "malformed", "published": []}
    readings = defaultdict(set)
    for time_stamp, tag, value in records:
        if tag and instant(time_stamp):
            readings[time_stamp, tag].add(value)
    time_stamps = sorted({time_stamp for time_stamp, _ in readings})
    counts = {
        "records": len(records),
        "readings": sum(map(len, readings.values())),
        "frames": len(time_stamps),
        "bad_values": sum(
            number(value) is INVALID for values in readings.values() for value in values
        ),
        "conflicts": sum(len(values) > 1 for values in readings.values()),
        "absent_tags": len(set(TAGS.values()) - {tag for _, tag in readings}),
    }
    verdict_conditions = {
        "empty": not readings,
        "bad_value": counts["bad_values"],
        "conflict": counts["conflicts"],
        "ok": True,
    }
    verdict = next(name for name, applies in verdict_conditions.items() if applies)
    published = [
        {**file, "time_stamp": time_stamp, "ts": instant(time_stamp)}
        | {
            name: number(next(iter(readings[time_stamp, tag]), None)) or 0.0
            for name, tag in TAGS.items()
        }
        for time_stamp in (time_stamps if verdict == "ok" else [])
    ]
    return {**file, **counts, "verdict": verdict, "published": published}


def read_log_frames(data_dir):
    return [
        frame
        for file in read(data_dir, "tag_logs")
        for frame in checked_log(file)["published"]
    ]


def read_message_frames(data_dir):
    """Return the frames parsed from valid messages, in arrival order."""
    frames = []
    for message in sorted(
        read(data_dir, "sensor_messages"), key=lambda row: row["message_id"]
    ):
        try:
            record = json.loads(message["payload"] or "")
        except ValueError:
            continue
        if isinstance(record, dict) and instant(record.get("TimeStamp")):
            values = {
                name: record[tag]
                for name, tag in TAGS.items()
                if is_present(record.get(tag))
            }
            frames.append({**message, "ts": instant(record["TimeStamp"]), **values})
    return frames


def read_export_frames(data_dir):
    """Return the frames parsed from valid CSV lines."""
    frames = []
    for file in read(data_dir, "history_files"):
        header, *lines = [
            line.split(",") for line in re.split(r"\r?\n", file["csv_text"] or "")
        ]
        for line_no, fields in enumerate(lines, 2):
            record = dict(reversed(list(zip(header, fields))))
            values = {name: number(record.get(tag)) for name, tag in TAGS.items()}
            if (
                len(fields) == len(header)
                and instant(record.get("TimeStamp"))
                and INVALID not in values.values()
            ):
                frames.append(
                    {
                        **file,
                        "line_no": line_no,
                        "ts": instant(record["TimeStamp"]),
                        **values,
                    }
                )
    return frames


def build_series(
    frames, order=("ts", "row_id"), channels=TRAINING_CHANNELS, gate="speed"
):
    """Return each robot's time series as a list of points. An empty ``order`` preserves input order."""
    active_frames = [
        frame for frame in frames if frame["ts"] is not None and frame.get(gate) != 0
    ]
    sorted_frames = sorted(
        active_frames, key=lambda frame: [frame[name] for name in order]
    )
    return {
        asset_id: [
            {**frame, "seq": seq, "total": total(frame, channels)}
            for seq, frame in enumerate(asset_frames, 1)
        ]
        for asset_id, asset_frames in group_by(sorted_frames, "asset_id").items()
    }


def read_history_series(data_dir):
    return build_series(read(data_dir, "sensor_history"))


def totals_of(points):
    return [point["total"] for point in points]


def build_training_blocks(series, periods=100, horizon=1):
    return [
        {
            "asset_id": asset_id,
            "block_no": start // periods,
            "x": totals_of(points[start : start + periods]),
            "y": totals_of(points[start + horizon : start + horizon + periods]),
            "labelled_ts": points[start + horizon + periods - 1]["ts"],
        }
        for asset_id, points in series.items()
        for start in range(0, len(points) - horizon - periods + 1, periods)
    ]


def validate_checkpoint(checkpoint):
    hidden_size = checkpoint["hidden"]
    features = checkpoint["features"]
    weight_lists = [checkpoint[name] for name in ("wx", "wh", "bh", "wo")]
    if min(hidden_size, checkpoint["periods"]) < 1 or list(map(len, weight_lists)) != [
        hidden_size,
        hidden_size**2,
        hidden_size,
        hidden_size,
    ]:
        return "bad_shape"
    if not all(map(is_present, sum(weight_lists, [checkpoint["bo"]]))):
        return "bad_weights"
    if not 0 < len(features) == len(set(features) & set(CHANNELS)) or checkpoint[
        "gate"
    ] not in (None, *CHANNELS):
        return "bad_inputs"
    return "usable"


def read_usable_checkpoints(data_dir):
    return [
        checkpoint
        for checkpoint in read(data_dir, "saved_models")
        if validate_checkpoint(checkpoint) == "usable"
    ]


def extract_weights(checkpoint):
    weights = {
        name: np.array(checkpoint[name], dtype=float)
        for name in ("wx", "wh", "bh", "wo", "bo")
    }
    return {**weights, "wh": weights["wh"].reshape(len(weights["wx"]), -1)}


def load_weights(data_dir, step):
    return extract_weights(group_by(read(data_dir, "saved_models"), "step")[step][0])


def _iter_hidden_states(weights, sequences):
    state = np.zeros((len(sequences), len(weights["wx"])))
    for inputs in np.transpose(sequences):
        state = np.maximum(
            0, np.outer(inputs, weights["wx"]) + state @ weights["wh"] + weights["bh"]
        )
        yield state


def outputs(weights, sequences):
    return np.column_stack(
        [
            state @ weights["wo"] + weights["bo"]
            for state in _iter_hidden_states(weights, sequences)
        ]
    )


def loss(weights, blocks):
    errors = outputs(weights, [block["x"] for block in blocks]) - [
        block["y"] for block in blocks
    ]
    return float((errors**2).sum())


def _compute_gradient(weights, inputs, labels):
    states = list(_iter_hidden_states(weights, inputs))
    gradient = {name: np.zeros_like(value) for name, value in weights.items()}
    recurrent_grad = 0.0
    for step in reversed(range(len(states))):
        output_grad = 2 * (
            states[step] @ weights["wo"] + weights["bo"] - labels[:, step]
        )
        preactivation_grad = (np.outer(output_grad, weights["wo"]) + recurrent_grad) * (
            states[step] > 0
        )
        gradient["bo"] += output_grad.sum()
        gradient["wo"] += output_grad @ states[step]
        gradient["bh"] += preactivation_grad.sum(axis=0)
        gradient["wx"] += inputs[:, step] @ preactivation_grad
        gradient["wh"] += states[step - 1].T @ preactivation_grad if step else 0.0
        recurrent_grad = preactivation_grad @ weights["wh"].T
    return gradient


def train(weights, blocks, num_steps):
    """Run ``num_steps`` Adam updates and return the final weights and loss history, including the initial loss."""
    inputs, labels = (np.array([block[name] for block in blocks]) for name in "xy")
    weights, first_moment, second_moment, losses = (
        dict(weights),
        defaultdict(float),
        defaultdict(float),
        [loss(weights, blocks)],
    )
    for step in range(1, num_steps + 1):
        for name, grad in _compute_gradient(weights, inputs, labels).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            denominator = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
            weights[name] = (
                weights[name]
                - 0.001 * first_moment[name] / (1 - 0.9**step) / denominator
            )
        losses.append(loss(weights, blocks))
    return weights, losses


def score_series(series, weights, periods=100):
    """Return every point with its sliding-window forecast and status."""
    rows = []
    for points in series.values():
        totals = totals_of(points)
        windows = [
            totals[end - periods : end] for end in range(periods, len(totals) + 1)
        ]
        forecasts = [None] * (periods - 1) + (
            outputs(weights, windows)[:, -1].tolist() if windows else []
        )
        rows += [
            {**point, "forecast": value, "status": status(value)}
            for point, value in zip(points, forecasts)
        ]
    return rows


def holdout(series, weights, horizon=1):
    """Return the last 100 points of each sufficiently long series with their forecasts."""
    rows = []
    for points in series.values():
        if len(points) >= 100 + horizon:
            inputs = totals_of(points[-100 - horizon : -horizon])
            for period_no, forecast in enumerate(
                outputs(weights, [inputs])[0].tolist()
            ):
                point = points[period_no - 100]
                evaluation = {
                    "actual": point["total"],
                    "forecast": forecast,
                    "residual": point["total"] - forecast,
                }
                rows.append(
                    {
                        **point,
                        **evaluation,
                        "period_no": period_no,
                        "naive": inputs[period_no],
                    }
                )
    return rows


def count_min_points(values, tolerance):
    """Return the minimum number of points needed for a piecewise linear approximation within ``tolerance``."""
    min_points = [1] + [math.inf] * (len(values) - 1)
    for start in range(len(values)):
        min_slope, max_slope = -math.inf, math.inf
        for end in range(start + 1, len(values)):
            dy, dx = values[end] - values[start], end - start
            if min_slope <= dy / dx <= max_slope:
                min_points[end] = min(min_points[end], min_points[start] + 1)
            min_slope = max(min_slope, (dy - tolerance) / dx)
            max_slope = min(max_slope, (dy + tolerance) / dx)
            if min_slope > max_slope:
                break
    return min_points[-1]
