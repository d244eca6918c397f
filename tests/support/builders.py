"""Helpers for building test inputs. All telemetry here, valid or corrupt, is synthetic."""

import json
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import escape

import numpy as np

from servocast.channels import CHANNELS, TAGS, WIRE_INPUTS
from servocast.model.network import Network
from servocast.model.store import Model
from servocast.operators.execution import create_local_dataframe
from servocast.operators.ordering import number_rows
from servocast.sources.catalog import SCHEMAS

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
SPEED_TAG = TAGS["speed"]
POSITION_TAG = TAGS["j1_actual_position"]

# Persistence forecast: the output equals the input.
PERSISTENCE_NETWORK = Network(
    np.array([1.0, -1.0]), np.zeros((2, 2)), np.zeros(2), np.array([1.0, -1.0]), 0.0
)
# Maps the input sequence 4, 8, -4 to 2, 4.5, -3.25.
RECURRENT_NETWORK = Network(
    np.array([0.5, -0.25]),
    np.array([[0.25, 0.5], [-0.125, 0.5]]),
    np.zeros(2),
    np.array([1.0, -1.0]),
    0.0,
)


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_tiny_model(
    network=PERSISTENCE_NETWORK, periods=3, inputs=WIRE_INPUTS, step=100
):
    return Model(step, network, inputs, periods)


def make_payload(seconds, speed=1.0, file_name="log.xml", **channels):
    values = {TAGS[name]: value for name, value in {"speed": speed, **channels}.items()}
    return json.dumps(
        {
            "filename": file_name,
            "TimeStamp": timestamp_at(seconds).isoformat(),
            **values,
        }
    )


def make_xml_record(time_stamp, tag_name, tag_value, element="Row"):
    fields = {"TimeStamp": time_stamp, "TagName": tag_name, "TagValue": tag_value}
    fields_xml = "".join(
        f"<{name}>{escape(text)}</{name}>"
        for name, text in fields.items()
        if text is not None
    )
    return f"<{element}>{fields_xml}</{element}>"


def make_xml_log(*records):
    return (
        "<Log>\n"
        + "\n".join(make_xml_record(*record) for record in records)
        + "\n</Log>"
    )


def table(spark, table_name, rows):
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def make_files_df(spark, table_name, contents, first_id=1):
    """Build a ``tag_logs`` or ``history_files`` DataFrame for a single robot."""
    rows = [
        (file_id, 1, f"file_{file_id}", START_TIME, text)
        for file_id, text in enumerate(contents, first_id)
    ]
    return table(spark, table_name, rows)


def make_messages_df(spark, payloads, first_id=1, asset_id=1):
    rows = [
        (message_id, asset_id, START_TIME, payload)
        for message_id, payload in enumerate(payloads, first_id)
    ]
    return table(spark, "sensor_messages", rows)


def history(spark, frames):
    """Build a ``sensor_history`` DataFrame from ``(asset_id, seconds, speed)`` tuples; other channels are null."""
    nulls = [None] * (len(CHANNELS) - 1)
    rows = [
        (row_id, asset_id, timestamp_at(seconds), None, *nulls, speed)
        for row_id, (asset_id, seconds, speed) in enumerate(frames)
    ]
    return table(spark, "sensor_history", rows)


def series(spark, totals_by_asset):
    rows = [
        (asset_id, timestamp_at(position), float(total))
        for asset_id, totals in totals_by_asset.items()
        for position, total in enumerate(totals)
    ]
    return number_rows(
        create_local_dataframe(
            spark, rows, "asset_id long, ts timestamp, total double"
        ),
        ["asset_id"],
        ["ts"],
    )


def make_sine_wave(length, phase=0):
    return 100 + 50 * np.sin(2 * np.pi * (np.arange(length) + phase) / 25)
