"""Generate a small edge-case dataset. All rows, including the corrupt ones, are synthetic.

The data is skewed: one robot has most of the frames, enough to span several slices and chunks,
including a long run of identical timestamps. The others have series lengths around the window size.
"""

import json
import math
import random
from datetime import timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from servocast.channels import CHANNELS, TAG_PREFIX, TAGS, WIRE_INPUTS, InputConfig
from servocast.model.network import Network
from servocast.model.store import Model
from servocast.sources.catalog import SCHEMAS
from tests.support.builders import SPEED_TAG, timestamp_at, make_xml_log

SKEWED_ASSET_ID = 5_000_000_007
SERIES_LENGTHS = {-3: 1, 0: 99, 1: 100, 2: 101, 3: 110, 4: 201}

INVALID_TIMESTAMPS = [
    None,
    "",
    "no clock",
    "2024-02-30T00:00:00Z",
    "2024-01-01T24:00:00",
    "2024-01-01",
    " 2024-01-01T00:00:00",
]
MISSING_VALUES = [None, "", "  ", "NaN"]
INVALID_VALUES = ["Bad Quality", "0x1F", "1e999", "Infinity", "nan", "1.5d", "٣", "\t1"]
UNLISTED_TAGS = [
    f"{TAG_PREFIX}Speed",
    f"{SPEED_TAG} ",
    f"{TAG_PREFIX}Pick&Place.Lüfter[°C]",
    "ts",
]
FILE_NAMES = ["log.xml", "log.xml", "log.xml", None, "", ' Prüflauf, "1" ', "a\\b\nc"]

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(data_dir, table_name, rows):
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / f"{table_name}.parquet"
    )


def _generate_channel_values(rng, position):
    """Return one frame of noisy periodic channel values, with occasional torque spikes."""
    wave = math.sin(2 * math.pi * position / 25)
    values = {
        name: round(4 + (3 + index % 5) * wave + rng.gauss(0, 0.3), 2)
        for index, name in enumerate(CHANNELS)
    }
    values["j3_torque_command"] += {11: 600.0, 13: -600.0}.get(position // 8 % 16, 0.0)
    return {**values, "speed": 20.0, "scan_time_average": 0.1}


def _format_timestamp_randomly(rng, seconds):
    ts = timestamp_at(seconds)
    naive_ts = ts.replace(tzinfo=None)
    variants = [
        naive_ts.isoformat(" "),
        naive_ts.isoformat(timespec="microseconds") + "789Z",
        ts.astimezone(timezone(timedelta(hours=-5, minutes=-30))).isoformat(),
    ]
    return rng.choice(variants)


def _generate_sensor_history(rng):
    frames = []
    for position in range(2500):
        seconds = (
            900.0
            if 1000 <= position < 1700
            else position * 0.1 + position // 300 * 40_000
        )
        values = _generate_channel_values(rng, position)
        if position % 97 < 4:
            values["speed"] = rng.choice([0.0, -0.0])
        if position % 31 == 0:
            values[rng.choice(CHANNELS)] = rng.choice(
                [None, math.nan, math.inf, -math.inf]
            )
        frames.append(
            (
                SKEWED_ASSET_ID,
                None if position % 211 == 5 else timestamp_at(seconds),
                values,
            )
        )
    for asset_id, length in SERIES_LENGTHS.items():
        frames += [
            (
                asset_id,
                timestamp_at(2 * position),
                _generate_channel_values(rng, position),
            )
            for position in range(length)
        ]
    frames += [
        (6, None, _generate_channel_values(rng, 0)),
        (7, timestamp_at(0), {**_generate_channel_values(rng, 0), "speed": 0.0}),
    ]
    frames += [
        (8, timestamp_at(position), dict.fromkeys(CHANNELS)) for position in range(5)
    ]
    frames += [frames.pop(position) for position in (2300, 2299, 40)] + frames[700:702]
    return [
        (
            3 * index + 10**12,
            asset_id,
            ts,
            rng.choice(FILE_NAMES),
            *[values[name] for name in CHANNELS],
        )
        for index, (asset_id, ts, values) in enumerate(frames)
    ]


def _generate_sensor_messages(rng):
    messages = []
    for position in range(700):
        asset_id = SKEWED_ASSET_ID if position % 4 else rng.choice([1, 1, 1, 99])
        delay = rng.choice([0] * 20 + [1, 9, 10, 11, 12, 130, 90_000])
        values = {
            TAGS[name]: value
            for name, value in _generate_channel_values(rng, position).items()
        }
        if position % 13 == 0:
            values[rng.choice([SPEED_TAG, *values])] = rng.choice(
                [None, "7", "Bad Quality", True, [1], {"a": 1}, 3]
            )
        if position % 50 < 2:
            values[SPEED_TAG] = rng.choice([0, -0.0])
        if position % 41 == 0:
            values |= {"trace": {"filename": 1}, UNLISTED_TAGS[0]: 5}
        file_name = rng.choice([*FILE_NAMES, 7])
        time_stamp = _format_timestamp_randomly(
            rng, position + position // 170 * 59 - delay
        )
        messages.append(
            (
                asset_id,
                json.dumps({"filename": file_name, "TimeStamp": time_stamp, **values}),
            )
        )
        if position % 29 == 0:
            asset_id, duplicate = rng.choice([messages[-1], rng.choice(messages)])
            messages.append(
                (
                    asset_id,
                    rng.choice([duplicate, f'{duplicate[:-1]}, "{SPEED_TAG}": "?"}}']),
                )
            )
    valid_json = messages[0][1]
    corrupt_payloads = [
        None,
        "",
        " ",
        "null",
        "42",
        "[]",
        "{}",
        f"[{valid_json}]",
        valid_json[:-9],
        valid_json + "x",
        valid_json + valid_json,
    ]
    for payload in corrupt_payloads + [
        json.dumps({"TimeStamp": ts, SPEED_TAG: 1}) for ts in [*INVALID_TIMESTAMPS, 5]
    ]:
        messages.insert(rng.randrange(len(messages)), (rng.choice([1, 77]), payload))
    return [
        (7 * index - 100, asset_id, timestamp_at(index), payload)
        for index, (asset_id, payload) in enumerate(messages)
    ]


def _generate_tag_records(rng, time_offsets, dirty):
    records = []
    for offset in time_offsets:
        time_stamp = _format_timestamp_randomly(rng, offset)
        for name, value in rng.sample(
            sorted(_generate_channel_values(rng, offset).items()), 25
        ):
            variants = [str(value)] * 20 + [
                f" {value} ",
                f"{value:+E}",
                rng.choice(MISSING_VALUES),
            ]
            records.append((time_stamp, TAGS[name], rng.choice(variants)))
        records += [
            rng.choice(records),
            (time_stamp, rng.choice([*UNLISTED_TAGS, "", None]), "1"),
        ]
        records.append(
            (rng.choice(INVALID_TIMESTAMPS), SPEED_TAG, rng.choice(INVALID_VALUES))
        )
        if dirty:
            for value in rng.choice(
                [["1", "1.0"], [None, ""], [rng.choice(INVALID_VALUES)]]
            ):
                records.append(
                    (time_stamp, rng.choice([SPEED_TAG, UNLISTED_TAGS[0]]), value)
                )
    records += [
        (
            _format_timestamp_randomly(rng, time_offsets[0]),
            TAGS["scara_0"] if dirty else "extra",
            "2",
        ),
        (None, None, None),
    ]
    rng.shuffle(records)
    return records


def _generate_tag_readings(rng):
    offsets_per_file = [
        range(6),
        range(5, 12),
        range(6),
        range(2, 4),
        range(3, 9),
        range(3, 9),
        range(14),
    ]
    offsets_per_file += [[0, 20], [30]]
    rows = [
        (100 * asset_id + file_no, record_no, asset_id, *record)
        for asset_id in (1, 2)
        for file_no, time_offsets in enumerate(offsets_per_file[asset_id - 1 :])
        for record_no, record in enumerate(
            _generate_tag_records(rng, time_offsets, dirty=True), 1
        )
    ]
    rows += [
        (900, 1, 3, timestamp_at(0).isoformat(), UNLISTED_TAGS[1], "4"),
        (901, 1, 4, None, SPEED_TAG, "4"),
    ]
    return rows + rng.sample(rows, 30)


def _generate_tag_logs(rng):
    def make_log(time_offsets, dirty=False):
        return make_xml_log(
            *[
                (*record, rng.choice(["Row", "Sample"]))
                for record in _generate_tag_records(rng, time_offsets, dirty)
            ]
        )

    valid_logs = [make_log(range(start, start + 31)) for start in (60, 0, 30, 90)]
    documents = [
        *valid_logs,
        '<?xml version="1.0" encoding="utf-8"?>\n'
        + valid_logs[0].replace("<Row>", '<Row a="1"><TagValue>x</TagValue>', 1),
        valid_logs[1].replace("</Row>", "<Quality>bad</Quality></Row>")
        + "\n<!-- end -->",
        *[make_log(range(2), dirty=True) for _ in range(8)],
        *[
            None,
            "",
            "<Log/>",
            "<Log><Row/></Log>",
            valid_logs[2][:-7],
            valid_logs[2] + "x",
            valid_logs[2] + valid_logs[2],
        ],
    ]
    rows = [
        (
            10 + file_no,
            SKEWED_ASSET_ID,
            f"Prüflauf, {file_no % 5}.xml",
            timestamp_at(file_no),
            text,
        )
        for file_no, text in enumerate(documents)
    ]
    return [
        *rows,
        (
            5,
            1,
            "only unlisted.xml",
            timestamp_at(0),
            make_xml_log((timestamp_at(0).isoformat(), UNLISTED_TAGS[2], "1")),
        ),
    ]


def _generate_history_files(rng):
    rows = []
    for file_no in range(8):
        header = rng.sample(["TimeStamp", *TAGS.values(), UNLISTED_TAGS[0]], 30)[
            file_no == 3 :
        ] + [SPEED_TAG]
        lines = [",".join(header)]
        for position in range(150 * file_no, 150 * file_no + 160):
            values = {
                TAGS[name]: str(value)
                for name, value in _generate_channel_values(rng, position).items()
            }
            values |= {
                "TimeStamp": _format_timestamp_randomly(rng, position * 0.1),
                SPEED_TAG: "0" if position % 60 == 0 else " 20",
            }
            if position % 37 == 0:
                values[rng.choice(header)] = rng.choice(
                    MISSING_VALUES[1:] + INVALID_VALUES
                )
            lines.append(
                ",".join(
                    [values.get(name, "text") for name in header[:-1]]
                    + ["second speed"]
                )
            )
        lines[50:50] = ["", lines[0], lines[9], lines[10] + ",", lines[11][:40]]
        text = ("\r\n" if file_no % 2 else "\n").join(lines) + "\n" * (file_no % 3)
        rows.append(
            (
                20 - file_no,
                SKEWED_ASSET_ID if file_no < 7 else 1,
                "export.csv",
                timestamp_at(file_no),
                text,
            )
        )
    edge_cases = [
        None,
        "",
        "TimeStamp",
        f"{SPEED_TAG}\n1",
        f"TimeStamp\n{timestamp_at(0).isoformat()}",
        "\n1",
    ]
    return rows + [
        (30 + file_no, 2, "odd.csv", timestamp_at(0), text)
        for file_no, text in enumerate(edge_cases)
    ]


def _generate_monitor_log(rng):
    rows = []
    for run_id, (asset_id, length) in enumerate(
        [(SKEWED_ASSET_ID, 4400), (SKEWED_ASSET_ID, 150), *[(a, 240) for a in range(7)]]
    ):
        totals = [
            round(sum(_generate_channel_values(rng, position).values()), 3)
            for position in range(length + 2)
        ]
        for seq in range(1, length + 1):
            predicted = (
                None
                if seq < 100
                else round(totals[seq + rng.choice([0, 1])] + rng.gauss(0, 9), 3)
            )
            if 1500 < seq < 3200:
                predicted = 451.0 + seq % 2
            elif seq >= 100 and rng.random() < 0.06:
                predicted = rng.choice(
                    [None, math.nan, math.inf, -math.inf, -200.0, 450.0, -0.004, 1.005]
                )
            metric = rng.choice([totals[seq]] * 60 + [None, math.nan, math.inf, -2.7])
            ts = None if rng.random() < 0.02 else timestamp_at(seq * 260)
            if 1500 < seq < 3200 or rng.random() > 0.02:
                rows.append((run_id, seq, asset_id, ts, metric, predicted))
    return [*rows, *rng.sample(rows, 200), (99, 1, 50, None, 1e19, None)]


def _generate_network(hidden_size, seed):
    """Build a random network whose first two units pass the input through, so its forecasts track the totals."""
    network = Network.random(hidden_size, seed)
    wx, wo = network.wx.copy(), 0.05 * network.wo
    wx[:2], wo[:2] = [1.0, -1.0], [0.9, -0.9]
    return Network(wx, 0.3 * network.wh, np.full(hidden_size, 0.1), wo, 0.5)


def write_models(data_dir):
    models = [Model(step, _generate_network(6, seed=step)) for step in (0, 100, 200)]
    models += [
        Model(
            150,
            _generate_network(3, 1),
            InputConfig(("speed", "scara_0"), "scara_1"),
            periods=5000,
        )
    ]
    models += [Model(210, _generate_network(4, 2), WIRE_INPUTS, periods=7)]
    checkpoints = pa.concat_tables(model.to_arrow() for model in models).drop_columns(
        "horizon"
    )
    invalid_overrides = [
        {"wo": []},
        {"hidden": 0},
        {"bo": math.nan},
        {"bh": [None] * 6},
    ]
    invalid_overrides += [{"gate": "Speed"}, {"features": ["speed"] * 2}]
    valid_rows = checkpoints.to_pylist()
    invalid_rows = [
        {**valid_rows[0], "step": step, **override}
        for step, override in enumerate(invalid_overrides, 300)
    ]
    pq.write_table(
        pa.Table.from_pylist(valid_rows + invalid_rows, checkpoints.schema),
        data_dir / "saved_models.parquet",
    )


def write_edge_case_dataset(data_dir):
    builders = {
        "sensor_history": _generate_sensor_history,
        "sensor_messages": _generate_sensor_messages,
        "tag_readings": _generate_tag_readings,
        "tag_logs": _generate_tag_logs,
        "history_files": _generate_history_files,
        "monitor_log": _generate_monitor_log,
    }
    for table_name, build_rows in builders.items():
        rng = random.Random(table_name)
        rows = build_rows(rng)
        write_table(data_dir, table_name, rng.sample(rows, len(rows)))
    write_models(data_dir)
    return str(data_dir)
