"""Check ingest plans that have no SQL equivalent against the standard library's XML and JSON parsers."""

import json

from servocast.channels import CHANNELS, TAGS
from servocast.plans import ingest, readings, streams
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows, collect_rows


def test_xml_scan(spark, any_data_dir):
    expected = [
        slow.project_row(file, "file_id", "asset_id", "file_name")
        | {"time_stamp": timestamp, "tag_name": tag, "tag_value": value}
        for file in slow.read(any_data_dir, "tag_logs")
        for timestamp, tag, value in slow.log_records(file["xml_text"]) or []
    ]
    assert_same_rows(ingest.xml_scan(spark, any_data_dir), expected)


def test_validate_log_files(spark, any_data_dir):
    validated_logs = map(slow.checked_log, slow.read(any_data_dir, "tag_logs"))
    count_columns = [
        "records",
        "readings",
        "frames",
        "bad_values",
        "conflicts",
        "absent_tags",
    ]
    expected = slow.project_rows(
        validated_logs, "file_id", "asset_id", "verdict", *count_columns
    )
    assert_same_rows(ingest.validate_log_files(spark, any_data_dir), expected)


def test_ingest_logs_to_topic(spark, any_data_dir):
    expected = slow.project_rows(
        slow.read_log_frames(any_data_dir),
        "asset_id",
        "file_name",
        "time_stamp",
        *CHANNELS
    )
    assert_same_rows(
        ingest.ingest_logs_to_topic(spark, any_data_dir), expected, tolerance=0
    )


def test_stream_ingest_logs(spark, data_dir):
    expected = [
        {
            **slow.project_row(file, "file_id", "asset_id", "file_name"),
            "rejected": file["verdict"] not in ("ok", "empty"),
            "messages": len(file["published"]),
            "first_ts": min((frame["ts"] for frame in file["published"]), default=None),
            "last_ts": max((frame["ts"] for frame in file["published"]), default=None),
            "max_total": max(
                (slow.total(frame, CHANNELS) for frame in file["published"]),
                default=None,
            ),
        }
        for file in map(slow.checked_log, slow.read(data_dir, "tag_logs"))
    ]
    assert_same_rows(streams.stream_ingest_logs(spark, data_dir), expected, tolerance=0)


def test_publish_history(spark, any_data_dir):
    series = slow.build_series(
        slow.read(any_data_dir, "sensor_history"), channels=CHANNELS, gate=None
    )
    published = collect_rows(ingest.publish_history(spark, any_data_dir))

    assert sorted((row["asset_id"], row["send_no"]) for row in published) == sorted(
        (asset_id, point["seq"])
        for asset_id, points in series.items()
        for point in points
    )
    for row in published:
        frame, payload = series[row["asset_id"]][row["send_no"] - 1], json.loads(
            row["payload"]
        )
        assert "\n" not in row["payload"]
        assert slow.instant(payload.pop("TimeStamp")) == row["ts"] == frame["ts"]
        assert payload.pop("filename") == row["file_name"] == frame["file_name"]
        assert payload == {
            tag: frame[name] if slow.is_present(frame[name]) else 0
            for name, tag in TAGS.items()
        }
        assert row["total"] == frame["total"]


def _load_valid_readings(data_dir):
    records = [
        {**row, "ts": slow.instant(row["time_stamp"])}
        for row in slow.read(data_dir, "tag_readings")
    ]
    return [record for record in records if record["ts"] and record["tag_name"]]


def test_pivot_discovered_tags(spark, any_data_dir):
    result_df = readings.pivot_discovered_tags(spark, any_data_dir)
    column_by_tag = {
        field.metadata["tag"]: field.name for field in result_df.schema.fields[3:]
    }

    frames = {}
    for reading in sorted(
        _load_valid_readings(any_data_dir), key=lambda row: row["record_no"]
    ):
        value = slow.number(reading["tag_value"])
        key = slow.project_row(reading, "asset_id", "file_id", "ts")
        if value is not slow.INVALID:
            frame = frames.setdefault(
                tuple(key.values()), key | dict.fromkeys(column_by_tag.values(), 0.0)
            )
            frame[column_by_tag[reading["tag_name"]]] = value or 0.0
    assert set(column_by_tag) == {
        reading["tag_name"] for reading in _load_valid_readings(any_data_dir)
    }
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert_same_rows(result_df, frames.values())


def test_approx_frame_counts(spark, any_data_dir):
    def is_close(estimate, exact_count):
        return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)

    readings_by_asset = slow.group_by(_load_valid_readings(any_data_dir), "asset_id")
    frame_counts = {
        asset_id: len({row["ts"] for row in asset_readings})
        for asset_id, asset_readings in readings_by_asset.items()
    }
    estimates = collect_rows(readings.approx_frame_counts(spark, any_data_dir))
    assert sorted(row["asset_id"] for row in estimates) == sorted(readings_by_asset)
    for row in estimates:
        asset_readings = readings_by_asset[row["asset_id"]]
        assert row["raw_rows"] == len(asset_readings)
        assert is_close(row["frames"], frame_counts[row["asset_id"]])
        assert is_close(
            row["cells"],
            len({(reading["ts"], reading["tag_name"]) for reading in asset_readings}),
        )
        assert is_close(row["fleet_frames"], sum(frame_counts.values()))
