"""Tests for which channels the monitor decodes. All messages, including malformed ones, are synthetic."""

import pytest

from servocast.channels import CHANNELS, TAGS, InputConfig
from servocast.streaming.monitor import Monitor
from tests.support.builders import make_messages_df, make_tiny_model
from tests.support.compare import collect_column


@pytest.mark.parametrize(
    ("archive", "expected"), [(False, ["scara_0", "speed"]), (True, list(CHANNELS))]
)
def test_unused_channels_are_always_validated_but_decoded_only_when_archiving(
    spark, tmp_path, archive, expected
):
    payload_prefix = f'{{"TimeStamp":"2024-01-01 00:00:00","{TAGS["scara_0"]}":4,"{TAGS["scara_1"]}":'
    valid_values = ["1.5", '"text"', '{"a":[1]}']
    malformed_values = ["01", "1.", "NaN", '"\\x"', '"\t"', "[1,]"]
    batch_df = make_messages_df(
        spark,
        [f"{payload_prefix}{value}}}" for value in valid_values + malformed_values],
    )
    monitor = Monitor(spark, str(tmp_path), make_tiny_model(), archive=archive)
    frames_df = monitor.take_frames(batch_df, 0, InputConfig(("scara_0",), "speed"))
    assert [name for name in frames_df.columns if name in CHANNELS] == expected
    assert collect_column(frames_df, "scara_0") == [4.0] * len(valid_values)
    assert collect_column(monitor.quarantine.read(), "reason") == ["not_object"] * len(
        malformed_values
    )
