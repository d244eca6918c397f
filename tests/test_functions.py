"""Edge-case and property-based tests for column expressions."""

import math
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from servocast.channels import CHANNELS, TRAINING_CHANNELS, InputConfig
from servocast.functions.alerts import (
    SAFE_BAND,
    Band,
    status_message,
    two_decimals,
    whole_number,
)
from servocast.functions.arrays import sorted_distinct, group_consecutive
from servocast.functions.times import floor_time, parse_time, utc_date
from servocast.functions.values import is_idle, is_missing_text, parse_number, row_total
from servocast.operators.execution import create_local_dataframe
from tests.support import brute_force as slow
from tests.support.builders import START_TIME, timestamp_at
from tests.support.compare import collect_rows

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def apply_column_function(spark, column_fn, data_type, values):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(F.col("value")).alias("result")))
    ]


def test_parse_time_converts_to_utc_and_truncates_to_microseconds(spark):
    cases = {
        "2024-01-01T00:00:00": START_TIME,
        "2024-01-01 00:00:00.5Z": timestamp_at(0.5),
        "2024-01-01T00:00:00.000001999": timestamp_at(1e-6),
        "2024-01-01T05:30:00+05:30": START_TIME,
        "2023-12-31T06:00:00-18:00": START_TIME,
    }
    assert apply_column_function(spark, parse_time, "string", cases) == list(
        cases.values()
    )


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    suffixes = [".", ".1234567890", "z", "+18:01", "+01:60", "+0100", " ", "\n"]
    texts = [f"2024-01-01T00:00:00{suffix}" for suffix in suffixes]
    texts += [
        "2023-02-29T00:00:00",
        "2024-01-01T23:59:60",
        "2024-1-01T00:00:00",
        "0000-01-01T00:00:00",
        None,
    ]
    assert apply_column_function(spark, parse_time, "string", texts) == [None] * len(
        texts
    )


@few_examples
@given(st.lists(st.text("0123456789.eE+- N", max_size=6), min_size=100))
def test_number_parsing_matches_reference_parser(spark, texts):
    expected = [slow.number(text) for text in texts]
    assert apply_column_function(spark, parse_number, "string", texts) == [
        None if value is slow.INVALID else value for value in expected
    ]
    assert apply_column_function(spark, is_missing_text, "string", texts) == [
        value is None for value in expected
    ]


def test_time_buckets_and_dates_use_utc_including_before_epoch(spark):
    timestamps = [
        timestamp_at(-1e-6),
        START_TIME.replace(year=1970) - timedelta(microseconds=1),
    ]
    hours = apply_column_function(
        spark, lambda ts: floor_time(ts, timedelta(hours=1)), "timestamp", timestamps
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert apply_column_function(spark, utc_date, "timestamp", timestamps) == [
        date(2023, 12, 31),
        date(1969, 12, 31),
    ]


def test_row_total_sums_left_to_right_and_skips_missing_values(spark):
    rows = [(1e16, 1.0, -1e16), (None, math.nan, 2.0), (math.inf, -math.inf, None)]
    df = create_local_dataframe(spark, rows, "`a.b[0]` double, c double, d double")
    assert [row[0] for row in df.select(row_total(df.columns)).collect()] == [
        0.0,
        2.0,
        0.0,
    ]


def test_only_zero_speed_is_idle(spark):
    speeds = [0.0, -0.0, None, math.nan, 1.0]
    assert apply_column_function(
        spark, lambda _: is_idle("value"), "double", speeds
    ) == [True, True, False, False, False]


def test_threshold_band_is_inclusive_and_alerts_on_nan(spark):
    forecasts = [-200.0, 450.0, -200.01, 450.01, math.nan, -math.inf, None]
    assert apply_column_function(spark, SAFE_BAND.status, "double", forecasts) == [
        "ok"
    ] * 2 + ["alert"] * 4 + ["warmup"]


def test_two_decimals_rounds_shortest_repr_half_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        -2.675: "-2.68",
        -0.004: "0.00",
        -0.005: "-0.01",
        1e7: "10000000.00",
        None: "null",
    }
    cases |= {math.nan: "NaN", -math.inf: "-Infinity"}
    assert apply_column_function(spark, two_decimals, "double", cases) == list(
        cases.values()
    )


def test_status_message_omits_forecast_during_warmup(spark):
    warmup_message, alert_message = apply_column_function(
        spark,
        lambda value: status_message(F.lit(7), F.lit(1.5), value),
        "double",
        [None, 500.0],
    )
    assert warmup_message == "Metric at time 7: 1.50"
    assert alert_message.splitlines()[1:] == [
        "Next timestamp aggregate metric prediction: 500.00",
        "Forecast exceeds acceptable threshold - Alert Sent!",
    ]


def test_whole_number_truncates_and_returns_null_on_overflow(spark):
    cases = {-2.7: -2, 2.7: 2, -(2.0**63): -(2**63), 2.0**63: None, math.nan: None}
    assert apply_column_function(spark, whole_number, "double", cases) == list(
        cases.values()
    )


def test_groups_distinct_array_elements_by_field(spark):
    items = [
        {"key": key, "item": item}
        for key, item in [("b", 1), (None, 2), ("a", 4), ("a", 3), ("b", 1)]
    ]
    data_type = "array<struct<key string, item int>>"
    groups, empty_result, null_result = apply_column_function(
        spark,
        lambda value: group_consecutive(sorted_distinct(value), "key"),
        data_type,
        [items, [], None],
    )
    assert [[element["item"] for element in group] for group in groups] == [
        [2],
        [3, 4],
        [1],
    ]
    assert (empty_result, null_result) == ([], None)


def test_input_config_validates_channels_and_uses_wire_order():
    assert (len(CHANNELS), len(TRAINING_CHANNELS)) == (28, 19)
    assert InputConfig(("speed", "scara_0")).features == ("scara_0", "speed")
    for features, gate in [
        ((), None),
        (("speed", "speed"), None),
        (("Speed",), None),
        (("speed",), "total"),
    ]:
        with pytest.raises(ValueError):
            InputConfig(features, gate)
    with pytest.raises(ValueError):
        Band(1.0, 0.0)
