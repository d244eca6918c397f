"""Edge-case tests for the series and tag reading operators, using small inputs."""

import random
from collections import Counter

import numpy as np
import pytest

from servocast.channels import CHANNELS, TAG_PREFIX, WIRE_INPUTS
from servocast.operators import redeliveries
from servocast.operators.correlation import correlate_channels
from servocast.operators.execution import create_local_dataframe
from servocast.operators.pivot import build_column_names, pivot_all_tags
from servocast.operators.redeliveries import find_redeliveries
from servocast.operators.series import (
    holdout_examples,
    get_latest_points,
    sliding_windows,
    training_blocks,
)
from servocast.operators.thinning import downsample_series
from servocast.sources.catalog import CHANNEL_COLUMNS
from tests.support import brute_force as slow
from tests.support.builders import SPEED_TAG, timestamp_at, history, series, table
from tests.support.compare import collect_column, collect_rows
from tests.support.settings import setting


@pytest.fixture(scope="module")
def counting(spark):
    """Return a series DataFrame in which asset n has the totals 1 to n."""
    return series(spark, {length: range(1, length + 1) for length in (2, 3, 6, 8)})


@pytest.mark.parametrize(
    ("horizon", "expected"),
    [
        (
            1,
            [
                (6, [1, 2, 3], [2, 3, 4]),
                (8, [1, 2, 3], [2, 3, 4]),
                (8, [4, 5, 6], [5, 6, 7]),
            ],
        ),
        (
            2,
            [
                (6, [1, 2, 3], [3, 4, 5]),
                (8, [1, 2, 3], [3, 4, 5]),
                (8, [4, 5, 6], [6, 7, 8]),
            ],
        ),
        (5, [(8, [1, 2, 3], [6, 7, 8])]),
    ],
)
def test_training_blocks_are_complete_with_labels_offset_by_horizon(
    counting, horizon, expected
):
    assert (
        sorted(
            training_blocks(counting, 3, horizon).select("asset_id", "x", "y").collect()
        )
        == expected
    )


def test_holdout_uses_end_of_each_series_and_skips_short_series(counting):
    holdout_df = holdout_examples(counting, periods=3, horizon=2).select(
        "asset_id", "x", "y"
    )
    assert sorted(holdout_df.collect()) == [
        (6, [2, 3, 4], [4, 5, 6]),
        (8, [4, 5, 6], [6, 7, 8]),
    ]


def test_sliding_windows_excludes_partial_windows(counting):
    windows_df = sliding_windows(counting, periods=3).select(
        "asset_id", "seq", "totals"
    )
    expected = [
        (length, end, [end - 2, end - 1, end])
        for length in (3, 6, 8)
        for end in range(3, length + 1)
    ]
    assert sorted(windows_df.collect()) == expected


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_latest_points_match_with_and_without_window_group_limit(spark, threshold):
    frames_df = history(
        spark, [(1, 9 - n, float(n)) for n in range(10)] + [(2, 0, 5.0)]
    )
    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", threshold):
        latest_points = (
            get_latest_points(frames_df, 2, WIRE_INPUTS)
            .select("asset_id", "seq", "last_seq", "total")
            .collect()
        )
    assert sorted(latest_points) == [(1, 9, 10, 1.0), (1, 10, 10, 0.0), (2, 1, 1, 5.0)]


@pytest.mark.parametrize("share_with_own_moment", [0.0, 0.5])
def test_find_redeliveries_matches_pairwise_comparison(spark, share_with_own_moment):
    rng = random.Random(3)
    times_by_file = {}
    for file_id in range(300):
        times = {rng.randrange(file_id // 3 + 4) for _ in range(rng.randint(1, 6))} | (
            {0} if file_id % 3 else set()
        )
        times_by_file[file_id] = rng.choice(
            [times, times, times_by_file.get(rng.randrange(file_id + 1), times)]
        )
    for file_id in rng.sample(
        sorted(times_by_file), int(share_with_own_moment * len(times_by_file))
    ):
        times_by_file[file_id] = times_by_file[file_id] | {1000 + file_id}

    expected = []
    for file_id, times in times_by_file.items():
        overlap_counts = Counter(
            {
                earlier_id: len(times & times_by_file[earlier_id])
                for earlier_id in range(file_id)
            }
        )
        seen_times = times & set().union(
            *(times_by_file[earlier_id] for earlier_id in range(file_id))
        )
        if seen_times:
            expected.append(
                (
                    1,
                    file_id,
                    len(times),
                    len(seen_times),
                    overlap_counts.most_common(1)[0][0],
                    seen_times == times,
                )
            )
    records = [
        (file_id, n, 1, timestamp_at(n).isoformat(), SPEED_TAG, "1")
        for file_id, times in times_by_file.items()
        for n in times
    ]
    assert (
        sorted(find_redeliveries(table(spark, "tag_readings", records)).collect())
        == expected
    )


def test_find_redeliveries_avoids_quadratic_join_on_skewed_timestamps(
    spark, monkeypatch
):
    candidate_dfs = []
    find_candidates = redeliveries._nominations
    monkeypatch.setattr(
        redeliveries,
        "_nominations",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[-1],
    )
    times_by_file = {
        file_id: [file_id, file_id + 1, *([-1, -2] if file_id % 2 else [])]
        for file_id in range(2000)
    }
    records = [
        (file_id, n, 1, timestamp_at(n).isoformat(), SPEED_TAG, "1")
        for file_id, times in times_by_file.items()
        for n in times
    ]
    actual = (
        find_redeliveries(table(spark, "tag_readings", records))
        .select("file_id", "original_file_id")
        .collect()
    )
    assert dict(actual) == {
        file_id: 1 if file_id % 2 and file_id > 1 else file_id - 1
        for file_id in range(1, 2000)
    }
    assert candidate_dfs[0].count() <= len(records)


def test_many_tags_are_pivoted_with_single_aggregate(spark):
    records = [
        (1, n, 1, timestamp_at(n % 2).isoformat(), f"tag {n % 301:03}", str(n))
        for n in range(400)
    ]
    frames_df = pivot_all_tags(table(spark, "tag_readings", records))
    latest_values = {(n % 2, n % 301): n for n in range(400)}
    assert [row[3:] for row in frames_df.orderBy("ts").collect()] == [
        tuple(latest_values.get((ts, tag), 0) for tag in range(301)) for ts in (0, 1)
    ]
    assert frames_df.schema[-1].metadata == {"tag": "tag 300"}
    assert (
        frames_df._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 1
    )


def test_tags_that_differ_only_in_case_get_distinct_columns():
    names = build_column_names(
        [f"{TAG_PREFIX}Speed", f"{SPEED_TAG} ", SPEED_TAG, "speed 2"]
    )
    assert list(names.values()) == [
        "speed",
        "tag_speed",
        "tag_speed_2",
        "tag_speed_2_2",
    ]


def test_pivot_raises_when_tag_count_exceeds_limit(spark):
    readings_df = table(
        spark,
        "tag_readings",
        [(1, n, 1, timestamp_at(0).isoformat(), f"tag {n}", "1") for n in range(3)],
    )
    with setting(spark, "spark.sql.pivotMaxValues", "2"), pytest.raises(
        ValueError, match="distinct tags"
    ):
        pivot_all_tags(readings_df)


def test_correlation_is_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(0)
    values = 1e8 + rng.normal(size=(300, len(CHANNELS)))
    values[:, 1] = values[:, 0] + rng.normal(size=300)
    values[:100, 2], values[100:, 3] = 0.1, np.nan
    pairs_df = correlate_channels(
        create_local_dataframe(spark, values.tolist(), CHANNEL_COLUMNS).repartition(5)
    )
    stats_by_pair = {
        (row["channel_a"], row["channel_b"]): (row["n"], row["correlation"])
        for row in collect_rows(pairs_df)
    }

    assert stats_by_pair[CHANNELS[:2]] == (
        300,
        pytest.approx(np.corrcoef(values[:, :2].T)[0, 1], abs=1e-7),
    )
    assert stats_by_pair[CHANNELS[2:4]] == (100, None)


def test_downsampling_keeps_minimum_points_per_chunk(spark):
    rng = np.random.default_rng(0)
    totals = {
        1: np.cumsum(rng.normal(0, 25, 400)),
        2: rng.uniform(-39, 39, 400),
        3: np.arange(400.0),
        4: [5.0],
    }
    point_counts = Counter(
        collect_column(downsample_series(series(spark, totals), 40.0), "asset_id")
    )
    assert point_counts == {
        asset_id: slow.count_min_points(values, 40.0)
        for asset_id, values in totals.items()
    }


def make_zigzag_series(length, *baseline_indices):
    totals = 100 + 35.0 * (-1) ** np.arange(length)
    totals[list(baseline_indices)] = 100
    return totals


def downsample_and_count(spark, totals, **options):
    """Downsample, assert that interpolation error is within tolerance, and return the point count per asset."""
    points_by_asset = slow.group_by(
        collect_rows(downsample_series(series(spark, totals), 40.0, **options)),
        "asset_id",
    )
    for asset_id, values in totals.items():
        indices = sorted(row["seq"] - 1 for row in points_by_asset[asset_id])
        assert (indices[0], indices[-1], len(set(indices))) == (
            0,
            len(values) - 1,
            len(indices),
        )
        assert (
            np.abs(
                np.interp(range(len(values)), indices, values[indices]) - values
            ).max()
            <= 40 + 1e-6
        )
    return {asset_id: len(rows) for asset_id, rows in points_by_asset.items()}


def test_downsampled_segment_can_span_multiple_chunks(spark):
    assert downsample_and_count(
        spark, {1: make_zigzag_series(30_000, 0, -1), 2: np.arange(4097.0)}
    ) == {1: 2, 2: 2}


def test_multi_level_downsampling_keeps_at_most_twice_minimum_points(spark):
    rng = np.random.default_rng(0)
    totals = {
        1: np.concatenate(
            [
                [900, -900] * 3,
                make_zigzag_series(1500, 0, -1) + np.arange(1500),
                [900],
                make_zigzag_series(700, 2, 333, -3),
            ]
        ),
        2: make_zigzag_series(2000, *range(3, 2000, 77)),
        3: np.concatenate(
            [
                rng.uniform(70, 130, 300),
                make_zigzag_series(1200),
                rng.uniform(70, 130, 101),
            ]
        ),
        4: np.cumsum(rng.normal(0, 25, 1601)),
        5: rng.uniform(-39, 39, 1500),
        6: np.linspace(-30, 30, 1700) ** 2,
    }
    for asset_id, count in downsample_and_count(spark, totals, chunk_rows=100).items():
        assert count <= 2 * slow.count_min_points(
            totals[asset_id].tolist(), 40.0
        ), asset_id
