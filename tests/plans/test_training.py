"""Compare distributed training with a single-node reference implementation and check holdout accuracy."""

import numpy as np
import pytest

from servocast.model.network import Network
from servocast.plans import training
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows, collect_rows

# Floating-point differences caused by summation order are amplified over 100 weight updates.
TRAINED_TOLERANCE = 1e-6


def make_initial_weights(hidden_size=100):
    return slow.extract_weights(vars(Network.random(hidden_size, seed=0)))


def mean_squared_error(rows, column):
    return np.mean([(row["actual"] - row[column]) ** 2 for row in rows])


def train_and_evaluate_holdout(data_dir, hidden_size=100, horizon=1):
    series = slow.read_history_series(data_dir)
    blocks = slow.build_training_blocks(
        {asset_id: points[:-100] for asset_id, points in series.items()},
        horizon=horizon,
    )
    return slow.holdout(
        series, slow.train(make_initial_weights(hidden_size), blocks, 100)[0], horizon
    ), len(blocks)


def test_train_forecaster(spark, data_dir):
    series = slow.build_series(
        slow.read_export_frames(data_dir), order=["ts", "file_id", "line_no"]
    )
    blocks = slow.build_training_blocks(series)
    weights, losses = slow.train(make_initial_weights(), blocks, 100)
    expected = [
        {**row, "train_mse": losses[-1] / (100 * len(blocks))}
        for row in slow.holdout(series, weights)
    ]

    rows = collect_rows(training.train_forecaster(spark, data_dir))
    assert_same_rows(
        rows,
        slow.project_rows(
            expected, "asset_id", "seq", "actual", "forecast", "train_mse"
        ),
        TRAINED_TOLERANCE,
    )
    assert len(blocks) < 10 or mean_squared_error(rows, "forecast") < np.var(
        [row["actual"] for row in rows]
    )


def test_train_without_holdout(spark, data_dir):
    expected, num_blocks = train_and_evaluate_holdout(data_dir)
    rows = collect_rows(training.train_without_holdout(spark, data_dir))
    assert_same_rows(
        rows,
        slow.project_rows(expected, "asset_id", "seq", "actual", "naive", "forecast"),
        TRAINED_TOLERANCE,
    )
    assert num_blocks < 10 or mean_squared_error(rows, "forecast") < np.var(
        [row["actual"] for row in rows]
    )


def test_train_longer_horizon(spark, data_dir):
    expected, num_blocks = train_and_evaluate_holdout(data_dir, horizon=10)
    rows = collect_rows(training.train_longer_horizon(spark, data_dir))
    assert_same_rows(
        rows,
        slow.project_rows(expected, "asset_id", "seq", "actual", "naive", "forecast"),
        TRAINED_TOLERANCE,
    )
    assert num_blocks < 10 or mean_squared_error(rows, "forecast") < mean_squared_error(
        rows, "naive"
    )


def test_search_hidden_size(spark, data_dir):
    rows_by_size = {
        hidden_size: train_and_evaluate_holdout(data_dir, hidden_size)[0]
        for hidden_size in (25, 50, 100)
    }
    best_size = min(
        rows_by_size,
        key=lambda hidden_size: mean_squared_error(
            rows_by_size[hidden_size], "forecast"
        ),
    )
    expected = [
        {**row, "hidden": hidden_size, "chosen": hidden_size == best_size}
        for hidden_size, rows in rows_by_size.items()
        for row in rows
    ]
    assert_same_rows(
        training.search_hidden_size(spark, data_dir),
        slow.project_rows(
            expected, "hidden", "asset_id", "seq", "actual", "forecast", "chosen"
        ),
        TRAINED_TOLERANCE,
    )


def test_training_loss_history(spark, data_dir):
    blocks = slow.build_training_blocks(slow.read_history_series(data_dir))
    losses = slow.train(slow.load_weights(data_dir, 0), blocks, 100)[1]
    n = 100 * len(blocks)
    expected = [
        {"epoch": epoch, "n": n, "sse": losses[epoch + 1], "mse": losses[epoch + 1] / n}
        for epoch in range(0, 100, 10)
    ]
    assert_same_rows(
        training.training_loss_history(spark, data_dir), expected, TRAINED_TOLERANCE
    )


def test_resume_training(spark, data_dir):
    blocks = slow.build_training_blocks(
        slow.build_series(
            slow.read_message_frames(data_dir), order=["ts", "message_id"]
        )
    )
    losses = slow.train(slow.load_weights(data_dir, 100), blocks, 30)[1]
    n = 100 * len(blocks)
    expected = [
        {"updates": updates, "n": n, "sse": sse, "mse": sse / n}
        for updates, sse in enumerate(losses)
    ]
    assert_same_rows(
        training.resume_training(spark, data_dir), expected, TRAINED_TOLERANCE
    )


def test_train_from_archive(spark, data_dir):
    frames = slow.read_message_frames(data_dir)
    series = slow.build_series(frames, order=["ts", "message_id"])
    weights = slow.train(
        slow.load_weights(data_dir, 0), slow.build_training_blocks(series), 100
    )[0]
    expected = [
        {
            "asset_id": asset_id,
            "archived": sum(frame["asset_id"] == asset_id for frame in frames),
            "blocks": len(blocks),
            "mse": slow.loss(weights, blocks) / (100 * len(blocks)),
            "forecast": slow.outputs(
                weights, [slow.totals_of(series[asset_id][-100:])]
            )[0, -1],
        }
        for asset_id, blocks in slow.group_by(
            slow.build_training_blocks(series), "asset_id"
        ).items()
    ]
    assert_same_rows(
        training.train_from_archive(spark, data_dir), expected, TRAINED_TOLERANCE
    )


def test_train_per_asset(spark, data_dir):
    series = slow.read_history_series(data_dir)
    initial_weights = slow.load_weights(data_dir, 0)
    expected = []
    for asset_id, blocks in slow.group_by(
        slow.build_training_blocks(series), "asset_id"
    ).items():
        weights, losses = slow.train(initial_weights, blocks, 100)
        metrics = {
            "start_mse": losses[0] / (100 * len(blocks)),
            "mse": losses[-1] / (100 * len(blocks)),
        }
        forecast = slow.outputs(weights, [slow.totals_of(series[asset_id][-100:])])[
            0, -1
        ]
        expected.append(
            {
                "asset_id": asset_id,
                "blocks": len(blocks),
                **metrics,
                "forecast": forecast,
            }
        )
    assert_same_rows(
        training.train_per_asset(spark, data_dir), expected, TRAINED_TOLERANCE
    )


def test_walk_forward_retraining(spark, data_dir):
    blocks = slow.build_training_blocks(slow.read_history_series(data_dir))
    blocks.sort(
        key=lambda block: (block["labelled_ts"], block["asset_id"], block["block_no"])
    )
    folds = slow.group_by(
        [
            {**block, "fold": 4 * index // len(blocks)}
            for index, block in enumerate(blocks)
        ],
        "fold",
    )
    weights = slow.load_weights(data_dir, 0)
    train_blocks = []
    expected = []
    for fold in (1, 2, 3):
        train_blocks = train_blocks + folds[fold - 1]
        test_blocks = folds[fold]
        weights, losses = slow.train(weights, train_blocks, 50)
        metrics = {
            "train_mse": losses[-1] / (100 * len(train_blocks)),
            "test_mse": slow.loss(weights, test_blocks) / (100 * len(test_blocks)),
        }
        expected.append(
            {
                "fold": fold,
                "train_blocks": len(train_blocks),
                "test_blocks": len(test_blocks),
                **metrics,
            }
        )
    assert_same_rows(
        training.walk_forward_retraining(spark, data_dir), expected, TRAINED_TOLERANCE
    )


def test_linear_baseline(spark, any_data_dir):
    all_totals = map(slow.totals_of, slow.read_history_series(any_data_dir).values())
    examples = np.array(
        [
            totals[end - 100 : end + 1][::-1]
            for totals in all_totals
            for end in range(100, len(totals))
        ]
    )
    design_matrix = np.column_stack([np.ones(len(examples)), examples[:, 1:]])
    targets = examples[:, 0]
    ridge_system = np.vstack([design_matrix, np.eye(101)[1:]]), np.concatenate(
        [targets, np.zeros(100)]
    )
    coefficients = np.linalg.lstsq(*ridge_system, rcond=None)[0]

    rows = sorted(
        collect_rows(training.linear_baseline(spark, any_data_dir)),
        key=lambda row: row["lag_steps"],
    )
    assert [row["coefficient"] for row in rows] == pytest.approx(coefficients, abs=1e-8)
    assert {row["n"] for row in rows} == {len(examples)}
    assert rows[0]["mse"] == pytest.approx(
        np.mean((design_matrix @ coefficients - targets) ** 2), rel=1e-9
    )
