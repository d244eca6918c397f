"""Tests for the network, the model store, and training and scoring on Spark."""

import math
from dataclasses import replace

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from servocast.channels import InputConfig
from servocast.jobs.retrain import train_each_asset
from servocast.model import per_asset
from servocast.model.network import Network
from servocast.model.outlook import forecast_multi_step
from servocast.model.scoring import make_approximate_forecaster, with_forecasts
from servocast.model.store import Model, ModelStore, UnusableModelError
from servocast.model.training import (
    NoTrainingBlocksError,
    TrainingDivergedError,
    TrainingSet,
    TrainingState,
)
from servocast.operators import matrices
from servocast.operators.series import training_blocks
from tests.support.builders import (
    PERSISTENCE_NETWORK,
    RECURRENT_NETWORK,
    make_sine_wave,
    history,
    series,
    make_tiny_model,
)
from tests.support.compare import assert_same_rows, collect_column


def test_outputs_match_manual_calculation():
    inputs = np.array([[4.0, 8.0, -4.0]])
    assert PERSISTENCE_NETWORK.outputs(inputs).tolist() == [[4.0, 8.0, -4.0]]
    assert RECURRENT_NETWORK.outputs(inputs).tolist() == [[2.0, 4.5, -3.25]]
    assert RECURRENT_NETWORK.forecast(inputs).tolist() == [-3.25]
    assert (
        RECURRENT_NETWORK.loss_and_gradient(inputs, np.array([[8.0, -4.0, 0.0]]))[0]
        == 118.8125
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = Network.random(4, seed=1).vector() + rng.normal(0, 0.05, 29)
    inputs, labels = rng.normal(size=(2, 130, 6))

    def compute_loss(vector):
        return ((Network.from_vector(4, vector).outputs(inputs) - labels) ** 2).sum()

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-7
        for step in 1e-7 * np.eye(len(weights))
    ]
    assert Network.from_vector(4, weights).loss_and_gradient(inputs, labels)[
        1:
    ] == pytest.approx(numerical_gradient, abs=1e-4)


def test_large_network_can_be_saved_loaded_and_used_for_scoring(spark, tmp_path):
    weights = np.zeros(2049 * 2052 + 1)
    weights[[0, -2]] = 1.0
    weights[2049 + 2048] = 0.5
    store = ModelStore(spark, str(tmp_path))
    store.save(make_tiny_model(Network.from_vector(2049, weights)))
    scored_df = with_forecasts(
        series(spark, {1: [6, 8]}),
        {"forecast": store.load(100).network.forecast},
        periods=2,
    )
    assert collect_column(scored_df.orderBy("seq"), "forecast") == [None, 3.0]


@pytest.mark.parametrize("memory", [0.5, 0.94, 1.0, -1.0])
@pytest.mark.parametrize("count", [1, 20, 21, 500])
def test_approximate_forecast_is_within_tolerance_across_recurrent_weights(
    memory, count
):
    network = Network(
        np.array([1.0]), np.array([[memory]]), np.zeros(1), np.array([0.1]), 0.0
    )
    totals = make_sine_wave(count + 99)
    totals[7::190] = 1e6
    windows = sliding_window_view(totals, 100)
    assert (
        np.abs(
            make_approximate_forecaster(network, 0.5)(windows)
            - network.forecast(windows)
        ).max()
        <= 0.5
    )


def test_nan_forecast_is_not_treated_as_warmup(spark):
    overflowing_network = Network(
        np.array([1e308, 1e308]),
        np.zeros((2, 2)),
        np.zeros(2),
        np.array([1.0, -1.0]),
        0.0,
    )
    scored_df = with_forecasts(
        series(spark, {1: [9, 9]}),
        {"forecast": overflowing_network.forecast},
        periods=2,
    )
    warmup_forecast, forecast = collect_column(scored_df.orderBy("seq"), "forecast")
    assert warmup_forecast is None
    assert math.isnan(forecast)


def test_model_round_trips_when_loaded_by_step_or_latest(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    latest_model = Model(
        20,
        Network.random(5, seed=1),
        InputConfig(("scara_0",), "speed"),
        periods=7,
        horizon=3,
    )
    for model in (
        make_tiny_model(PERSISTENCE_NETWORK, step=3),
        latest_model,
        make_tiny_model(RECURRENT_NETWORK, step=3),
    ):
        store.save(model)

    loaded_model = store.load()
    assert replace(loaded_model, network=latest_model.network) == latest_model
    assert np.array_equal(loaded_model.network.vector(), latest_model.network.vector())
    assert np.array_equal(store.load(3).network.vector(), RECURRENT_NETWORK.vector())


def test_unusable_models_are_rejected_on_save_and_load(spark, tmp_path, awkward_dir):
    store = ModelStore(spark, str(tmp_path / "models"))
    with pytest.raises(UnusableModelError, match="bad_weights"):
        store.save(make_tiny_model(replace(RECURRENT_NETWORK, bo=math.inf)))
    with pytest.raises(UnusableModelError, match="no model"):
        store.load()
    for step, reason in {300: "bad_shape", 304: "bad_inputs", 1: "absent"}.items():
        with pytest.raises(UnusableModelError, match=reason):
            ModelStore(spark, f"{awkward_dir}/saved_models.parquet").load(step)


def test_sum_vectors_merges_partial_sums_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(matrices, "FAN_IN", 2)

    def key_by_parity(batch):
        return [
            (number % 2, np.array([number, 1.0])) for number in batch["id"].to_pylist()
        ]

    sums = matrices.sum_vectors(spark.range(0, 100, numPartitions=7), 7, key_by_parity)
    assert {key: vector.tolist() for key, vector in sums.items()} == {
        0: [2450, 50],
        1: [2500, 50],
    }


def test_training_is_independent_of_input_partitioning(spark):
    blocks_df = training_blocks(
        series(spark, {1: make_sine_wave(301), 2: make_sine_wave(101, phase=7)}),
        periods=5,
    )
    results = []
    for partitioned_df in (blocks_df.coalesce(1), blocks_df.repartition(9)):
        with TrainingSet(partitioned_df) as training_set:
            results.append(
                training_set.fit(
                    TrainingState.starting_from(Network.random(4, seed=0)), updates=3
                )
            )
    assert results[0].losses == results[1].losses
    assert results[0].losses[-1] < results[0].losses[0]


def test_training_raises_on_no_blocks_or_non_finite_loss(spark):
    points_df = series(spark, {1: [1e200, -1e200, 1e200]})
    with pytest.raises(NoTrainingBlocksError):
        TrainingSet(training_blocks(points_df, periods=3))
    with TrainingSet(
        training_blocks(points_df, periods=2)
    ) as training_set, pytest.raises(TrainingDivergedError):
        training_set.fit(TrainingState.starting_from(RECURRENT_NETWORK), updates=1)


def test_distributed_training_of_large_assets_matches_single_task_training(
    spark, monkeypatch
):
    monkeypatch.setattr(per_asset, "ASSETS_PER_WAVE", 2)
    lengths = {1: 201, 2: 11, 3: 101, 4: 61}
    blocks_df = training_blocks(
        series(
            spark,
            {
                asset_id: make_sine_wave(length, asset_id)
                for asset_id, length in lengths.items()
            },
        ),
        periods=5,
    )
    initial_model = make_tiny_model(Network.random(3, seed=0), periods=5)
    distributed_df = per_asset.fit_per_asset(
        blocks_df, initial_model, updates=3, max_blocks_in_one_task=2
    )
    assert_same_rows(
        distributed_df.drop("saved_at"),
        per_asset.fit_per_asset(blocks_df, initial_model, updates=3).drop("saved_at"),
    )


@pytest.mark.parametrize("blocks_in_one_task", [1, 400])
def test_diverging_asset_does_not_affect_other_assets(
    spark, tmp_path, monkeypatch, blocks_in_one_task
):
    monkeypatch.setattr(per_asset, "_NEVER_ONE_TASK", blocks_in_one_task)
    initial_model = make_tiny_model(Network.random(3, seed=0), periods=5)
    valid_totals = {1: make_sine_wave(21)}
    baseline_df = train_each_asset(
        series(spark, valid_totals), initial_model, 2, str(tmp_path / "alone")
    )
    combined_df = train_each_asset(
        series(spark, {**valid_totals, 2: [1e200, *make_sine_wave(20)]}),
        initial_model,
        2,
        str(tmp_path / "both"),
    )
    assert_same_rows(combined_df.filter("asset_id = 1"), baseline_df)
    assert not math.isfinite(combined_df.filter("asset_id = 2").first().mse)
    assert_same_rows(
        *(
            ModelStore(spark, str(tmp_path / name)).newest_per_asset(initial_model)
            for name in ("both", "alone")
        )
    )


def test_multi_step_forecast_rejects_horizon_greater_than_one(spark):
    with pytest.raises(UnusableModelError, match="horizon"):
        forecast_multi_step(
            history(spark, []), replace(make_tiny_model(), horizon=10), steps=2
        )
