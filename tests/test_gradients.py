"""Tests that the sparse backpropagation optimizations produce exact gradients."""

import numpy as np
import pytest

from servocast.model.network import (
    Network,
    _backpropagate,
    _backpropagate_sparse,
    _run_awake_units,
    _run_forward,
)


def test_forward_pass_excludes_inactive_units_from_states():
    wx = np.where(np.arange(100) < 10, 1.0, -1.0)
    cell = Network(wx, np.zeros((100, 100)), np.zeros(100), np.ones(100), 0.5)._cell()
    states, outputs, _ = _run_forward(
        cell, np.array([[1.0, -1.0, 2.0]]), np.empty(4 * len(cell))
    )
    assert [state.shape[1] for state in states] == [8, 16, 104, 16]
    assert outputs.ravel().tolist() == [0.5, 10.5, 90.5, 20.5]


@pytest.mark.parametrize("hidden", [6, 25, 100])
@pytest.mark.parametrize("count", [1, 20, 300])
def test_gradient_matches_finite_differences_in_random_directions(hidden, count):
    rng = np.random.default_rng(0)
    weights = Network.random(hidden, seed=1).vector()
    weights += rng.normal(0, 0.02, len(weights))
    inputs, labels = rng.normal(2.0, 1.0, size=(2, count, 7))

    def compute_loss(vector):
        return Network.from_vector(hidden, vector).loss(inputs, labels)

    loss_and_gradient = Network.from_vector(hidden, weights).loss_and_gradient(
        inputs, labels
    )
    steps = rng.normal(0, 1e-9, size=(4, len(weights)))
    assert loss_and_gradient[0] == pytest.approx(compute_loss(weights), rel=1e-12)
    loss_deltas = [
        compute_loss(weights + step) - compute_loss(weights - step) for step in steps
    ]
    assert 2 * steps @ loss_and_gradient[1:] == pytest.approx(loss_deltas, rel=1e-4)


def test_sparse_gradient_matches_dense_for_small_batches():
    network = Network.random(100, seed=2)
    inputs, labels = np.random.default_rng(0).normal(size=(2, 5, 100))
    loss, gradient = _backpropagate(network._cell(), inputs, labels)
    sparse_loss, sparse_gradient = network._backpropagate_sparsely(inputs, labels)
    assert loss == pytest.approx(sparse_loss, rel=1e-12)
    assert gradient == pytest.approx(sparse_gradient, abs=1e-9)


def test_sparse_forward_pass_keeps_only_active_units_when_non_contiguous():
    wx = np.where(np.arange(100) % 10 == 0, 1.0, -1.0)
    cell = Network(wx, np.zeros((100, 100)), np.zeros(100), np.ones(100), 0.5)._cell()
    steps, outputs = _run_awake_units(
        cell, np.array([[1.0, -1.0, 2.0]]), np.empty(4 * len(cell))
    )
    assert [len(state) for _, state in steps] == [2, 12, 92, 12]
    assert outputs.ravel().tolist() == [0.5, 10.5, 90.5, 20.5]


@pytest.mark.parametrize("count", [248, 249, 600])
def test_sparse_gradient_matches_dense_for_large_batches(count):
    cell = Network.random(100, seed=2)._cell()
    inputs, labels = np.random.default_rng(0).normal(3.0, 1.0, size=(2, count, 12))
    loss, gradient = _backpropagate(cell, inputs, labels)
    sparse_loss, sparse_gradient = _backpropagate_sparse(cell, inputs, labels)
    assert sparse_loss == pytest.approx(loss, rel=1e-12)
    assert sparse_gradient == pytest.approx(gradient, abs=1e-9)


def test_nan_unit_is_not_treated_as_inactive():
    network = Network(
        np.array([1.0, np.nan]), np.zeros((2, 2)), np.zeros(2), np.ones(2), 0.0
    )
    assert np.isnan(network.loss_and_gradient(*np.ones((2, 300, 3)))[0])
