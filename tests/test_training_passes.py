"""Tests that training passes avoid redundant computation without changing the results."""

from unittest.mock import patch

import numpy as np
import pytest

from servocast.model import network, training
from servocast.model.network import Network
from servocast.model.training import TrainingSet, TrainingState
from servocast.operators import matrices
from tests.support.settings import setting


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_packed_array_round_trip_is_bit_exact(spark, large_types):
    matrix = np.array([[0.1, -0.0, np.nan], [np.inf, 5e-324, -1e308], [1.0, 2.0, 3.0]])
    df = spark.createDataFrame([(row,) for row in matrix.tolist()], "x array<double>")
    with setting(spark, "spark.sql.execution.arrow.useLargeVarTypes", large_types):
        packed_column = (
            df.select(matrices.packed("x")).toArrow().column(0).combine_chunks()
        )
    assert matrices.unpack(packed_column).shape == matrix.shape
    assert matrices.unpack(packed_column).tobytes() == matrix.tobytes()
    assert matrices.unpack(packed_column[1:2]).tobytes() == matrix[1].tobytes()


def test_each_update_reads_packed_blocks_from_cache(spark):
    inputs, labels = np.random.default_rng(0).normal(size=(2, 1200, 5))
    rows = [
        (block_no % 3, block_no, x, y)
        for block_no, (x, y) in enumerate(zip(inputs.tolist(), labels.tolist()))
    ]
    blocks_df = spark.createDataFrame(
        rows, "asset_id long, block_no long, x array<double>, y array<double>"
    )
    initial_state = TrainingState.starting_from(Network.random(4, seed=0))
    scans = []

    def sum_vectors_spy(df, *args):
        plan_node = df.select("*")._jdf.queryExecution().optimizedPlan().nodeName()
        scans.append((plan_node, df.select("x", "y").schema.simpleString()))
        return matrices.sum_vectors(df, *args)

    with patch.object(training, "sum_vectors", sum_vectors_spy), TrainingSet(
        blocks_df
    ) as training_set:
        trained_state = training_set.fit(initial_state, updates=1)
    expected = initial_state.updated(
        initial_state.network.loss_and_gradient(inputs, labels)[1:]
    )
    assert scans == 2 * [("InMemoryRelation", "struct<x:binary,y:binary>")]
    assert trained_state.first_moment == pytest.approx(expected.first_moment, rel=1e-10)
    assert trained_state.losses[-1] == pytest.approx(
        expected.network.loss(inputs, labels), rel=1e-12
    )


def test_large_batch_gradient_is_computed_without_padding():
    model = Network.random(100, seed=2)
    inputs, labels = np.random.default_rng(0).normal(size=(2, 300, 6))
    with patch.object(
        network, "_run_awake_units", side_effect=network._run_awake_units
    ) as forward_spy:
        full_batch_result = model.loss_and_gradient(inputs, labels)
    mini_batch_sum = sum(
        map(model.loss_and_gradient, np.split(inputs, 30), np.split(labels, 30))
    )
    assert {call.args[0].shape for call in forward_spy.call_args_list} == {(102, 102)}
    assert full_batch_result == pytest.approx(mini_batch_sum, abs=1e-9)


def test_network_without_active_units_has_gradient_only_for_output_bias():
    inactive_network = Network(
        -np.ones(3), np.ones((3, 3)), np.zeros(3), np.ones(3), 0.0
    )
    assert inactive_network.loss_and_gradient(*np.ones((2, 300, 2))).tolist() == [
        600.0,
        *[0.0] * 18,
        -1200.0,
    ]
