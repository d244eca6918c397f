"""Tests for periodic checkpointing of training state."""

from unittest.mock import patch

from servocast.jobs.retrain import continue_training
from servocast.model.network import Network
from servocast.model.training import TrainingCheckpoint, TrainingSet
from tests.support.builders import make_sine_wave, series, make_tiny_model


def spy(target, method_name):
    return patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


def test_checkpointing_adds_no_extra_pass_over_blocks(spark, tmp_path):
    initial_model = make_tiny_model(Network.random(3, seed=0), periods=5)
    with spy(TrainingSet, "_sum_over_blocks") as pass_spy, spy(
        TrainingCheckpoint, "save"
    ) as save_spy:
        continue_training(
            series(spark, {1: make_sine_wave(21)}),
            initial_model,
            5,
            str(tmp_path),
            save_every=2,
        )
    saved_states = [call.args[1] for call in save_spy.call_args_list]
    assert [(state.updates, len(state.losses)) for state in saved_states] == [
        (2, 3),
        (4, 5),
        (5, 6),
    ]
    assert pass_spy.call_count == 6
