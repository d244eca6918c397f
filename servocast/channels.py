"""Definitions of a robot's 28 sensor channels and the forecaster's input configuration."""

from __future__ import annotations

from dataclasses import dataclass

# Tag naming scheme used by the robot controller.
TAG_PREFIX = "::[scararobot]"
JOINTS = (1, 2, 3, 6)
JOINT_MEASURES = {
    "actual_position": "ActualPosition",
    "position_command": "PositionCommand",
    "position_error": "PositionError",
    "torque_command": "TorqueCommand",
    "torque_feedback": "TorqueFeedback",
}
COORDINATE_SYSTEMS = {"cartesian": "CS_Cartesian", "scara": "CS_SCARA"}

# Maps each channel name to its controller tag, in wire order.
TAGS = {
    **{
        f"j{joint}_{measure}": f"{TAG_PREFIX}Ax_J{joint}.{suffix}"
        for joint in JOINTS
        for measure, suffix in JOINT_MEASURES.items()
    },
    **{
        f"{system}_{axis}": f"{TAG_PREFIX}{name}.ActualPosition[{axis}]"
        for system, name in COORDINATE_SYSTEMS.items()
        for axis in range(3)
    },
    "scan_time_average": f"{TAG_PREFIX}ScanTimeAverage",
    "speed": f"{TAG_PREFIX}speed",
}

CHANNELS = tuple(TAGS)

# Commanded positions and torque feedback are redundant with other channels, and scan time describes
# the controller rather than the robot, so they are excluded from training.
TRAINING_CHANNELS = tuple(
    channel
    for channel in CHANNELS
    if not channel.endswith(
        ("position_command", "torque_feedback", "scan_time_average")
    )
)

CHART_CHANNELS = (
    "j1_actual_position",
    "j3_torque_command",
    "cartesian_0",
    "cartesian_1",
)


@dataclass(frozen=True)
class InputConfig:
    """Configuration for building a forecaster's input series from frames.

    The series is the sum of the ``features``, which are sorted into wire order so that the same
    feature set gives bit-identical totals. Frames whose ``gate`` channel is 0 are filtered out.
    """

    features: tuple[str, ...]
    gate: str | None = None

    def __post_init__(self) -> None:
        ordered_features = tuple(
            channel for channel in CHANNELS if channel in self.features
        )
        if not ordered_features or len(ordered_features) != len(self.features):
            raise ValueError(f"features must name channels, each once: {self.features}")
        if self.gate is not None and self.gate not in CHANNELS:
            raise ValueError(f"the gate must be a channel: {self.gate!r}")
        object.__setattr__(self, "features", ordered_features)


TRAINING_INPUTS = InputConfig(TRAINING_CHANNELS, gate="speed")
WIRE_INPUTS = InputConfig(CHANNELS)

# Number of records per forecast window or training block.
PERIODS = 100
