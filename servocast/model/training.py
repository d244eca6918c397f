"""Data-parallel, full-batch training.

The loss is a sum over blocks, so its gradient is the sum of the per-partition gradients. Each
update is one Spark job that sends the weights to the executors and collects one vector per network.
"""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from servocast.model.network import Network
from servocast.operators.execution import compute_partitions
from servocast.operators.matrices import packed, sum_vectors, unpack
from servocast.storage.scratch import materialize
from servocast.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

# Adam (Kingma and Ba, 2015) with its published defaults.
LEARNING_RATE = 0.001
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8

REPORT_EVERY = 10

# Tasks should be large enough to justify the scheduling overhead and small enough to retry cheaply.
_MIN_BLOCKS_PER_TASK = 16
_MAX_BLOCKS_PER_TASK = 50_000


class NoTrainingBlocksError(ValueError):
    """Raised when every series is too short to fill a training block."""


class TrainingDivergedError(ArithmeticError):
    """Raised when the loss becomes NaN or infinite."""


@dataclass(frozen=True, eq=False)
class TrainingState:
    """A network and its optimiser state. ``losses[k]`` is the sum of squared errors after ``k`` updates."""

    network: Network
    first_moment: np.ndarray
    second_moment: np.ndarray
    updates: int = 0
    losses: tuple[float, ...] = ()

    @classmethod
    def starting_from(cls, network: Network) -> TrainingState:
        """Create the initial training state for ``network``."""
        zeros = np.zeros_like(network.vector())
        return cls(network, zeros, zeros)

    @property
    def diverged(self) -> bool:
        """Whether any recorded loss is NaN or infinite."""
        return not all(map(math.isfinite, self.losses))

    def with_loss(self, loss: float) -> TrainingState:
        """Return a copy with the loss of the current weights recorded."""
        return replace(self, losses=(*self.losses[: self.updates], float(loss)))

    def updated(
        self, gradient: np.ndarray, learning_rate: float = LEARNING_RATE
    ) -> TrainingState:
        """Return the state after one bias-corrected Adam update."""
        updates = self.updates + 1
        m = _BETA_1 * self.first_moment + (1 - _BETA_1) * gradient
        v = _BETA_2 * self.second_moment + (1 - _BETA_2) * gradient * gradient
        direction = (
            m
            / (1 - _BETA_1**updates)
            / (np.sqrt(v / (1 - _BETA_2**updates)) + _EPSILON)
        )
        network = Network.from_vector(
            self.network.hidden, self.network.vector() - learning_rate * direction
        )
        return TrainingState(network, m, v, updates, self.losses)

    def loss_history(self) -> list[tuple[int, float]]:
        """Return every tenth epoch (zero-based) with the loss after that epoch's update."""
        return list(enumerate(self.losses[1:]))[::REPORT_EVERY]


def _compute_task_count(blocks: int, num_cores: int, num_partitions: int) -> int:
    """Return the task count per update. If cores need several tasks, each gets the same number of equal-sized ones."""
    blocks_per_core = math.ceil(blocks / num_cores)
    partitions_per_core = num_partitions // num_cores
    if blocks_per_core <= _MAX_BLOCKS_PER_TASK:
        return math.ceil(blocks / max(blocks_per_core, _MIN_BLOCKS_PER_TASK))
    candidates = range(
        math.ceil(blocks_per_core / _MAX_BLOCKS_PER_TASK), partitions_per_core
    )
    return num_cores * next(
        (tasks for tasks in candidates if partitions_per_core % tasks == 0),
        partitions_per_core,
    )


class TrainingSet:
    """Context manager that caches training blocks across the cluster.

    Blocks are hash-partitioned by key and sorted within partitions, regardless of input order. Lost
    partitions are reloaded from the checkpoint backing the cache. With ``per_asset``, networks are
    keyed by ``asset_id`` and each trains only on that robot's blocks; one that diverges
    doesn't stop the others.
    """

    def __init__(self, blocks: DataFrame, per_asset: bool = False) -> None:
        spark = blocks.sparkSession
        key = ["asset_id", "block_no"]
        num_cores = spark.sparkContext.defaultParallelism
        # Every update waits for its slowest task, so each core must get the same number of partitions.
        partitions = num_cores * math.ceil(compute_partitions(spark) / num_cores)
        df = materialize(
            blocks.repartition(partitions, *key)
            .sortWithinPartitions(*key)
            .select("asset_id", "x", "y")
        )
        self.blocks = df.count()
        if self.blocks == 0:
            raise NoTrainingBlocksError(
                "there is no complete training block: every series is too short"
            )
        self._partitions = _compute_task_count(self.blocks, num_cores, partitions)
        self._per_asset = per_asset
        self._rows = df.coalesce(self._partitions).withColumns(
            {"x": packed("x"), "y": packed("y")}
        )

    def __enter__(self) -> TrainingSet:
        self._rows.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()

    def fit(
        self, state: TrainingState, updates: int, learning_rate: float = LEARNING_RATE
    ) -> TrainingState:
        """Train one network for ``updates`` more steps."""
        return self.fit_many({0: state}, updates, learning_rate)[0]

    def fit_many(
        self,
        states: Mapping[int, TrainingState],
        updates: int,
        learning_rate: float = LEARNING_RATE,
    ) -> dict[int, TrainingState]:
        """Train a small number of networks together, sharing each pass over the blocks.

        Raises ``TrainingDivergedError`` if the loss of a fleet-wide network becomes NaN or infinite.
        """
        return deque(self.progress(states, updates, learning_rate), maxlen=1).pop()

    def progress(
        self,
        states: Mapping[int, TrainingState],
        updates: int,
        learning_rate: float = LEARNING_RATE,
    ) -> Iterator[dict[int, TrainingState]]:
        """Train like :meth:`fit_many`, yielding the states and their losses before each update and after the last."""
        states = dict(states)
        for step in range(updates + 1):
            sums = self._sum_over_blocks(
                {key: state.network for key, state in states.items()}, step < updates
            )
            for key, summed in sums.items():
                state = states[key] = states[key].with_loss(summed[0])
                if state.diverged and not self._per_asset:
                    raise TrainingDivergedError(
                        f"the loss is {summed[0]} after {state.updates} updates"
                    )
                if state.updates % REPORT_EVERY == 1:
                    log.info(
                        "network %d, epoch %d: summed squared error %.6g",
                        key,
                        state.updates - 1,
                        summed[0],
                    )
            yield dict(states)
            if step < updates:
                states |= {
                    key: states[key].updated(summed[1:], learning_rate)
                    for key, summed in sums.items()
                }

    def _sum_over_blocks(
        self, networks: Mapping[int, Network], with_gradient: bool
    ) -> dict[int, np.ndarray]:
        per_asset = self._per_asset
        loss_fn = Network.loss_and_gradient if with_gradient else Network.loss

        def compute_partial_sums(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray]]:
            inputs = unpack(batch["x"])
            labels = unpack(batch["y"])
            asset_ids = batch["asset_id"].to_numpy()
            for key in np.unique(asset_ids).tolist() if per_asset else networks:
                rows = asset_ids == key if per_asset else slice(None)
                yield key, np.atleast_1d(
                    loss_fn(networks[key], inputs[rows], labels[rows])
                )

        return sum_vectors(self._rows, self._partitions, compute_partial_sums)


class TrainingCheckpoint:
    """Persisted training state that lets a run resume exactly where it stopped."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        array_fields = ", ".join(
            f"{name} array<double>" for name in ("weights", "first", "second", "losses")
        )
        self._table = SnapshotTable(
            spark, path, f"hidden long, updates long, {array_fields}"
        )

    def save(self, state: TrainingState) -> None:
        """Save the weights, optimiser moments and loss history."""
        row = {
            "hidden": state.network.hidden,
            "updates": state.updates,
            "weights": state.network.vector(),
            "first": state.first_moment,
            "second": state.second_moment,
            "losses": np.array(state.losses),
        }
        self._table.replace(
            self.spark.createDataFrame(pa.Table.from_pylist([row])), state.updates
        )

    def load(self) -> TrainingState | None:
        """Load the latest saved state, or return ``None`` if there is no checkpoint."""
        row = self._table.read().first()
        if row is None:
            return None
        network = Network.from_vector(row.hidden, np.array(row.weights))
        return TrainingState(
            network,
            np.array(row.first),
            np.array(row.second),
            row.updates,
            tuple(row.losses),
        )
