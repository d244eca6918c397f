"""Model persistence: one Parquet row per saved version, containing the weights and input configuration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from servocast.channels import CHANNELS, PERIODS, TRAINING_INPUTS, InputConfig
from servocast.functions.reuse import built_once
from servocast.functions.values import finite
from servocast.model.network import Network
from servocast.storage.folders import Folder

# Reserved steps in a data directory's model store.
UNTRAINED_STEP = 0
SERVED_STEP = 100
CANDIDATE_STEP = 200
LATEST_STEP = None

WEIGHT_LISTS = ("wx", "wh", "bh", "wo")

_ARROW_SCHEMA = pa.schema(
    {
        "step": pa.int64(),
        "saved_at": pa.timestamp("us", "UTC"),
        "hidden": pa.int32(),
        "periods": pa.int32(),
        "horizon": pa.int32(),
        "features": pa.list_(pa.string()),
        "gate": pa.string(),
        **{name: pa.list_(pa.float64()) for name in WEIGHT_LISTS},
        "bo": pa.float64(),
    }
)
MODEL_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)


class UnusableModelError(ValueError):
    """Raised when a model is missing, is truncated, has non-finite weights or references unknown inputs."""


@dataclass(frozen=True)
class Model:
    """A network and the configuration needed to prepare its inputs as in training."""

    step: int
    network: Network
    inputs: InputConfig = TRAINING_INPUTS
    periods: int = PERIODS
    horizon: int = 1

    @classmethod
    def from_row(cls, row: Row) -> Model:
        """Deserialise a model from a valid row of the store."""
        vector = np.concatenate([*(row[name] for name in WEIGHT_LISTS), [row.bo]])
        network = Network.from_vector(row.hidden, vector)
        return cls(
            row.step,
            network,
            InputConfig(tuple(row.features), row.gate),
            row.periods,
            row.horizon or 1,
        )

    def fed_with(self, inputs: InputConfig, periods: int = PERIODS) -> Model:
        """Return a copy of the model with the given input configuration and window length."""
        return replace(self, inputs=inputs, periods=periods)

    def require_next_step(self, operation: str) -> None:
        """Raise ``UnusableModelError`` unless the forecast horizon is 1."""
        if self.horizon != 1:
            raise UnusableModelError(
                f"{operation} needs a horizon of 1, but step {self.step} has one of {self.horizon}"
            )

    def to_arrow(self) -> pa.Table:
        """Serialise the model to a single-row Arrow table, with ``saved_at`` set to the current time."""
        row = {
            "step": self.step,
            "saved_at": datetime.now(timezone.utc),
            "hidden": self.network.hidden,
            "periods": self.periods,
            "horizon": self.horizon,
            "features": self.inputs.features,
            "gate": self.inputs.gate,
            **{name: getattr(self.network, name).ravel() for name in WEIGHT_LISTS},
            "bo": self.network.bo,
        }
        return pa.Table.from_pylist([row], _ARROW_SCHEMA)


def all_weights() -> Column:
    """Concatenate a saved model's weights into one array, in ``Network.vector`` order."""
    return F.concat(*WEIGHT_LISTS, F.array("bo"))


@built_once
def model_verdict() -> Column:
    """Return the first failed validation check (``bad_shape``, ``bad_weights``, ``bad_inputs``), or ``usable``."""
    hidden = F.col("hidden").cast("long")
    gate = F.col("gate")
    channels = F.lit(list(CHANNELS))
    sizes = F.array(*[F.array_size(name).cast("long") for name in WEIGHT_LISTS])
    valid_shape = (
        (hidden > 0)
        & (F.col("periods") > 0)
        & (sizes == F.array(hidden, hidden * hidden, hidden, hidden))
    )
    num_known_features = F.array_size(F.array_intersect("features", channels))
    valid_features = (num_known_features > 0) & (
        num_known_features == F.array_size("features")
    )
    checks = {
        "bad_shape": valid_shape,
        "bad_weights": F.forall(
            all_weights(), lambda weight: finite(weight).isNotNull()
        ),
        "bad_inputs": valid_features
        & (gate.isNull() | F.array_contains(channels, gate)),
    }
    failures = [
        F.when(~passed.eqNullSafe(True), verdict) for verdict, passed in checks.items()
    ]
    return F.coalesce(*failures, F.lit("usable"))


class ModelStore:
    """A Parquet table of models keyed by step. If a step is saved more than once, the latest version is used."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def save(self, model: Model) -> None:
        """Save a model under its step, or raise ``UnusableModelError`` if it fails validation."""
        self.save_rows(self.spark.createDataFrame(model.to_arrow()))

    def save_rows(self, models: DataFrame, *partition_cols: str) -> None:
        """Validate and append a batch of models. Nothing is written if any model is invalid.

        ``partition_cols`` are partition columns that precede ``step``. Each resulting directory, such as
        ``asset_id=7``, can be read as a separate store.
        """
        verdicts = models.select("step", model_verdict().alias("verdict"))
        invalid_row = verdicts.where(F.col("verdict") != "usable").first()
        if invalid_row:
            raise UnusableModelError(
                f"step {invalid_row.step} can't be stored: {invalid_row.verdict}"
            )
        models.write.partitionBy(*partition_cols, "step").parquet(
            self.path, mode="append"
        )

    def saves(self) -> DataFrame:
        """Return every saved version, with its validation result in ``verdict``."""
        if not Folder(self.spark, self.path).exists():
            raise UnusableModelError(f"there is no model in {self.path}")
        return (
            self.spark.read.schema(MODEL_SCHEMA)
            .parquet(self.path)
            .withColumn("verdict", model_verdict())
        )

    def usable(self) -> DataFrame:
        """Return the latest version of each step, omitting steps whose latest version is invalid."""
        latest_first = Window.partitionBy("step").orderBy(F.desc("saved_at"))
        ranked = self.saves().withColumn("_rank", F.row_number().over(latest_first))
        return ranked.where(
            (F.col("_rank") == 1) & (F.col("verdict") == "usable")
        ).drop("_rank", "verdict")

    def newest_per_asset(self, like: Model) -> DataFrame:
        """Return each robot's latest valid model with the same inputs, periods and horizon as ``like``.

        The store must be partitioned by ``asset_id``. Rows contain ``asset_id``, ``step``, ``hidden`` and the
        flattened ``weights``. Corrupt files are skipped without affecting other models.
        """
        reader = self.spark.read.schema(
            f"{MODEL_SCHEMA.toDDL()}, asset_id long"
        ).option("ignoreCorruptFiles", True)
        is_compatible = (
            (F.sort_array("features") == F.lit(sorted(like.inputs.features)))
            & F.col("gate").eqNullSafe(like.inputs.gate)
            & (F.col("periods") == like.periods)
            & (F.coalesce("horizon", F.lit(1)) == like.horizon)
        )
        latest = F.max_by(
            F.struct("step", "hidden", all_weights().alias("weights")),
            F.struct("step", "saved_at"),
        )
        models = reader.parquet(self.path).where(
            is_compatible & (model_verdict() == "usable")
        )
        return (
            models.groupBy("asset_id")
            .agg(latest.alias("model"))
            .select("asset_id", "model.*")
        )

    def load(self, step: int | None = LATEST_STEP) -> Model:
        """Load and validate the model for ``step``; ``LATEST_STEP`` selects the valid model with the highest step."""
        if step is LATEST_STEP:
            row = self.usable().orderBy(F.desc("step")).first()
            if row is None:
                raise UnusableModelError(f"there is no usable model in {self.path}")
            return Model.from_row(row)

        row = (
            self.saves()
            .where(F.col("step") == step)
            .orderBy(F.desc("saved_at"))
            .first()
        )
        if row is None or row.verdict != "usable":
            raise UnusableModelError(
                f"step {step} in {self.path}: {row.verdict if row else 'absent'}"
            )
        return Model.from_row(row)

    def __iter__(self) -> Iterator[Model]:
        """Iterate over the valid models, fetching one partition at a time."""
        return map(Model.from_row, self.usable().toLocalIterator())
