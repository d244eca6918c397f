"""A monitor that fine-tunes its model online."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.functions.alerts import SAFE_BAND, Band
from servocast.model.backtests import block_error
from servocast.model.store import Model, ModelStore
from servocast.model.training import (
    NoTrainingBlocksError,
    TrainingDivergedError,
    TrainingSet,
    TrainingState,
)
from servocast.operators.ordering import number_globally
from servocast.operators.series import training_blocks
from servocast.storage.tables import AppendTable, SnapshotTable
from servocast.streaming.monitor import Monitor
from servocast.streaming.series_state import SeriesState

log = logging.getLogger(__name__)

# A trained model is near a minimum, which Adam's first steps would overshoot at the usual learning rate.
FINE_TUNING_RATE = 0.00002

# Hold out every Nth block from training to validate the new weights.
HELD_OUT_EVERY = 4


class LearningMonitor(Monitor):
    """Scores each micro-batch, then trains on the blocks completed by that batch.

    Scoring runs first to avoid target leakage. If training lowers the validation error on the new
    held-out blocks, the model is saved to ``models``, recorded in ``promotions`` and used from the
    next micro-batch on. Otherwise (e.g. when a faulty sensor makes training diverge), the current
    model is kept. A single block is buffered until a second one is available.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        band: Band = SAFE_BAND,
        archive: bool = False,
        updates_per_batch: int = 5,
        learning_rate: float = FINE_TUNING_RATE,
    ) -> None:
        super().__init__(spark, folder, model, band, archive)
        # Retain one point less than a full block, so partial blocks can complete but none is trained on twice.
        self.state = SeriesState(
            spark, f"{folder}/series", model.inputs, model.periods, spare=model.horizon
        )
        self.models = ModelStore(spark, f"{folder}/models")
        self.promotions = AppendTable(
            spark,
            f"{folder}/promotions",
            "step long, blocks long, start_mse double, mse double",
        )
        block_schema = "asset_id long, block_no long, x array<double>, y array<double>"
        self._spare = SnapshotTable(
            spark, f"{folder}/spare_block-{model.periods}-{model.horizon}", block_schema
        )
        self._updates = updates_per_batch
        self._rate = learning_rate

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score this micro-batch with the model that was active before it, then train on it."""
        model = self._model_before(batch_id)
        series_df = self._advance(batch_df, batch_id)
        self.status.append(self._score(series_df, model), batch_id)
        try:
            self._learn(series_df, model, batch_id)
        except (NoTrainingBlocksError, TrainingDivergedError) as exc:
            log.info(
                "step %d stays in service after batch %d: %s", model.step, batch_id, exc
            )

    def _model_before(self, batch_id: int) -> Model:
        promotion_batch_id = next(self.promotions.batches(before=batch_id), None)
        if promotion_batch_id is None:
            return self.model
        return self.models.load(
            self.promotions.read_batches([promotion_batch_id]).first().step
        )

    def _learn(self, series_df: DataFrame, model: Model, batch_id: int) -> None:
        new_blocks_df = training_blocks(series_df, model.periods, model.horizon).select(
            *self._spare.schema.names
        )
        blocks_df, block_count = number_globally(
            new_blocks_df.union(self._spare.read(before=batch_id)),
            ["asset_id", "block_no"],
        )
        self._spare.replace(blocks_df.filter(F.lit(block_count == 1)), batch_id)
        is_held_out = (block_count - F.col("seq")) % HELD_OUT_EVERY == 0
        with TrainingSet(blocks_df.filter(~is_held_out)) as training_set:
            candidate = training_set.fit(
                TrainingState.starting_from(model.network), self._updates, self._rate
            ).network
        baseline_mse, candidate_mse = (
            block_error(blocks_df.filter(is_held_out), network).first().mse
            for network in (model.network, candidate)
        )
        if not candidate_mse < baseline_mse:
            log.info(
                "step %d stays in service after batch %d: held-out error %s, then %s",
                model.step,
                batch_id,
                baseline_mse,
                candidate_mse,
            )
            return

        step = model.step + self._updates
        self.models.save(replace(model, step=step, network=candidate))
        record = {
            "step": step,
            "blocks": training_set.blocks,
            "start_mse": baseline_mse,
            "mse": candidate_mse,
        }
        promotion_df = self.spark.range(1).select(
            *[F.lit(value).alias(name) for name, value in record.items()]
        )
        self.promotions.append(promotion_df, batch_id)
