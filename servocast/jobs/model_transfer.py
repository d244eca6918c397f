"""Job that copies models between stores, for example to promote them to production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.model.scoring import forecast_with_row_model
from servocast.model.store import ModelStore, all_weights

# A short input sequence whose forecast serves as a model's fingerprint.
PROBE_INPUTS = [4.0, 8.0, -4.0]


def transfer_models(source: ModelStore, target: ModelStore) -> DataFrame:
    """Copy the usable models to ``target`` and return a report with one row per saved model in ``source``.

    ``parameters``, ``weight_norm`` and ``probe`` are computed from the copy reloaded from the
    target, and ``newest`` flags the model that the target serves when no step is specified.
    """
    usable_models = source.usable()
    target_models, latest_step = usable_models, None
    if not usable_models.isEmpty():
        target.save_rows(usable_models)
        target_models = target.usable()
        latest_step = target.load().step

    sum_of_squares = F.aggregate(
        all_weights(), F.lit(0.0), lambda acc, weight: acc + weight * weight
    )
    fingerprints = target_models.select(
        "step",
        "saved_at",
        F.size(all_weights()).cast("long").alias("parameters"),
        F.sqrt(sum_of_squares).alias("weight_norm"),
        forecast_with_row_model(F.lit(PROBE_INPUTS)).alias("probe"),
    )
    is_latest = F.col("parameters").isNotNull() & F.col("step").eqNullSafe(latest_step)
    return (
        source.saves()
        .join(fingerprints, ["step", "saved_at"], "left")
        .select(
            "step",
            "verdict",
            "parameters",
            "weight_norm",
            "probe",
            is_latest.alias("newest"),
        )
    )
