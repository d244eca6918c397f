"""Ridge regression baseline, fitted on the same windows as the network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.channels import PERIODS
from servocast.operators.chunks import CHUNK, overlapping_chunks
from servocast.operators.execution import compute_partitions
from servocast.operators.matrices import sum_vectors


@dataclass(frozen=True, eq=False)
class LinearFit:
    """A fitted ridge regression, where ``weights[k]`` is the coefficient of the total at lag ``k + 1``."""

    constant: float
    weights: np.ndarray
    examples: int
    mse: float


def fit_linear(
    series: DataFrame, periods: int = PERIODS, penalty: float = 1.0
) -> LinearFit | None:
    """Fit a ridge regression of each total on the previous ``periods`` totals; return None if no series is long enough.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights. Tasks accumulate
    the normal equations directly from chunks of the series, so the full training set is never materialised.
    """
    # Centre the values to avoid losing precision when the means are subtracted from their products later.
    global_mean = series.agg(F.avg("total")).first()[0]

    def compute_gram_matrices(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for totals in batch["totals"]:
            examples = sliding_window_view(
                totals.values.to_numpy() - global_mean, periods + 1
            )[:, ::-1]
            design = np.column_stack([np.ones(len(examples)), examples])
            yield 0, (design.T @ design).ravel()

    num_partitions = compute_partitions(series.sparkSession)
    chunks_df = (
        overlapping_chunks(series, before=periods)
        .repartition(num_partitions, "asset_id", CHUNK)
        .groupBy("asset_id", CHUNK)
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", "total")))["total"].alias(
                "totals"
            )
        )
        .filter(F.size("totals") > periods)
    )
    sums = sum_vectors(chunks_df, num_partitions, compute_gram_matrices)
    if not sums:
        return None

    gram = sums[0].reshape(periods + 2, periods + 2)
    count = gram[0, 0]
    means = gram[0, 1:] / count
    scatter = gram[1:, 1:] - count * np.outer(means, means)
    weights = np.linalg.solve(
        scatter[1:, 1:] + penalty * np.eye(periods), scatter[1:, 0]
    )
    residual_coefs = np.concatenate([[1.0], -weights])
    mse = max(residual_coefs @ scatter @ residual_coefs, 0.0) / count
    return LinearFit(
        float(residual_coefs @ (means + global_mean)), weights, int(count), float(mse)
    )
