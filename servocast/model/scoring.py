"""Model inference on series and blocks.

Scoring uses Arrow because pandas would convert NaN forecasts, which count as alerts, to nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from servocast.channels import PERIODS
from servocast.model.network import Network
from servocast.model.store import all_weights
from servocast.operators.chunks import map_chunks, overlapping_chunks, drop_context_rows
from servocast.operators.matrices import to_lists, to_matrix

# Takes a matrix with one window per row and returns one forecast per window.
Forecaster = Callable[[np.ndarray], np.ndarray]


def _forecast_windows(
    chunk: pa.Table, forecaster: Forecaster, periods: int, mask: np.ndarray
) -> pa.Array:
    forecasts = np.zeros(len(chunk))
    if mask.any():
        forecasts[mask] = forecaster(
            sliding_window_view(chunk["total"].to_numpy(), periods)[mask[periods - 1 :]]
        )
    return pa.array(forecasts, mask=~mask)


def with_forecasts(
    series: DataFrame,
    forecasters: Mapping[str, Forecaster],
    periods: int = PERIODS,
    touching: str | None = None,
) -> DataFrame:
    """Add one column per forecaster, computed from the sliding window of ``periods`` totals ending at each row.

    The forecast is null for rows without a full window. If ``touching`` names a boolean column, only
    windows that contain a flagged row are scored.

    Series of any length are distributed across the cluster in overlapping chunks. Only the totals are
    shuffled; the windows are created as views of a chunk within each task.
    """

    def score_chunk(chunk: pa.Table) -> pa.Table:
        should_score = np.arange(len(chunk)) >= periods - 1
        if touching:
            flags = chunk[touching].to_numpy()
            should_score &= np.convolve(flags, np.ones(periods))[: len(flags)] > 0
        for name, forecaster in forecasters.items():
            chunk = chunk.append_column(
                name, _forecast_windows(chunk, forecaster, periods, should_score)
            )
        return drop_context_rows(chunk)

    schema = StructType(
        [*series.schema, *[StructField(name, DoubleType()) for name in forecasters]]
    )
    return map_chunks(
        overlapping_chunks(series, before=periods - 1), score_chunk, schema
    )


def with_per_asset_forecasts(
    series: DataFrame,
    asset_models: DataFrame,
    fallback: Network,
    periods: int = PERIODS,
) -> DataFrame:
    """Add a ``forecast`` column like :func:`with_forecasts`, using each robot's model in ``asset_models``, if any.

    ``own_step`` is that model's step, or null where ``fallback`` was used. No model is collected or broadcast.
    """

    def score_chunk(chunk: pa.Table, asset_model: pa.Table) -> pa.Table:
        network, step = fallback, None
        if len(asset_model):
            network = Network.from_vector(
                asset_model["hidden"][0].as_py(),
                asset_model["weights"][0].values.to_numpy(),
            )
            step = asset_model["step"][0].as_py()
        forecasts = _forecast_windows(
            chunk, network.forecast, periods, np.arange(len(chunk)) >= periods - 1
        )
        steps = pa.array([step] * len(chunk), pa.int64())
        return drop_context_rows(
            chunk.append_column("forecast", forecasts).append_column("own_step", steps)
        )

    schema = StructType(
        [*series.schema, *StructType.fromDDL("forecast double, own_step long")]
    )
    return map_chunks(
        overlapping_chunks(series, before=periods - 1),
        score_chunk,
        schema,
        asset_models,
    )


def make_approximate_forecaster(
    network: Network, tolerance: float, stride: int = 20
) -> Forecaster:
    """Return a fast approximation of ``network.forecast`` for consecutive windows.

    A forward pass starts only at every ``stride``-th window and continues through the windows in
    between, so each of those is bracketed by a pass that started slightly earlier and one that started
    slightly later. Where the two agree within ``tolerance / 4`` for a whole stride, the output is treated
    as independent of the starting point and is interpolated. All other windows are scored
    exactly, so a network with a long memory costs time rather than accuracy.

    Agreement does not guarantee convergence: periodic hidden states can match one stride apart. Windows
    at varying offsets are therefore spot-checked, and any mismatch triggers exact scoring of all windows.
    """

    def forecast(windows: np.ndarray) -> np.ndarray:
        num_windows, periods = windows.shape
        if periods <= 2 * stride:
            return network.forecast(windows)
        num_strides = -(-num_windows // stride)
        totals = np.pad(
            np.concatenate([windows[:-1, 0], windows[-1]]), (0, 2 * stride), mode="edge"
        )
        outputs = network.outputs(
            sliding_window_view(totals, periods + stride - 1)[::stride][
                : num_strides + 1
            ]
        )
        earlier = outputs[:-1, periods - 1 :]
        later = outputs[1:, periods - 1 - stride : periods - 1]

        estimates = (earlier + (later - earlier) * np.arange(stride) / stride).ravel()[
            :num_windows
        ]
        converged = np.abs(later - earlier).max(axis=1) <= tolerance / 4
        needs_exact = ~np.repeat(converged, stride)[:num_windows]
        sample_idx = np.flatnonzero(~needs_exact)[1 :: 2 * stride + 1]
        if not np.allclose(
            estimates[sample_idx],
            network.forecast(windows[sample_idx]),
            rtol=0,
            atol=tolerance / 4,
        ):
            return network.forecast(windows)
        estimates[needs_exact] = network.forecast(windows[needs_exact])
        return estimates

    return forecast


def _map_sequences(
    func: Callable[[np.ndarray], np.ndarray], sequences: Column | str
) -> Column:
    """Apply ``func`` to a column of equal-length arrays, one matrix per batch. Nulls are preserved."""

    def apply(arrays: pa.Array) -> pa.Array:
        not_null = arrays.is_valid().to_numpy(zero_copy_only=False)
        if not not_null.any():
            return arrays
        results = to_lists(func(to_matrix(arrays.drop_null())))
        return results.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    return F.arrow_udf(apply, "array<double>")(sequences)


def predict_sequences(network: Network, sequences: Column | str) -> Column:
    """Return the network's output at every time step of each sequence."""
    return _map_sequences(network.outputs, sequences)


def predict_rollout(network: Network, windows: Column | str, steps: int) -> Column:
    """Forecast ``steps`` values after each window autoregressively, using each forecast as the next input."""

    def forecast_autoregressively(totals: np.ndarray) -> np.ndarray:
        periods = totals.shape[1]
        for _ in range(steps):
            totals = np.column_stack([totals, network.forecast(totals[:, -periods:])])
        return totals[:, periods:]

    return _map_sequences(forecast_autoregressively, windows)


def forecast_with_row_model(windows: Column | str) -> Column:
    """Forecast from each row's window using the model stored in that row."""

    def forecast(
        hidden_sizes: pa.Array, weights: pa.Array, totals: pa.Array
    ) -> pa.Array:
        forecasts = [
            Network.from_vector(hidden, vector.values.to_numpy())
            .forecast(window[None, :])
            .item()
            for hidden, vector, window in zip(
                hidden_sizes.to_pylist(), weights, to_matrix(totals)
            )
        ]
        return pa.array(forecasts, pa.float64())

    return F.arrow_udf(forecast, "double")("hidden", all_weights(), windows)


def squared_error(outputs: Column | str, labels: Column | str) -> Column:
    """Return the sum of squared errors between two equal-length arrays."""
    squared_errors = F.zip_with(
        outputs, labels, lambda output, label: (output - label) * (output - label)
    )
    return F.aggregate(squared_errors, F.lit(0.0), lambda acc, x: acc + x)


def forecast_holdout(examples: DataFrame, network: Network) -> DataFrame:
    """Return one row per holdout point: the ``actual`` total, its ``forecast`` and the input as ``naive`` baseline."""
    period_no = F.col("period_no")
    return (
        examples.withColumn("outputs", predict_sequences(network, "x"))
        .select("*", F.posexplode("outputs").alias("period_no", "forecast"))
        .select(
            "asset_id",
            period_no,
            (F.col("last_seq") - F.size("y") + 1 + period_no).alias("seq"),
            F.col("times")[period_no].alias("ts"),
            F.col("y")[period_no].alias("actual"),
            F.col("x")[period_no].alias("naive"),
            "forecast",
        )
    )
