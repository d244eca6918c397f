"""Pairwise channel correlation and autocorrelation of totals."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from servocast.channels import CHANNELS, PERIODS
from servocast.operators.chunks import CHUNK_ROWS, map_chunks, overlapping_chunks
from servocast.operators.execution import join_lookup, create_local_dataframe
from servocast.storage.scratch import materialize

# Partial aggregates for the correlation of two variables a and b. The sums of squares and products
# are centred on the means of each batch or chunk for numerical stability.
_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "low_a",
    "high_a",
    "low_b",
    "high_b",
)
_MOMENT_COLUMNS = ", ".join(f"{name} double" for name in _MOMENTS)


def _merge_moments(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's partial moments (Chan, Golub and LeVeque, 1979) into ``n`` and ``correlation``."""
    partials = materialize(partials)
    n = F.col("n")
    means = partials.groupBy(*keys).agg(
        *[
            (F.sum(n * F.col(f"mean_{side}")) / F.sum(n)).alias(f"pooled_{side}")
            for side in "ab"
        ]
    )
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"pooled_{side}") for side in "ab"
    )

    def pool_sums(within: str, between: Column) -> Column:
        return F.sum(F.col(within) + n * between)

    denominator = F.sqrt(pool_sums("squares_a", delta_a * delta_a)) * F.sqrt(
        pool_sums("squares_b", delta_b * delta_b)
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    return (
        join_lookup(partials, means, keys, salts=1)
        .groupBy(*keys)
        .agg(
            F.sum(n).cast("long").alias("n"),
            F.when(
                both_vary,
                F.try_divide(pool_sums("products", delta_a * delta_b), denominator),
            ).alias("correlation"),
        )
    )


def _channel_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch moments for every channel pair, using the rows where both values are present."""
    a, b = np.triu_indices(len(CHANNELS), k=1)
    for batch in batches:
        values = np.ma.masked_invalid(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.ma.getmaskarray(values)
        medians = np.ma.median(values, axis=1).filled(0.0)[:, None]
        centred, weights, nan_filled = (
            (values - medians).filled(0.0),
            is_valid.astype(float),
            values.filled(np.nan),
        )

        # Entry [i, j] of each matrix describes channel i over the rows that also have channel j.
        counts = weights @ weights.T
        sums = centred @ weights.T
        means = sums / np.maximum(counts, 1.0)
        squares = (centred * centred) @ weights.T - sums * means
        products = centred @ centred.T - sums * means.T
        minima = np.column_stack(
            [
                np.fmin.reduce(nan_filled, axis=1, where=mask, initial=np.inf)
                for mask in is_valid
            ]
        )
        maxima = np.column_stack(
            [
                np.fmax.reduce(nan_filled, axis=1, where=mask, initial=-np.inf)
                for mask in is_valid
            ]
        )

        moments = {
            "pair": np.arange(len(a)),
            "n": counts[a, b],
            "products": products[a, b],
        }
        for name, matrix in {
            "mean": means + medians,
            "squares": squares,
            "low": minima,
            "high": maxima,
        }.items():
            moments |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(moments).select(["pair", *_MOMENTS]).filter(
            counts[a, b] > 0
        )


def correlate_channels(frames: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every channel pair over the frames where neither is missing.

    The correlation is null if either channel is constant. All 378 pairs are computed with a few
    matrix products per batch, which avoids exploding rows into pairs.
    """
    partials = frames.select(*CHANNELS).mapInArrow(
        _channel_pair_moments, f"pair long, {_MOMENT_COLUMNS}"
    )
    indexed_pairs = [
        (index, *pair) for index, pair in enumerate(combinations(CHANNELS, 2))
    ]
    pairs = create_local_dataframe(
        frames.sparkSession,
        indexed_pairs,
        "pair long, channel_a string, channel_b string",
    )
    return (
        pairs.join(_merge_moments(partials, ["pair"]), "pair", "left")
        .fillna(0, ["n"])
        .drop("pair")
    )


def autocorrelate(
    series: DataFrame, max_lag: int = PERIODS, min_pairs: int = 3
) -> DataFrame:
    """Compute the Pearson autocorrelation of each robot's totals at lags of 1 to ``max_lag`` records."""

    def compute_lag_moments(chunk: pa.Table) -> pa.Table:
        totals = chunk["total"].to_numpy()
        lags = np.arange(1, min(max_lag + 1, len(totals)), dtype=np.int32)
        moments = np.empty((len(lags), len(_MOMENTS)))
        for lag in lags:
            b = totals[lag : lag + CHUNK_ROWS]
            a = totals[: len(b)]
            mean_a, mean_b = a.mean(), b.mean()
            centred_a, centred_b = a - mean_a, b - mean_b
            sums = centred_a @ centred_a, centred_b @ centred_b, centred_a @ centred_b
            moments[lag - 1] = (
                len(a),
                mean_a,
                mean_b,
                *sums,
                a.min(),
                a.max(),
                b.min(),
                b.max(),
            )
        asset_id = chunk["asset_id"][: len(lags)]
        return pa.table(
            {"asset_id": asset_id, "lag_steps": lags, **dict(zip(_MOMENTS, moments.T))}
        )

    chunks = overlapping_chunks(
        series.select("asset_id", "seq", "total"), after=max_lag
    )
    partials = map_chunks(
        chunks,
        compute_lag_moments,
        StructType.fromDDL(f"asset_id long, lag_steps int, {_MOMENT_COLUMNS}"),
    )
    return _merge_moments(partials, ["asset_id", "lag_steps"]).filter(
        F.col("n") >= min_pairs
    )
