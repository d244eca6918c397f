"""Split a historical table into consecutive batches to simulate incremental delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.operators.execution import repartition_small_scan
from servocast.operators.ordering import number_globally


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split the rows into consecutive batches of roughly equal size by ``arrival_col``."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.agg(F.percentile_approx(arrival_col, quantiles)).first()[0] or [
        0
    ] * len(quantiles)
    return _split_at_boundaries(df, arrival_col, boundaries)


def split_in_half(df: DataFrame, arrival_col: str) -> list[DataFrame]:
    """Split ``n`` rows into the first ``n // 2`` and the rest by ``arrival_col``, which must be unique."""
    ranked, row_count = number_globally(df.select(arrival_col), [arrival_col])
    second_half_start = (
        ranked.filter(F.col("seq") == row_count // 2 + 1)
        .agg(F.max(arrival_col))
        .first()[0]
        or 0
    )
    return _split_at_boundaries(df, arrival_col, [second_half_start - 1])


def _split_at_boundaries(
    df: DataFrame, arrival_col: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    batches = []
    for boundary in boundaries:
        batches.append(df.filter(F.col(arrival_col) <= boundary))
        df = df.filter(F.col(arrival_col) > boundary)
    # If the table is stored in arrival order, each batch covers only a fraction of the input splits.
    return [
        repartition_small_scan(batch, splits_per_core=len(boundaries) + 1)
        for batch in (*batches, df)
    ]
