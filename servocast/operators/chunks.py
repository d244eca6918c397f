"""Chunked processing of a numbered series for operations with bounded lookback or lookahead.

The series is split into chunks that overlap by that distance. Grouping by robot and chunk then
bounds the group size, regardless of the length of a robot's series.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servocast.operators.execution import compute_partitions
from servocast.storage.scratch import materialize

CHUNK = "_chunk"
IS_CONTEXT = "_is_context"
CHUNK_ROWS = 2048


def overlapping_chunks(
    df: DataFrame, before: int = 0, after: int = 0, size: int = CHUNK_ROWS
) -> DataFrame:
    """Assign rows to chunks of ``size`` consecutive ``seq`` values, numbered by ``CHUNK`` from 0.

    Each chunk also gets copies of the ``before`` rows that precede it and the ``after`` rows that
    follow it, marked by ``IS_CONTEXT``.
    """
    primary_chunk = F.expr(f"(seq - 1) div {size}")
    first_chunk = F.expr(f"greatest(seq - 1 - {after}, 0) div {size}")
    last_chunk = F.expr(f"(seq - 1 + {before}) div {size}")
    exploded = df.withColumn(CHUNK, F.explode(F.sequence(first_chunk, last_chunk)))
    return exploded.withColumn(IS_CONTEXT, F.col(CHUNK) != primary_chunk)


def map_chunks(
    chunks: DataFrame,
    func: Callable[..., pa.Table],
    schema: StructType,
    per_asset: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each robot's chunks, sorted by ``seq``, and select the columns in ``schema``.

    If ``per_asset`` is given, ``func`` also receives the robot's rows from that table, which are
    replicated once per chunk.
    """
    keys = ["asset_id", CHUNK]
    arrow_schema = to_arrow_schema(schema.toNullable())

    def cast_to_schema(result: pa.Table) -> pa.Table:
        # Input timestamps use the session time zone, but output timestamps must be labelled as UTC.
        return result.select(arrow_schema.names).cast(arrow_schema)

    def group_by_chunk(df: DataFrame) -> GroupedData:
        return df.repartition(compute_partitions(chunks.sparkSession), *keys).groupBy(
            *keys
        )

    if per_asset is None:
        return group_by_chunk(chunks).applyInArrow(
            lambda chunk: cast_to_schema(func(chunk.sort_by("seq"))),
            schema.toNullable(),
        )
    chunk_keys = materialize(chunks.select(*keys).distinct().toDF(*keys))
    cogrouped = group_by_chunk(chunks).cogroup(
        group_by_chunk(per_asset.join(chunk_keys, "asset_id"))
    )
    return cogrouped.applyInArrow(
        lambda chunk, asset_rows: cast_to_schema(
            func(chunk.sort_by("seq"), asset_rows)
        ),
        schema.toNullable(),
    )


def drop_context_rows(chunk: pa.Table) -> pa.Table:
    """Drop the context rows copied from neighbouring chunks."""
    return chunk.filter(pc.invert(chunk[IS_CONTEXT]))
