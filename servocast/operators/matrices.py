"""Conversion between array columns and NumPy inside tasks, and tree aggregation of vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of partial sums per key merged at one node of the aggregation tree.
FAN_IN = 64

_PARTIAL_SUM_SCHEMA = "key long, part long, vector binary"


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length double arrays to a matrix with one row per array."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of :func:`to_matrix`."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def packed(array_col: Column | str) -> Column:
    """Serialize equal-length double arrays to binary, for rows that are passed to NumPy repeatedly.

    Spark transfers arrays element by element, but copies binary values in bulk.
    """

    def pack(column: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in to_matrix(column).astype(float, copy=False)],
            pa.binary(),
        )

    return F.arrow_udf(pack, "binary")(array_col)


def unpack(column: pa.Array) -> np.ndarray:
    """Deserialize a :func:`packed` column to a matrix with one row per value."""
    width = len(column[0].as_py())
    rows = column.cast(pa.binary(width))
    return np.frombuffer(
        rows.buffers()[1].slice(rows.offset * width, len(rows) * width)
    ).reshape(len(rows), -1)


def _sum_vectors_by_key(
    vectors: Iterable[tuple[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for key, vector in vectors:
        sums[key] = sums[key] + vector if key in sums else vector
    return sums


def _merge_partial_sums(partials: pa.Table) -> dict[int, np.ndarray]:
    rows = sorted(partials.to_pylist(), key=lambda row: row["part"])
    return _sum_vectors_by_key(
        (row["key"], np.frombuffer(row["vector"])) for row in rows
    )


def _to_batch(sums: dict[int, np.ndarray], part: int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": pa.array(list(sums), pa.int64()),
            "part": pa.array([part] * len(sums), pa.int64()),
            "vector": pa.array(
                [vector.tobytes() for vector in sums.values()], pa.binary()
            ),
        }
    )


def sum_vectors(
    df: DataFrame,
    num_partitions: int,
    func: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Apply ``func`` to each Arrow batch of ``df`` and sum the resulting vectors by key.

    Each partition sums its own batches, and the partial sums are merged in a tree until at most
    ``FAN_IN`` per key are left to collect. They are always added in partition order, so the same
    partitions give bitwise-identical results. The caller must keep key cardinality low.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _sum_vectors_by_key(pair for batch in batches for pair in func(batch))
        yield _to_batch(sums, TaskContext.get().partitionId())

    def sum_group(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_batch(_merge_partial_sums(table), table["parent"][0].as_py())]
        )

    partials = df.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        grouped = partials.withColumn("parent", F.expr(f"part div {FAN_IN}")).groupBy(
            "key", "parent"
        )
        partials = grouped.applyInArrow(sum_group, _PARTIAL_SUM_SCHEMA)
    return _merge_partial_sums(partials.toArrow())
