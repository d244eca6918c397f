"""Helpers that tune query execution without changing the results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servocast.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
POSITIONS_PER_PARTITION = 1 << 33


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed strings, so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that it pushes down. It can't inline
    generator output, so the columns are emitted by a single-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def repartition_small_scan(scan: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Repartition a file scan across all cores if it has too few splits; larger scans are not shuffled.

    Rows are distributed in contiguous blocks, so adjacent rows can still be partially aggregated
    before a later shuffle. Block size grows with the row position, which balances partitions for
    both a few documents and a million readings.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= splits_per_core * num_cores:
        return scan
    block_id_sql = (
        f"int(sqrt(monotonically_increasing_id() % {POSITIONS_PER_PARTITION}))"
    )
    return scan.repartitionById(
        num_cores, F.expr(f"({block_id_sql} + spark_partition_id()) % {num_cores}")
    )


def compute_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for a CPU-intensive stage.

    Adaptive query execution coalesces partitions by size, which would leave cores idle when small
    inputs are expensive to process. It does not override an explicit partition count.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = 64,
    row_bytes: int = 100,
) -> DataFrame:
    """Join rows with potentially skewed keys to a ``lookup`` that has one row per key.

    The lookup is materialized, counted and broadcast if small enough, assuming ``row_bytes`` per row.
    Otherwise it is replicated ``salts`` times for a salted sort-merge join that spreads out hot keys.
    """
    lookup = materialize(lookup)
    if lookup.count() * row_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % salts)
    salted_lookup = lookup.withColumn("_salt", F.explode(F.lit(list(range(salts)))))
    return salted_rows.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, driver-local DataFrame that can be read without launching tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
