"""Order-dependent operations that scale to skewed keys.

A window partitioned by robot would process a robot's entire history in one task. Instead, rows are
range-partitioned and sorted on the key *and* the order columns, which spreads a large key over as
many partitions (slices) as needed. Each partition is processed independently, and one summary row
per key and partition propagates counts and running values across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from servocast.operators.execution import (
    POSITIONS_PER_PARTITION,
    compute_partitions,
    join_lookup,
)
from servocast.storage.scratch import materialize

SLICE = "_slice"
_POSITION = "_position"


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition ID as ``SLICE``.

    Range bounds come from a sample, so the result is materialized: a task that is retried after
    executor loss must see the same partitions as the tasks that have already completed.
    """
    return materialize(
        df.repartitionByRange(compute_partitions(df.sparkSession), *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_summary(
    partitioned: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    # Range partitions are balanced, so the join keys are not skewed and need no salting.
    return join_lookup(partitioned, summary, [*keys, SLICE], how, salts=1)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    skipped: str | None = None,
) -> DataFrame:
    """Number the rows of each key from 1, like ``row_number`` but distributed across tasks.

    Adds ``seq``, ``last_seq`` (the key's maximum ``seq``) and ``SLICE``. Keys must not be null.
    ``skipped`` optionally names an offset column. If it is set on any row of a key, that key's
    numbering continues after the offset.
    """
    partitioned = range_partition_and_sort(df, keys, order)
    key_window = Window.partitionBy(*keys)
    key_offset = F.coalesce(F.max("_skipped").over(key_window), F.lit(0))
    partition_offset = key_offset + F.coalesce(
        F.sum("_rows").over(_preceding_slices_window(keys)), F.lit(0)
    )
    summary = (
        partitioned.groupBy(*keys, SLICE)
        .agg(
            F.count("*").alias("_rows"),
            F.min(_POSITION).alias("_first"),
            F.max(skipped or F.lit(0)).alias("_skipped"),
        )
        .select(
            *keys,
            SLICE,
            (partition_offset + 1 - F.col("_first")).alias("_shift"),
            (key_offset + F.sum("_rows").over(key_window)).alias("last_seq"),
        )
    )
    return (
        _join_summary(partitioned, summary, keys)
        .withColumn("seq", F.col(_POSITION) + F.col("_shift"))
        .drop(_POSITION, "_shift")
    )


def number_globally(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a global row number ``seq``, starting at 1, and return the DataFrame and its row count.

    The result is sorted, so the names of files written from it follow the row order.
    """
    partitioned = range_partition_and_sort(df, [], order)
    row_counts = dict(partitioned.groupBy(SLICE).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=1,
        )
    )
    seq = F.expr(
        f"array({', '.join(map(str, offsets))})[{SLICE}] + {_POSITION} % {POSITIONS_PER_PARTITION}"
    )
    return partitioned.withColumn("seq", seq).drop(SLICE, _POSITION), sum(
        row_counts.values()
    )


def with_consecutive_group_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``stretch``, a group ID for consecutive ``seq`` values within a key (gaps and islands)."""
    ranked = number_rows(df.withColumnRenamed("seq", "_own_seq"), keys, ["_own_seq"])
    return (
        ranked.withColumn("stretch", F.col("_own_seq") - F.col("seq"))
        .drop("seq", "last_seq", SLICE)
        .withColumnRenamed("_own_seq", "seq")
    )


def with_preceding_max(
    partitioned: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each named expression with its maximum over the preceding rows of the same key.

    The input must have the ``SLICE`` column from :func:`range_partition_and_sort` or :func:`number_rows`
    for the same keys and order. Nulls are ignored; the result is null if there is no preceding value.
    """
    summary = (
        partitioned.groupBy(*keys, SLICE)
        .agg(*[F.max(value).alias(name) for name, value in values.items()])
        .select(
            *keys,
            SLICE,
            F.struct(
                *[
                    F.max(name).over(_preceding_slices_window(keys)).alias(name)
                    for name in values
                ]
            ).alias("_carried"),
        )
    )
    preceding_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    maxima = {
        name: F.greatest(F.max(value).over(preceding_window), F.col("_carried")[name])
        for name, value in values.items()
    }
    return (
        _join_summary(partitioned, summary, keys).withColumns(maxima).drop("_carried")
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values, using the lower median for even counts.

    Duplicate values are aggregated into counts before sorting, and only the partition that
    contains a key's median is searched.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    partitioned = range_partition_and_sort(counts, keys, [value_col])
    median_rank = F.shiftright(F.sum("_rows").over(Window.partitionBy(*keys)) + 1, 1)
    partition_offset = F.coalesce(
        F.sum("_rows").over(_preceding_slices_window(keys)), F.lit(0)
    )
    median_partitions = (
        partitioned.groupBy(*keys, SLICE)
        .agg(F.sum("_copies").alias("_rows"))
        .withColumn("_rank", median_rank - partition_offset)
        .filter(F.col("_rank").between(1, F.col("_rows")))
    )
    cumulative_count = F.sum("_copies").over(
        Window.partitionBy(*keys, SLICE).orderBy(value_col)
    )
    return (
        _join_summary(partitioned, median_partitions, keys, "inner")
        .withColumn("_reached", cumulative_count)
        .filter(F.col("_reached") >= F.col("_rank"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias("median"))
    )
