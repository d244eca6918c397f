"""Tests that range-partitioned row numbers, running aggregates and medians match window functions without task skew."""

import random
from collections import Counter
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from servocast.operators.chunks import CHUNK, IS_CONTEXT, overlapping_chunks
from servocast.operators.execution import join_lookup, create_local_dataframe
from servocast.operators.ordering import (
    SLICE,
    lower_median,
    number_globally,
    number_rows,
    range_partition_and_sort,
    with_preceding_max,
    with_consecutive_group_id,
)
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows, collect_column, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which key 1 has 90% of the rows, most with the same time."""
    rng = random.Random(1)
    records = [
        (
            1 if n % 10 else rng.randrange(30),
            rng.choice([5, 5, 5, n]),
            n,
            rng.choice([None, 3, rng.randrange(n + 1)]),
        )
        for n in range(2000)
    ]
    return create_local_dataframe(
        spark, records, "key long, time long, id long, value long"
    )


def test_number_rows_matches_window_row_number(rows):
    expected_df = rows.withColumn(
        "last_seq", F.count("*").over(Window.partitionBy("key"))
    )
    expected_df = expected_df.withColumn(
        "seq", F.row_number().over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_same_rows(
        number_rows(rows, ["key"], ["time", "id"]).select(*expected_df.columns),
        expected_df,
    )


def test_hot_key_with_duplicate_timestamps_is_partitioned_evenly(rows):
    partition_sizes = Counter(
        collect_column(number_rows(rows, ["key"], ["time", "id"]), SLICE)
    )
    assert len(partition_sizes) == 4
    assert max(partition_sizes.values()) < 0.35 * 2000


def test_numbering_continues_after_skipped_rows(spark):
    df = create_local_dataframe(
        spark,
        [(1, 1, 40), (1, 2, None), (1, 3, None), (2, 1, None)],
        "key long, id long, taken long",
    )
    numbered_df = number_rows(df, ["key"], ["id"], skipped="taken").select(
        "key", "seq", "last_seq"
    )
    assert sorted(numbered_df.collect()) == [
        (1, 41, 43),
        (1, 42, 43),
        (1, 43, 43),
        (2, 1, 1),
    ]


def test_global_numbering_returns_sorted_rows(rows):
    numbered_df, count = number_globally(rows, [F.desc("id")])
    assert numbered_df.select("id", "seq").collect() == [
        (count - seq, seq) for seq in range(1, 2001)
    ]
    assert number_globally(rows.limit(0), ["id"])[1] == 0


def test_preceding_max_matches_running_window_max(rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding_max(
        range_partition_and_sort(rows, ["key"], ["id"]),
        ["key"],
        ["id"],
        best=F.col("value"),
    )
    assert_same_rows(
        actual_df.select("id", "best"),
        rows.select("id", F.max("value").over(preceding_window).alias("best")),
    )


def test_lower_median_returns_lower_middle_value(rows):
    groups = slow.group_by(collect_rows(rows.dropna()), "key")
    expected = [
        {"key": key, "median": median_low(row["value"] for row in group_rows)}
        for key, group_rows in groups.items()
    ]
    assert_same_rows(lower_median(rows, ["key"], "value"), expected)


def test_consecutive_groups_split_at_gaps(spark):
    df = create_local_dataframe(
        spark, [(1, seq) for seq in (1, 2, 3, 5, 9, 10)], "key long, seq long"
    )
    groups_df = (
        with_consecutive_group_id(df, ["key"])
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_list("seq")).alias("seqs"))
    )
    assert sorted(collect_column(groups_df, "seqs")) == [[1, 2, 3], [5], [9, 10]]


def test_context_rows_can_span_multiple_chunks(spark):
    chunks_df = overlapping_chunks(
        spark.range(1, 10).toDF("seq"), before=3, after=1, size=2
    )
    third_chunk = sorted(
        chunks_df.filter(F.col(CHUNK) == 2).select("seq", IS_CONTEXT).collect()
    )
    assert third_chunk == [
        (2, True),
        (3, True),
        (4, True),
        (5, False),
        (6, False),
        (7, True),
    ]


@pytest.mark.parametrize(
    ("row_bytes", "strategy"), [(100, "BroadcastHashJoin"), (2**30, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_estimated_size_is_small(
    rows, capsys, row_bytes, strategy
):
    lookup_df = rows.filter("key < 9").groupBy("key").count()
    joined_df = join_lookup(rows, lookup_df, ["key"], "left", row_bytes=row_bytes)
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(joined_df, rows.join(lookup_df, "key", "left"))


def test_hot_key_is_split_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark,
):
    skewed_df = spark.range(0, 3200, numPartitions=32).withColumn(
        "key", F.expr("id div 9999")
    )
    joined_df = join_lookup(
        skewed_df, spark.range(5).toDF("key"), ["key"], row_bytes=2**30
    )
    partition_sizes = Counter(
        collect_column(joined_df.withColumn("task", F.spark_partition_id()), "task")
    )
    assert max(partition_sizes.values()) <= 3200 / 2
