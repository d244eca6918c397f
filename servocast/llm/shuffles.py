"""Skew-resistant joins and aggregations for corpora in which one key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servocast.operators.execution import compute_partitions
from servocast.storage.folders import Folder
from servocast.storage.scratch import scratch_folder

# Broadcast tables only have a few numeric columns, so this limit amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 2**19

_BITMAP_WORDS = MAX_BROADCAST_ROWS
_SALT = "_salt"
_WORKSPACE: ContextVar[Folder | None] = ContextVar("workspace", default=None)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Folder]:
    """Use a new scratch folder for tables materialised in this context, so a job can expire them when done."""
    folder = Folder(spark, scratch_folder(spark, "corpus"))
    reset_token = _WORKSPACE.set(folder)
    try:
        yield folder
    finally:
        _WORKSPACE.reset(reset_token)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared checkpoint folder and read it back, so it survives executor loss.

    Unlike a checkpoint, the table has accurate size statistics and supports column pruning.
    """
    spark = df.sparkSession
    folder = _WORKSPACE.get() or Folder(spark, scratch_folder(spark, "corpus"))
    with folder.commit_in_place() as table:
        df.write.parquet(table.path)
    return spark.read.schema(df.schema).parquet(table.path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and hint a broadcast join if it is small, otherwise a sort-merge join."""
    return (
        F.broadcast(table)
        if table.count() <= MAX_BROADCAST_ROWS
        else table.hint("merge")
    )


def _bitmap_position() -> tuple[Column, Column]:
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    return F.pmod(F.shiftright(id_hash, 6), F.lit(_BITMAP_WORDS)), id_hash.bitwiseAND(
        63
    ).cast("int")


def build_id_bitmap(ids_df: DataFrame) -> DataFrame:
    """Build a fixed-size bitmap of hashed ``doc_id`` values that can be broadcast regardless of the id count."""
    word, bit = _bitmap_position()
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return materialise(
        ids_df.groupBy(word.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )


def split_by_bitmap(df: DataFrame, bitmap: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches using a :func:`build_id_bitmap` bitmap.

    Candidates may include false positives caused by hash collisions.
    """
    word, bit = _bitmap_position()
    indexed_df = df.select(
        word.alias("word"), bit.alias("bit"), F.struct("*").alias("row")
    )
    joined_df = indexed_df.join(F.broadcast(bitmap), "word", "left")
    is_set = F.getbit("bits", "bit").eqNullSafe(1)
    return joined_df.filter(is_set).select("row.*"), joined_df.filter(~is_set).select(
        "row.*"
    )


def join_by_id(
    docs: DataFrame, table: DataFrame, how: Literal["inner", "left_semi", "left_anti"]
) -> DataFrame:
    """Join wide rows to a narrow, materialised table on ``doc_id`` (null-safe) with minimal shuffling.

    A small table is broadcast. For a larger one, a broadcast bitmap prefilters the rows so that only candidate
    matches are shuffled. All rows are shuffled once the table has more rows than the bitmap has bits.
    """
    lookup_df = table.withColumnRenamed("doc_id", "_listed")
    row_count = table.count()

    def join_to_table(df: DataFrame) -> DataFrame:
        right_df = (
            F.broadcast(lookup_df)
            if row_count <= MAX_BROADCAST_ROWS
            else lookup_df.hint("merge")
        )
        return df.join(
            right_df, F.col("doc_id").eqNullSafe(right_df["_listed"]), how
        ).drop(right_df["_listed"])

    if not MAX_BROADCAST_ROWS < row_count <= 64 * _BITMAP_WORDS:
        return join_to_table(docs)
    candidates_df, unmatched_df = split_by_bitmap(docs, build_id_bitmap(table))
    return (
        join_to_table(candidates_df).union(unmatched_df)
        if how == "left_anti"
        else join_to_table(candidates_df)
    )


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_salts = max(2, compute_partitions(df.sparkSession) // 2)
    return df.withColumn(_SALT, F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow lookup ``table`` with one row per join key.

    The table is counted unless ``at_most`` bounds its row count. If it is too large to broadcast, the join is
    salted with a hash of ``salt_by``, and each lookup row is replicated only for the salts that occur with its key.
    """
    if (table.count() if at_most is None else at_most) <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(table), list(keys), how)
    salted_df = _add_salt(df, salt_by)
    salted_lookup_df = (
        salted_df.select(*keys, _SALT).distinct().join(table.hint("merge"), list(keys))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*keys, _SALT], how).drop(
        _SALT
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggs: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but salted to spread each group across tasks.

    Each aggregate pairs ``F.min``, ``F.max`` or ``F.sum`` with a column. Keys must not be null, and
    ``df`` is read twice, so it should be materialised.
    """
    salted_df = _add_salt(df, salt_by)
    partial_df = salted_df.groupBy(*keys, _SALT).agg(
        *[agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items()]
    )
    merged_df = partial_df.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(*keys))
            for name, (agg_fn, _) in aggs.items()
        }
    )
    return salted_df.join(merged_df.hint("merge"), [*keys, _SALT]).drop(_SALT)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for the corpus operators, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
