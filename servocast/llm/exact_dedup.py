"""Exact deduplication by progressive refinement: by length, then by a prefix hash, then by a full hash.

Two texts are duplicates if they are equal after collapsing each run of ASCII whitespace to a single space. One scan
computes a small fingerprint for every document. Only documents that share a fingerprint are
normalised again and fully hashed, and no text is shuffled to find the duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servocast.llm.shuffles import (
    select_id_and_text,
    build_id_bitmap,
    join_by_id,
    join_lookup,
    materialise,
    broadcast_if_small,
    split_by_bitmap,
    with_group_aggregates,
)

PREFIX_CHARS = 128

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def normalise_text(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_SPACE, " ")


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the normalised text."""
    return F.sha2(normalise_text(text), 256)


def _filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    duplicate_keys = materialise(
        df.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    return join_lookup(df, duplicate_keys, keys, "doc_id", "left_semi")


def _classify_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ids proven unique by length or prefix, and the keep/drop decision and ``digest`` of all other rows.

    Bitmap false positives are harmless: a document that shares a bit with a candidate is fully hashed and found unique.
    """
    texts = select_id_and_text(docs)
    fingerprints = materialise(
        texts.withColumn("text", normalise_text(F.col("text"))).select(
            "doc_id",
            F.octet_length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"),
        )
    )
    bitmap = build_id_bitmap(
        _filter_duplicate_keys(
            _filter_duplicate_keys(fingerprints, ["length"]), ["length", "prefix"]
        )
    )
    candidates, _ = split_by_bitmap(texts, bitmap)
    _, unique_ids = split_by_bitmap(fingerprints.select("doc_id"), bitmap)
    digest = text_digest(F.col("text"))
    hashed = materialise(
        candidates.select(
            "doc_id",
            digest.alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row")
    grouped = with_group_aggregates(
        hashed, ["digest"], "row", group_size=(F.sum, F.lit(1)), first=(F.min, sort_key)
    )
    classified = grouped.select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "digest",
    )
    return unique_ids, classified


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row of ``docs``.

    Exactly one row per duplicate group is kept: the one with the smallest id (nulls last), with ties
    broken arbitrarily. Null and empty texts are duplicates of each other. Texts are compared in full,
    regardless of length. Other columns are ignored, and empty input produces an empty result.
    """
    unique_ids, classified = _classify_duplicates(docs)
    singleton_cols = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    return unique_ids.withColumns(singleton_cols).unionByName(classified.drop("digest"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    classified = materialise(_classify_duplicates(docs)[1])
    deduplicated = join_by_id(
        docs, classified.filter("NOT kept").select("doc_id"), "left_anti"
    )
    # If a kept row and a dropped row share an id, disambiguate them by text digest.
    ambiguous_ids = materialise(
        classified.groupBy("doc_id")
        .agg(F.count_distinct("kept").alias("fates"))
        .filter("fates = 2")
    )
    if ambiguous_ids.isEmpty():
        return deduplicated
    kept_keys = classified.filter("kept").select(
        F.struct("doc_id", "digest").alias("identity")
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest(F.col("text")).alias("digest"),
    )
    return deduplicated.union(
        join_by_id(docs, ambiguous_ids, "left_semi")
        .select(join_key.alias("identity"), F.struct("*").alias("row"))
        .join(broadcast_if_small(kept_keys), "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )
