"""SimHash fingerprinting and near-duplicate search using only built-in Spark functions.

Based on Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servocast.llm.shuffles import join_lookup, materialise

BITS = 64
MAX_TERM_WEIGHT = 16

_HALF_BITS = BITS // 2


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keys`` and its 64-bit SimHash ``fingerprint``.

    The terms are a text's distinct lowercase words, and each bit is a weighted majority vote over their hashes.
    Terms are weighted by length because short words tend to be common and, unlike corpus frequency, length
    gives a text the same fingerprint in every corpus. A tie clears the bit, so null or blank text has the
    fingerprint 0. Texts are not truncated. Rows with the same keys and text are deduplicated, keys may be
    null, other columns are ignored, and empty input gives an empty result.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    terms_df = (
        docs.select(*keys, F.xxhash64("text").alias("_text"), "text")
        .select(*keys, "_text", F.explode_outer(words).alias("_term"))
        .withColumns(
            {
                "_hash": F.xxhash64("_term"),
                "_weight": F.least(F.octet_length("_term"), F.lit(MAX_TERM_WEIGHT)),
            }
        )
    )
    # Each sum packs the votes for two bits, one per 32-bit half. A document's terms are aggregated map-side.
    votes = [
        F.expr(f"sum((_hash >> {bit} & {1 << _HALF_BITS | 1}) * _weight) AS _ayes{bit}")
        for bit in range(_HALF_BITS)
    ]
    majority_bits = (
        f"shiftleft(bigint(2 * (_ayes{bit % _HALF_BITS} >> {bit - bit % _HALF_BITS} & {2**_HALF_BITS - 1}) > _all), {bit})"
        for bit in range(BITS)
    )
    return (
        terms_df.groupBy(*keys, "_text")
        .agg(F.sum("_weight").alias("_all"), *votes)
        .select(*keys, F.expr(" | ".join(majority_bits)).alias("fingerprint"))
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _table_masks(radius: int, num_blocks: int) -> Column:
    """Return one bit mask per hash table, selecting the leading blocks of that table's permutation.

    Fingerprints within the radius differ in at most ``radius`` blocks, so they match under at least one mask.
    """
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            "there must be more blocks than the radius, and at most one per bit"
        )
    prefixes = combinations(range(num_blocks), num_blocks - radius)
    masks = (
        sum(1 << bit for bit in range(BITS) if bit * num_blocks // BITS in prefix)
        for prefix in prefixes
    )
    return F.array(
        *[F.lit(mask - (mask >> (BITS - 1) << BITS)).cast("long") for mask in masks]
    )


def _find_neighbours(
    df: DataFrame, radius: int, num_blocks: int, page_size: int
) -> DataFrame:
    """Return rows pairing a ``fingerprint`` with ``others``, a bounded array of its neighbours.

    ``df`` must be materialised and contain distinct fingerprints. Each hash bucket is split into pages and
    each page pair is compared in its own row, which spreads a skewed bucket across tasks. To avoid
    duplicates, a match is only emitted by the first hash table that finds it.
    """
    masks = _table_masks(radius, num_blocks)
    bucket_keys = ["table", "leading"]
    tables_df = df.select(
        "fingerprint",
        F.struct("*").alias("entry"),
        F.posexplode(masks).alias("table", "mask"),
    )
    tables_df = tables_df.withColumn(
        "leading", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    page_counts_df = (
        tables_df.groupBy(*bucket_keys)
        .count()
        .filter("count > 1")
        .select(*bucket_keys, F.ceil(F.col("count") / page_size).alias("pages"))
    )
    pages_df = materialise(
        join_lookup(tables_df, materialise(page_counts_df), bucket_keys, "fingerprint")
        .groupBy(
            *bucket_keys,
            "pages",
            F.pmod(F.xxhash64("fingerprint"), F.col("pages")).alias("page"),
        )
        .agg(F.collect_list("entry").alias("entries"))
    )
    pairs_df = pages_df.select(
        *bucket_keys,
        "page",
        F.explode(F.sequence(F.lit(0), F.col("pages") - 1)),
        "entries",
    )
    probes_df = pairs_df.toDF(*bucket_keys, "mine", "theirs", "probes")
    candidates_df = pairs_df.toDF(*bucket_keys, "theirs", "mine", "stored")

    def find_matches(probe: Column) -> Column:
        def is_match(candidate: Column) -> Column:
            diff_bits = probe["fingerprint"].bitwiseXOR(candidate["fingerprint"])
            first_table = (
                F.array_position(
                    F.transform(masks, lambda mask: mask.bitwiseAND(diff_bits)), 0
                )
                - 1
            )
            return F.bit_count(diff_bits).between(1, radius) & (
                first_table == F.col("table")
            )

        return F.struct(
            probe["fingerprint"].alias("fingerprint"),
            F.filter("stored", is_match).alias("others"),
        )

    joined_df = probes_df.join(
        candidates_df.hint("merge"), [*bucket_keys, "mine", "theirs"]
    )
    return joined_df.select(
        F.inline(
            F.filter(
                F.transform("probes", find_matches),
                lambda result: F.size(result["others"]) > 0,
            )
        )
    )


def find_near_pairs(
    df: DataFrame, radius: int = 3, num_blocks: int = 6, page_size: int = 256
) -> DataFrame:
    """Return all pairs within ``radius`` bits, ordered so that ``fingerprint < other``, with their ``distance``.

    Fingerprints are deduplicated and nulls are dropped; join on the fingerprint to recover the documents.
    Raising ``num_blocks`` gives more hash tables with smaller buckets. Neither it nor ``page_size`` affects the result.
    """
    matches_df = _find_neighbours(
        materialise(df.select("fingerprint").dropna().distinct()),
        radius,
        num_blocks,
        page_size,
    )
    pairs_df = matches_df.select(
        "fingerprint", F.explode("others.fingerprint").alias("other")
    ).filter("fingerprint < other")
    return pairs_df.withColumn(
        "distance", hamming_distance(F.col("fingerprint"), F.col("other"))
    )


def with_neighbours(
    df: DataFrame, radius: int = 3, num_blocks: int = 6, page_size: int = 256
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``, the minimum id in range.

    ``first_near_id`` includes the row itself, so it equals ``doc_id`` when there is no earlier near duplicate.
    Both columns are null for a null fingerprint. ``df`` is read twice and should be materialised.
    """
    aggs = (F.sum("docs").alias("docs"), F.min("first_id").alias("first_id"))
    keyed_df = df.drop("n_near", "first_near_id").select(
        "fingerprint", "doc_id", F.struct("*").alias("row")
    )
    per_doc_df = keyed_df.select(
        "fingerprint", F.lit(1).alias("docs"), F.col("doc_id").alias("first_id")
    ).dropna(subset="fingerprint")
    exact_df = materialise(per_doc_df.groupBy("fingerprint").agg(*aggs))
    near_df = _find_neighbours(exact_df, radius, num_blocks, page_size).select(
        "fingerprint",
        F.aggregate(
            "others.docs", F.lit(0).cast("long"), lambda acc, count: acc + count
        ).alias("docs"),
        F.array_min("others.first_id").alias("first_id"),
    )
    duplicates_df = materialise(
        exact_df.unionByName(near_df)
        .groupBy("fingerprint")
        .agg(*aggs)
        .filter("docs > 1")
    )
    has_fingerprint = F.col("fingerprint").isNotNull()
    return join_lookup(
        keyed_df, duplicates_df, ["fingerprint"], "doc_id", "left"
    ).select(
        "row.*",
        F.when(has_fingerprint, F.coalesce(F.col("docs") - 1, F.lit(0))).alias(
            "n_near"
        ),
        F.when(has_fingerprint, F.coalesce("first_id", "doc_id")).alias(
            "first_near_id"
        ),
    )
