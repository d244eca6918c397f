"""Near-duplicate detection using similarity sketches, LSH banding and exact verification on full shingle sets.

Documents with identical shingle sets are linked directly and reduced to one representative. The remaining
documents are hashed into one bucket per sketch band. Buckets with the same minimum document id (the *anchor*)
form a *neighbourhood*, so a cluster of near duplicates is shuffled once rather than once per band.

Candidate pairs are never materialised as rows. Each *tile* of at most two document blocks is compared
within a task, which returns a spanning forest of the similarity graph. A multi-block neighbourhood is
first compared within each block, which connects a cluster of any size in linear time. Only documents still
outside its largest component are then compared against all other blocks, so no candidate is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servocast.llm.batches import rebatch_by_bytes, limit_arrow_batch_size
from servocast.llm.components import connected_components
from servocast.llm.shingles import (
    band_keys,
    label_components,
    intersection_sizes,
    shingle_sets,
    compute_sketches,
)
from servocast.llm.shuffles import (
    select_id_and_text,
    join_by_id,
    join_lookup,
    materialise,
    broadcast_if_small,
    with_group_aggregates,
)
from servocast.operators.execution import compute_partitions

_CHUNK_BYTES = 2 * 2**20
# A document uses one block slot, plus one per this many shingles. Extra slots are capped at a quarter of the block.
_SHINGLES_PER_SLOT = 512
# Above this many blocks, shuffling a neighbourhood's shingles once is cheaper than replicating it to every block.
_PRUNE_THRESHOLD_BLOCKS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    The number of bands, each of ``band_rows`` rows, is chosen so that the false negative rate at the threshold
    is at most ``miss_rate``. ``block_places`` (slots per block) bounds task memory and does not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    block_places: int = 512

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError("the similarity must be between 50 and 100 percent")

    @property
    def bands(self) -> int:
        """The number of bands in a sketch."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))
            if band_miss_rate
            else 1
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's ``n_shingles``, 128-bit shingle set hash (``set_key``) and LSH ``buckets``."""
    bands = similarity.bands

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            bucket_keys = band_keys(
                compute_sketches(sets, bands * similarity.band_rows), bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_key": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "buckets": pa.FixedSizeListArray.from_arrays(
                        bucket_keys.reshape(-1), bands
                    ).cast(pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, set_key binary, buckets array<long>",
    )


def _slot_count(similarity: SimilarityConfig) -> Column:
    return 1 + F.least(
        F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT),
        F.lit(similarity.block_places // 4),
    )


def _hash_to_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("anchor", "doc_id"), blocks)


def _build_neighbourhoods(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``anchor`` and member document, with the number of ``blocks`` the neighbourhood needs."""
    doc_buckets = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last"))
        .filter("anchor < last")
        .drop("last")
    )
    members = materialise(
        join_lookup(doc_buckets, materialise(shared_buckets), ["bucket"], "doc_id")
        .drop("bucket")
        .distinct()
    )
    return with_group_aggregates(
        members, ["anchor"], "doc_id", places=(F.sum, _slot_count(similarity))
    ).select(
        *members.columns,
        F.ceil(F.col("places") / similarity.block_places).alias("blocks"),
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest of Jaccard-verified edges for each tile, keyed by ``anchor``, ``low`` and ``high``."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids = tile["doc_id"].to_numpy()
        sets = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        overlaps = intersection_sizes(sets)
        adjacency = (overlaps > 0) & (
            100 * overlaps >= similarity.percent * (sizes[:, None] + sizes - overlaps)
        )
        component_ids = doc_ids[label_components(adjacency)]
        return pa.table(
            {
                "doc_id": doc_ids[doc_ids != component_ids],
                "other_id": component_ids[doc_ids != component_ids],
            }
        )

    tile_key = ("anchor", "low", "high")
    return (
        join_by_id(texts, tiles, "inner")
        .select(*tile_key, "doc_id", "text")
        .repartition(compute_partitions(texts.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(build_spanning_forest, "doc_id long, other_id long")
    )


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the anchor to every tile so that the blocks can be connected."""
    own_block = F.array(_hash_to_block(F.col("blocks")))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_blocks = F.when(F.col("doc_id") == F.col("anchor"), all_blocks).otherwise(
        own_block
    )
    return members.select(
        "anchor", "doc_id", F.explode(assigned_blocks).alias("low")
    ).withColumn("high", F.col("low"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep only members that share enough shingles with other components for a new edge to be possible.

    Pages built from the same template fill large buckets without being near duplicates. Their unique
    shingles rule them out here, with no false negatives, before the all-pairs comparison.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            repeated_rows = batch.drop_columns("text").take(
                np.repeat(
                    np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
                )
            )
            yield repeated_rows.append_column(
                "shingle", pa.array(np.concatenate(sets).view(np.int64))
            )

    member_texts = join_by_id(
        texts, materialise(members.select("doc_id", "component_id").distinct()), "inner"
    )
    shingles = materialise(
        member_texts.mapInArrow(
            explode_shingles, "doc_id long, component_id long, shingle long"
        )
    )
    cross_component_counts = (
        with_group_aggregates(
            shingles,
            ["shingle"],
            "doc_id",
            least=(F.min, "component_id"),
            most=(F.max, "component_id"),
        )
        .filter("least < most")
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"))
    )
    min_union_size = (
        F.col("n_shingles") - F.col("shared") + F.greatest("shared", "smallest")
    )
    return (
        with_group_aggregates(
            members, ["anchor"], "doc_id", smallest=(F.min, "n_shingles")
        )
        .join(cross_component_counts, "doc_id")
        .filter(100 * F.col("shared") >= similarity.percent * min_union_size)
        .select(*members.columns)
    )


def _build_cross_component_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that compare each member outside its neighbourhood's largest component with all other members."""
    block_layout = (
        members.groupBy("anchor", "component_id")
        .agg(F.sum(_slot_count(similarity)).alias("places"))
        .groupBy("anchor")
        .agg(
            F.max_by("component_id", "places").alias("largest"),
            F.ceil(F.max("places") / similarity.block_places).alias("settled"),
            F.ceil((F.sum("places") - F.max("places")) / similarity.block_places).alias(
                "loose"
            ),
        )
        .filter("loose > 0")
    )
    is_outside_largest = F.col("component_id") != F.col("largest")
    n_outside_blocks = F.col("loose")
    n_largest_blocks = F.col("settled")
    own_block = F.when(is_outside_largest, _hash_to_block(n_outside_blocks)).otherwise(
        n_outside_blocks + _hash_to_block(n_largest_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outside_largest, n_outside_blocks + n_largest_blocks).otherwise(
            n_outside_blocks
        )
        - 1,
    )
    return (
        join_lookup(members, materialise(block_layout), ["anchor"], "doc_id")
        .select(
            "anchor",
            "doc_id",
            own_block.alias("own"),
            F.explode(paired_blocks).alias("other"),
        )
        .select(
            "anchor",
            "doc_id",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect all similar documents in each neighbourhood. Scans the corpus once."""
    max_blocks = members.agg(F.max("blocks")).first()[0] or 0
    if max_blocks <= 1:
        return _verified_links(_build_diagonal_tiles(members), texts, similarity)

    texts = materialise(join_by_id(texts, members, "left_semi"))
    components = connected_components(
        _verified_links(_build_diagonal_tiles(members), texts, similarity)
    )
    candidates = _with_components(members.filter("blocks > 1"), components)
    if max_blocks > _PRUNE_THRESHOLD_BLOCKS:
        needs_pruning = F.col("blocks") > _PRUNE_THRESHOLD_BLOCKS
        candidates = materialise(
            candidates.filter(~needs_pruning).unionByName(
                _prune_candidates(candidates.filter(needs_pruning), texts, similarity)
            )
        )
    cross_component_edges = _verified_links(
        materialise(_build_cross_component_tiles(candidates, similarity)),
        texts,
        similarity,
    )
    return components.toDF("doc_id", "other_id").unionByName(cross_component_edges)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Texts are
    never truncated. A null or blank text has no shingles and no edges. Rows with the same id are treated as
    one document, which can match on any of its texts. A row with a null id has no edges or component and is
    kept. Other columns are ignored, and empty input produces an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs)
    sketches = materialise(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    set_keys = valid_sketches.select("doc_id", "set_key")
    exact_matches = materialise(
        with_group_aggregates(
            set_keys, ["set_key"], "doc_id", other_id=(F.min, "doc_id")
        ).filter("other_id < doc_id")
    )
    members = materialise(
        _build_neighbourhoods(
            valid_sketches.join(
                broadcast_if_small(exact_matches), ["doc_id", "set_key"], "left_anti"
            ),
            similarity,
        )
    )
    edges = _find_similarity_edges(members, texts, similarity)
    components = connected_components(edges.unionByName(exact_matches.drop("set_key")))
    labelled_docs = _with_components(
        sketches.select("doc_id", "n_shingles"), components
    )
    return labelled_docs.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    labelled_docs = find_near_duplicates(docs, similarity).dropna(subset="doc_id")
    affected_ids = materialise(
        labelled_docs.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unaffected_docs = join_by_id(docs, affected_ids, "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        join_by_id(docs, repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
