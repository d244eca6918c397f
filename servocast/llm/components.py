"""Connected components of a document graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.llm.shuffles import join_lookup, materialise


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger id to its smaller id, and deduplicate."""
    return materialise(
        edges.filter("doc_id != other_id")
        .groupBy(
            F.greatest("doc_id", "other_id").alias("doc_id"),
            F.least("doc_id", "other_id").alias("other_id"),
        )
        .agg(F.max("moved").alias("moved"))
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``doc_id``, ``other_id``) edges, return each document's smallest reachable id as ``component_id``.

    The document with the smallest id in each component is omitted. In each iteration, a document's parent is
    its smallest neighbour. The edge to the parent is redirected to the grandparent, and every other edge moves to its
    endpoints' parents. The edge count never grows, and a chain of n documents takes about log n iterations.
    """
    edges = _canonicalise_edges(input_edges.withColumn("moved", F.lit(True)))
    while True:
        edge_count, any_moved = edges.agg(F.count("*"), F.max("moved")).first()
        if not any_moved:
            return edges.select("doc_id", F.col("other_id").alias("component_id"))
        parents = edges.groupBy("doc_id").agg(F.min("other_id").alias("parent"))
        edges_with_parents = join_lookup(
            edges, parents, ["doc_id"], "other_id", at_most=edge_count
        )
        edges_with_parents = join_lookup(
            edges_with_parents,
            parents.toDF("other_id", "other_parent"),
            ["other_id"],
            "doc_id",
            "left",
            edge_count,
        )
        is_parent_edge = F.col("other_id") == F.col("parent")
        edges = _canonicalise_edges(
            edges_with_parents.select(
                F.when(is_parent_edge, F.col("doc_id"))
                .otherwise(F.col("parent"))
                .alias("doc_id"),
                F.coalesce("other_parent", "other_id").alias("other_id"),
                (~is_parent_edge | F.col("other_parent").isNotNull()).alias("moved"),
            )
        )
