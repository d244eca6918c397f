"""Build size-balanced shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Linked
documents start in balanced shards, and each iteration proposes moving them to the shard with the most
neighbours. Moves are approved in priority order, subject to shard capacity, and only a few aggregates per
shard are collected to the driver. Unlinked documents are assigned last to even out shard sizes.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servocast.llm.shuffles import (
    MAX_BROADCAST_ROWS,
    select_id_and_text,
    join_lookup,
    materialise,
    with_group_aggregates,
)
from servocast.operators.execution import create_local_dataframe
from servocast.operators.ordering import number_rows

# One row per shard is collected and broadcast, so the broadcast limit caps the shard count.
MAX_SHARDS = MAX_BROADCAST_ROWS

_NUM_BUCKETS = 2**14
_NUM_TIERS = 64
_REQUEST_KEYS = ["tier", "shard", "target"]


def text_size(text: Column) -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one for the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def build_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Build an edge from each duplicate to the lowest ``doc_id`` with the same text, treating null text as empty."""
    hashed_df = materialise(
        select_id_and_text(docs).select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")
        )
    )
    grouped_df = with_group_aggregates(
        hashed_df, ["digest"], "doc_id", other_id=(F.min, "doc_id")
    )
    return grouped_df.filter("other_id < doc_id").select("doc_id", "other_id")


def _fill_shards(df: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign a ``shard`` to rows of ``doc_id``, ``row`` and ``size``, evening out the least-loaded shards."""
    df = df.withColumn(
        "lot", F.pmod(F.xxhash64(F.coalesce("doc_id", "row")), F.lit(_NUM_BUCKETS))
    )
    bucket_sizes = dict(sorted(df.groupBy("lot").agg(F.sum("size")).collect()))
    bucket_offsets = list(accumulate(bucket_sizes.values(), initial=0))
    target_load = min(
        (bucket_offsets[-1] + total) / count
        for count, total in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(0.0, target_load - load) for load in loads[:-1]))
    first_shards = [bisect_right(boundaries, offset) for offset in bucket_offsets]
    layout_df = create_local_dataframe(
        df.sparkSession,
        zip(
            bucket_sizes,
            bucket_offsets,
            first_shards,
            (boundaries[first:last] for first, last in pairwise(first_shards)),
        ),
        "lot long, start long, first_shard int, limits array<double>",
    )
    midpoint = (
        F.col("start")
        + F.sum("size").over(Window.partitionBy("lot").orderBy("doc_id", "row"))
        - F.col("size") / 2
    )
    return (
        df.join(F.broadcast(layout_df), "lot")
        .withColumn("middle", midpoint)
        .withColumn(
            "shard",
            F.col("first_shard")
            + F.size(F.filter("limits", lambda limit: limit <= F.col("middle"))),
        )
        .drop("middle", *layout_df.columns)
    )


def _get_shard_loads(labels: DataFrame, num_shards: int) -> list[int]:
    load_by_shard = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _propose_moves(edges: DataFrame, labels: DataFrame, iteration: int) -> DataFrame:
    """Return documents with more neighbours in a ``target`` shard than in their own, with a priority ``tier``.

    To stop neighbours from swapping shards indefinitely, a move requires a neighbour in the target shard with
    a smaller id on even iterations, or a larger id on odd ones. Deferred moves have a null tier.
    """
    is_eligible = (
        F.col("other_id") > F.col("doc_id")
        if iteration % 2
        else F.col("other_id") < F.col("doc_id")
    )
    neighbours = labels.select(
        F.col("doc_id").alias("other_id"), F.col("shard").alias("target")
    )
    gain = F.col("best.votes") - F.col("at_home")
    jitter = (
        F.pmod(F.xxhash64("doc_id", F.lit(iteration)), F.lit(_NUM_BUCKETS))
        / _NUM_BUCKETS
    )
    tier = F.when(
        F.col("best.led"), F.floor(_NUM_TIERS * (1 - 1 / (gain + jitter))).cast("int")
    )
    return (
        join_lookup(edges, neighbours, ["other_id"], "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.max(is_eligible).alias("led"))
        .join(labels.hint("merge"), "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(F.struct("votes", "led", "target")).alias("best"),
            F.sum(
                F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
            ).alias("at_home"),
        )
        .filter(gain > 0)
        .select("doc_id", "size", "shard", "best.target", tier.alias("tier"))
    )


def _aggregate_move_requests(proposals: DataFrame) -> DataFrame:
    """Sum move sizes by tier, source and target. ``needs`` is the running total per target in priority order."""
    priority_window = Window.partitionBy("target").orderBy(
        F.desc("tier"), F.desc("shard")
    )
    requests = (
        proposals.dropna(subset="tier")
        .groupBy(*_REQUEST_KEYS)
        .agg(F.sum("size").alias("size"))
    )
    return requests.withColumn("needs", F.sum("size").over(priority_window))


def _approve_move_requests(
    requests: DataFrame, loads: Sequence[int], quota: float
) -> tuple[DataFrame, dict[int, int]]:
    """Return the requests that fit within the shard quota and the load delta of each affected shard.

    All requests start out approved so that outgoing moves free capacity for incoming ones. A shard over quota
    then rejects its lowest-priority incoming moves, which may in turn push their source shards over quota.
    """
    free_capacity = [math.inf] * len(loads)
    while True:
        capacity_df = create_local_dataframe(
            requests.sparkSession, enumerate(free_capacity), "target int, room double"
        )
        approved_df = requests.join(F.broadcast(capacity_df), "target").filter(
            "needs <= room"
        )
        flows_df = approved_df.selectExpr(
            "stack(2, shard, size, 0L, target, 0L, size) AS (shard, leaving, arriving)"
        )
        flow_totals = flows_df.groupBy("shard").sum("leaving", "arriving").collect()
        for shard, outflow, _ in flow_totals:
            free_capacity[shard] = quota - loads[shard] + outflow
        if all(
            inflow <= max(free_capacity[shard], 0) for shard, _, inflow in flow_totals
        ):
            return approved_df.select(*_REQUEST_KEYS), {
                shard: inflow - outflow for shard, outflow, inflow in flow_totals
            }


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, num_shards: int, quota: float, turns: int
) -> tuple[DataFrame, list[int]]:
    loads, idle_iterations = _get_shard_loads(labels, num_shards), 0
    for iteration in range(turns):
        proposals = materialise(_propose_moves(edges, labels, iteration))
        if proposals.isEmpty():
            break
        approved_df, load_deltas = _approve_move_requests(
            materialise(_aggregate_move_requests(proposals)), loads, quota
        )
        idle_iterations = 0 if load_deltas else idle_iterations + 1
        if idle_iterations == 2:
            break
        if load_deltas:
            moves = join_lookup(
                proposals,
                approved_df,
                _REQUEST_KEYS,
                "doc_id",
                at_most=_NUM_TIERS * num_shards**2,
            ).select("doc_id", "target")
            joined_df = labels.join(moves.hint("merge"), "doc_id", "left")
            labels = materialise(
                joined_df.select(
                    "doc_id", "size", F.coalesce("target", "shard").alias("shard")
                )
            )
            loads = [
                load + load_deltas.get(shard, 0) for shard, load in enumerate(loads)
            ]
    return labels, loads


def assign_shards(
    items: DataFrame,
    links: DataFrame,
    num_shards: int = 16,
    slack: float = 0.01,
    turns: int = 12,
) -> DataFrame:
    """Assign each item a ``shard`` and a ``slot``, its zero-based row number within the shard in id order.

    ``items`` has ``doc_id`` and ``size``. ``links`` has ``doc_id`` and ``other_id``; duplicate edges, self-loops
    and dangling edges are ignored. ``turns`` is the maximum number of iterations. Each shard ends up within
    one document of the mean size, or at most a fraction ``slack`` above it if that cuts fewer edges.

    Linked rows with the same id move together, rows with a null id are unlinked, and a null size counts as 1.
    Existing ``shard`` and ``slot`` columns are replaced; all others are preserved. Empty input returns no rows.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    indexed_df = materialise(
        items.drop("shard", "slot").select(
            F.col("doc_id").cast("long"),
            F.monotonically_increasing_id().alias("row"),
            F.greatest(F.col("size").cast("long"), F.lit(1)).alias("size"),
            F.struct("*").alias("item"),
        )
    )
    symmetric_edges_sql = "inline(array(struct(doc_id, other_id), struct(other_id AS doc_id, doc_id AS other_id)))"
    edges = materialise(
        links.filter("doc_id != other_id").selectExpr(symmetric_edges_sql).distinct()
    )
    linked_ids = edges.select("doc_id").distinct().hint("merge")
    nodes = (
        indexed_df.groupBy("doc_id")
        .agg(F.min("row").alias("row"), F.sum("size").alias("size"))
        .join(linked_ids, "doc_id")
    )
    quota = (1 + slack) * (indexed_df.agg(F.sum("size")).first()[0] or 0) / num_shards

    labels, loads = _propagate_labels(
        edges,
        materialise(_fill_shards(materialise(nodes), [0] * num_shards).drop("row")),
        num_shards,
        quota,
        turns,
    )
    labelled_df = indexed_df.join(labels.drop("size").hint("merge"), "doc_id", "left")
    assigned_df = labelled_df.filter("shard IS NOT NULL").unionByName(
        _fill_shards(labelled_df.filter("shard IS NULL"), loads)
    )
    numbered_df = number_rows(assigned_df, ["shard"], ["doc_id", "row"])
    return numbered_df.select("item.*", "shard", (F.col("seq") - 1).alias("slot"))
