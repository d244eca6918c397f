"""Tests that shards are balanced and that linked documents are co-located where balance allows."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from servocast.llm import plans
from servocast.llm.sharding import assign_shards, build_duplicate_edges, text_size
from tests.llm.support import (
    make_documents_df,
    get_sample_dir,
    read_sample_table,
    table,
    collect_sorted_tuples,
)

ITEMS = "doc_id long, size long"
LINKS = "doc_id long, other_id long"


def test_query_colocates_duplicate_texts_in_balanced_shards(spark):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_table("documents")
    }
    assignments = collect_sorted_tuples(plans.balanced_shards(spark, get_sample_dir()))
    assert [row[:4] for row in assignments] == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc_id, size, _, _, shard, slot, _ in assignments:
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_text[texts[doc_id]].add(shard)
    assert sorted(loads) == list(range(16)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        abs(load - loads.total() / 16) <= max(map(len, texts.values()))
        for load in loads.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_propagation_finds_communities_when_every_document_is_linked(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 800)
    edges = [
        (ids[i], ids[i - i % 10 + rng.randrange(10)])
        for i in range(800)
        for _ in range(4)
    ]
    assignments_df = assign_shards(
        table(spark, [(doc_id, 10) for doc_id in ids], ITEMS),
        table(spark, edges, LINKS),
        4,
        0.05,
        turns=5,
    )
    shard_by_id = dict(collect_sorted_tuples(assignments_df, "doc_id", "shard"))
    assert max(Counter(shard_by_id.values()).values()) <= 1.05 * 200
    assert sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges) < 0.2 * len(
        edges
    )


def test_splits_component_larger_than_a_shard(spark, without_broadcasts):
    items_df = table(spark, [(doc_id, 5) for doc_id in range(960)], ITEMS)
    assignments_df = assign_shards(
        items_df,
        table(spark, [(doc_id, 0) for doc_id in range(320)], LINKS),
        8,
        turns=2,
    )
    shard_by_id = dict(collect_sorted_tuples(assignments_df, "doc_id", "shard"))
    assert set(Counter(shard_by_id.values()).values()) <= {119, 120, 121}
    assert sum(shard_by_id[doc_id] == shard_by_id[0] for doc_id in range(320)) > 110


def test_balances_thousands_of_shards_and_colocates_linked_pairs(spark):
    items_df = spark.range(100_000).selectExpr("id AS doc_id", "1 + id % 5 AS size")
    edges_df = spark.range(5000).selectExpr(
        "2 * id AS doc_id", "2 * id + 1 AS other_id"
    )
    assignments = collect_sorted_tuples(
        assign_shards(items_df, edges_df, 2000, turns=2), "doc_id", "size", "shard"
    )
    loads = Counter()
    for _, size, shard in assignments:
        loads[shard] += size
    assert sorted(loads) == list(range(2000)) and all(
        abs(load - 150) <= 5 for load in loads.values()
    )
    assert all(
        assignments[doc_id][2] == assignments[doc_id + 1][2]
        for doc_id in range(0, 10_000, 2)
    )


def test_assigns_every_edge_case_row_to_a_shard(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (None, "a"),
            (3, None),
            (4, ""),
            (5, "x" * 1_000_000),
        ],
    )
    items_df = docs_df.withColumn(
        "size", F.when(F.col("doc_id") != 4, text_size(F.col("text")))
    )
    edges_df = build_duplicate_edges(docs_df).union(
        table(spark, [(1, 99), (5, 5), (None, 2)], LINKS)
    )
    assignments_df = assign_shards(
        items_df.withColumn("shard", F.lit("old")), edges_df, 2, turns=2
    )
    assert assignments_df.columns == [*items_df.columns, "shard", "slot"]
    assignments = collect_sorted_tuples(assignments_df)
    assert [row[:-2] for row in assignments] == collect_sorted_tuples(items_df) and len(
        {row[-2:] for row in assignments}
    ) == len(assignments)
    assert len({row[-2] for row in assignments if row[0] in (1, 2)}) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(table(spark, [], ITEMS), table(spark, [], LINKS)).collect() == []
    )
