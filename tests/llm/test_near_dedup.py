"""Tests that near-duplicate detection matches a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from servocast.llm import near_dedup, plans
from servocast.llm.components import connected_components
from servocast.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from servocast.llm.shingles import intersection_sizes, shingle_sets, compute_sketches
from tests.llm import support
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    replace_random_words,
    table,
    collect_sorted_tuples,
)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("aAbÄä \t\n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6))
def test_shingle_set_and_intersection_sizes_are_exact(texts):
    actual = shingle_sets(pa.array(["skipped", *texts])[1:], 5)
    expected = [support.get_shingles(text) for text in texts]
    assert [len(shingles) for shingles in actual] == [
        len(shingles) for shingles in expected
    ]
    overlap_counts = intersection_sizes(actual)
    assert all(
        overlap_counts[i, j] == len(expected[i] & expected[j])
        for i in range(len(texts))
        for j in range(i)
    )


def test_sketches_fill_every_coordinate_and_estimate_jaccard_similarity():
    rng = np.random.default_rng(1)
    assert (
        compute_sketches([rng.integers(2**63, size=1, dtype=np.uint64)], 180).max()
        < 2**63
    )
    for size in (10, 100, 3000):
        unions = rng.integers(2**63, size=(100, size), dtype=np.uint64)
        estimates = (
            compute_sketches(list(unions[:, size // 10 :]), 180)
            == compute_sketches(list(unions[:, : -size // 10]), 180)
        ).mean(axis=1)
        assert (
            abs(estimates.mean() - 0.8) < 0.01
            and estimates.std() < 1.2 * (0.8 * 0.2 / 180) ** 0.5
        )


def test_connected_components_of_long_chains_and_stars(spark):
    ids = random.Random(1).sample(range(-300, 300), 200)
    edges = [
        *zip(ids[:60], ids[1:61]),
        *((999, leaf) for leaf in ids[100:]),
        (5000, 5000),
    ]
    component_by_node = support.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, [*edges, (None, 1)], "doc_id long, other_id long")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, component_id)
        for node, component_id in component_by_node.items()
        if node != component_id
    )


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in support.read_sample_table("documents")
    ]
    assert collect_sorted_tuples(
        plans.near_duplicates(spark, support.get_sample_dir())
    ) == support.brute_force_near_duplicates(rows, 85)


def test_skewed_buckets_find_all_duplicates_without_comparing_all_template_pages(
    spark, monkeypatch
):
    base_text = generate_random_text(1, 120)
    template = generate_random_text(2, 100)
    texts = [replace_random_words(base_text, seed % 4, seed) for seed in range(150)] + [
        f"{template} {generate_random_text(seed, 14)}" for seed in range(10, 210)
    ]
    texts += [f"{text} more" for text in texts[-20:]]
    rows = list(zip(random.Random(3).sample(range(1000), len(texts)), texts))
    tile_row_counts = []
    original_verify = near_dedup._verified_links
    monkeypatch.setattr(
        near_dedup,
        "_verified_links",
        lambda tiles_df, *args: tile_row_counts.append(tiles_df.count())
        or original_verify(tiles_df, *args),
    )
    result_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(85, block_places=3)
    )
    assert collect_sorted_tuples(result_df) == support.brute_force_near_duplicates(
        rows, 85
    )
    assert len(tile_row_counts) == 2 and tile_row_counts[1] < 12 * tile_row_counts[0]


def test_threshold_is_inclusive_and_long_texts_are_compared_in_full(
    spark, without_broadcasts
):
    words = generate_random_text(4, 104).split()
    long_text = generate_random_text(5, 100_000)
    texts = [
        " ".join(words),
        " ".join(words[:89]).upper(),
        " ".join(words[16:]),
        long_text,
        f"{long_text} end",
        f"{long_text} {generate_random_text(6, 20_000)}",
    ]
    rows = list(enumerate([*texts, None, "", " \n", "a b", "A\tb", "a b c"]))
    actual = collect_sorted_tuples(
        find_near_duplicates(table(spark, rows), SimilarityConfig(85))
    )
    assert actual == support.brute_force_near_duplicates(rows, 85)
    assert [row[2] for row in actual] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9, 9, 11]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_random_text(7, 200)
    docs_df = make_documents_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, f"{text} more"),
            (None, text),
            (3, None),
            (4, None),
            (5, "other"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        make_documents_df(
            spark, [(1, text), (None, text), (3, None), (4, None), (5, "other")]
        )
    )
