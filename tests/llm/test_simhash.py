"""Tests that fingerprints match a reference weighted SimHash and that block table search matches brute force."""

import random

import pytest
import xxhash

from servocast.llm.simhash import find_near_pairs, compute_fingerprints, with_neighbours
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    replace_random_words,
    uses_python_udf,
    table,
    collect_sorted_tuples,
)

SPARK_HASH_SEED = 42
FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text):
    weighted_hashes = [
        (xxhash.xxh64_intdigest(word, SPARK_HASH_SEED), min(len(word), 16))
        for word in set((text or "").lower().encode().split())
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if sum(
                weight if word_hash >> bit & 1 else -weight
                for word_hash, weight in weighted_hashes
            )
            > 0
        )
    )


def test_fingerprints_match_reference_simhash(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "tied vote"),
        (4, " Größe\tgröße " + "x" * 99),
        (5, generate_random_text(1, 30_000)),
    ]
    fingerprints_df = compute_fingerprints(make_documents_df(spark, [*rows, rows[3]]))
    assert collect_sorted_tuples(fingerprints_df) == [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    assert not uses_python_udf(fingerprints_df)


def test_similar_texts_have_small_hamming_distance(spark):
    text = generate_random_text(1, 500)
    (_, original_hash), (_, edited_hash), (_, unrelated_hash) = collect_sorted_tuples(
        compute_fingerprints(
            table(
                spark,
                enumerate(
                    [
                        text,
                        replace_random_words(text, 2, 1),
                        generate_random_text(2, 500),
                    ]
                ),
            )
        )
    )
    assert (
        hamming_distance(original_hash, edited_hash) <= 6
        and hamming_distance(original_hash, unrelated_hash) >= 20
    )


@pytest.fixture
def crowd():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(300)
    )
    return [
        (doc_id, to_signed_int64(rng.choice(centres) ^ mask))
        for doc_id, mask in enumerate(flip_masks)
    ]


@pytest.mark.parametrize(("radius", "blocks", "page_size"), [(3, 6, 8), (5, 7, 256)])
def test_finds_every_pair_within_radius_exactly_once(
    spark, crowd, radius, blocks, page_size
):
    fingerprints = {fingerprint for _, fingerprint in crowd}
    expected = sorted(
        (low, high, hamming_distance(low, high))
        for low in fingerprints
        for high in fingerprints
        if low < high and hamming_distance(low, high) <= radius
    )
    pairs_df = find_near_pairs(
        table(spark, [*crowd, (999, None)], FINGERPRINT_SCHEMA),
        radius,
        blocks,
        page_size,
    )
    assert collect_sorted_tuples(pairs_df) == expected and not uses_python_udf(pairs_df)


def test_neighbours_are_counted_per_document(spark, crowd, without_broadcasts):
    neighbours = {
        doc_id: [
            other_id
            for other_id, other_fingerprint in crowd
            if hamming_distance(fingerprint, other_fingerprint) <= 3
        ]
        for doc_id, fingerprint in crowd
    }
    expected = [
        (doc_id, fingerprint, len(neighbours[doc_id]) - 1, min(neighbours[doc_id]))
        for doc_id, fingerprint in crowd
    ]
    assert collect_sorted_tuples(
        with_neighbours(
            table(spark, [*crowd, (999, None)], FINGERPRINT_SCHEMA), page_size=16
        )
    ) == [*expected, (999, None, None, None)]


def test_empty_input_returns_no_rows(spark):
    assert (
        with_neighbours(compute_fingerprints(make_documents_df(spark, []))).collect()
        == []
    )
