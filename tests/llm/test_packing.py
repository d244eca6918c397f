"""Tests that sequence packing preserves every token, respects capacity and leaves little unused space."""

import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from servocast.llm import plans
from servocast.llm.length_patterns import (
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
)
from servocast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    get_sample_dir,
    read_sample_table,
    table,
    collect_sorted_tuples,
)


def compute_expected_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def filled(runs):
    sequence_lengths = Counter()
    ranks_by_length = defaultdict(list)
    for run in runs:
        for i in range(run.pieces):
            sequence_lengths[run.first_sequence + i // run.per_sequence] += run.length
            ranks_by_length[run.length].append(run.first_rank + i)
    return sequence_lengths, ranks_by_length


def test_fit_satisfies_nonnegative_least_squares_optimality_conditions():
    patterns = np.array(list(enumerate_patterns(24, 3, 24)))
    weights = np.sqrt(np.arange(25) / 24)
    demand = np.random.default_rng(1).integers(500, size=25).astype(float)
    matrix = (
        np.array([np.bincount(pattern, minlength=25) for pattern in patterns]) * weights
    )
    repeats = fit_repeats(patterns, demand, weights)
    negative_gradient = matrix @ (
        demand * weights - sum(count * matrix[row] for row, count in repeats.items())
    )
    assert (
        min(repeats.values()) >= 0
        and negative_gradient.max() < 1e-3
        and np.abs(negative_gradient[list(repeats)]).max() < 1e-6
    )


@settings(max_examples=60, deadline=None)
@given(
    st.integers(1, 50).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity),
            st.dictionaries(st.integers(1, capacity), st.integers(1, 40)),
        )
    )
)
def test_plan_assigns_every_chunk_exactly_once(case):
    capacity, histogram = case
    sequence_lengths, ranks_by_length = filled(
        plan_sequences(histogram, capacity, classes=16)
    )
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert {length: sorted(ranks) for length, ranks in ranks_by_length.items()} == {
        length: list(range(count)) for length, count in histogram.items()
    }


def test_patterns_find_a_perfect_packing_that_best_fit_misses():
    assert len(filled(plan_sequences({800: 1000, 624: 2000}, 2048))[0]) == 1000


def test_length_bucketing_preserves_packing_efficiency():
    lengths = np.random.default_rng(0).lognormal(6, 1, 200_000).astype(int) % 2048 + 1
    sequence_lengths, _ = filled(plan_sequences(Counter(lengths.tolist()), 2048))
    assert (
        max(sequence_lengths.values()) <= 2048
        and sequence_lengths.total() == lengths.sum()
    )
    assert len(sequence_lengths) <= 1.0003 * lengths.sum() / 2048


@pytest.mark.parametrize("lower_case", [False, True])
def test_edge_case_chunks_round_trip_through_packed_sequences(
    spark, tmp_path, lower_case
):
    tokenizer_config = json.loads(
        plans.tokenizer_file(plans.TRAINING_TOKENIZER).read_text()
    )
    tokenizer_path = tmp_path / "tokenizer.json"
    tokenizer_path.write_text(
        json.dumps(
            {
                **tokenizer_config,
                "normalizer": {"type": "Lowercase"} if lower_case else None,
            }
        )
    )
    random_text = "".join(
        random.Random(1).choices("Ab 1's  \n\t\xa0 　é語.\x1c", k=5000)
    )
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, " a <|endoftext|> "),
        (5, random_text),
        (6, generate_random_text(1, 20_000)),
    ]
    expected = list(compute_expected_chunks(rows, tokenizer_path, 64))
    chunks_df = tokenize_and_split(make_documents_df(spark, rows), tokenizer_path, 64)
    packed_df = pack_pieces(
        chunks_df.withColumns(
            {name: F.lit("own") for name in ("seq", "row", "offset")}
        ),
        64,
    )
    assert collect_sorted_tuples(packed_df, *chunks_df.columns, "seq", "row") == [
        (*chunk, "own", "own") for chunk in expected
    ]
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        == row.ids
        for row in packed_df.collect()
    )
    assert max(map(len, sequences.values())) <= 4 * 64


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark, [(1, 0, 65), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            64,
        )


def test_query_produces_near_optimal_sequence_count(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_table("documents")]
    expected_chunks = compute_expected_chunks(
        rows, plans.tokenizer_file(plans.TRAINING_TOKENIZER), 2048
    )
    actual = collect_sorted_tuples(plans.packed_sequences(spark, get_sample_dir()))
    assert [row[:5] for row in actual] == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    end_offsets = Counter()
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert (
        max(end_offsets.values()) <= 2048
        and len(end_offsets) <= 1.005 * sum(end_offsets.values()) / 2048 + 1
    )
