"""Tests that the recursive BPE queries produce the same token IDs as tiktoken and decode back to the input."""

import hashlib
import random
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from servocast.llm import bpe, plans
from servocast.llm.bpe import BytePairCodec
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    get_sample_dir,
    read_sample_table,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_rank_file(plans.tokenizer_file(plans.MULTILINGUAL_RANKS))


def make_tiktoken_encoder(codec):
    return tiktoken.Encoding(
        "test", pat_str=codec.pattern, mergeable_ranks=codec.ranks, special_tokens={}
    ).encode_ordinary


def test_encoding_matches_tiktoken_for_arbitrary_text(codec):
    database = bpe._Database(codec.ranks, codec._merges(), codec.pattern)
    reference_encode = make_tiktoken_encoder(codec)

    @settings(max_examples=30, deadline=None)
    @given(
        st.lists(
            st.text(st.characters(max_codepoint=0x4FF)) | st.text("ae 's\n1é語😀 "),
            min_size=1,
        )
    )
    def check_round_trip(texts):
        token_ids = database.encode(pa.array(texts))
        assert token_ids.to_pylist() == [reference_encode(text) for text in texts]
        assert database.decode(token_ids).to_pylist() == [
            text.encode() for text in texts
        ]

    check_round_trip()


def test_merges_follow_rank_order_when_token_outranks_its_parts():
    rng = random.Random(1)
    multibyte_tokens = [
        bytes(token)
        for length in (2, 3, 4, 5)
        for token in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 45)
    codec = BytePairCodec({token: rank for rank, token in enumerate(tokens)})
    words = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(1, 40), 255, 256, 257, 900] * 3
    ]
    token_ids = bpe._Database(codec.ranks, codec._merges(), codec.pattern).encode(
        pa.array(words)
    )
    assert token_ids.to_pylist() == list(map(make_tiktoken_encoder(codec), words))


def test_edge_case_rows_round_trip(spark, codec):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "<|endoftext|>\0"),
        (3, "<|endoftext|>\0"),
        (4, generate_random_text(1, 80_000)),
        (5, "a" * 30_000),
    ]
    encoded_df = codec.encode(make_documents_df(spark, rows))
    reference_encode = make_tiktoken_encoder(codec)
    assert collect_sorted_tuples(encoded_df) == [
        (doc_id, reference_encode(text or "")) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(codec.decode(encoded_df)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]
    assert codec.encode(make_documents_df(spark, []), decode_again=True).collect() == []


def test_unknown_ids_decode_to_null(spark, codec):
    known_id = codec.ranks[b"a"]
    encoded_df = table(
        spark,
        enumerate([None, [known_id, 10**6], [None], [known_id]]),
        "doc_id long, ids array<int>",
    )
    assert collect_sorted_tuples(codec.decode(encoded_df.coalesce(1))) == [
        (0, b""),
        (1, None),
        (2, None),
        (3, b"a"),
    ]


def test_query_hashes_token_ids_and_decoded_bytes(spark, codec):
    reference_encode = make_tiktoken_encoder(codec)
    expected = []
    for row in read_sample_table("documents", "sf0.001"):
        token_ids = reference_encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_tuples(
        plans.token_round_trip(spark, get_sample_dir("sf0.001"))
    ) == sorted(expected)
