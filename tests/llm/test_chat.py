"""Tests that formatted conversations parse back losslessly. All turns are synthetic test data."""

import random

from pyspark.sql import functions as F

from servocast.llm.chat import (
    PART_TYPE,
    format_conversations,
    extract_spans,
    parse_turns,
    text_parts,
)
from tests.llm.support import uses_python_udf, table, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string"


def run_format_conversations(spark, rows, **options):
    turns_df = table(spark, rows, f"{TURNS_SCHEMA}, text string").withColumn(
        "parts", text_parts(F.col("text"))
    )
    return format_conversations(
        turns_df.withColumns(
            {name: F.lit("own") for name in ("segment", "rank", "flat")}
        ),
        **options,
    )


def parse_examples(examples_df):
    text_col = F.col("text")
    rows = examples_df.select(
        "conv_id", parse_turns(text_col), extract_spans(text_col, F.col("loss_spans"))
    ).collect()
    return {
        conv_id: ([tuple(turn) for turn in turns], loss_texts)
        for conv_id, turns, loss_texts in rows
    }


def test_control_strings_round_trip_in_texts_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        ">",
        "/",
        "\\",
        "turn>",
        "</turn>\n",
        "<turn>",
        "</role>",
        "<role>",
        "<image/>",
        "$1",
        "é😀",
        "\n",
        " ",
    ]

    def make_random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_random_string()]),
                make_random_string(),
            )
            for _ in range(5)
        ]
        for conv_id in range(300)
    }
    examples_df = run_format_conversations(
        spark,
        [
            (conv_id, turn, *turns[turn])
            for conv_id, turns in conversations.items()
            for turn in (3, 1, 4, 0, 2)
        ],
    )
    assert parse_examples(examples_df) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }
    assert not uses_python_udf(examples_df)


def test_attachments_become_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Was ist <image/>?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 56},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf"},
        {"type": "text", "text": "Eine Tür"},
        None,
    ]
    turns_df = table(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", [])],
        f"{TURNS_SCHEMA}, parts array<{PART_TYPE}>",
    )
    (example,) = format_conversations(turns_df).collect()
    assert example.text == (
        "<turn><role>user</role>Was ist <\\image/>?\n<image/>\n<audio/></turn>\n"
        "<turn><role>assistant</role><document/>\nEine Tür\n</turn>\n<turn><role>user</role></turn>\n"
    )
    text_bytes = example.text.encode()
    assert [
        (attachment.kind, attachment.uri, attachment.tokens)
        for attachment in example.attachments
    ] == [("image", "a.png", 6), ("audio", "b.wav", 50), ("document", "c.pdf", 256)]
    assert all(
        text_bytes[attachment.start :].startswith(f"<{attachment.kind}/>".encode())
        for attachment in example.attachments
    )
    assert [
        text_bytes[start : start + length].decode()
        for start, length in example.loss_spans
    ] == ["Eine Tür", ""]
    assert example.attachment_tokens == 312


def test_null_and_duplicate_turns_are_ordered_deterministically(spark):
    long_text = "long " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    assert parse_examples(run_format_conversations(spark, rows)) == {
        1: (
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            [],
        ),
        None: ([("assistant", long_text)], [long_text]),
    }
    assert run_format_conversations(spark, []).collect() == []


def test_long_conversation_splits_losslessly_into_bounded_segments(spark):
    rows = [
        (conv_id, turn if turn < 5 else None, "user", f"line {turn}")
        for conv_id in (None, 1)
        for turn in range(25)
    ]
    segments = collect_sorted_tuples(
        run_format_conversations(
            spark, [*rows, (2, 0, "user", "short")], segment_turns=10
        ),
        "conv_id",
        "segment",
        "n_segments",
        "text",
    )
    expected = [
        (conv_id, segment, 3, turn_count)
        for conv_id in (None, 1)
        for segment, turn_count in enumerate([10, 10, 5])
    ]
    assert [(*row[:3], row[3].count("<turn>")) for row in segments] == [
        *expected,
        (2, 0, 1, 1),
    ]
    assert (
        "".join(row[3] for row in segments[:3])
        == run_format_conversations(spark, rows).first().text
    )
