"""Tests that joins by ID return the same rows with the broadcast, bitmap filter and shuffle strategies."""

import pytest
from pyspark.sql import functions as F

from servocast.llm import shuffles
from servocast.llm.exact_dedup import drop_exact_duplicates
from servocast.llm.near_dedup import drop_near_duplicates
from servocast.llm.shuffles import build_id_bitmap, join_by_id, split_by_bitmap
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    table,
    collect_sorted_tuples,
)

ROWS = [
    (None, "no id"),
    (1, "one"),
    (1, "one"),
    *((doc_id, None) for doc_id in range(2, 200)),
]


def make_wide_documents_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["word", "bit", "bits", "_listed", "identity"], F.lit("own")
    )
    return make_documents_df(spark, rows).withColumns(
        {"doc_id": F.col("doc_id").cast("int"), **conflicting_columns}
    )


@pytest.mark.parametrize(
    "limit, words",
    [(100, 1), (0, 1), (0, 0)],
    ids=["broadcast", "crowded bitmap", "shuffle"],
)
def test_all_join_strategies_return_same_rows(spark, monkeypatch, limit, words):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(shuffles, "_BITMAP_WORDS", words)
    ids = [None, *range(1, 250, 10)]
    docs_df = make_wide_documents_df(spark, ROWS)
    lookup_df = table(spark, [(doc_id, 7) for doc_id in ids], "doc_id long, tile int")
    rows = collect_sorted_tuples(docs_df)
    assert collect_sorted_tuples(join_by_id(docs_df, lookup_df, "inner")) == [
        (*row, 7) for row in rows if row[0] in ids
    ]
    assert collect_sorted_tuples(join_by_id(docs_df, lookup_df, "left_semi")) == [
        row for row in rows if row[0] in ids
    ]
    assert collect_sorted_tuples(join_by_id(docs_df, lookup_df, "left_anti")) == [
        row for row in rows if row[0] not in ids
    ]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(100_000).toDF("doc_id")
    candidates_df, unmatched_df = split_by_bitmap(
        docs_df, build_id_bitmap(docs_df.filter("doc_id < 10000"))
    )
    assert (
        unmatched_df.filter("doc_id < 10000").isEmpty()
        and 10_000 <= candidates_df.count() < 10_100
    )


def test_removes_duplicates_when_ids_exceed_broadcast_limit(spark, without_broadcasts):
    text = generate_random_text(1, 200)
    expected_rows = [
        (None, "no id"),
        (None, "none either"),
        (1, text),
        (2, "other"),
        (4, None),
    ]
    docs_df = make_wide_documents_df(
        spark, [*expected_rows, (1, text), (2, text), (3, f"{text} more"), (5, "")]
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(shuffles.materialise(drop_exact_duplicates(docs_df)))
    ) == collect_sorted_tuples(make_wide_documents_df(spark, expected_rows))
