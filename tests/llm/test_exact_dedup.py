"""Tests that exact deduplication matches grouping by the full normalised text."""

import duckdb

from servocast.llm import exact_dedup, plans
from servocast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    get_sample_dir,
    table,
    collect_sorted_tuples,
)


def test_query_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{get_sample_dir()}/documents.parquet'"
    )
    assert collect_sorted_tuples(plans.exact_copies(spark, get_sample_dir())) == sorted(
        connection.execute(plans.EXACT_DUPLICATES_SQL).fetchall()
    )


def test_normalises_only_whitespace_runs_and_compares_long_texts_in_full(
    spark, without_broadcasts
):
    long_text = "x" * 2_000_000
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "A b",
        "a\xa0b",
        None,
        "",
        f"{long_text}1",
        f"{long_text}2",
        f"{long_text}1",
    ]
    actual = collect_sorted_tuples(
        find_exact_duplicates(table(spark, enumerate(texts)))
    )
    canonical_ids = [0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 8]
    assert actual == [
        (
            doc_id,
            canonical_id,
            canonical_ids.count(canonical_id),
            doc_id == canonical_id,
        )
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]


def test_texts_that_differ_in_length_or_prefix_are_not_hashed_in_full(spark):
    prefix = generate_random_text(1, 50)
    unique_df, classified_df = exact_dedup._classify_duplicates(
        table(
            spark, enumerate(["short", "other", "longer", f"{prefix} a", f"{prefix} b"])
        )
    )
    assert collect_sorted_tuples(unique_df) == [
        (0,),
        (1,),
        (2,),
    ] and collect_sorted_tuples(classified_df, "doc_id", "kept") == [
        (3, True),
        (4, True),
    ]


def test_keeps_one_row_per_text_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_tuples(
        drop_exact_duplicates(docs_df)
    ) == collect_sorted_tuples(
        make_documents_df(spark, [(1, "a"), (2, "b"), (None, "c"), (3, None)])
    )
    classified_rows = collect_sorted_tuples(find_exact_duplicates(docs_df))
    assert len(classified_rows) == len(rows)
    assert [row[:3] for row in classified_rows if row[3]] == [
        (None, None, 2),
        (1, 1, 4),
        (2, 2, 1),
        (3, 3, 1),
    ]
