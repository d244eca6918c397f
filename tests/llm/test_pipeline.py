"""Tests that the packed sequences reflect every pipeline stage. The toxic text and password are synthetic."""

from pathlib import Path
from urllib.parse import urlsplit

import corpus_pipeline
from servocast.llm.shuffles import materialise
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    get_sample_dir,
    read_sample_table,
    collect_sorted_tuples,
)


def test_each_stage_processes_previous_stage_output(spark):
    text = generate_random_text(1, 300)
    long_text = generate_random_text(2, 30_000)
    rows = [
        (None, "no id"),
        (1, text + " you stupid idiot, you worthless moron, you pathetic loser"),
        (2, text),
        (2, text),
        (3, text.replace(" ", "\n")),
        (4, f"{text} more"),
        (5, f"{long_text} password=9f8e7d6c5b4a39281a"),
        (6, None),
        (7, ""),
    ]
    docs_df, ids_by_stage = make_documents_df(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, get_sample_dir("sf0.001")))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ]
    assert ids_by_stage == {
        "toxicity": [None, 2, 2, 3, 4, 5, 6, 7],
        "exact_dedup": [None, 2, 4, 5, 6],
        "near_dedup": [None, 2, 5, 6],
        "secret_scan": [None, 2, 5, 6],
    }
    assert collect_sorted_tuples(docs_df) == collect_sorted_tuples(
        make_documents_df(
            spark, [rows[0], rows[2], (5, f"{long_text} password=<SECRET>"), rows[7]]
        )
    )
    packed_rows = collect_sorted_tuples(
        corpus_pipeline.pack(spark, docs_df, get_sample_dir("sf0.001")),
        "doc_id",
        "length",
    )
    assert {doc_id for doc_id, _ in packed_rows} == {None, 2, 5, 6} and packed_rows[
        -1
    ] == (6, 1)


def test_every_stage_handles_empty_input(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, make_documents_df(spark, []), get_sample_dir("sf0.001")
            ).collect()
            == []
        )


def test_clean_deletes_only_its_own_intermediate_tables(spark):
    existing_df = materialise(make_documents_df(spark, [(1, "pinned before")]))
    cleaned_df = corpus_pipeline.clean(spark, get_sample_dir("sf0.001"))
    final_table_dir = Path(urlsplit(cleaned_df.inputFiles()[0]).path).parent
    assert list(final_table_dir.parent.iterdir()) == [final_table_dir]
    assert cleaned_df.count() > 0 and collect_sorted_tuples(existing_df, "text") == [
        ("pinned before",)
    ]


def test_pipeline_output_excludes_toxic_and_duplicate_documents(spark, tmp_path):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run_pipeline(
            spark, get_sample_dir("sf0.001")
        ).collect()
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table("documents", "sf0.001")
    }
    toxic_ids = {
        row["doc_id"]
        for row in read_sample_table("labels", "sf0.001")
        if row["toxic"] and "idiot" in texts[row["doc_id"]]
    }
    assert toxic_ids and not toxic_ids & packed_ids
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )

    corpus_pipeline.export(spark, get_sample_dir("sf0.001"), str(tmp_path))
    sequences = spark.read.parquet(str(tmp_path / "sequences.parquet")).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == packed_ids
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences)
