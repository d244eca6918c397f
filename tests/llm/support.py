"""Synthetic corpora and single-machine reference implementations of the corpus operators."""

import os
import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from servocast.operators.execution import create_local_dataframe

# Extra columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "kept",
    "row",
    "digest",
    "count",
    "values",
    "scores",
    "size",
    "id",
    "_salt",
    "odd.name",
)


def table(spark, rows, schema="doc_id long, text string"):
    return create_local_dataframe(spark, rows, schema)


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs, adding the other corpus columns and ``CONFLICTING_COLUMNS``."""
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return table(
        spark,
        [
            (doc_id, text, None, len(text or ""), *CONFLICTING_COLUMNS)
            for doc_id, text in rows
        ],
        schema,
    )


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def generate_random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text, num_replacements, seed):
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = generate_random_text(f"{seed}/{index}", 1)
    return " ".join(words)


def get_sample_dir(name="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def read_sample_table(name, folder="sf0.01"):
    return pq.read_table(f"{get_sample_dir(folder)}/{name}.parquet").to_pylist()


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_duplicates(rows, threshold_pct):
    """Compute expected deduplication results from the exact Jaccard similarity of all pairs sharing a shingle."""
    shingles_by_doc = {doc_id: get_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, shingles in shingles_by_doc.items():
        for candidate_id in {
            candidate_id
            for shingle in shingles
            for candidate_id in inverted_index[shingle]
        }:
            overlap = len(shingles & shingles_by_doc[candidate_id])
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingles_by_doc[candidate_id]) - overlap
            ):
                edges.append((doc_id, candidate_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    component_ids = find_connected_components(shingles_by_doc, edges)
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingles_by_doc.items()
    )
