"""Named queries over the text tables in a data directory. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.llm.bpe import BytePairCodec
from servocast.llm.exact_dedup import find_exact_duplicates, text_digest
from servocast.llm.html_text import extract_main_text
from servocast.llm.near_dedup import SimilarityConfig, find_near_duplicates
from servocast.llm.packing import tokenize_and_split, pack_pieces
from servocast.llm.secret_examples import generate_synthetic_findings
from servocast.llm.secret_scan import SecretScanner
from servocast.llm.sharding import assign_shards, build_duplicate_edges, text_size
from servocast.llm.toxicity import ToxicityModel
from servocast.sources.catalog import table_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"

# DuckDB equivalent of exact_copies.
EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel().fit(read_corpus(spark, data_dir), train_labels)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence assignment, with its token ids replaced by a checksum."""
    pieces = tokenize_and_split(docs, tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag, at 85% similarity over five-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(percent=85)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the documents for credentials and return their locations."""
    return SecretScanner.fit(generate_synthetic_findings(spark)).find(
        read_corpus(spark, data_dir)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_rank_file(
        tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return codec.encode(read_corpus(spark, data_dir), decode_again=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts where possible."""
    docs = read_corpus(spark, data_dir)
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    items = docs.select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        checksum.alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return assign_shards(items, build_duplicate_edges(docs)).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, keep flag and text digest, after normalising whitespace."""
    docs = read_corpus(spark, data_dir)
    digests = docs.select(
        "doc_id", text_digest(F.col("text")).alias("text_sha256")
    ).dropDuplicates(["doc_id"])
    return find_exact_duplicates(docs).join(digests.hint("merge"), "doc_id", "left")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = train_toxicity_model(spark, data_dir).score(F.col("text"))
    scored_df = read_corpus(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the manifest for packing the documents into 2,048-token training sequences."""
    return build_packing_manifest(read_corpus(spark, data_dir), tokenizer_dir)
