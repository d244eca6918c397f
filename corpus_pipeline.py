"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the
last preserve the input columns, including extra ones, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from servocast.llm.exact_dedup import drop_exact_duplicates
from servocast.llm.near_dedup import drop_near_duplicates
from servocast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from servocast.llm.plans import (
    TRAINING_TOKENIZER,
    build_packing_manifest,
    read_corpus,
    tokenizer_file,
    train_toxicity_model,
)
from servocast.llm.secret_examples import generate_synthetic_findings
from servocast.llm.secret_scan import SecretScanner
from servocast.llm.shuffles import materialise, workspace
from servocast.llm.toxicity import drop_toxic
from servocast.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose full text is classified as toxic by a model trained on the labels in ``sf_dir``.

    Rows with null or empty text are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% shingle overlap). Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document. Rows with no credentials or no text are unchanged."""
    return SecretScanner.fit(generate_synthetic_findings(spark)).redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences. Null or empty text yields only a separator token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage except packing on the documents in ``sf_dir``, materializing each stage's output.

    Earlier scratch tables are deleted after each stage completes, so at most two copies of the corpus exist at once.
    """
    docs = read_corpus(spark, sf_dir)
    with workspace(spark) as scratch_tables:
        for _, stage in STAGES[:-1]:
            docs = materialise(stage(spark, docs, sf_dir))
            scratch_tables.expire_own_commits(keep=1)
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest, with each chunk's position."""
    _, last_stage = STAGES[-1]
    return last_stage(spark, clean(spark, sf_dir), sf_dir)


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the cleaned ``documents``, and the packed ``sequences`` with their token ids, as new tables."""
    docs = clean(spark, sf_dir)
    docs.write.parquet(f"{output_dir}/documents.parquet")
    packed_chunks = pack_pieces(
        tokenize_and_split(docs, tokenizer_file(TRAINING_TOKENIZER))
    )
    assemble_sequences(packed_chunks).write.parquet(f"{output_dir}/sequences.parquet")


if __name__ == "__main__":
    parser = ArgumentParser(description=export.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the two new tables")
    arguments = parser.parse_args()
    export(build_session("corpus pipeline"), arguments.data, arguments.output)
