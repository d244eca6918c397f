"""Tests that Arrow batching bounds batch size while keeping texts intact and in order."""

import pyarrow as pa

from servocast.llm.batches import BATCH_BYTES, rebatch_by_bytes, limit_arrow_batch_size


def test_rebatch_yields_similar_sizes_regardless_of_input_batch_size():
    texts = ["x" * 1000] * 300 + [""] * 1000 + ["y" * 100_000, "z"]
    for rows_per_batch in (7, len(texts)):
        input_batches = pa.table({"text": texts}).to_batches(rows_per_batch)
        output_batches = [
            batch["text"].to_pylist()
            for batch in rebatch_by_bytes(input_batches, "text", 50_000)
        ]
        assert sum(output_batches, []) == texts and 10 <= len(output_batches) <= 15
        assert all(
            len(batch) < 230 and sum(map(len, batch[:-1])) < 57_000
            for batch in output_batches
        )


def test_limit_arrow_batch_size_preserves_session_override(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(config_key, "12345678")
    for session in (default_session, custom_session):
        limit_arrow_batch_size(session)
    assert (
        default_session.conf.get(config_key),
        custom_session.conf.get(config_key),
    ) == (str(BATCH_BYTES), "12345678")
