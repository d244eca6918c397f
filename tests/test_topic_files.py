"""Tests for the FolderTopic file layout, using synthetic frames."""

import gzip
import json

from pyspark.sql import functions as F

from servocast.channels import CHANNELS
from servocast.jobs.ingest import publish_history
from servocast.sources.topic import FolderTopic
from tests.support.compare import collect_column


def frames(spark, num_rows):
    channel_exprs = [
        f"round(100 * sin(id + {index}), 2) AS {name}"
        for index, name in enumerate(CHANNELS)
    ]
    key_exprs = [
        "id AS row_id",
        "1L AS asset_id",
        "timestamp_seconds(id) AS ts",
        "'log' AS file_name",
    ]
    return spark.range(num_rows).selectExpr(*key_exprs, *channel_exprs)


def test_topic_files_compress_to_under_a_third_of_payload_size(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    assert publish_history(frames(spark, 1000), topic) == topic.read().count() == 1000
    payload_bytes = topic.read().agg(F.sum(F.octet_length("payload"))).first()[0]
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*/part-*"))
        < payload_bytes / 3
    )


def test_files_respect_record_limit_and_mtimes_follow_message_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(FolderTopic.write_options, "maxRecordsPerFile", "3")
    topic = FolderTopic(spark, str(tmp_path))
    for _ in range(2):
        publish_history(frames(spark, 30), topic)
    files_by_mtime = sorted(
        tmp_path.glob("*/part-*"), key=lambda file: file.stat().st_mtime_ns
    )
    lines_per_file = [
        gzip.decompress(file.read_bytes()).splitlines() for file in files_by_mtime
    ]
    assert max(map(len, lines_per_file)) == 3
    assert [json.loads(line)["message_id"] for line in sum(lines_per_file, [])] == list(
        range(1, 61)
    )


def test_message_ids_continue_after_uncompressed_segment(spark, tmp_path):
    segment_dir = tmp_path / "segment_0000000000_0_anonymous"
    segment_dir.mkdir()
    (segment_dir / "part-00000-0-c000.json").write_text(
        '{"message_id": 7, "asset_id": 1, "payload": "{}"}\n'
    )
    topic = FolderTopic(spark, str(tmp_path))
    publish_history(frames(spark, 2), topic)
    assert sorted(collect_column(topic.read(), "message_id")) == [7, 8, 9]
