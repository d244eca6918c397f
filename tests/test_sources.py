"""Tests for readers, writers and topics. Malformed documents and payloads are synthetic."""

import csv
import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from servocast.channels import CHANNELS
from servocast.operators import execution
from servocast.operators.execution import create_local_dataframe
from servocast.operators.messages import check_messages
from servocast.sources.archive import ARCHIVE_SCHEMA, frame_archive
from servocast.sources.csv_history import data_lines, parse_lines
from servocast.sources.files import XmlLogFolder, asset_from_path, read_csv_lines
from servocast.sources.topic import FolderTopic, KafkaTopic
from servocast.sources.wire import decode_messages
from servocast.sources.xml_logs import (
    LogFormat,
    _parse_flat_records,
    check_logs,
    parse_logs,
)
from tests.support import brute_force as slow
from tests.support.builders import (
    POSITION_TAG,
    SPEED_TAG,
    START_TIME,
    timestamp_at,
    make_files_df,
    make_messages_df,
    make_payload,
    make_xml_log,
)
from tests.support.compare import assert_same_rows, collect_column, collect_rows
from tests.support.settings import setting

TIMESTAMP = "2024-01-01T00:00:00"
VALID_LOG = make_xml_log((TIMESTAMP, SPEED_TAG, "1"))


def test_invalid_content_after_root_marks_log_malformed(spark):
    malformed_logs = [
        VALID_LOG + suffix
        for suffix in ("x", "<Log/>", VALID_LOG, "</Log>", "<!-- open")
    ]
    malformed_logs += [
        VALID_LOG[:-1],
        VALID_LOG.replace("1<", "&nbsp;<"),
        ' <?xml version="1.0"?>' + VALID_LOG,
    ]
    valid_logs = [
        VALID_LOG + " <!-- </x> --><?pi?>\n",
        "\N{BYTE ORDER MARK}" + VALID_LOG,
        "<!DOCTYPE Log>" + VALID_LOG,
    ]
    valid_logs += [VALID_LOG.replace("Log>", "ns:Über-Log >")]
    verdicts = collect_column(
        check_logs(make_files_df(spark, "tag_logs", malformed_logs + valid_logs)),
        "verdict",
    )
    assert verdicts == ["malformed"] * len(malformed_logs) + ["ok"] * len(valid_logs)


def test_external_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "other.txt").write_text("content of another file")
    declaration = f'<!DOCTYPE Log [<!ENTITY e SYSTEM "file://{tmp_path}/other.txt">]>'
    document = declaration + VALID_LOG.replace("1<", "&e;<")
    assert collect_column(
        parse_logs(make_files_df(spark, "tag_logs", [document])), "raw_records"
    ) == [None]


def test_record_text_is_unescaped_but_not_trimmed(spark):
    record = "<TagValue>1</TagValue><TagName u='m'> a&amp;<![CDATA[<b>]]> </TagName><TagValue/><Quality>0</Quality>"
    logs_df = make_files_df(
        spark, "tag_logs", [f"<Data><Entry>{record}</Entry><Entry/></Data>"]
    )
    assert collect_column(
        parse_logs(logs_df, record_elements=["Entry"]), "raw_records"
    ) == [[{"time_stamp": None, "tag_name": " a&<b> ", "tag_value": None}]]


def test_xml_edge_cases_match_standard_library_parser(spark):
    values = [
        "1.5<Unit/></TagValue>",
        "<Unit>m</Unit></TagValue>",
        "1.5</TagValue><tagvalue>9</tagvalue>",
        "1<!---->2</TagValue>",
    ]
    documents = [VALID_LOG.replace("1</TagValue>", value) for value in values]
    documents += [
        '<!DOCTYPE Log [<!ENTITY v "1.5">]>' + VALID_LOG.replace(">1<", ">&v;<"),
        '<Log note="a>b"/>',
    ]
    documents += [
        "<!DOCTYPE Log><Log/>",
        "<Log><EndOfLog>x</EndOfLog></Log></Log>",
        "<Log><corrupt>x</corrupt></Log>",
    ]
    actual = collect_column(
        parse_logs(make_files_df(spark, "tag_logs", documents)), "raw_records"
    )
    assert [
        records and [tuple(record.values()) for record in records] for records in actual
    ] == list(map(slow.log_records, documents))


@pytest.mark.parametrize("record_elements", [("Row", "Sample"), ()])
def test_flat_documents_are_parsed_without_xml_reader(spark, record_elements):
    children = [
        "<TagValue> 1\n</TagValue><Quality>0</Quality><TagName>a/b &amp;lt; &gt;\N{ROBOT FACE}</TagName>",
        "<TagValue>1</TagValue>\n<TagValue/> <TimeStamp>t</TimeStamp><TimeStamps>u</TimeStamps>",
        "<TagName/><Flag/><TagName>/</TagName><Note></Note>",
        " ",
    ]
    records = "\r\n".join(
        f'<Sample unit="m/s">{fields}</Sample>' for fields in children
    )
    documents = [
        VALID_LOG,
        "<Log></Log>",
        f'<?xml version="1.0" encoding="UTF-16"?>\n<Log v="1">{records}</Log>\n',
    ]
    documents += [
        make_xml_log(*[(TIMESTAMP, SPEED_TAG, str(i)) for i in range(20_000)])
    ]
    logs_df = make_files_df(spark, "tag_logs", documents).withColumn(
        "found", _parse_flat_records(F.col("xml_text"), record_elements)
    )
    actual = [
        [tuple(record.values()) for record in records]
        for records in collect_column(logs_df, "found")
    ]
    assert actual == list(map(slow.log_records, documents))


def test_small_log_files_are_packed_into_few_partitions(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i}.xml").write_text(VALID_LOG)
    original_conf = spark.conf.getAll
    logs_df = XmlLogFolder(spark, str(tmp_path), F.lit(1)).read()
    assert logs_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert collect_column(logs_df, "xml_text") == [VALID_LOG] * 400
    assert logs_df.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_log_format_supports_any_record_element_and_custom_timestamp_patterns(spark):
    mixed_log = make_xml_log(
        ("1/2/2024 10:00:00", SPEED_TAG, "1", "Rec"),
        ("2024-01-02T11:00:00+01:00", POSITION_TAG, "2"),
    )
    logs_df = make_files_df(
        spark,
        "tag_logs",
        [mixed_log, make_xml_log(("yesterday", SPEED_TAG, "1")), "<Log/>"],
    )
    checked_df = check_logs(
        logs_df, LogFormat((), ("M/d/yyyy HH:mm:ss",), require_times=True)
    )
    assert checked_df.select("verdict", "readings", "frames").collect() == [
        ("ok", 2, 1),
        ("bad_time", 0, 0),
        ("empty", 0, 0),
    ]
    assert check_logs(logs_df).select("verdict", "readings").collect() == [
        ("ok", 1),
        ("empty", 0),
        ("empty", 0),
    ]


def test_oversized_fields_and_nested_duplicate_keys_do_not_invalidate_message(spark):
    fields = [
        f'"x": {"9" * 5000}',
        f'"{"n" * 60_000}": 1',
        f'"x": {"[" * 50_000}{"]" * 50_000}',
    ]
    fields += [
        '"filename": {"a": 1, "a": 2}',
        f'"{SPEED_TAG}": {{"a": 1, "a": 2}}',
        f'"{POSITION_TAG}": 0.{"3" * 1200}',
    ]
    checked_df = check_messages(
        make_messages_df(
            spark, [f"{make_payload(0)[:-1]}, {field}}}" for field in fields]
        )
    )
    assert collect_column(checked_df, "verdict") == ["valid"] * len(fields)
    assert checked_df.select("missing_channels", "extra_fields").collect() == [
        (27, 1)
    ] * 3 + [(27, 0), (28, 0), (26, 0)]


def test_equal_numbers_with_different_formatting_conflict(spark):
    logs = [
        make_xml_log((TIMESTAMP, "unlisted", first), (TIMESTAMP, "unlisted", second))
        for first, second in ["11", ("1", "1.0")]
    ]
    assert collect_column(
        check_logs(make_files_df(spark, "tag_logs", logs)), "verdict"
    ) == ["ok", "conflict"]


def test_decode_accepts_only_strict_json_objects(spark):
    valid_payload = make_payload(0)
    invalid_payloads = [
        valid_payload + suffix
        for suffix in (
            "}",
            "]",
            "]}",
            f",{valid_payload}",
            '],"complete":true}',
            '],"x":[1',
        )
    ]
    invalid_payloads += [
        valid_payload[:-1] + ",}",
        valid_payload.replace('"', "'"),
        valid_payload.replace("1.0", "NaN"),
        valid_payload.replace("1.0", "01"),
        '""',
    ]
    verdicts = collect_column(
        decode_messages(
            make_messages_df(spark, [*invalid_payloads, f"\n {valid_payload}\t"])
        ),
        "verdict",
    )
    assert verdicts == ["not_object"] * len(invalid_payloads) + ["valid"]


def test_decode_keeps_last_value_of_duplicate_key(spark):
    payloads = [
        f'{make_payload(0)[:-1]}, "{SPEED_TAG}": {value}, "filename": {value}}}'
        for value in ("2", '"2"', "null", "1e999")
    ]
    decoded_df = decode_messages(make_messages_df(spark, payloads))
    assert collect_column(decoded_df, "speed") == [2.0, None, None, None]
    assert collect_column(decoded_df, "file_name") == [None, "2", None, None]


def test_csv_line_numbers_are_preserved_across_splits(spark, tmp_path):
    lines = [f"{SPEED_TAG},TimeStamp"] + [
        f"{n},{timestamp_at(n).isoformat()}" if n % 50 else "" for n in range(400)
    ]
    csv_text = "\r\n".join(lines)
    (tmp_path / "export.csv").write_bytes(csv_text.encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        actual = collect_rows(
            parse_lines(read_csv_lines(spark, str(tmp_path), F.lit(1))).drop("file_id")
        )
    assert_same_rows(
        actual,
        parse_lines(data_lines(make_files_df(spark, "history_files", [csv_text]))).drop(
            "file_id"
        ),
    )


@pytest.mark.parametrize(
    "note", ['a, "b"', 'a,\r\n"b"' + "\nmore" * 400], ids=["one line", "many lines"]
)
def test_quoted_fields_are_preserved_across_split_boundaries(spark, tmp_path, note):
    with open(tmp_path / "export.csv", "w", newline="") as file:
        rows = [
            ("note", "TimeStamp", SPEED_TAG),
            *((note, timestamp_at(n).isoformat(), n) for n in range(8)),
        ]
        csv.writer(file, quoting=csv.QUOTE_NONNUMERIC).writerows(rows)
    (tmp_path / "plain.csv").write_text(
        f'note,TimeStamp,{SPEED_TAG}\n12",{TIMESTAMP},8\n,{TIMESTAMP},9'
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        parsed_df = parse_lines(
            read_csv_lines(spark, str(tmp_path), F.lit(1)), extra_columns=["note"]
        )
        actual = sorted(parsed_df.select("speed", "extra.note").collect())
    assert actual == [*((n, note) for n in range(8)), (8, '12"'), (9, "")]


def test_small_csv_files_are_packed_into_few_partitions(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i}.csv").write_text(f"TimeStamp,{SPEED_TAG}\n{TIMESTAMP},{i}")
    lines_df = read_csv_lines(spark, str(tmp_path), F.lit(1))
    assert lines_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert sorted(parse_lines(lines_df).select("line_no", "speed").collect()) == [
        (2, i) for i in range(400)
    ]


def test_headers_above_broadcast_threshold_are_not_replicated(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
    records = "".join(f'"a\nb",{TIMESTAMP},{i}\n' for i in range(200))
    (tmp_path / "long.csv").write_text(f"note,TimeStamp,{SPEED_TAG}\n{records}")
    (tmp_path / "short.csv").write_text(
        f'{SPEED_TAG},TimeStamp,note\n200,{TIMESTAMP},"a\nb"'
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        lines_df = read_csv_lines(spark, str(tmp_path), F.lit(1))
    lines_df.explain()
    assert "explode([0,1" not in capsys.readouterr().out
    actual = (
        parse_lines(lines_df, extra_columns=["note"])
        .select("speed", "extra.note")
        .collect()
    )
    assert sorted(actual) == [(i, "a\nb") for i in range(201)]


def test_logs_get_asset_id_from_path_and_file_id_from_mtime(spark, tmp_path):
    for modified_at, name in [
        (2000, "cell_7/a.xml"),
        (1000, "cell_8/b, c+d.xml"),
        (500, "cell_8/notes.txt"),
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(VALID_LOG)
        os.utime(tmp_path / name, (modified_at, modified_at))

    logs_df = (
        XmlLogFolder(spark, str(tmp_path), asset_from_path(r"cell_(\d+)"))
        .read()
        .orderBy("file_id")
    )
    assert collect_column(logs_df, "asset_id") == [8, 7]
    assert collect_column(logs_df, "file_name")[0].endswith("cell_8/b, c+d.xml")
    with pytest.raises(PySparkException, match="no asset id"):
        XmlLogFolder(
            spark, str(tmp_path), asset_from_path(r"robot_(\d+)")
        ).read().collect()


def test_archive_round_trip_is_lossless(spark, tmp_path):
    file_names = [
        ' a, "b" ',
        "Prüflauf",
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        " ",
        "#a",
        "null",
        '""',
        None,
    ]
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None] * 7
    df = create_local_dataframe(
        spark,
        [
            (n, 1, name, timestamp_at(1e-6), *values, 1.0)
            for n, name in enumerate(file_names)
        ],
        ARCHIVE_SCHEMA,
    )
    archive = frame_archive(spark, str(tmp_path))
    archive.append(df)

    assert_same_rows(archive.read(), df, tolerance=0)
    header = next(tmp_path.glob("*/*.csv")).read_text().splitlines()[0]
    assert header.split(",") == [
        "message_id",
        "asset_id",
        "file_name",
        "ts",
        *CHANNELS,
        "total",
    ]


def _publish(topic, numbers, origin=None):
    df = create_local_dataframe(
        topic.spark, [(1, number) for number in numbers], "asset_id long, number long"
    )
    return topic.publish(df, ["number"], F.col("number").cast("string"), origin)


def test_topic_assigns_sequential_ids_and_skips_duplicate_batches(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    batches = [
        ([2, 1], ("a", 0)),
        ([], ("a", 1)),
        ([3], ("b", 0)),
        ([9], ("a", 1)),
        ([4], None),
    ]
    assert [_publish(topic, *batch) for batch in batches] == [2, 0, 1, 0, 1]
    assert sorted(topic.read().select("message_id", "payload").collect()) == [
        (n, str(n)) for n in (1, 2, 3, 4)
    ]


def test_topic_stream_preserves_order_with_one_file_per_batch(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), max_files_per_batch=1)
    _publish(topic, reversed(range(1, 41)))
    _publish(topic, range(41, 81))
    batches = []
    writer = topic.read_stream().writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_column(batch_df, "payload"))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "position")
    ).awaitTermination()
    assert len(batches) == 8
    assert sum(batches, []) == [str(number) for number in range(1, 81)]


def test_kafka_records_are_split_into_ordered_bounded_slices(spark):
    df = create_local_dataframe(
        spark,
        [(7, n) for n in (5, 2, 1, 4, 3)] + [(8, 1)],
        "asset_id long, number long",
    )
    slices, count = KafkaTopic.to_slices(
        df, ["number"], F.to_json(F.struct("number")), size=2
    )
    grouped_slices = [
        slow.group_by(collect_rows(slice_df), "key") for slice_df in slices
    ]
    numbers = [
        {
            key: [json.loads(row["value"])["number"] for row in rows]
            for key, rows in rows_by_key.items()
        }
        for rows_by_key in grouped_slices
    ]
    assert (numbers, count) == ([{"7": [1, 2], "8": [1]}, {"7": [3, 4]}, {"7": [5]}], 6)


def test_non_numeric_kafka_keys_map_to_distinct_negative_asset_ids(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = create_local_dataframe(
        spark,
        [
            (key, b"{}", 3, 10, START_TIME)
            for key in (b"3", b"left", b"right", b"left", None)
        ],
        schema,
    )
    numeric_key_row, *other_rows = collect_rows(KafkaTopic.to_messages(kafka_df))
    left_id, right_id, repeated_left_id, null_key_id = (
        row["asset_id"] for row in other_rows
    )
    assert numeric_key_row == {
        "message_id": 10,
        "asset_id": 3,
        "published_at": START_TIME,
        "payload": "{}",
    }
    assert (
        left_id == repeated_left_id
        and len({left_id, right_id, null_key_id}) == 3
        and max(left_id, right_id, null_key_id) < 0
    )
