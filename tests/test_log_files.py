"""Tests for decoding and parsing XML logs in the JVM. Malformed documents are synthetic."""

import codecs

import pyarrow as pa
from pyspark.sql import functions as F

from servocast.sources import files as file_sources
from servocast.sources.xml_logs import RECORD_ELEMENTS, _parse_flat_records
from tests.support import brute_force as slow
from tests.support.builders import make_files_df
from tests.support.compare import collect_column


def read_decoded_logs(spark, log_dir, contents):
    for index, content in enumerate(contents):
        (log_dir / f"{index}.xml").write_bytes(content)
    logs_df = file_sources.XmlLogFolder(spark, str(log_dir), F.lit(1)).read()
    return collect_column(logs_df.orderBy("file_name"), "xml_text")


def test_common_encodings_are_decoded_without_python(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        file_sources,
        "_decode_documents",
        lambda contents: pa.nulls(len(contents), pa.string()),
    )
    texts = {
        encoding: f'<?xml version="1.0" encoding="{encoding}"?><Log>ä</Log>'
        for encoding in ("UTF-8", "UTF-16", "iso-8859-1")
    }
    assert read_decoded_logs(
        spark, tmp_path, [text.encode(encoding) for encoding, text in texts.items()]
    ) == list(texts.values())


def test_unusual_and_malformed_utf16_does_not_fail_job(spark, tmp_path):
    text = "<Log>\N{ROBOT FACE}</Log>"
    bom = codecs.BOM_UTF16_BE
    contents = [
        text.encode("utf-16"),
        text.encode("utf-32"),
        bom + b"\0<\0",
        bom + b"\xd8\0\0<",
        b"<Log>\xe4</Log>",
    ]
    assert read_decoded_logs(spark, tmp_path, contents) == [
        text,
        text,
        None,
        None,
        None,
    ]


def test_flat_log_is_validated_and_parsed_in_single_pass(spark):
    row = "<Row><TagValue>1</TagValue><TagName>a&amp;lt;</TagName><TagValue/></Row>"
    valid_logs = [
        f"<Log>{row}<Row></Row><Sample><TimeStamp> t</TimeStamp></Sample></Log>\n",
        "<Log></Log>",
    ]
    malformed_logs = [
        f"<Log>{row}",
        f"<Log>{row}</Other>",
        f"<Log>{row}x{row}</Log>",
        "Log\x01</Log>",
        "</>",
        "",
    ]
    malformed_logs += [
        f"<Log><Row><TagName>/></Row>{row}</Log>",
        f"<Log>{row}</Log></Log>",
    ]
    records_col = _parse_flat_records(F.col("xml_text"), RECORD_ELEMENTS)
    parsed_logs = collect_column(
        make_files_df(spark, "tag_logs", valid_logs + malformed_logs).withColumn(
            "found", records_col
        ),
        "found",
    )
    assert [
        [tuple(record.values()) for record in log] for log in parsed_logs[:2]
    ] == list(map(slow.log_records, valid_logs))
    assert parsed_logs[2:] == [None] * len(malformed_logs)
    assert str(records_col).count("regexp_") == 1
