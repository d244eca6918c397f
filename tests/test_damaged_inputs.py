"""Fuzz tests that check parsing of randomly corrupted inputs against the standard library's parsers.

Both the valid inputs and their corruptions are synthetic.
"""

import json
import random

from pyspark.sql import functions as F

from servocast.functions.times import parse_time
from servocast.operators.execution import create_local_dataframe
from servocast.sources.wire import decode_messages
from servocast.sources.xml_logs import RECORD_ELEMENTS, _parse_flat_records, check_logs
from tests.support import brute_force as slow
from tests.support.builders import (
    SPEED_TAG,
    make_files_df,
    make_messages_df,
    make_xml_log,
)
from tests.support.compare import collect_column, collect_rows


def generate_corrupted_texts(text, fuzz_tokens, count=3000):
    rng = random.Random(0)
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            start = rng.choice([0, len(mutated), *[rng.randrange(len(mutated))] * 8])
            mutated = (
                mutated[:start]
                + rng.choice(["", *fuzz_tokens])
                + mutated[start + rng.choice([0, 0, 1, 3]) :]
            )
        yield mutated


def find_mismatches(texts, actual_values, expected_values):
    return [
        (text, actual, expected)
        for text, actual, expected in zip(
            texts, actual_values, expected_values, strict=True
        )
        if actual != expected
    ]


def test_corrupted_xml_logs_match_reference_parser(spark):
    valid_xml = make_xml_log(
        ("2024-01-01T00:00:00", "a", "1"), ("2024-01-01T00:00:00", "a", "1", "Sample")
    )
    fuzz_tokens = [
        *"<>/&\"' \r\n1é\x00\x0b",
        "&#49;",
        "&lt;",
        "<!-- -->",
        "<![CDATA[2]]>",
        "]]>",
        "<?p?>",
        "</Log>",
    ]
    texts = list(generate_corrupted_texts(valid_xml, fuzz_tokens))
    columns = ["verdict", "records", "readings", "frames", "bad_values", "conflicts"]
    actual = collect_rows(
        check_logs(make_files_df(spark, "tag_logs", texts)).select(*columns)
    )
    assert (
        find_mismatches(
            texts,
            actual,
            [
                slow.project_row(slow.checked_log({"xml_text": text}), *columns)
                for text in texts
            ],
        )
        == []
    )


def test_corrupted_flat_logs_parse_correctly_or_fall_back_to_xml_readers(spark):
    valid_xml = (
        '<?xml version="1.0"?><Log><Row a="b"><TagName>&amp;</TagName><Q>0</Q><TagValue/></Row>'
        "<Sample><TagValue>1</TagValue><TimeStamp>t</TimeStamp></Sample></Log>"
    )
    fuzz_tokens = [
        *"<>/&\"' \r\n\t1:é\x00\x0b\x85\uffff",
        "&lt;",
        "]]>",
        ' a="c"',
        "<TagValue/>",
        "<Row></Row>",
    ]
    texts = list(generate_corrupted_texts(valid_xml, fuzz_tokens))
    logs_df = make_files_df(spark, "tag_logs", texts).withColumn(
        "found", _parse_flat_records(F.col("xml_text"), RECORD_ELEMENTS)
    )
    parsed_logs = {
        text: records
        for text, records in zip(texts, collect_column(logs_df, "found"))
        if records is not None
    }
    actual = [
        [tuple(record.values()) for record in records]
        for records in parsed_logs.values()
    ]
    assert len(parsed_logs) > 20
    assert (
        find_mismatches(parsed_logs, actual, map(slow.log_records, parsed_logs)) == []
    )


def decoded(text):
    try:
        record = json.loads(text, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return {"verdict": "not_object", "speed": None}
    speed = record.get(SPEED_TAG)
    verdict = "valid" if slow.instant(record.get("TimeStamp")) else "bad_time"
    return {
        "verdict": verdict,
        "speed": float(speed) if slow.is_present(speed) else None,
    }


def test_corrupted_messages_match_reference_parser(spark):
    valid_json = json.dumps(
        {
            "x": [1.5, {"y": None}],
            "TimeStamp": "2024-01-01 00:00:00",
            SPEED_TAG: -12.5,
            "filename": "f",
        }
    )
    fuzz_tokens = [
        *"{}[]\",:'\\ \t\n0e.+-é\x00\N{BYTE ORDER MARK}",
        "null",
        "NaN",
        "true",
        "/**/",
        "\\u0041",
    ]
    texts = list(generate_corrupted_texts(valid_json, fuzz_tokens))
    actual = collect_rows(
        decode_messages(make_messages_df(spark, texts)).select("verdict", "speed")
    )
    assert find_mismatches(texts, actual, list(map(decoded, texts))) == []


def test_corrupted_timestamps_match_reference_parser(spark):
    texts = list(
        generate_corrupted_texts(
            "2024-02-28T23:50:59.1234567+17:30", "0123469 TZ+-:.\n٣"
        )
    )
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    actual = collect_column(df.withColumn("ts", parse_time(F.col("text"))), "ts")
    assert find_mismatches(texts, actual, list(map(slow.instant, texts))) == []
