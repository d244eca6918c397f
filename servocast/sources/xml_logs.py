"""XML tag logs: one document per file, with one record per tag and timestamp.

Each document is a single row, so it is parsed, validated and pivoted within its partition using array
functions. Converting logs to frames requires no shuffle.

Typical documents are parsed once, in the JVM: flat lists of records with a regular expression, which is much
cheaper, and others with Spark's XML reader. That reader matches names case-insensitively, returns nested markup
as text and does not resolve custom entities, so documents that it rejects or could misparse fall back to the
Python standard library parser.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from servocast.channels import CHANNELS, TAGS
from servocast.functions.arrays import (
    array_sum,
    bind_once,
    sorted_distinct,
    group_consecutive,
)
from servocast.functions.reuse import built_once
from servocast.functions.times import parse_time, format_utc
from servocast.functions.values import is_bad_text, parse_number
from servocast.operators.execution import evaluate_once

RECORD_ELEMENTS = ("Row", "Sample")
FIELD_ELEMENTS = {
    "time_stamp": "TimeStamp",
    "tag_name": "TagName",
    "tag_value": "TagValue",
}
REJECTED_VERDICTS = ("malformed", "bad_time", "bad_value", "conflict")

_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "corrupt",
}

# Replace the ampersand last to avoid double unescaping.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}

# This character is illegal in XML, so it is safe to use as a field delimiter.
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class LogFormat:
    """The log format used by a fleet's controllers.

    If ``record_elements`` is empty, every child of the root is a record. ``time_formats`` lists additional
    Spark datetime patterns to accept; if set, all timestamps are normalized to ISO 8601 in UTC. With
    ``require_times``, a file that has records but no parseable timestamp is rejected instead of marked empty.
    """

    record_elements: tuple[str, ...] = RECORD_ELEMENTS
    time_formats: tuple[str, ...] = ()
    require_times: bool = False


def _element_name_pattern(names: Sequence[str]) -> str:
    return rf"(?:{'|'.join(map(re.escape, names))})[\s/>]"


def _with_end_marker(document: Column) -> Column:
    """Insert an ``EndOfLog`` element before the final closing tag; return null if content follows that tag.

    ``from_xml`` stops parsing at the end of the root element. It reaches the marker only if that tag closes
    the root, that is, if there is no trailing corrupt content or second document.
    """
    tail = F.substring_index(document, "</", -1)
    marked = F.overlay(
        document,
        F.lit("<EndOfLog>end</EndOfLog>"),
        F.length(document) - F.length(tail) - 1,
        F.lit(0),
    )
    return F.when(tail.rlike(r"\A[^<>]+>[ \t\r\n]*\z"), marked)


def _has_text(raw: Column) -> Column:
    return F.coalesce(*[raw[name] for name in FIELD_ELEMENTS]).isNotNull()


def _flatten_to_delimited_text(
    document: Column, record_elements: Sequence[str]
) -> Column:
    """Replace the opening root tag and each leading flat record with three delimited fields.

    The root yields its name and two empty fields; a record yields the last occurrence of each field.
    A record is flat if it is well-formed and its children contain only plain text. Each match starts where the
    previous one ended, so a single pass both validates the records and extracts their fields.
    """
    # Java optimizes a greedy single-character quantifier into a tight loop, but not a possessive one.
    space, name = r"[ \t\r\n]*", r"[A-Za-z_][\w.-]*"
    # Java matches individual characters with a lookup table, but tests ranges sequentially.
    special = "<>&" + "".join(
        rf"\x{code:02x}" for code in range(32) if chr(code) not in "\t\n"
    )
    text = f"(?>[^{special}]*(?:&(?:{'|'.join(entity[1:] for entity in _ENTITIES)})[^{special}]*)*+)"
    attribute = f'(?: {name}="[^"{special}]*")?+'
    fields = "|".join(
        f"{element}(?:>|(?=/>))((?<=>){text}|(?<!>))(?:</{element}>|/>)"
        for element in FIELD_ELEMENTS.values()
    )
    children = rf"(?:<(?:{fields}|(?<child>{name})(?:>{text}</\k<child>>|/>)){space})*+"
    name_lookahead = (
        f"(?={_element_name_pattern(record_elements)})" if record_elements else ""
    )
    record = (
        rf"<{name_lookahead}(?<record>{name}){attribute}>{space}{children}</\k<record>>"
    )
    prolog = (
        r'\uFEFF?+(?:<\?xml version="1\.0"(?: encoding="[A-Za-z][\w.-]*+")?+ ?+\?>)?+'
    )
    root = rf"{prolog}{space}<({name}){attribute}>"
    replacement = _SEPARATOR.join(["$1$3", "$4", "$5", ""])
    return F.regexp_replace(
        document, rf"\G(?:\A{root}|(?!\A){record}){space}", replacement
    )


def _parse_flat_records(document: Column, record_elements: Sequence[str]) -> Column:
    """Return the non-empty records of a well-formed document containing only flat records, otherwise null."""

    def unescape(text: Column) -> Column:
        unescaped = text
        for entity, char in _ENTITIES.items():
            unescaped = F.replace(unescaped, F.lit(entity), F.lit(char))
        return F.when(text.contains("&"), unescaped).otherwise(text)

    def build_records(tokens: Column) -> Column:
        def build_record(offset: Column) -> Column:
            fields = {
                name: F.get(tokens, offset + index)
                for index, name in enumerate(FIELD_ELEMENTS)
            }
            return F.struct(
                *[F.when(text != "", text).alias(name) for name, text in fields.items()]
            )

        offsets = F.sequence(F.lit(0), F.size(tokens) - 2, F.lit(len(FIELD_ELEMENTS)))
        return F.filter(
            F.transform(F.array_remove(offsets, 0), build_record), _has_text
        )

    def parse_if_closed(delimited: Column) -> Column:
        root = F.substring_index(delimited, _SEPARATOR, 1)
        remainder = F.substring_index(delimited, _SEPARATOR, -1)
        is_closed = F.rtrim(remainder, F.lit(" \t\r\n")) == F.concat(
            F.lit("</"), root, F.lit(">")
        )
        return F.when(
            is_closed,
            bind_once(F.split(unescape(delimited), _SEPARATOR), build_records),
        )

    has_illegal_char = (
        document.contains(_SEPARATOR)
        | document.contains("\ufffe")
        | document.contains("\uffff")
    )
    return F.when(
        ~has_illegal_char,
        bind_once(
            _flatten_to_delimited_text(document, record_elements), parse_if_closed
        ),
    )


@built_once
def _parse_records_jvm(record_elements: tuple[str, ...]) -> Column:
    """Parse ``xml_text`` into an array of non-empty raw records, or null if the JVM cannot parse it reliably."""
    text = F.col("xml_text")
    names = record_elements or RECORD_ELEMENTS
    fields = tuple(FIELD_ELEMENTS.values())
    record = ", ".join(f"{element} string" for element in fields)
    schema = ", ".join(
        [
            *(f"`{name}` array<struct<{record}>>" for name in names),
            "EndOfLog string",
            "corrupt string",
        ]
    )
    document = F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)

    ambiguous_tag = rf"<(?!/|{_element_name_pattern(names + fields)})(?iu){_element_name_pattern([*names, *fields, 'EndOfLog', 'corrupt', '!DOCTYPE'])}"
    # Java's parser misses an illegal "]]>" in text if it spans a buffer boundary.
    is_supported = ~text.contains("]]>") & ~text.rlike(ambiguous_tag)

    def extract_fields(raw: Column) -> Column:
        return F.struct(
            *[
                F.when(raw[element] != "", raw[element]).alias(name)
                for name, element in FIELD_ELEMENTS.items()
            ]
        )

    def extract_records(children: Column) -> Column:
        values = F.array_compact(F.concat(*[children[element] for element in fields]))
        is_reliable = ~F.concat_ws("", values).contains("<")
        if not record_elements:
            is_reliable &= F.size(values) == F.regexp_count(
                text, F.lit(f"<{_element_name_pattern(fields)}")
            )
        return F.when(
            is_reliable, F.filter(F.transform(children, extract_fields), _has_text)
        )

    def extract_if_complete(root: Column) -> Column:
        children = F.flatten(F.array_compact(F.array(*[root[name] for name in names])))
        return F.when(
            root["corrupt"].isNull() & root["EndOfLog"].isNotNull(),
            bind_once(children, extract_records),
        )

    parsed = F.from_xml(
        F.when(is_supported, _with_end_marker(document)), schema, _XML_OPTIONS
    )
    return F.coalesce(
        _parse_flat_records(text, record_elements),
        bind_once(parsed, extract_if_complete),
    )


def _parse_records_python(
    document: str, record_elements: Sequence[str]
) -> list[tuple] | None:
    """Return a document's non-empty records, or None if it is malformed or requires an external entity."""
    tree = TreeBuilder()
    parser = expat.ParserCreate()
    unresolved = []
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (tree.start, tree.end, tree.data)
    parser.ExternalEntityRefHandler = lambda *_: 0
    parser.SkippedEntityHandler = lambda name, _: unresolved.append(name)
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    children = (
        child
        for child in tree.close()
        if not record_elements or child.tag in record_elements
    )
    field_maps = (
        {field.tag: field.text or None for field in child} for child in children
    )
    records = (
        tuple(map(field_map.get, FIELD_ELEMENTS.values())) for field_map in field_maps
    )
    return None if unresolved else [record for record in records if any(record)]


@built_once
def _parse_records_with_fallback(record_elements: tuple[str, ...]) -> Column:
    arrow_type = pa.list_(pa.struct(dict.fromkeys(FIELD_ELEMENTS, pa.string())))

    def parse_documents(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                _parse_records_python(text, record_elements) if text else None
                for text in documents.to_pylist()
            ],
            arrow_type,
        )

    unparsed_xml = F.when(F.col("_ordinary").isNull(), F.col("xml_text"))
    return F.coalesce(
        "_ordinary",
        F.arrow_udf(parse_documents, from_arrow_type(arrow_type))(unparsed_xml),
    )


def parse_logs(
    logs: DataFrame, record_elements: Sequence[str] = RECORD_ELEMENTS
) -> DataFrame:
    """Add ``raw_records``: the ``time_stamp``, ``tag_name`` and ``tag_value`` strings of each record.

    The column is null for a malformed file. If a field has child elements, its value is the text before the
    first child. Values are unescaped but not trimmed, and empty strings become null.
    """
    jvm_parsed = evaluate_once(
        logs, _ordinary=_parse_records_jvm(tuple(record_elements))
    )
    return evaluate_once(
        jvm_parsed, raw_records=_parse_records_with_fallback(tuple(record_elements))
    ).drop("_ordinary")


@built_once
def _normalize_timestamps(time_formats: tuple[str, ...]) -> Column:
    """Convert ``raw_records`` timestamps to ISO 8601 UTC (null if invalid), parsing each distinct string once."""

    def normalize_group(records: Column) -> Column:
        def set_timestamp(text: Column) -> Column:
            return F.transform(
                records, lambda record: record.withField("time_stamp", text)
            )

        return bind_once(
            bind_once(
                parse_time(records[0]["time_stamp"], time_formats),
                lambda ts: format_utc(ts),
            ),
            set_timestamp,
        )

    return F.flatten(
        F.transform(
            group_consecutive(F.sort_array("raw_records"), "time_stamp"),
            normalize_group,
        )
    )


def _summarize_timestamp_group(readings: Column) -> Column:
    """Summarize the distinct, sorted readings that share a timestamp string."""
    time_stamp = readings[0]["time_stamp"]
    tags = readings["tag_name"]
    raw_values = readings["tag_value"]
    duplicate_tags = F.filter(
        tags, lambda tag, i: tag == F.get(readings, i + 1)["tag_name"]
    )
    return bind_once(
        F.transform(raw_values, parse_number),
        lambda numbers: F.struct(
            time_stamp.alias("time_stamp"),
            parse_time(time_stamp).alias("ts"),
            tags.alias("tags"),
            numbers.alias("numbers"),
            F.size(
                F.filter(raw_values, lambda text, i: is_bad_text(text, numbers[i]))
            ).alias("bad_values"),
            F.size(F.array_distinct(duplicate_tags)).alias("conflicts"),
        ),
    )


@built_once
def _group_readings_by_timestamp() -> Column:
    """Group the readings in a file's ``raw_records`` by timestamp string."""
    tagged = F.filter("raw_records", lambda record: record["tag_name"].isNotNull())
    groups = F.transform(
        group_consecutive(sorted_distinct(tagged), "time_stamp"),
        _summarize_timestamp_group,
    )
    return F.filter(groups, lambda group: group["ts"].isNotNull())


def check_logs(logs: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Validate each file, adding its ``verdict``, validation counts and ``moments`` (timestamp groups).

    A reading is a record with a valid timestamp and a tag; readings are deduplicated on their raw strings.
    ``moments`` groups readings by timestamp string, and a conflict is a tag with multiple distinct raw values
    in one group. The verdict is the first match among ``malformed`` (all counts are null),
    ``bad_time`` (if the format requires timestamps), ``empty``, ``bad_value``, ``conflict`` and ``ok``.
    """
    parsed = parse_logs(logs, log_format.record_elements)
    if log_format.time_formats:
        parsed = evaluate_once(
            parsed, _standard=_normalize_timestamps(log_format.time_formats)
        )
        parsed = parsed.drop("raw_records").withColumnRenamed(
            "_standard", "raw_records"
        )

    raw_records = F.col("raw_records")
    timestamp_groups = F.col("moments")
    tags = F.flatten(timestamp_groups["tags"])
    counts = {
        "records": F.array_size(raw_records),
        "readings": F.array_size(tags),
        "frames": F.array_size(timestamp_groups),
        "bad_values": array_sum(timestamp_groups["bad_values"]),
        "conflicts": array_sum(timestamp_groups["conflicts"]),
        "absent_tags": F.array_size(F.array_except(F.lit(list(TAGS.values())), tags)),
    }
    no_valid_ts = (F.col("records") > 0) & F.forall(
        raw_records["time_stamp"], lambda text: parse_time(text).isNull()
    )
    verdict = (
        F.when(raw_records.isNull(), "malformed")
        .when(F.lit(log_format.require_times) & no_valid_ts, "bad_time")
        .when(F.col("readings") == 0, "empty")
        .when(F.col("bad_values") > 0, "bad_value")
        .when(F.col("conflicts") > 0, "conflict")
        .otherwise("ok")
    )
    return (
        evaluate_once(parsed, moments=_group_readings_by_timestamp())
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("verdict", verdict)
        .drop("raw_records")
    )


def is_rejected() -> Column:
    """Return whether a file failed validation and must not be published."""
    return F.col("verdict").isin(*REJECTED_VERDICTS)


@built_once
def pivoted_frames() -> Column:
    """Pivot a validated file into one frame per timestamp group, filling missing values with 0.

    Returns null for a rejected file. ``dropped_tags`` lists a frame's logged tags that are not in ``TAGS``.
    """
    known_tags = F.lit(list(TAGS.values()))

    def build_frame(group: Column) -> Column:
        def get_value(tag: Column) -> Column:
            position = F.array_position(group["tags"], tag).cast("int")
            return F.coalesce(F.get(group["numbers"], position - 1), F.lit(0.0))

        return F.struct(
            group["time_stamp"].alias("time_stamp"),
            group["ts"].alias("ts"),
            F.transform(known_tags, get_value).alias("_values"),
            F.filter(group["tags"], lambda tag: ~tag.isin(*TAGS.values())).alias(
                "dropped_tags"
            ),
        )

    return F.when(~is_rejected(), F.transform("moments", build_frame))


def explode_frames(files: DataFrame, frames_col: str) -> DataFrame:
    """Explode a :func:`pivoted_frames` column into one row per frame, with file metadata and a column per channel."""
    exploded = files.select("file_id", "asset_id", "file_name", F.inline(frames_col))
    channels = [
        f"_values[{index}] AS {channel}" for index, channel in enumerate(CHANNELS)
    ]
    return exploded.selectExpr(
        "file_id",
        "asset_id",
        "file_name",
        "time_stamp",
        "ts",
        "dropped_tags",
        *channels,
    )
