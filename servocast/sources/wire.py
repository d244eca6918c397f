"""The wire format: each frame is a flat JSON object with ``filename``, ``TimeStamp`` and the tags.

The fast path parses typical payloads once, in the JVM. That parser also rejects valid JSON with mistyped fields,
very long numbers or names, or deep nesting, so rejected payloads fall back to Python's ``json`` module.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from servocast.channels import CHANNELS, TAGS
from servocast.functions.arrays import bind_once
from servocast.functions.reuse import built_once
from servocast.functions.times import MICROSECOND_TEXT_OPTIONS, parse_time
from servocast.functions.values import finite, finite_sql
from servocast.operators.execution import evaluate_once

FILE_FIELD = "filename"
TIME_FIELD = "TimeStamp"
WIRE_FIELDS = (FILE_FIELD, TIME_FIELD, *TAGS.values())

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_OR_BRACKET = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}])', re.DOTALL)


def encode_frame(time_col: str) -> Column:
    """Serialize a row with ``file_name`` and the channels to the wire format, encoding missing values as 0.

    ``time_col`` names either a string column, which is sent unchanged, or a timestamp column.
    """
    record = F.struct(
        F.col("file_name").alias(FILE_FIELD),
        F.col(time_col).alias(TIME_FIELD),
        *[
            F.expr(f"{finite_sql(channel, '0D')} AS `{tag}`")
            for channel, tag in TAGS.items()
        ],
    )
    return F.to_json(record, {"ignoreNullFields": "false", **MICROSECOND_TEXT_OPTIONS})


@built_once
def _parse_record_fast_path(channels: tuple[str, ...]) -> Column:
    """Parse ``file_name``, ``time_stamp`` and channel ``values`` in the JVM; return null for rejected payloads.

    ``from_json`` stops after the first value. Wrapping the payload in an array that ends with a sentinel
    forces it to keep reading, which exposes trailing text. The sentinel key is random, so a payload
    cannot spoof it.
    """
    tags = [TAGS[name] for name in channels]
    key = f"end_{uuid.uuid4().hex}"
    fields = [
        f"{FILE_FIELD} variant",
        f"{TIME_FIELD} string",
        f"{key} boolean",
        *[f"`{tag}` double" for tag in tags],
    ]
    wrapped = F.concat(F.lit(f'{{"{key}":['), "payload", F.lit(f',{{"{key}":true}}]}}'))

    def unwrap(parsed: Column) -> Column:
        record = F.get(parsed[key], 0)
        file_name = record[FILE_FIELD]
        result = F.struct(
            F.when(
                F.schema_of_variant(file_name) == "STRING", file_name.cast("string")
            ).alias("file_name"),
            record[TIME_FIELD].alias("time_stamp"),
            F.array(*[record[tag] for tag in tags])
            .cast("array<double>")
            .alias("values"),
            F.lit(None).cast("int").alias("extra_fields"),
        )
        is_single_value = (F.size(parsed[key]) == 2) & F.get(parsed[key], 1)[key]
        return F.when(
            parsed["corrupt"].isNull() & record.isNotNull() & is_single_value, result
        )

    return bind_once(
        F.from_json(
            wrapped,
            f"{key} array<struct<{', '.join(fields)}>>, corrupt string",
            _STRICT_JSON,
        ),
        unwrap,
    )


def _parse_json_object(payload: str) -> dict | None:
    """Parse a strict JSON object, reading numbers as floats; return None for any other input."""
    # parse_constant=int raises ValueError for NaN and Infinity, which strict JSON forbids.
    decode_json = json.JSONDecoder(parse_int=float, parse_constant=int).decode
    stack: list[list[str]] = [[]]
    try:
        # Validate nested values one at a time, innermost first, so deep nesting can't hit the recursion limit.
        for token in _STRING_OR_BRACKET.split(payload):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                decode_json("".join(stack.pop()))
                stack[-1].append("[]")
        record = decode_json("".join(stack[0] + stack[1])) if len(stack) == 2 else None
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


@built_once
def _parse_record_with_fallback(channels: tuple[str, ...]) -> Column:
    """Return the :func:`_parse_record_fast_path` result in ``_regular``, falling back to Python if it is null."""
    record_type = pa.struct(
        {
            "file_name": pa.string(),
            "time_stamp": pa.string(),
            "values": pa.list_(pa.float64()),
            "extra_fields": pa.int32(),
        }
    )

    def extract_fields(record: dict) -> tuple:
        texts = map(record.get, (FILE_FIELD, TIME_FIELD))
        values = (record.get(TAGS[name]) for name in channels)
        return (
            *(
                text.encode(errors="replace") if isinstance(text, str) else None
                for text in texts
            ),
            [value if isinstance(value, float) else None for value in values],
            len(record.keys() - WIRE_FIELDS),
        )

    def parse_payloads(payloads: pa.Array) -> pa.Array:
        records = (
            _parse_json_object(payload) if payload else None
            for payload in payloads.to_pylist()
        )
        return pa.array(
            [None if record is None else extract_fields(record) for record in records],
            record_type,
        )

    rejected_payload = F.when(F.col("_regular").isNull(), F.col("payload"))
    return F.coalesce(
        "_regular",
        F.arrow_udf(parse_payloads, from_arrow_type(record_type))(rejected_payload),
    )


def decode_messages(
    messages_df: DataFrame,
    channels: Sequence[str] = CHANNELS,
    count_extra: bool = False,
) -> DataFrame:
    """Decode messages, adding ``verdict``, ``file_name``, the raw ``time_stamp``, ``ts`` and the given channels.

    The verdict is the first match among ``empty``, ``not_object``, ``bad_time`` and ``valid``.
    A channel is null unless its field is a finite JSON number. Malformed payloads never fail the job.
    ``count_extra`` adds ``extra_fields``, the number of JSON keys that are not part of the wire format.
    """
    payload = F.col("payload")
    record = F.col("_record")
    df = evaluate_once(messages_df, _regular=_parse_record_fast_path(tuple(channels)))
    df = evaluate_once(df, _record=_parse_record_with_fallback(tuple(channels)))
    if count_extra:
        extra_field_count = F.array_size(
            F.array_except(F.json_object_keys(payload), F.lit(list(WIRE_FIELDS)))
        )
        df = df.withColumn(
            "extra_fields",
            F.when(
                record.isNotNull(),
                F.coalesce(record["extra_fields"], extra_field_count),
            ),
        )
    df = evaluate_once(
        df,
        ts=parse_time(record["time_stamp"]),
        _values=F.transform(record["values"], finite),
    )
    verdict = (
        F.when(payload.isNull() | (payload == ""), "empty")
        .when(record.isNull(), "not_object")
        .when(F.col("ts").isNull(), "bad_time")
        .otherwise("valid")
    )
    return df.withColumn("verdict", verdict).selectExpr(
        *messages_df.columns,
        "verdict",
        "_record.file_name",
        "_record.time_stamp",
        "ts",
        *["extra_fields"] * count_extra,
        *[f"_values[{index}] AS {channel}" for index, channel in enumerate(channels)],
    )


def is_valid_message() -> Column:
    """Return a predicate for decoded messages that contain a valid frame."""
    return F.col("verdict") == "valid"


def valid_frames(
    messages_df: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Decode messages and return the valid frames without their payloads."""
    return (
        decode_messages(messages_df, channels)
        .where(is_valid_message())
        .drop("verdict", "payload")
    )
