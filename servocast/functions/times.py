"""Timestamp parsing and bucketing. Results are in UTC regardless of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?\z"
)

# Without these options, Spark's CSV and JSON writers truncate timestamps to milliseconds.
MICROSECOND_TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _parse_formatted(text: Column, pattern: str) -> Column:
    if re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        return F.try_to_timestamp(text, F.lit(pattern))
    return F.try_to_timestamp(F.concat(text, F.lit("|Z")), F.lit(f"{pattern}|X"))


def parse_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 timestamp, truncating to microseconds. Return null if it is invalid.

    Date and time may be separated by ``T`` or a space. Other strings fall back to ``formats``, Spark
    patterns such as ``M/d/yyyy HH:mm:ss`` that are tried in order. The time zone defaults to UTC.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    iso_ts = F.when(text.rlike(_VALID_TIME), text_with_zone.try_cast("timestamp_ltz"))
    return F.coalesce(iso_ts, *[_parse_formatted(text, pattern) for pattern in formats])


def format_utc(
    ts: Column, pattern: str = MICROSECOND_TEXT_OPTIONS["timestampFormat"]
) -> Column:
    """Format a timestamp in UTC, as ISO 8601 by default. ``date_format`` would use the session time zone."""
    return F.when(
        ts.isNotNull(),
        F.to_csv(
            F.struct(ts), {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
        ),
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_time(ts: Column | str, period: timedelta) -> Column:
    """Round ``ts`` down to the start of its UTC period, such as the minute or day."""
    epoch_us = F.unix_micros(ts)
    return F.timestamp_micros(epoch_us - F.pmod(epoch_us, F.lit(to_micros(period))))


def utc_epoch_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts`` as days since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / timedelta(days=1).total_seconds()).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(utc_epoch_day(ts))
