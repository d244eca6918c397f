"""Expressions for parsing sensor values, detecting missing values and summing channels."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from servocast.channels import CHANNELS, TAGS

# Possessive quantifiers prevent regex backtracking on very long strings.
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER = r"\A *+[+-]?+\d++ *+\z"


def finite(value: Column | str) -> Column:
    """Return the value, or null if it is missing (null, NaN or infinite)."""
    value = F.col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces. Return null if invalid or not finite."""
    return F.when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def is_missing_text(text: Column) -> Column:
    """Return whether a string represents a missing value: null, blank or ``NaN``."""
    return text.isNull() | F.trim(text).isin("", "NaN")


def is_bad_text(text: Column, number: Column) -> Column:
    """Return whether a non-missing ``text`` failed to parse, given its parse result ``number``."""
    return number.isNull() & ~is_missing_text(text)


def is_integer_text(text: Column) -> Column:
    """Return whether a string consists of digits with an optional sign."""
    return text.rlike(_INTEGER)


def channel_index(tag: Column) -> Column:
    """Return the zero-based index of a tag's channel in wire order, or -1 for an unknown tag."""
    return (F.array_position(F.lit(list(TAGS.values())), tag) - 1).cast("int")


def channel_name(index: Column | str, channels: Sequence[str] = CHANNELS) -> Column:
    """Return the channel name at ``index``, or null for -1."""
    return F.get(F.lit(list(channels)), index)


def finite_sql(column: str, missing: str = "NULL") -> str:
    """Return the SQL equivalent of :func:`finite`, which is much faster to build for dozens of columns."""
    quoted = "`" + column.replace("`", "``") + "`"
    return f"if(abs({quoted}) < double('inf'), {quoted}, {missing})"


def channel_values(channels: Sequence[str], missing: str = "NULL") -> Column:
    """Combine the channel columns into an array, replacing missing values with the SQL literal ``missing``."""
    return F.expr(f"array({', '.join(finite_sql(name, missing) for name in channels)})")


def row_total(channels: Sequence[str]) -> Column:
    """Sum the channel columns from left to right, treating missing values as 0."""
    return F.expr(" + ".join(finite_sql(name, "0D") for name in channels))


def is_idle(gate_channel: str | None) -> Column:
    """Return whether the gate channel is 0. False if its value is missing or ``gate_channel`` is None."""
    return F.lit(False) if gate_channel is None else F.abs(gate_channel).eqNullSafe(0.0)
