"""Single-node DuckDB reference queries for the plans that can be expressed in SQL.

They document each plan's output, and the tests compare the Spark plans against them. A query may
reference the shared views in ``views/`` by name, and the ``$placeholders`` below for per-channel lists.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

from servocast.channels import CHANNELS, TAGS, TRAINING_CHANNELS

_SQL_DIR = Path(__file__).parent


def _build_total_sql(channels: tuple[str, ...]) -> str:
    return (
        "(" + " + ".join(f"if(isfinite({name}), {name}, 0)" for name in channels) + ")"
    )


_PLACEHOLDERS = {
    "channels": ", ".join(CHANNELS),
    "training_channels": ", ".join(TRAINING_CHANNELS),
    "wire_total": _build_total_sql(CHANNELS),
    "training_total": _build_total_sql(TRAINING_CHANNELS),
    "tag_rows": ", ".join(
        f"({index}, '{name}', '{TAGS[name]}')" for index, name in enumerate(CHANNELS)
    ),
    "pivoted": ", ".join(
        f"max(number) FILTER (channel = '{name}') AS {name}" for name in CHANNELS
    ),
    "zero_filled": ", ".join(f"coalesce({name}, 0) AS {name}" for name in CHANNELS),
    "carried_forward": ", ".join(
        f"last_value(if(isfinite({name}), {name}, NULL) IGNORE NULLS) OVER so_far AS {name}"
        for name in CHANNELS
    ),
    "instant_of_time_stamp": r"""CASE WHEN regexp_full_match(time_stamp,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
        THEN try_cast(time_stamp || if(regexp_matches(time_stamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
        END""",
    "number_of_tag_value": r"""CASE WHEN regexp_full_match(tag_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(tag_value AS DOUBLE)) THEN try_cast(tag_value AS DOUBLE) END""",
    "tag_value_is_missing": "(coalesce(trim(tag_value, ' '), '') IN ('', 'NaN'))",
}


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return a query's transitive view dependencies in topological order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        path = _SQL_DIR / "views" / f"{name}.sql"
        if path.exists():
            views |= {
                **_resolve_view_dependencies(path.read_text()),
                name: path.read_text(),
            }
    return views


def duckdb_sql(plan_name: str) -> str:
    """Build a self-contained query for a plan. It expects views named after the data directory's tables."""
    query = (_SQL_DIR / f"{plan_name}.sql").read_text()
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in {**_resolve_view_dependencies(query), "answer": query}.items()
    ]
    return Template("WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer").substitute(
        _PLACEHOLDERS
    )
