"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from servocast.plans import (
    exploration,
    forecasting,
    ingest,
    monitor_log,
    readings,
    series,
    streams,
    training,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            readings,
            series,
            exploration,
            training,
            forecasting,
            streams,
            monitor_log,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
