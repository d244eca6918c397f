"""Memoization for column expressions that are expensive to build."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per Spark application to avoid rerunning it for every micro-batch."""

    @lru_cache
    def build_cached(_spark_context: SparkContext, *args: Hashable) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return build_cached(SparkSession.active().sparkContext, *args)

    return wrapper
