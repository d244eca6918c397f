"""Expressions over sorted arrays, for grouping records within a document without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if lambdas in ``func`` reference it."""
    return F.transform(F.array(value), func)[0]


def sorted_distinct(items: Column) -> Column:
    """Sort and deduplicate an array. Avoids ``array_distinct``, which compares all pairs of structs."""
    return bind_once(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, lambda item, i: ~item.eqNullSafe(F.get(sorted_items, i - 1))
        ),
    )


def group_consecutive(items: Column, field: str) -> Column:
    """Split an array of structs into groups of consecutive elements with the same ``field`` value."""

    def build_groups(array: Column) -> Column:
        def index_if_group_start(item: Column, i: Column) -> Column:
            return F.when(
                (i == 0) | ~item[field].eqNullSafe(F.get(array, i - 1)[field]), i
            )

        def split_at(start_indices: Column) -> Column:
            def slice_group(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(start_indices, i + 1), F.size(array))
                return F.slice(array, start + 1, end - start)

            return F.transform(start_indices, slice_group)

        return bind_once(
            F.array_compact(F.transform(array, index_if_group_start)), split_at
        )

    return bind_once(items, build_groups)


def array_sum(counts: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)
