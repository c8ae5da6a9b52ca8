"""Array expressions shared by the text and ranking functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark otherwise re-evaluates an outer expression for every element when a lambda references it.
    """
    return transform(F.array(value), func)[0]


def bag(items: Column) -> Column:
    """Count the occurrences of each array element, returning ``array<struct<item, count>>`` sorted by item.

    This avoids exploding and grouping by document, which would shuffle every word.
    """

    def run_length_encode(sorted_items: Column) -> Column:
        boundaries = transform(
            sorted_items,
            lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i + 1),
        )
        return let(
            array_compact(boundaries),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: struct(
                    get(sorted_items, end - 1).alias("item"),
                    (end - coalesce(get(run_ends, i - 1), lit(0))).alias("count"),
                ),
            ),
        )

    return let(sort_array(items), run_length_encode)


def neighbours(items: Column) -> Column:
    """Return the pairs of adjacent elements (bigrams) as ``array<struct<first, second>>``."""

    def zip_adjacent(array: Column) -> Column:
        num_pairs = greatest(size(array) - 1, lit(0))
        return zip_with(
            F.slice(array, 1, num_pairs),
            F.slice(array, 2, num_pairs),
            lambda first, second: struct(first.alias("first"), second.alias("second")),
        )

    return let(items, zip_adjacent)
