"""Expressions over score arrays, which hold one score per class, indexed by label.

Classes are ranked by descending score, with ties broken by ascending label.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    size,
    sort_array,
    transform,
)

from askedbefore.functions.arrays import let


def positive_probability(probability: Column, class_index: int = 1) -> Column:
    """Extract a class probability from an MLlib probability vector, defaulting to the positive class."""
    return vector_to_array(probability)[class_index]


def assemble_scores(entries: Column, num_classes: Column) -> Column:
    """Convert an unordered ``array<struct<label, score>>`` to a dense score array, with 0 for missing labels."""

    def fill_gaps(sorted_entries: Column) -> Column:
        def prepend_zeros(entry: Column, i: Column) -> Column:
            gap = (
                entry["label"]
                - coalesce(get(sorted_entries, i - 1)["label"], lit(-1))
                - 1
            )
            return concat(array_repeat(lit(0.0), gap), array(entry["score"]))

        return flatten(transform(sorted_entries, prepend_zeros))

    def pad(scores: Column) -> Column:
        return concat(
            scores, array_repeat(lit(0.0), num_classes.cast("int") - size(scores))
        )

    return let(let(sort_array(entries), fill_gaps), pad)


def true_class_rank(scores: Column, label: Column) -> Column:
    """Return the 1-based rank of class ``label`` by descending score, breaking ties by ascending label."""
    label_score = scores[label]
    min_rank = array_position(sort_array(scores, asc=False), label_score).cast("int")
    return min_rank + _count_occurrences(F.slice(scores, 1, label), label_score)


def _count_occurrences(scores: Column, score: Column) -> Column:
    return size(scores) - size(array_remove(scores, score))


def top_label(scores: Column) -> Column:
    """Return the label with the highest score (argmax)."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")
