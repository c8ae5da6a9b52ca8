"""Expressions for splitting, labelling and weighting training rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import ceil, concat, greatest, least, lit, md5, when


def shuffle_key(row_id: Column, seed: int = 42) -> Column:
    """Return a pseudorandom sort key that is deterministic across runs and task retries."""
    return md5(concat(lit(f"{seed}:"), row_id.cast("string")))


def training_share(class_size: Column, train_fraction: float = 0.75) -> Column:
    """Return the number of training rows in a class: those with a percent rank below ``train_fraction``."""
    num_train_rows = ceil((class_size - 1) * lit(Decimal(str(train_fraction)))).cast(
        "bigint"
    )
    return least(class_size, greatest(num_train_rows, lit(1)))


def binarize_label(label: Column, positive_label: Column | int) -> Column:
    """Return 1.0 where ``label`` equals ``positive_label`` and 0.0 for all other classes."""
    return (label == positive_label).cast("double")


def class_weights(
    binary_label: Column, num_positives: Column, num_rows: Column
) -> Column:
    """Weight each binary class by the other's fraction of the rows, so both have the same total weight."""
    return (
        when(binary_label == 1, num_rows - num_positives).otherwise(num_positives)
        / num_rows
    )
