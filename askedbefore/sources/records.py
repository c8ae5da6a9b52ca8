"""Type casting and validation of raw records, shared by the CSV and XML readers.

A reader returns *parsed records*, one row per input record:

- ``file_name``, ``position`` and ``record`` hold its source location and raw text,
- ``sequence`` orders the records of an export from first to last,
- ``reason`` is the rejection reason, or null if the record is valid,
- ``row`` is a struct of its typed values.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, struct, when

from askedbefore.functions.parsing import parse_decimal, parse_integer, parse_timestamp

# A layout maps each source field name to its type: bigint, int, double, timestamp or string.
FieldTypes = Mapping[str, str]

ID_FIELD = "Id"
INTEGER_TYPES = ("bigint", "int")


def snake_case(name: str) -> str:
    """Convert a field name to a snake_case column name: ``RelatedPostId`` becomes ``related_post_id``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\W+", "_", name).lower()


def try_cast_text(
    text: Column, data_type: str, time_format: str, time_pattern: str | None = None
) -> Column:
    """Cast ``text`` to ``data_type``, returning null for invalid values."""
    if data_type in INTEGER_TYPES:
        return parse_integer(text, data_type)
    if data_type == "timestamp":
        return parse_timestamp(text, time_format, time_pattern)
    return parse_decimal(text) if data_type == "double" else text.try_cast(data_type)


def with_typed_row(
    records: DataFrame,
    layout: FieldTypes,
    time_format: str,
    time_pattern: str | None = None,
) -> DataFrame:
    """Build the ``row`` struct by casting the ``texts`` array, which is in layout order. Invalid values become null.

    Casting and :func:`get_rejection_reason` share the array and the struct. Looking up and parsing each field again
    would generate a method too large for the JVM to compile, making loads several times slower.
    """
    values = [
        try_cast_text(get("texts", index), data_type, time_format, time_pattern).alias(
            snake_case(name)
        )
        for index, (name, data_type) in enumerate(layout.items())
    ]
    return records.withColumn("row", struct(*values))


def get_rejection_reason(
    layout: FieldTypes, checked: Collection[str] | None = None
) -> Column:
    """Return the rejection reason (a missing id or an invalid integer in a ``checked`` field), or null if valid."""
    reason = when(lit(False), "")
    for index, (name, data_type) in enumerate(layout.items()):
        is_missing = get("texts", index).isNull()
        if name == ID_FIELD:
            reason = reason.when(is_missing, f"no {name}")
        if data_type in INTEGER_TYPES and name in (checked or layout):
            is_invalid = ~is_missing & col("row")[snake_case(name)].isNull()
            reason = reason.when(is_invalid, f"{name} is not a valid {data_type}")
    return reason


def select_valid_records(parsed: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the typed values of valid records, followed by any ``extra_columns``."""
    return parsed.filter(col("reason").isNull()).select("row.*", *extra_columns)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected records to quarantine, with their source location and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).select(
        "file_name", "position", "record", "reason"
    )
