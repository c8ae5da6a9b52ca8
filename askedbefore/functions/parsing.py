"""Strict parsing of strings into timestamps and numbers. Invalid input returns null instead of raising."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    replace,
    substring_index,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

# Regexes for each source's UTC timestamp format.
STAGED_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
CSV_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"
XML_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"
DATABASE_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?(?:\+00(?::00)?)?"
)

# Sentinel that accepts any of the common formats below.
ANY_TIMESTAMP_FORMAT = "any"
ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
ISO_TIMESTAMP_PATTERN = rf"{ISO_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
# Regexes for other common formats, mapped to Spark datetime patterns. Ambiguous dates are parsed month-first.
COMMON_DATETIME_FORMATS = {
    ISO_DATE_PATTERN: "yyyy-MM-dd",
    r"\d{8}": "yyyyMMdd",
    r"\d\d/\d\d/\d{4} \d\d:\d\d": "MM/dd/yyyy HH:mm",
    r"\d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d": "d MMM yyyy HH:mm:ss",
}


def parse_timestamp(
    text: Column, form: str = STAGED_TIMESTAMP_PATTERN, pattern: str | None = None
) -> Column:
    """Parse ``text`` if it is a valid timestamp that fully matches the regex ``form``, falling back to ``pattern``.

    ``pattern`` is a Spark datetime pattern, such as ``dd/MM/yyyy HH:mm``. Timestamps without an offset are treated
    as UTC, regardless of the session time zone.
    """

    def matches_format(regex: str) -> Column:
        return text.rlike(rf"\A(?!0000){regex}\z")

    if form == ANY_TIMESTAMP_FORMAT:
        candidates = [
            parse_timestamp(text, ISO_TIMESTAMP_PATTERN),
            when(
                matches_format(ISO_TIMESTAMP_PATTERN + ISO_OFFSET_PATTERN),
                text.try_cast("timestamp"),
            ),
            *(
                when(matches_format(regex), _parse_utc_timestamp(text, fmt))
                for regex, fmt in COMMON_DATETIME_FORMATS.items()
            ),
        ]
    else:
        utc_text = concat(replace(substring_index(text, "+", 1), lit("Z")), lit("Z"))
        candidates = [when(matches_format(form), utc_text.try_cast("timestamp"))]
    return coalesce(
        *candidates, *([_parse_utc_timestamp(text, pattern)] if pattern else [])
    )


def _parse_utc_timestamp(text: Column, pattern: str) -> Column:
    if re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        return try_to_timestamp(text, lit(pattern))
    return try_to_timestamp(concat(text, lit("|Z")), lit(f"{pattern}|X"))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def is_integer(text: Column) -> Column:
    """Return whether ``text`` is an optional minus sign followed by ASCII digits, with no length limit."""
    return text.rlike(r"\A-?\d+\z")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ``text`` as a plain integer, returning null if it is malformed or overflows ``data_type``."""
    return when(is_integer(text), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string such as 7, -1.5 or 2e3 as a double, returning null if it is malformed."""
    return when(
        text.rlike(r"\A-?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"),
        text.try_cast("double"),
    )
