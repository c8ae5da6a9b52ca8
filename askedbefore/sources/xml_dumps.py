"""Parse XML dumps whose elements store all their data in attributes.

Each element is parsed independently in the JVM, so Spark can split a dump of any size and a malformed element does
not affect the others. Each ``<row ... />`` is represented as a *line* with columns ``line_id, file_name, line_text``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    max_by,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
)

from askedbefore.execution import materialize
from askedbefore.functions.parsing import XML_TIMESTAMP_PATTERN
from askedbefore.functions.xml import (
    ATTRIBUTES_PATTERN,
    NAME_PATTERN,
    WHITESPACE_PATTERN,
    parse_element_attributes,
)
from askedbefore.sources.lines import read_numbered_lines, with_multiline_state
from askedbefore.sources.records import (
    ID_FIELD,
    FieldTypes,
    get_rejection_reason,
    with_typed_row,
)

ROW_TAG = "row"
# Opening (after the ``<``) and closing delimiters of comments, CDATA sections and processing instructions.
SECTION_DELIMITERS = {"!--": "-->", "![CDATA[": "]]>", "?": "?>"}

# The attributes that are read from each dump, with their types.
LINK_FIELD_TYPES: FieldTypes = {
    "Id": "bigint",
    "CreationDate": "timestamp",
    "PostId": "bigint",
    "RelatedPostId": "bigint",
    "LinkTypeId": "int",
}
POST_FIELD_TYPES: FieldTypes = {
    "Id": "bigint",
    "PostTypeId": "string",
    "ParentId": "bigint",
    "OwnerUserId": "bigint",
    "CreationDate": "timestamp",
    "ClosedDate": "string",
    "Score": "int",
    "Title": "string",
    "Body": "string",
    "Tags": "string",
}
QUESTION_POST_TYPE = "1"
ANSWER_POST_TYPE = "2"


def xml_scan(
    spark: SparkSession, paths: str | Sequence[str], row_tag: str = ROW_TAG
) -> DataFrame:
    """Read UTF-8 XML files into one line per ``row_tag`` element, regardless of nesting or formatting.

    Files are split on ``<``, which cannot appear in attribute values, so even single-line documents are splittable.
    A non-null ``flaw`` marks a malformed tag, or an element whose start and end tags are unbalanced within a file.
    """
    if not re.fullmatch(r"[\w:.-]+", row_tag):
        raise ValueError(f"{row_tag!r} cannot be the name of an element.")
    fragment = col("line_text")
    tags = _filter_element_tags(read_numbered_lines(spark, paths, separator="<"))
    name = regexp_extract(fragment, rf"\A/?({NAME_PATTERN})", 1)
    start_tag = rf"\A{NAME_PATTERN}({ATTRIBUTES_PATTERN})/?>"
    depth_delta = (
        when(fragment.rlike(rf"\A{NAME_PATTERN}{ATTRIBUTES_PATTERN}/>"), 0)
        .when(fragment.rlike(start_tag), 1)
        .when(fragment.rlike(rf"\A/{NAME_PATTERN}{WHITESPACE_PATTERN}*+>"), -1)
    )
    classified_df = tags.withColumns({"name": name, "opened": depth_delta})
    is_malformed = col("opened").isNull()
    row_xml = concat(
        lit(f"<{ROW_TAG}"), regexp_extract(fragment, start_tag, 1), lit("/>")
    )
    elements = classified_df.filter(
        ((col("name") == row_tag) & (col("opened") >= 0)) | is_malformed
    ).select(
        "file_name",
        "line_id",
        when(is_malformed, concat(lit("<"), fragment))
        .otherwise(row_xml)
        .alias("line_text"),
        when(is_malformed, "not a well-formed tag").alias("flaw"),
    )
    tag_balances = classified_df.groupBy("file_name", "name").agg(
        F.max("line_id"), F.sum("opened").alias("open")
    )
    unbalanced_tags = tag_balances.filter(col("open") != 0).select(
        "file_name",
        "max(line_id)",
        format_string("<%s>", "name"),
        lit("start and end tags do not pair up"),
    )
    return elements.union(unbalanced_tags)


def _filter_element_tags(fragments: DataFrame) -> DataFrame:
    """Drop declarations, comments, CDATA and processing instructions, including any fragments inside them."""
    fragment = col("line_text")
    is_start, is_end = lit(False), lit(False)
    for opener, closer in SECTION_DELIMITERS.items():
        is_start = is_start | (fragment.startswith(opener) & ~fragment.contains(closer))
        is_end = is_end | fragment.contains(closer)
    is_tag = ~fragment.rlike(r"\A(?:[!?]|\s*+\z)")
    if fragments.filter(is_start).isEmpty():
        return fragments.filter(is_tag)
    flagged_df = materialize(
        with_multiline_state(fragments, from_outside=is_start, from_inside=~is_end)
    )
    # An unterminated section extends to the end of its file, so emit its opening fragment as a malformed tag.
    boundaries = flagged_df.filter(when(col("inside"), is_end).otherwise(is_start))
    last_boundaries = boundaries.groupBy("file_name").agg(
        max_by(struct(*flagged_df.columns), "line_id").alias("last")
    )
    return (
        flagged_df.filter(is_tag)
        .union(last_boundaries.select("last.*"))
        .filter(~col("inside"))
    )


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse lines into records whose ``row`` struct contains the ``line_id`` and an ``attributes`` map.

    Lines that don't start a row element, such as the declaration, the root and comments, are skipped unless they
    have a ``flaw``. Extra input columns are passed through.
    """
    passthrough_columns = [
        column
        for column in lines.columns
        if column not in ("line_id", "line_text", "flaw")
    ]
    scan_error = col("flaw") if "flaw" in lines.columns else lit(None).cast("string")
    attributes = when(
        scan_error.isNull(), parse_element_attributes(col("line_text"), ROW_TAG)
    )
    elements = lines.filter(
        scan_error.isNotNull() | col("line_text").rlike(rf"\A\s*<{ROW_TAG}")
    )
    # Wrap the parser in a generator so Spark does not inline and re-evaluate it in downstream filters.
    return elements.withColumn("attributes", explode(array(attributes))).select(
        *passthrough_columns,
        col("line_id").alias("position"),
        col("line_text").alias("record"),
        col("line_id").alias("sequence"),
        coalesce(
            scan_error,
            when(col("attributes").isNull(), "not one well-formed row element"),
        ).alias("reason"),
        struct("line_id", "attributes").alias("row"),
    )


def parse_links(lines: DataFrame) -> DataFrame:
    """Parse a post links dump into typed records. Empty attributes are treated as null."""
    values = transform(
        _extract_attribute_values(LINK_FIELD_TYPES),
        lambda value: when(value != "", value),
    )
    typed_df = with_typed_row(
        parse_documents(lines).withColumn("texts", values),
        LINK_FIELD_TYPES,
        XML_TIMESTAMP_PATTERN,
    )
    return typed_df.withColumn(
        "reason", coalesce("reason", get_rejection_reason(LINK_FIELD_TYPES))
    ).drop("texts")


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse a posts dump into typed records. IDs are validated only for questions and answers."""
    values = _extract_attribute_values(POST_FIELD_TYPES)
    typed_df = with_typed_row(
        parse_documents(lines).withColumn("texts", values),
        POST_FIELD_TYPES,
        XML_TIMESTAMP_PATTERN,
    )
    is_question_or_answer = col("row.post_type_id").isin(
        QUESTION_POST_TYPE, ANSWER_POST_TYPE
    )
    id_error = when(
        is_question_or_answer,
        get_rejection_reason(POST_FIELD_TYPES, checked=[ID_FIELD]),
    )
    return typed_df.withColumn("reason", coalesce("reason", id_error)).drop("texts")


def _extract_attribute_values(field_types: FieldTypes) -> Column:
    return transform(
        lit(list(field_types)), lambda name: try_element_at("row.attributes", name)
    )
