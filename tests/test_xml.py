"""Test element-by-element parsing of XML dumps. The malformed elements are synthetic test data."""

import random
from xml.etree import ElementTree

import pytest

from askedbefore.functions.xml import parse_element_attributes
from askedbefore.sources import xml_dumps
from askedbefore.sources.records import select_valid_records, rejected
from tests import samples
from tests.helpers import evaluate_expression, get_physical_plan, rows, session_settings


def make_xml_lines_df(spark, *lines):
    return samples.make_input_df(
        spark,
        "xml_lines",
        [(n, "dump", "dump.xml", line) for n, line in enumerate(lines)],
    )


def test_attributes_are_unescaped_once_and_otherwise_preserved(spark):
    parsed_df = xml_dumps.parse_documents(
        make_xml_lines_df(
            spark,
            """\t<row a='&amp;lt;' A=" 007 " b="&#xA;&#128512;" c=""></row>""",
            "<row/>",
        )
    )
    assert rows(select_valid_records(parsed_df)) == [
        (0, [("a", "&lt;"), ("A", " 007 "), ("b", "\n😀"), ("c", "")]),
        (1, []),
    ]


def test_rejects_only_malformed_rows_and_skips_non_row_lines(spark):
    malformed_lines = [
        '<row a="1',
        '<row a="&" />',
        '<row a="&nbsp;" />',
        '<row a="1" a="2" />',
        "<row/><row/>",
        "<row/> x",
        "<rows/>",
    ]
    parsed_df = xml_dumps.parse_documents(
        make_xml_lines_df(
            spark,
            *malformed_lines,
            '﻿<?xml version="1.0"?>',
            "<posts>",
            "",
            "<!-- <row/> -->",
        )
    )
    assert [
        record for _, record in rows(rejected(parsed_df), "position", "record")
    ] == malformed_lines
    assert select_valid_records(parsed_df).isEmpty()


@pytest.mark.parametrize("one_block", ["true", "false"])
def test_line_ids_preserve_order_across_file_splits(spark, tmp_path, one_block):
    for file_name, ids in (("b.xml", range(10, 400)), ("a.xml", range(10))):
        (tmp_path / file_name).write_bytes(
            "\r\n".join(samples.make_xml_row(Id=n, Title="é") for n in ids).encode(
                "utf-8-sig"
            )
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": one_block,
    }
    with session_settings(spark, small_partition_conf):
        lines_df = xml_dumps.xml_scan(spark, str(tmp_path))
    attributes_by_line_id = dict(
        rows(select_valid_records(xml_dumps.parse_documents(lines_df)))
    )
    assert list(attributes_by_line_id.values()) == [
        [("Id", str(n)), ("Title", "é")] for n in range(400)
    ]


def test_attribute_parsing_matches_elementtree(spark):
    values = [
        "x",
        "é😀",
        " ",
        "\t",
        "\r\n",
        ">",
        "'",
        " b='2'",
        "/>",
        "&amp;",
        "lt;",
        "&quot;",
        "&#38;",
        "&#x0000A;",
    ]
    values += ["=", "&#xA;", "#xA;", "&lt;", "\uffff"]
    values += ["&#xFEFF;", "&#x1F600;"] * 2 + [
        "<",
        "&",
        "&#0;",
        "&#xD800;",
        "&#99999999999;",
        "\x01",
    ]
    endings = [
        "/>",
        " />",
        "></row >",
        "/><!-- a='1' -->",
        ">a &amp; <b c='1'/></row>",
    ] * 2
    endings += [">", "><b></row>", ">&</row>", "></row><row></row>", "/>x", "c='1'/>"]
    rng = random.Random(0)

    def generate_element():
        names = rng.choices(
            ["a", "A", "é", "b.c-d", "Id", "_x"] * 3 + ["1"], k=rng.randrange(3)
        )
        separator = rng.choice(["=", "=", " = "])
        attributes = (
            f' {name}{separator}"{"".join(rng.sample(values, rng.randrange(4)))}"'
            for name in names
        )
        return f"<row{''.join(attributes)}{rng.choice(endings)}"

    def parse_with_elementtree(text):
        try:
            return list(ElementTree.fromstring(text).attrib.items())
        except ElementTree.ParseError:
            return None

    texts = [generate_element() for _ in range(5000)]
    actual = evaluate_expression(
        spark, lambda text: parse_element_attributes(text, "row"), texts
    )
    assert [
        text
        for text, attributes in zip(texts, actual)
        if attributes != parse_with_elementtree(text)
    ] == []


def test_parsing_stays_in_the_jvm_and_runs_once(spark):
    lines_df = spark.range(3).selectExpr(
        "id AS line_id", "'a.xml' AS file_name", "string(id) AS line_text"
    )
    plan = get_physical_plan(select_valid_records(xml_dumps.parse_links(lines_df)))
    assert "Python" not in plan and plan.count("map_from_arrays") == 1


def test_parses_elements_in_any_layout_and_reports_malformed_xml(spark, tmp_path):
    documents = {
        "a.xml": '<?xml version="1.0"?><r><item n="1"/><w><item n="2>"><item n="3"/></item></w><items n="0"/></r>',
        "b.xml": '<r>\n<!-- <item n="0"/> <x> -->\n<item\r\n  n="4\n"\n/>text<![CDATA[<item n="0"/>]]><item/></r>',
        "c.xml": '<r><item n="5"/><item n="&"/><item n="6',
        "d.xml": '<item n="7"/><!-- <item n="0"/>',
    }
    for file_name, content in documents.items():
        (tmp_path / file_name).write_bytes(content.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "25"}):
        parsed_df = xml_dumps.parse_documents(
            xml_dumps.xml_scan(spark, str(tmp_path), "item")
        )
    assert [
        dict(attributes).get("n")
        for _, attributes in rows(select_valid_records(parsed_df))
    ] == ["1", "2>", "3", "4 ", None, "5", "7"]
    assert sorted(
        (file_name[-5:], record)
        for file_name, record in rows(rejected(parsed_df), "file_name", "record")
    ) == [
        ("c.xml", '<item n="&"/>'),
        ("c.xml", '<item n="6'),
        ("c.xml", "<r>"),
        ("d.xml", "<!-- "),
    ]
