"""Tests for the CSV export dialect. The malformed records here are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import datetime
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askedbefore.execution import create_local_df
from askedbefore.functions.parsing import ANY_TIMESTAMP_FORMAT
from askedbefore.sources import csv_files
from askedbefore.sources.records import select_valid_records, rejected, snake_case
from tests import samples
from tests.helpers import (
    assert_results_equal,
    count_shuffled_and_written_records,
    get_physical_plan,
    rows,
    session_settings,
)

EDGE_CASE_FIELD = 'café, "quoted"\nnext\r\n\nline \\'


def records(spark, *contents):
    return csv_files.extract_records_from_bytes(
        samples.make_input_df(
            spark,
            "csv_files",
            [(n, "any", f"{n}.csv", content) for n, content in enumerate(contents)],
        )
    )


def test_parsing_preserves_field_values(spark):
    content = samples.make_csv_bytes(
        "questions",
        [
            (
                2**40,
                None,
                "2020-01-02T03:04:05Z",
                "as text",
                -1,
                " padded ",
                EDGE_CASE_FIELD,
            )
        ],
        "\r\n",
    )
    parsed_df = csv_files.parse_records(
        records(spark, content), csv_files.LAYOUTS["questions"], "CreationDate"
    )
    assert rows(select_valid_records(parsed_df)) == [
        (
            2**40,
            None,
            datetime(2020, 1, 2, 3, 4, 5),
            "as text",
            -1,
            " padded ",
            EDGE_CASE_FIELD,
        )
    ]
    assert "Exchange" not in get_physical_plan(parsed_df)


def test_every_record_is_accepted_or_rejected_with_a_reason(spark):
    content = b'Id,Tag\n1,null\n\n"2","NA"\r\n\r\n3,""\n4,5" disk\nNA,a\n12x,a\n5\n6,a,b\n1,null'
    parsed_df = csv_files.parse_records(
        records(spark, content, b"Id,Name\n7,a", b"Tag,Id\nswapped,8"),
        csv_files.LAYOUTS["tags"],
    )
    assert rows(select_valid_records(parsed_df)) == [
        (1, "null"),
        (1, "null"),
        (2, None),
        (3, None),
        (4, '5" disk'),
        (8, "swapped"),
    ]
    assert rows(rejected(parsed_df)) == [
        ("0.csv", 5, "NA,a", "no Id"),
        ("0.csv", 6, "12x,a", "Id is not a valid bigint"),
        ("0.csv", 7, "5", "wrong number of fields"),
        ("0.csv", 8, "6,a,b", "wrong number of fields"),
        ("1.csv", 1, "7,a", "header lacks Tag"),
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('",\n\r\\ é\x85\x00NA', max_size=6)] * 3),
        min_size=20,
        max_size=40,
    )
)
def test_python_csv_writer_output_round_trips(spark, input_rows):
    def to_csv_bytes(**dialect):
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows(["ABC", *input_rows])
        return buffer.getvalue().encode("latin-1")

    records_df = records(
        spark, to_csv_bytes(), to_csv_bytes(quoting=csv.QUOTE_ALL, lineterminator="\n")
    )
    parsed_df = csv_files.parse_records(records_df, dict.fromkeys("ABC", "string"))
    expected = [
        tuple(None if field in ("", "NA") else field for field in record)
        for record in input_rows
    ]
    assert Counter(rows(select_valid_records(parsed_df))) == Counter(expected * 2)


def test_large_field_is_not_truncated(spark):
    tag = '""a,\n' * 400_000
    parsed_df = csv_files.parse_records(
        records(spark, samples.make_csv_bytes("tags", [(1, tag)])),
        csv_files.LAYOUTS["tags"],
    )
    assert rows(select_valid_records(parsed_df)) == [(1, tag)]


def test_split_read_of_large_file_matches_whole_file_read(
    spark, tmp_path, monkeypatch, as_if_large
):
    rng = random.Random(3)
    input_rows = [
        (n, "x" + "".join(rng.choices('é,"\n\n ab', k=rng.choice([0, 9, 60, 3000]))))
        for n in range(120)
    ]
    (tmp_path / "a large.csv").write_bytes(
        samples.make_csv_bytes("tags", input_rows, "\r\n") + b"\r\n"
    )
    (tmp_path / "b.csv").write_bytes(samples.make_csv_bytes("tags", [(120, "small")]))
    whole_file_records = csv_files.records_of_files(spark, str(tmp_path)).toArrow()

    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", 1000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2500"}):
        split_df = csv_files.records_of_files(spark, str(tmp_path))
    assert_results_equal(split_df, whole_file_records)
    assert rows(
        select_valid_records(
            csv_files.parse_records(split_df, csv_files.LAYOUTS["tags"])
        )
    ) == [*input_rows, (120, "small")]


FRAGMENTS = ['"', '""', ",", ',"', '",', "\n", "\n", "\r\n", "\r", "é", '5"disk', "ï»¿"]


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_split_read_of_random_bytes_matches_whole_file_read(
    spark, tmp_path_factory, rng
):
    input_dir = tmp_path_factory.mktemp("dialect")
    for file_index in range(25):
        content = "".join(rng.choices(FRAGMENTS, k=rng.choice([3, 20, 200])))
        (input_dir / f"{file_index}.csv").write_bytes(
            f"{rng.choice(FRAGMENTS)}A,B\n{content}".encode("latin-1")
        )
    whole_file_df = csv_files.records_of_files(spark, str(input_dir))
    small_split_config = {
        "spark.sql.files.maxPartitionBytes": "70",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with mock.patch.object(csv_files, "MAX_WHOLE_FILE_BYTES", 0), session_settings(
        spark, small_split_config
    ):
        assert_results_equal(
            csv_files.records_of_files(spark, str(input_dir)), whole_file_df
        )


def test_split_read_tolerates_unmatched_quotes_and_raises_on_oversized_record(
    spark, tmp_path, monkeypatch
):
    tags = {n: "tag" for n in range(1000)} | {10: '3.5"disk', 20: '"never closed'}
    (tmp_path / "a.csv").write_text(
        "Id,Tag\n" + "".join(f"{n},{tag}\n" for n, tag in tags.items())
    )
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 100)
    parsed_df = csv_files.parse_records(
        csv_files.records_of_files(spark, str(tmp_path)), csv_files.LAYOUTS["tags"]
    )
    assert dict(rows(select_valid_records(parsed_df))) == tags

    (tmp_path / "b.csv").write_text('Id,Tag\n1,"' + "\n" * 200 + '"')
    with pytest.raises(ValueError, match="Record 1 of .*b.csv runs on"):
        csv_files.records_of_files(spark, str(tmp_path))


@pytest.mark.parametrize(
    "written, neighbour", [("20200102", "20200102"), ("2020-01-02 00:00:00", "oops")]
)
def test_date_parses_as_timestamp_regardless_of_other_rows(
    spark, tmp_path, written, neighbour
):
    (tmp_path / "a.csv").write_text(f"Id,Day\n1,{written}\n2,{neighbour}\n")
    assert rows(
        csv_files.read_csv_with_dates(spark, str(tmp_path), "Day", ANY_TIMESTAMP_FORMAT)
    )[0] == (1, datetime(2020, 1, 2))


@pytest.mark.parametrize("record", ["2", "2x,b"])
def test_read_csv_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"Id,Tag\n1,a\n{record}\n")
    with pytest.raises(Exception, match="Record 2 of .*a.csv is malformed"):
        csv_files.read_csv(spark, str(tmp_path), "id bigint, tag string").collect()


def test_parsing_raises_on_unknown_date_column(spark):
    with pytest.raises(ValueError, match="no column 'Asked'"):
        csv_files.parse_records(records(spark), csv_files.LAYOUTS["tags"], "Asked")


def test_csv_reader_and_record_parser_use_same_dialect(spark, tmp_path):
    content = samples.make_csv_bytes(
        "answers", [(1, None, "2020-01-02T03:04:05Z", 2, 3, EDGE_CASE_FIELD)], "\r\n"
    )
    (tmp_path / "a.csv").write_bytes(content + b'4,5,never,6,7,""\r\n')
    expected = [
        (1, None, datetime(2020, 1, 2, 3, 4, 5), 2, 3, EDGE_CASE_FIELD),
        (4, 5, None, 6, 7, None),
    ]
    assert (
        rows(csv_files.read_csv_with_dates(spark, str(tmp_path), "CreationDate"))
        == expected
    )
    records_df = csv_files.records_of_files(spark, str(tmp_path))
    assert (
        rows(
            select_valid_records(
                csv_files.parse_records(
                    records_df, csv_files.LAYOUTS["answers"], "CreationDate"
                )
            )
        )
        == expected
    )


def test_written_files_have_a_header_and_standard_quoting(spark, tmp_path):
    csv_files.write_csv(
        create_local_df(spark, [(1, ' a,"é"\n')], "id bigint, tag string").coalesce(1),
        str(tmp_path / "out"),
    )
    (output_file,) = tmp_path.glob("out/*.csv")
    assert list(csv.reader(io.StringIO(output_file.read_text("latin-1")))) == [
        ["id", "tag"],
        ["1", ' a,"é"\n'],
    ]


def test_converts_column_names_to_snake_case():
    assert [
        snake_case(name) for name in ("RelatedPostId", "ID", "closed_date", "Up Votes")
    ] == ["related_post_id", "id", "closed_date", "up_votes"]


@pytest.mark.parametrize("run_bytes", [1, 25])
def test_records_can_span_multiple_chunks(spark, tmp_path, monkeypatch, run_bytes):
    rng = random.Random(run_bytes)
    for file_index in range(60):
        (tmp_path / f"{file_index}.csv").write_bytes(
            "".join(rng.choices(FRAGMENTS, k=80)).encode("latin-1")
        )
    whole_file_df = csv_files.records_of_files(spark, str(tmp_path))
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "RUN_BYTES", run_bytes)
    assert_results_equal(
        csv_files.records_of_files(spark, str(tmp_path)), whole_file_df
    )


def test_reads_dates_from_large_file_without_shuffling_or_writing_lines(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(
        "Id,At,Body\n" + "".join(f'{n},2016-05-04,"a\nb\nc"\n' for n in range(5000))
    )
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", 1000)
    schema = "id int, at string, body string"
    actual, shuffled_and_written_count = count_shuffled_and_written_records(
        spark,
        lambda: rows(
            csv_files.read_csv_with_dates(
                spark, str(tmp_path), "at", ANY_TIMESTAMP_FORMAT, schema=schema
            )
        ),
    )
    assert actual == [(n, datetime(2016, 5, 4), "a\nb\nc") for n in range(5000)]
    assert shuffled_and_written_count < 500
