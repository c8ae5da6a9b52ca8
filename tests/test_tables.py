"""Tests for table storage, document collections and text reports."""

import pytest

from askedbefore.execution import create_local_df
from askedbefore.sources import tables
from askedbefore.sources.documents import (
    DOCUMENT_SCHEMA,
    read_documents,
    write_documents,
)
from askedbefore.sources.reports import read_reports, write_reports
from askedbefore.sources.tables import Table, read_parquet, write_partitioned_parquet
from askedbefore.sources.warehouse import Warehouse, write_warehouse_table
from tests.helpers import Stopped, assert_results_equal, rows, fail_before_publish


@pytest.fixture
def tagged(spark):
    return lambda *records: create_local_df(spark, records, "tag string, id bigint")


def test_replace_overwrites_rows_and_preserves_previous_snapshot(
    spark, tmp_path, tagged
):
    table = Table(spark, str(tmp_path)).replace(tagged(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.unionByName(tagged(("b", 2))).filter("id > 1")).append(
        tagged(("c", 3))
    )
    assert rows(table.read()) == [("b", 2), ("c", 3)]
    assert rows(snapshot_df) == rows(table.read(table.manifest(1))) == [("a", 1)]


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path, tagged):
    table = Table(spark, str(tmp_path / "posts"))
    with fail_before_publish("posts"), pytest.raises(Stopped):
        table.replace(tagged(("half", 0)))
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, table.folder, schema="tag string, id bigint")
    table.create(tagged(("a", 1)), source="first")
    with fail_before_publish("posts"), pytest.raises(Stopped):
        table.upsert(tagged(("half", 1)), ["id"], source="second")
    assert rows(table.read()) == [("a", 1)]
    assert table.properties() == {"source": "first"}


def test_create_rejects_non_empty_directory(spark, tmp_path, tagged):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).create(tagged(("a", 1)))


def test_upsert_replaces_all_rows_with_matching_keys_and_triggers_compaction(
    spark, tmp_path, tagged, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)
    table = Table(spark, str(tmp_path)).replace(
        tagged(("a", 1), ("b", 1), ("a", 2), ("a", 2))
    )
    table.upsert(tagged(("c", 1), ("c", 3)), ["id"]).upsert(
        tagged(("d", 3), ("e", 3)), ["id"]
    )
    expected = [("a", 2), ("a", 2), ("c", 1), ("d", 3), ("e", 3)]
    assert (rows(table.read()), len(table.manifest().parts)) == (expected, 3)
    table.upsert(tagged(), ["id"])
    assert (rows(table.read()), len(table.manifest().parts)) == (expected, 1)


def test_upsert_allows_new_columns_but_rejects_type_and_key_changes(
    spark, tmp_path, tagged
):
    table = Table(spark, str(tmp_path)).replace(tagged(("a", 1)))
    with pytest.raises(ValueError, match="retype.*: id"):
        table.upsert(tagged(("b", 2)).selectExpr("tag", "string(id) AS id"), ["id"])
    table.upsert(tagged(("b", 2)).selectExpr("*", "true AS new"), ["id"])
    with pytest.raises(ValueError, match="key"):
        table.upsert(table.read(), ["tag"])
    assert rows(table.read()) == [("a", 1, None), ("b", 2, True)]


def test_filter_on_new_column_skips_parts_without_it(spark, tmp_path, tagged):
    table = Table(spark, str(tmp_path)).replace(tagged(("a", 1), ("a", None)))
    original_files = set(table.read().inputFiles())
    table.upsert(tagged(("b", 2)).selectExpr("*", "true AS new"), ["id"])
    assert original_files.isdisjoint(table.read().filter("new").inputFiles())
    table.replace(table.read()).upsert(
        tagged(("c", 3)).selectExpr("*", "true AS new"), ["id"]
    )
    assert rows(table.read()) == [
        ("a", 1, None),
        ("a", None, None),
        ("b", 2, True),
        ("c", 3, True),
    ]


def test_repeated_appends_are_compacted(spark, tmp_path, tagged, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)
    table = Table(spark, str(tmp_path))
    part_counts = [
        len(table.append(tagged(("a", n))).manifest().parts) for n in range(10)
    ]
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert rows(table.read()) == [("a", n) for n in range(10)]


def test_special_tags_round_trip_as_partition_values(spark, tmp_path, tagged):
    special_tags_df = tagged(
        *(
            (tag, n)
            for n, tag in enumerate(
                ["c#", "c++", "a/b", "007", "1e3", " java", "null", "50%", "a=b"]
            )
        )
    )
    assert_results_equal(
        Table(spark, str(tmp_path), partition_by=["tag"])
        .replace(special_tags_df)
        .read(),
        special_tags_df,
    )


def test_read_by_tag_prunes_other_partitions(spark, tmp_path, tagged):
    Table(spark, str(tmp_path / "table"), partition_by=["tag"]).replace(
        tagged(("java", 1), ("javascript", 2))
    )
    write_partitioned_parquet(
        tagged(("java", 1), ("javascript", 2)), str(tmp_path / "plain")
    )
    for pruned_file in tmp_path.rglob("tag=javascript/*.parquet"):
        pruned_file.write_text("corrupted on purpose for this test")
    for name in ("table", "plain"):
        path = str(tmp_path / name)
        assert rows(
            read_parquet(spark, path, "java", "tag string, id bigint"), "tag", "id"
        ) == [("java", 1)]
        assert rows(read_parquet(spark, path, "go", "tag string, id bigint")) == []


def test_append_does_not_commit_temporary_files_from_failed_write(
    spark, tmp_path, tagged
):
    write_partitioned_parquet(
        tagged(("java", 1)),
        str(tmp_path / "_temporary/0/task_202001010000_0001_m_000000"),
    )
    write_partitioned_parquet(tagged(("java", 1)), str(tmp_path), mode="append")
    assert rows(read_parquet(spark, str(tmp_path)), "tag", "id") == [("java", 1)]


@pytest.mark.parametrize("name", ["../elsewhere", "a/b", "*", "_hidden", ""])
def test_warehouse_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot be the name"):
        Warehouse(spark, str(tmp_path)).table(name)


def test_warehouse_write_overwrites_table_in_batches(spark, tmp_path):
    for row_count in (9, 5):
        write_warehouse_table(
            spark.range(row_count).coalesce(1), str(tmp_path), "numbers", batch_size=2
        )
    loaded_df = Warehouse(spark, str(tmp_path)).table("numbers").read()
    assert (loaded_df.count(), len(loaded_df.inputFiles())) == (5, 3)


def test_documents_are_appended_in_batches_without_loss(spark, tmp_path):
    documents_df = create_local_df(
        spark, [(n, {"Id": str(n), "id": ""}) for n in range(5)], DOCUMENT_SCHEMA
    ).coalesce(1)
    for _ in range(2):
        write_documents(documents_df, str(tmp_path), "posts", batch_size=2)
    assert rows(read_documents(spark, str(tmp_path), "posts")) == rows(
        documents_df.union(documents_df)
    )
    assert (
        max(
            len(path.read_text().splitlines()) for path in tmp_path.rglob("part-*.json")
        )
        == 2
    )


def test_reports_round_trip_as_one_four_line_file_per_tag(spark, tmp_path):
    schema = "tag string, threshold int, num_features int, num_classes bigint, average_rank double"
    summary_df = create_local_df(
        spark, [("java", 20, 300, 7, 2.25), ("c#", 20, 300, 0, None)], schema
    )
    write_reports(summary_df, str(tmp_path / "reports"))
    (report_path,) = tmp_path.glob("reports/tag=java/*.txt")
    assert [line.split(": ")[1] for line in report_path.read_text().splitlines()] == [
        "20",
        "300",
        "7",
        "2.25",
    ]
    assert_results_equal(read_reports(spark, str(tmp_path / "reports")), summary_df)
