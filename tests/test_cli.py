"""End-to-end CLI tests, from raw file ingestion to question matching."""

import inspect
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from askedbefore.cli import STREAMING_JOBS, main
from askedbefore.queries import corpus_sql, ingest_sql
from askedbefore.queries.catalog import get_all_queries
from askedbefore.sources.documents import read_documents
from askedbefore.sources.forum import table_path
from askedbefore.sources.tables import read_parquet
from askedbefore.streaming import answers, duplicates
from tests import samples
from tests.helpers import assert_results_equal, rows, run_sql


@pytest.fixture(scope="module")
def raw(data_dir, tmp_path_factory):
    """Write the sample export to disk as raw files, with one directory per table or dump."""
    raw_dir = tmp_path_factory.mktemp("raw")
    contents = defaultdict(bytes)
    for _, table, name, content in rows(
        pq.read_table(table_path(data_dir, "csv_files"))
    ):
        contents[raw_dir / table / name] = content
    for _, dump, name, line in rows(pq.read_table(table_path(data_dir, "xml_lines"))):
        contents[raw_dir / dump / name] += f"{line}\n".encode()
    for path, content in contents.items():
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content)
    return raw_dir


def run(*args):
    main([str(arg) for arg in args])


def test_load_commands_ingest_csv_and_xml(spark, data_dir, raw, tmp_path):
    run(
        "load-csv",
        tmp_path,
        "questions",
        raw / "questions",
        "--date-column",
        "CreationDate",
    )
    run("convert-links", tmp_path, raw / "postlinks")
    run("load-xml", tmp_path, "posts", raw / "posts")
    run("split-posts", tmp_path / "dump", raw / "posts")
    assert_results_equal(
        read_parquet(spark, table_path(tmp_path, "questions")),
        run_sql(data_dir, ingest_sql.LOADED_QUESTIONS),
    )
    assert_results_equal(
        read_parquet(spark, table_path(tmp_path, "post_links")),
        run_sql(data_dir, ingest_sql.CONVERTED_LINKS),
    )
    assert (
        read_documents(spark, str(tmp_path), "posts").count()
        > read_parquet(spark, table_path(tmp_path / "dump", "answers")).count()
        > 0
    )


def test_end_to_end_pipeline_from_raw_files_to_matches(
    spark, data_dir, raw, tmp_path, capsys
):
    staged_dir = tmp_path / "staged"
    corpus_dir = tmp_path / "corpus"
    model_dir = tmp_path / "model"
    export_args = [
        f"--{name}-files={raw / name}"
        for name in ("questions", "answers", "tags", "postlinks")
    ]
    run("stage", staged_dir, *export_args)
    run("check", staged_dir, tmp_path / "failures")
    run("build-corpus", staged_dir, corpus_dir)
    run("refresh", staged_dir, corpus_dir, *export_args)
    assert_results_equal(
        read_parquet(spark, str(corpus_dir)),
        run_sql(data_dir, corpus_sql.EXPORT_CORPUS),
    )

    run("query", "duplicate_pairs", staged_dir, "--output", tmp_path / "duplicates")
    expected_df = (
        read_parquet(spark, str(corpus_dir)).filter("kind = 'duplicate'").drop("kind")
    )
    assert_results_equal(read_parquet(spark, str(tmp_path / "duplicates")), expected_df)

    run("sql", staged_dir, "SELECT count(*) AS labelled_duplicates FROM duplicates")
    run("train", corpus_dir, corpus_dir, model_dir, "--tags", "java", "--threshold", 5)
    stdout = capsys.readouterr().out
    assert all(
        column in stdout
        for column in (
            "superseded",
            "failing_rows",
            "labelled_duplicates",
            "average_rank",
        )
    )

    run(
        "match",
        model_dir / "rankers",
        table_path(data_dir, "incoming_questions"),
        tmp_path / "matches",
        "--top",
        2,
    )
    run("suggest", model_dir / "rankers", data_dir, tmp_path / "feed", "--top", 2)
    matches_df = read_parquet(spark, str(tmp_path / "matches"))
    assert set(rows(matches_df, "tag", "answer_rank")) == {("java", 1), ("java", 2)}
    assert_results_equal(
        read_parquet(spark, str(tmp_path / "feed/suggestions")).select(
            matches_df.columns
        ),
        matches_df,
    )


def test_tables_loaded_by_export_name_produce_plain_parquet_datasets(spark, tmp_path):
    contents = {
        "questions": samples.make_csv_bytes(
            "questions", [(n, 7, None, None, 0, "t", "é") for n in (1, 2)]
        ),
        "answers": samples.make_csv_bytes("answers", [(11, 7, None, 1, 5, "a")]),
        "tags": samples.make_csv_bytes("tags", [(1, "java")]),
        "postlinks": b"Id,PostId,RelatedPostId,LinkTypeId\n1,2,1,3",
    }
    for table, content in contents.items():
        (tmp_path / f"{table}.csv").write_bytes(content)
        run("load-csv", tmp_path, table, tmp_path / f"{table}.csv")
    run("build-corpus", tmp_path, tmp_path / "corpus")
    run("export-table", tmp_path / "corpus", tmp_path / "plain")
    run("publish", tmp_path, tmp_path / "published")
    assert rows(spark.read.parquet(str(tmp_path / "plain")), "kind", "id") == [
        ("duplicate", 2),
        ("original", 1),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "published/duplicates"))) == [
        (2, 11, None, "é", "java")
    ]


@pytest.mark.parametrize("subject", STREAMING_JOBS)
def test_follow_commits_first_batch_for_every_streaming_job(
    spark, empty_dir, tmp_path, subject
):
    run("follow", empty_dir, tmp_path, subject)
    assert (tmp_path / "checkpoint/commits/0").exists()


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    stdout = capsys.readouterr().out
    assert all(
        f"{name}\n      {query.__doc__.strip()}" in stdout
        for name, query in get_all_queries().items()
    )
    assert all(
        list(inspect.signature(query).parameters) == ["spark", "data_dir"]
        for query in get_all_queries().values()
    )
