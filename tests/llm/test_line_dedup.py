"""Test single-batch and incremental line deduplication."""

import time
from unittest import mock

import pytest

from askedbefore.llm import line_dedup, queries, queries_sql
from askedbefore.llm.line_dedup import (
    LineHashStore,
    dedup_batch,
    dedup_lines,
    extract_line_hashes,
)
from askedbefore.sources import files
from tests.helpers import (
    Stopped,
    assert_results_equal,
    failing_on,
    get_physical_plan,
    rows,
    run_sql,
)
from tests.llm.corpora import make_documents_df


@pytest.mark.parametrize("batches", [1, 4])
def test_dedup_lines_handles_edge_cases(spark, batches):
    long_text = "\n".join(f"line number {n % 20_000}" for n in range(40_000))
    cases = [
        (
            -5,
            "Shared line\nshort\nShared line",
            3,
            0,
            "Shared line\nshort\nShared line",
        ),
        (
            2,
            "\x0b SHARED LINE\t\r\nshort\n\nshared line\nÉcole élève",
            5,
            2,
            "short\n\nÉcole élève",
        ),
        (
            3,
            "école élève\n shared line\n😀😀😀😀😀😀😀😀😀",
            3,
            0,
            "école élève\n shared line\n😀😀😀😀😀😀😀😀😀",
        ),
        (4, "😀😀😀😀😀😀😀😀😀\nshared line\n", 3, 1, "😀😀😀😀😀😀😀😀😀\n"),
        (5, "shared line", 1, 1, ""),
        (5, "shared line", 1, 1, ""),
        (5, "same id, other text\nshared line", 2, 1, "same id, other text"),
        (6, None, 1, 0, None),
        (7, "", 1, 0, ""),
        (8, long_text, 40_000, 0, long_text),
        (2**40, f"{long_text}\nlast", 40_001, 40_000, "last"),
        (None, "shared line", 1, 0, "shared line"),
    ]
    docs = make_documents_df(
        spark, [case[:2] for case in cases], ["line", "line_hash", "n_lines"]
    )
    deduped_df = dedup_lines(docs, batches=batches)
    assert rows(deduped_df, "doc_id", "n_lines", "n_dropped", "text") == [
        (case[0], *case[2:]) for case in cases
    ]
    assert deduped_df.columns == [*docs.columns, "n_dropped"]


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    long_text = "\n".join(f"line number {n}" for n in range(100_000))
    deduped_df = dedup_lines(
        make_documents_df(spark, [(1, "line number 0"), (2, long_text)]), batches=1
    )
    start_time = time.perf_counter()
    assert deduped_df.filter("length(text) > 0").count() == 2
    assert time.perf_counter() - start_time < 60


def test_empty_input_returns_no_rows(spark):
    assert rows(dedup_lines(make_documents_df(spark, []))) == []


def test_store_persists_hashes_across_batches_compactions_and_failures(spark, tmp_path):
    def make_batch(batch_id):
        return make_documents_df(
            spark,
            [
                (
                    100 - batch_id,
                    "\n".join(
                        f"line of batch {n}" for n in (batch_id, batch_id - 1, 0)
                    ),
                )
            ],
        )

    store = LineHashStore(spark, str(tmp_path), buckets=2)
    levels = []
    for batch_id in range(4):
        store.add(extract_line_hashes(make_batch(batch_id)))
        levels.append(store.levels())
    assert levels == [[0], [0, 0], [1, 0], [1, 0, 0]]

    with failing_on(files, "publish_text", lambda *_: True), pytest.raises(Stopped):
        store.add(extract_line_hashes(make_batch(4)))
    reopened_store = LineHashStore(spark, str(tmp_path), buckets=7)
    for _ in range(2):
        assert rows(dedup_batch(make_batch(4), reopened_store), "text") == [
            ("line of batch 4",)
        ]
    assert reopened_store.levels() == [2, 0, 0]
    assert [run.count() for run in reopened_store.runs()] == [5, 1, 0]


def test_anti_join_with_bucketed_runs_shuffles_only_new_batch(spark, tmp_path):
    store = LineHashStore(spark, str(tmp_path), buckets=3)
    hashes_df = spark.range(9).selectExpr(
        "id AS doc_id", "unhex(md5(string(id))) AS line_hash"
    )
    store.add(hashes_df)
    with mock.patch.object(
        line_dedup, "write_bucketed", wraps=line_dedup.write_bucketed
    ) as write_spy:
        store.add(hashes_df)
    plan = get_physical_plan(write_spy.call_args.args[0])
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Arguments: hashpartitioning") == 1


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    assert_results_equal(
        queries.line_dedup(spark, data_dir),
        run_sql(data_dir, queries_sql.LINE_DEDUP_SQL),
    )
