"""Tests that batch jobs are idempotent and produce the same results when restarted after a failure."""

from dataclasses import replace
from itertools import count
from unittest import mock

import pytest

from askedbefore.execution import materialize
from askedbefore.models import one_vs_rest
from askedbefore.operators.corpus import (
    CorpusRules,
    select_best_answers,
    build_labelled_pairs,
)
from askedbefore.operators.splitting import SplitRules
from askedbefore.plans import refresh
from askedbefore.plans.audit import check_integrity
from askedbefore.plans.corpus import build_corpus
from askedbefore.plans.training import Recipe, evaluate_by_tag, run_full_pipeline
from askedbefore.queries import refresh_sql
from askedbefore.queries.inputs import build_text_datasets
from askedbefore.sources import files
from askedbefore.sources.export import RawExport
from askedbefore.sources.forum import Forum, read_table
from askedbefore.sources.published import PublishedCorpus
from askedbefore.sources.reports import read_reports
from askedbefore.sources.tables import Table
from askedbefore.sources.warehouse import Warehouse
from askedbefore.streaming import answers
from askedbefore.streaming.runtime import read_table_stream
from tests import samples
from tests.helpers import (
    Stopped,
    assert_results_equal,
    failing_on,
    rows,
    run_sql,
    fail_before_publish,
)


@pytest.fixture
def export(spark, awkward_dir):
    return RawExport.from_tables(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_upsert_export_is_atomic_and_idempotent(spark, export, warehouse, awkward_dir):
    warehouse.seed({"questions": read_table(spark, awkward_dir, "questions")})
    initial_rows = rows(warehouse.table("questions").read())
    with fail_before_publish("questions.parquet"), pytest.raises(Stopped):
        refresh.upsert_export(export, warehouse, "questions")
    assert rows(warehouse.table("questions").read()) == initial_rows
    first_result, second_result = (
        rows(refresh.upsert_export(export, warehouse, "questions").read())
        for _ in range(2)
    )
    assert first_result == second_result != initial_rows


def test_update_best_answers_recovers_from_failure_between_table_writes(
    spark, export, warehouse, awkward_dir
):
    warehouse.seed({"answers": read_table(spark, awkward_dir, "answers")})
    with fail_before_publish("best_answer_changes.parquet"), pytest.raises(Stopped):
        refresh.update_best_answers(export, warehouse)
    assert_results_equal(
        refresh.update_best_answers(export, warehouse),
        run_sql(awkward_dir, refresh_sql.BEST_ANSWER_CHANGES),
    )
    assert_results_equal(
        warehouse.table("best_answers").read(),
        select_best_answers(warehouse.table("answers").read()),
    )
    assert refresh.update_best_answers(export, warehouse).isEmpty()


@pytest.mark.parametrize(
    "rules", [CorpusRules(), CorpusRules(["java"], text_from="original")]
)
def test_corpus_refresh_matches_full_rebuild(
    spark, export, warehouse, awkward_dir, tmp_path, rules
):
    forum = Forum.read(spark, awkward_dir)
    warehouse.seed(forum.tables())
    corpus = build_corpus(forum, str(tmp_path / "corpus"), rules)
    with fail_before_publish("/corpus"), pytest.raises(Stopped):
        refresh.refresh_corpus(export, warehouse, corpus.folder)
    changes_df = refresh.refresh_corpus(export, warehouse, corpus.folder)
    assert {"inserted", "deleted"} <= {
        change_type for (change_type,) in rows(changes_df, "change_type")
    }
    assert_results_equal(corpus.read(), build_labelled_pairs(warehouse.forum(), rules))
    assert refresh.refresh_corpus(export, warehouse, corpus.folder).isEmpty()


def test_published_corpus_refreshes_incrementally_and_recovers_from_failure(
    spark, export, warehouse, awkward_dir, tmp_path
):
    def list_published_files():
        return set(tmp_path.glob("corpus/[od]*/*/*.parquet"))

    config = CorpusRules(["java", "c#", "a/b"])
    warehouse.seed(Forum.read(spark, awkward_dir).tables())
    corpus = PublishedCorpus(spark, str(tmp_path / "corpus")).publish(
        warehouse.forum(), config
    )
    files_before = list_published_files()
    row_count = corpus.read().count()
    corpus.apply(
        materialize(corpus.read().limit(1).selectExpr("*", "'deleted' AS change_type"))
    )
    assert (
        len(files_before - list_published_files()) == 1 < len(files_before)
        and corpus.read().count() == row_count - 1
    )

    move_counter = count()
    with failing_on(files, "move", lambda *_: next(move_counter) == 3), pytest.raises(
        Stopped
    ):
        refresh.refresh_corpus(export, warehouse, corpus.folder)
    refresh.refresh_corpus(export, warehouse, corpus.folder)
    assert_results_equal(corpus.read(), build_labelled_pairs(warehouse.forum(), config))
    files_before = list_published_files()
    assert (
        refresh.refresh_corpus(export, warehouse, corpus.folder).isEmpty()
        and list_published_files() == files_before
    )


def test_stream_reads_only_committed_parts_and_rejects_rewrites_and_upserts(
    spark, warehouse, tmp_path
):
    def make_answer_df(id_):
        return samples.make_input_df(
            spark, "answers", [(id_, None, None, 1, id_, None)]
        )

    def run_stream(job_dir=str(tmp_path / "job")):
        stream = read_table_stream(
            spark, warehouse.folder, "answers", job_folder=job_dir
        )
        answers.follow_best_answers(stream, job_dir).awaitTermination()
        return rows(answers.best_answers(spark, job_dir), "answer_id", "answer_count")

    table = warehouse.table("answers")
    files.make_folder(spark, table.folder)
    assert run_stream(str(tmp_path / "early")) == []
    table.replace(make_answer_df(90)).replace(make_answer_df(1))
    with fail_before_publish("answers.parquet"), pytest.raises(Stopped):
        table.append(make_answer_df(91))
    assert run_stream() == [(1, 1)]
    table.append(make_answer_df(2))
    assert run_stream() == [(2, 2)]
    table.replace(make_answer_df(3))
    with pytest.raises(ValueError, match="rewritten"):
        run_stream()
    table.upsert(make_answer_df(3), ["id"])
    with pytest.raises(ValueError, match="updated rows"):
        run_stream(str(tmp_path / "new"))


def test_restarted_training_reuses_checkpointed_classifiers(
    spark, awkward_dir, tmp_path
):
    datasets = build_text_datasets(spark, awkward_dir).stored()
    config = Recipe(block_size=3)
    with failing_on(
        one_vs_rest, "_fit_block", lambda _, block, *args: len(block) < 3
    ), pytest.raises(Stopped):
        evaluate_by_tag(datasets, str(tmp_path), config)
    with mock.patch.object(
        one_vs_rest, "_fit_block", wraps=one_vs_rest._fit_block
    ) as fit_block_spy:
        evaluate_by_tag(datasets, str(tmp_path), config)
    assert [len(call.args[1]) for call in fit_block_spy.call_args_list] == [2]


def test_full_pipeline_reuses_completed_stages(spark, data_dir, tmp_path):
    export = RawExport.from_tables(spark, data_dir)
    output_dir = str(tmp_path)
    summary_table = Table(spark, f"{output_dir}/evaluation/summary")

    def get_latest_manifests():
        return {
            path.parent.name: path.name
            for path in sorted(tmp_path.rglob("_manifest-*"))
        }

    for stage in ("/corpus", "/summary"):
        with fail_before_publish(stage), pytest.raises(Stopped):
            run_full_pipeline(spark, export, output_dir)
    prior_manifests = get_latest_manifests()
    summary_df = run_full_pipeline(spark, export, output_dir)
    final_manifests = get_latest_manifests()
    assert {
        name
        for name in final_manifests
        if final_manifests[name] != prior_manifests.get(name)
    } == {"rankers", "predictions", "summary"}
    assert all(
        1 <= rank <= num_classes
        for num_classes, rank in rows(summary_df, "num_classes", "average_rank")
    )

    reports_df = read_reports(spark, summary_table.properties()["reports"])
    assert_results_equal(reports_df, summary_df.select(reports_df.columns))
    assert_results_equal(run_full_pipeline(spark, export, output_dir), summary_df)
    assert get_latest_manifests() == final_manifests
    assert set(
        rows(
            run_full_pipeline(spark, export, output_dir, Recipe(split=SplitRules(5))),
            "threshold",
        )
    ) == {(5,)}


def test_integrity_violations_are_written_with_check_name(spark, tmp_path):
    forum = samples.forum(
        spark, [(1, "")], [(11, 2, 0)], [(1, "java")] * 3, [(1, 1, 3)]
    )
    check_integrity(forum, str(tmp_path))
    assert rows(
        Table(spark, str(tmp_path)).read(), "check_name", "id", "failing_rows"
    ) == [
        ("answer_no_question", 11, 1),
        ("link_self", 0, 1),
        ("question_no_body", 1, 1),
        ("tag_repeated", 1, 2),
    ]
