"""Check that an incremental refresh shuffles and writes only the affected pairs. All posts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, when

from askedbefore.execution import materialize
from askedbefore.operators.changes import (
    apply_corpus_changes,
    diff_corpus,
    with_merge_status,
)
from askedbefore.operators.corpus import CorpusRules, build_labelled_pairs
from askedbefore.sources.forum import with_parsed_date
from askedbefore.sources.warehouse import Warehouse
from tests import samples
from tests.helpers import (
    assert_results_equal,
    count_shuffled_and_written_records,
    count_input_records,
    rows,
    sum_stage_metric,
)


def build_merged_state(folder, forum, updates, config=CorpusRules()):
    """Return the initial corpus of ``forum``, its warehouse tables after upserting ``updates``, and ``config``."""
    warehouse = Warehouse(forum.spark, str(folder)).seed(forum.tables())
    for name, updates_df in updates.tables().items():
        table = warehouse.table(name)
        table.upsert(
            with_merge_status(with_parsed_date(updates_df), table.read()), ["id"]
        )
    return materialize(build_labelled_pairs(forum, config)), warehouse.forum(), config


def collect_changes(state):
    return rows(diff_corpus(*state), "id", "answer_id", "text", "change_type")


def test_unchanged_pairs_are_not_shuffled(spark, as_if_large):
    stored_df = spark.range(5000).selectExpr(
        "'original' AS kind",
        "'java' AS tag",
        "id",
        "id AS answer_id",
        "timestamp(NULL) AS date",
        "'old' AS text",
    )
    change_type = when(col("id") == 0, "deleted").otherwise("updated")
    changes_df = stored_df.filter("id < 2").withColumns(
        {"text": lit("new"), "change_type": change_type}
    )
    refreshed_rows, record_count = count_shuffled_and_written_records(
        spark, lambda: rows(apply_corpus_changes(stored_df, changes_df), "id", "text")
    )
    assert refreshed_rows == [(1, "new"), *((n, "old") for n in range(2, 5000))]
    assert record_count < 100


def test_diff_scans_question_ids_and_texts_once_each_without_shuffling_texts(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)
    question_count = 2000
    body_length = 1000
    questions = [
        (n, rng.randbytes(body_length // 2).hex()) for n in range(question_count)
    ]
    forum = samples.forum(
        spark, questions, [(11, 1, 0), (12, 2, 0)], [(1, "java")], [(3, 1, 3)]
    )
    state = build_merged_state(
        tmp_path, forum, samples.forum(spark, [(1, "edited")], [], [(2, "java")], [])
    )
    changes, records_read = count_input_records(spark, lambda: collect_changes(state))
    _, shuffle_bytes = sum_stage_metric(
        spark, lambda: collect_changes(state), lambda stage: stage.shuffleWriteBytes()
    )
    assert changes == [
        (1, 11, "edited", "updated"),
        (2, 12, questions[2][1], "inserted"),
    ]
    assert shuffle_bytes < question_count * body_length / 4
    assert records_read < 2.5 * question_count


def test_diff_and_apply_handle_null_ids_duplicate_ids_and_null_texts(
    spark, tmp_path, as_if_large
):
    questions = [
        (None, "no id"),
        (1, None),
        (2, "emptied"),
        (3, None),
        *[(4, "twice"), (5, "kept"), (6, "")] * 2,
    ]
    answers = [(10, None, 0), *((10 + n, n, None) for n in range(1, 7))]
    tags = [(None, "java"), (1, None), *((n, "java") for n in (1, 1, 2, 3, 5, 6))]
    forum = samples.forum(
        spark, questions, answers, tags, [(None, 1, 3), (1, None, 3), (9, 1, 3)]
    )
    updates = samples.forum(
        spark, [(1, ""), (2, None), (3, None)], [], [(4, "java"), (6, None)], []
    )
    state = build_merged_state(tmp_path, forum, updates)
    updated_rows = [(1, 11, "", "updated"), (2, 12, None, "updated")]
    assert (
        collect_changes(state)
        == updated_rows
        + [(4, 14, "twice", "inserted")] * 4
        + [(6, 16, "", "deleted")] * 16
    )

    stored_df = state[0].unionByName(
        state[0].filter("id = 3").withColumn("id", lit(None).cast("bigint"))
    )
    refreshed_rows = rows(
        apply_corpus_changes(stored_df, materialize(diff_corpus(*state))), "id", "text"
    )
    assert refreshed_rows == [
        (1, ""),
        (2, None),
        (3, None),
        *[(4, "twice")] * 4,
        *[(5, "kept")] * 4,
        (None, None),
    ]


def test_diff_does_not_write_unchanged_pairs(spark, tmp_path, as_if_large):
    ids = range(500)
    forum = samples.forum(
        spark,
        [(n, "old") for n in ids],
        [(n, n, 0) for n in ids],
        [(n, "java") for n in ids],
        [],
    )
    state = build_merged_state(
        tmp_path, forum, samples.forum(spark, [(1, "new")], [], [(2, "c")], [(3, 4, 3)])
    )
    changes, records_written = sum_stage_metric(
        spark, lambda: collect_changes(state), lambda stage: stage.outputRecords()
    )
    assert changes == [
        (1, 1, "new", "updated"),
        (2, 2, "old", "deleted"),
        (3, 4, "old", "inserted"),
    ]
    assert records_written == len(changes)


@pytest.mark.parametrize("which", ["best", "all"])
@pytest.mark.parametrize("text_from", ["duplicate", "original"])
def test_incremental_refresh_matches_full_rebuild_with_skewed_keys(
    spark, tmp_path, as_if_large, which, text_from
):
    ids = range(30)
    answers = [*((100 + n, n, 0) for n in ids), *((200 + n, 0, 0) for n in ids)]
    links = [
        *((n, 0, 3) for n in ids),
        *((1, n, 3) for n in ids),
        (77, 0, 3),
        (78, 0, 3),
        (2, 79, 3),
        (None, 0, 3),
    ]
    forum = samples.forum(
        spark,
        [(n, f"body {n}") for n in ids],
        answers,
        [(n, "java") for n in ids],
        links,
    )
    updates = samples.forum(
        spark, [(0, "edited"), (1, None), (77, "late")], [(300, 5, 9)], [(6, "c")], []
    )
    stored_df, merged_forum, config = build_merged_state(
        tmp_path, forum, updates, CorpusRules(which=which, text_from=text_from)
    )
    changes_df = materialize(diff_corpus(stored_df, merged_forum, config))
    assert set(rows(changes_df, "change_type")) == {
        ("inserted",),
        ("updated",),
        ("deleted",),
    }
    assert_results_equal(
        apply_corpus_changes(stored_df, changes_df),
        build_labelled_pairs(merged_forum, config),
    )
