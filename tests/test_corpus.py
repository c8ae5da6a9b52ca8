"""Tests for labelled pairs and the train/test split, using forums small enough to verify by hand."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from askedbefore.execution import create_local_df, materialize
from askedbefore.operators import corpus, splitting
from askedbefore.operators.corpus import CorpusRules
from askedbefore.operators.splitting import SplitRules
from askedbefore.plans.corpus import build_corpus, read_pairs, run_sql
from askedbefore.sources.forum import Forum, read_table
from askedbefore.sources.tables import write_partitioned_parquet
from tests import samples
from tests.helpers import assert_results_equal, get_physical_plan, rows


@pytest.fixture
def forum(spark):
    return samples.forum(
        spark,
        questions=[
            (1, "sort a list"),
            (2, "order a list"),
            (3, "read a file"),
            (4, "unanswered"),
            (5, "use channels"),
        ],
        answers=[
            (11, 1, 5),
            (13, 1, 9),
            (12, 1, 9),
            (30, 3, None),
            (31, 3, -1),
            (51, 5, 2),
            (61, None, 9),
        ],
        tags=[
            (1, "python"),
            (1, "python"),
            (1, "java"),
            (2, "python"),
            (3, "python"),
            (3, "Java"),
            (4, "python"),
            (5, "go"),
        ],
        links=[
            (2, 1, 3),
            (2, 1, 3),
            (1, 1, 3),
            (99, 1, 3),
            (None, 1, 3),
            (3, 1, 1),
            (2, 4, 3),
        ],
    )


def test_best_answer_has_highest_score_with_ties_broken_by_lowest_id(forum):
    assert rows(corpus.select_best_answers(forum.answers)) == [
        (1, 12, 9),
        (3, 31, -1),
        (5, 51, 2),
    ]
    assert rows(corpus.summarize_best_answers(forum.answers)) == [
        (1, 12, 9, 3, 2),
        (3, 31, -1, 2, 1),
        (5, 51, 2, 1, 1),
    ]


def test_original_pairs_use_best_or_all_answers(forum):
    assert rows(corpus.build_original_pairs(forum), "id", "answer_id", "tag") == [
        (1, 12, "java"),
        (1, 12, "python"),
        (3, 31, "python"),
    ]
    assert corpus.build_original_pairs(forum, CorpusRules(which="all")).count() == 8


def test_duplicate_pairs_keep_own_text_and_inherit_original_class(forum):
    assert rows(corpus.duplicate_pairs(forum), "id", "answer_id", "tag", "text") == [
        (2, 12, "java", "order a list"),
        (2, 12, "python", "order a list"),
    ]


def test_text_from_original_includes_duplicates_missing_from_questions(forum):
    pairs_df = corpus.duplicate_pairs(
        forum, CorpusRules(which="all", text_from="original")
    )
    assert Counter(rows(pairs_df, "id", "text")) == {
        (2, "sort a list"): 6,
        (99, "sort a list"): 6,
    }


def test_corpus_is_partitioned_by_kind_and_tag_and_never_overwritten(forum, tmp_path):
    build_corpus(forum, str(tmp_path))
    partitions = {
        f"{path.parent.name}/{path.name}" for path in tmp_path.glob("*/kind=*/tag=*")
    }
    assert partitions == {
        f"kind={kind}/tag={tag}"
        for kind in ("original", "duplicate")
        for tag in ("java", "python")
    }
    with pytest.raises(FileExistsError):
        build_corpus(forum, str(tmp_path))


def test_read_pairs_returns_same_rows_from_corpus_and_plain_parquet(
    spark, forum, tmp_path
):
    corpus_dir = build_corpus(forum, str(tmp_path / "corpus")).folder
    external_df = corpus.build_original_pairs(forum).withColumn(
        "answerId", col("answer_id").cast("int")
    )
    write_partitioned_parquet(
        external_df.union(external_df).drop("kind", "answer_id"),
        str(tmp_path / "originals"),
    )
    expected_df = corpus.build_labelled_pairs(forum, CorpusRules(["java"]))
    for originals_dir in (
        corpus_dir,
        tmp_path / "originals",
        tmp_path / "originals/tag=java",
    ):
        assert_results_equal(
            read_pairs(spark, str(originals_dir), corpus_dir, ["java"]), expected_df
        )
    partition_filters = re.findall(
        "PartitionFilters: (.*)",
        get_physical_plan(read_pairs(spark, corpus_dir, corpus_dir, ["java"])),
    )
    assert len(partition_filters) == 2 and all(
        "= java" in filters for filters in partition_filters
    )


def test_missing_tables_and_columns_are_reported(spark, forum, tmp_path):
    with pytest.raises(FileNotFoundError, match="post_links.parquet"):
        Forum.read_checked(spark, str(tmp_path))
    with pytest.raises(ValueError, match="answers.score"):
        replace(forum, answers=forum.answers.drop("score"))


def test_run_sql_exposes_tables_and_pairs(forum):
    query = "SELECT title, answer_id FROM duplicates JOIN questions USING (id) WHERE tag = :tag"
    assert rows(run_sql(forum, query, tag="java")) == [("title 2", 12)]


def test_filters_are_pushed_down_and_bodies_are_scanned_once(spark, data_dir):
    plan = get_physical_plan(corpus.build_labelled_pairs(Forum.read(spark, data_dir)))
    assert "In(tag, [java,javascript,python])" in plan
    assert "EqualTo(link_type_id,3)" in plan
    assert [
        schema
        for schema in re.findall("ReadSchema: (.*)", plan)
        if "body" in schema or "title" in schema
    ] == ["struct<id:bigint,creation_date:string,body:string>"]


def test_bucketed_bodies_are_never_shuffled(spark, forum, tmp_path, as_if_large):
    def shuffles_bodies(pairs_df):
        return any(
            "text#" in columns
            for columns in re.findall(
                r"\) Exchange\nInput (.*)", get_physical_plan(pairs_df)
            )
        )

    unbucketed_df = corpus.build_labelled_pairs(forum)
    bucketed_df = corpus.build_labelled_pairs(
        forum.with_bucketed_questions(str(tmp_path), 8)
    )
    reloaded_df = corpus.build_labelled_pairs(
        replace(forum, questions=read_table(spark, str(tmp_path), "questions"))
    )
    assert (
        shuffles_bodies(unbucketed_df)
        and not shuffles_bodies(bucketed_df)
        and not shuffles_bodies(reloaded_df)
    )
    assert (
        spark.read.parquet(str(tmp_path / "questions.parquet")).count()
        == forum.questions.count()
    )
    assert_results_equal(bucketed_df, unbucketed_df)


def test_duplicate_of_many_originals_keeps_all_pairs(spark, as_if_large):
    ids = range(1, 41)
    questions = [(n, f"body {n}") for n in (0, *ids)]
    answers = [(100 + n, n, 0) for n in ids]
    skewed_forum = samples.forum(
        spark, questions, answers, [(n, "java") for n in ids], [(0, n, 3) for n in ids]
    )
    assert rows(corpus.duplicate_pairs(skewed_forum), "answer_id", "text") == [
        (100 + n, "body 0") for n in ids
    ]


def make_class_members_df(spark, class_sizes):
    members = [
        ("python", 1000 * size + n, size) for size in class_sizes for n in range(size)
    ]
    return create_local_df(spark, members, "tag string, id bigint, answer_id bigint")


def test_stratified_split_is_complete_and_independent_of_partitioning(spark):
    members_df = make_class_members_df(spark, [1, 2, 4, 5, 26, 27, 100])
    split_df = splitting.stratified_split(members_df)
    train_counts = Counter(
        size for size, split in rows(split_df, "answer_id", "split") if split == "train"
    )
    assert train_counts == {1: 1, 2: 1, 4: 3, 5: 3, 26: 19, 27: 20, 100: 75}
    assert_results_equal(split_df.select(members_df.columns), members_df)
    assert_results_equal(
        splitting.stratified_split(members_df.repartition(5)), split_df
    )
    assert rows(
        splitting.stratified_split(members_df, rules=SplitRules(seed=1))
    ) != rows(split_df)


@pytest.mark.parametrize(
    "rules",
    [
        SplitRules(),
        SplitRules(12),
        SplitRules(1),
        SplitRules(2),
        SplitRules(8, 0.7),
        SplitRules(5, 1),
    ],
)
def test_support_threshold_is_exclusive_and_matches_duplicates_needed(spark, rules):
    support_df = splitting.with_class_support(spark.range(60).toDF("duplicates"), rules)
    min_support = (
        support_df.filter("kept").agg(F.min("duplicates"), F.min("train_rows")).first()
    )
    assert tuple(min_support) == (rules.duplicates_needed(), rules.threshold + 1)


def test_labels_match_string_indexer(spark, as_if_large):
    answers_df = create_local_df(
        spark,
        [("java", id_) for id_ in (9, 10, 7, 7, 100, -3, 1)],
        "tag string, answer_id bigint",
    )
    labelled_df = splitting.index_labels(
        answers_df.groupBy("tag", "answer_id").agg(count("*").alias("train_rows"))
    )
    ordered_answer_ids = [
        str(id_) for _, id_ in rows(labelled_df, "label", "answer_id")
    ]
    assert (
        ordered_answer_ids
        == StringIndexer(inputCol="answer_id").fit(answers_df).labels
        == [
            "7",
            "-3",
            "1",
            "10",
            "100",
            "9",
        ]
    )


def test_datasets_from_materialized_pairs_match_datasets_from_forum(
    spark, awkward_dir, as_if_large
):
    forum = Forum.read(spark, awkward_dir)
    config = SplitRules(threshold=2)
    forum_datasets = splitting.build_forum_model_datasets(forum, rules=config)
    pair_datasets = splitting.build_model_datasets(
        materialize(corpus.build_labelled_pairs(forum)), config
    )
    assert_results_equal(pair_datasets.classes, forum_datasets.classes)
    assert_results_equal(
        pair_datasets.rows.select(forum_datasets.rows.columns), forum_datasets.rows
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: SplitRules(0),
        lambda: SplitRules(train_fraction=0),
        lambda: CorpusRules(which="first"),
    ],
)
def test_rejects_invalid_config(make):
    with pytest.raises(ValueError):
        make()
