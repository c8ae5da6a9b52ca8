"""End-to-end tests for the ranker jobs: counts, consistency between jobs and held-out accuracy."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from askedbefore.queries import rankers, similarity_sql, streams, text, text_sql
from askedbefore.queries.inputs_sql import BASE_CTES, DATASET_CTES
from tests.helpers import (
    assert_results_equal,
    plans_for_large_data,
    rows,
    run_queries,
    run_sql,
)

COUNT_COLUMNS = ("num_classes", "train_rows", "test_rows")
TAG_COUNTS_SQL = f"""
WITH {DATASET_CTES}
SELECT tag, count(label) AS num_classes, coalesce(sum(train_rows), 0)::BIGINT AS train_rows,
       coalesce(sum(test_rows), 0)::BIGINT AS test_rows, sum((label + 1) * test_rows) / sum(test_rows) AS by_size
FROM languages LEFT JOIN classes USING (tag) GROUP BY tag
"""
PER_TAG_QUERIES = [
    rankers.train_and_evaluate,
    rankers.evaluate_by_tag,
    rankers.embedding_ranker,
    rankers.boosted_answer_ranker,
    rankers.syntax_feature_ranker,
]
SUMMARY_QUERIES = [
    *PER_TAG_QUERIES,
    rankers.export_to_report,
    rankers.compare_ranker_variants,
    rankers.backtest_by_time,
]
PER_ROW_QUERIES = [
    rankers.one_vs_rest_predictions,
    rankers.ranker_hit_rates,
    rankers.suggestion_cutoffs,
    rankers.resume_full_training,
    rankers.class_error_report,
    rankers.match_questions,
    rankers.flag_duplicates,
    rankers.binary_classifier,
    rankers.vocabulary_classifier,
    rankers.cross_validate_ranker,
    rankers.route_untagged_questions,
    streams.stream_match_questions,
    text.feature_vectors,
]


def by_name(query):
    return query.__name__


@pytest.fixture(scope="module")
def on_sample(spark, data_dir):
    return run_queries(
        spark, data_dir, [*SUMMARY_QUERIES, *PER_ROW_QUERIES, rankers.ensemble_ranker]
    )


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir):
    with plans_for_large_data(spark):
        return run_queries(
            spark, awkward_dir, [*PER_TAG_QUERIES, rankers.binary_classifier]
        )


@pytest.fixture(scope="module")
def on_empty(spark, empty_dir):
    return run_queries(spark, empty_dir, [*SUMMARY_QUERIES, *PER_ROW_QUERIES])


@pytest.fixture(scope="module")
def predictions(on_sample):
    return rows(on_sample(rankers.one_vs_rest_predictions))


@pytest.fixture(scope="module")
def answer_of(data_dir):
    return {
        (tag, label): id_
        for tag, label, id_ in rows(
            run_sql(
                data_dir,
                f"WITH {DATASET_CTES} SELECT tag, label, answer_id FROM classes",
            )
        )
    }


@pytest.fixture(scope="module")
def matches(on_sample):
    return rows(
        on_sample(rankers.match_questions),
        "id",
        "tag",
        "answer_rank",
        "answer_id",
        "probability",
    )


@pytest.mark.parametrize(
    "forum, on_forum", [("data_dir", "on_sample"), ("awkward_dir", "on_awkward")]
)
@pytest.mark.parametrize("query", PER_TAG_QUERIES, ids=by_name)
def test_rankers_outperform_class_frequency_baseline(request, forum, on_forum, query):
    input_dir = request.getfixturevalue(forum)
    expected = {
        tag: metrics for tag, *metrics in rows(run_sql(input_dir, TAG_COUNTS_SQL))
    }
    results = rows(
        request.getfixturevalue(on_forum)(query), "tag", *COUNT_COLUMNS, "average_rank"
    )
    assert {row[0] for row in results} == (
        {"python"} if query is rankers.train_and_evaluate else set(expected)
    )
    for tag, *counts, average_rank in results:
        *expected_counts, baseline_rank = expected[tag]
        assert counts == expected_counts
        assert (
            1 <= average_rank < baseline_rank
            if counts[0] > 1
            else average_rank == baseline_rank
        )


def test_predictions_cover_test_split_with_consistent_ranks(
    data_dir, predictions, answer_of
):
    test_rows = [
        row[:4]
        for row in rows(run_sql(data_dir, text_sql.MODEL_ROW_TERMS))
        if row[4] == "test"
    ]
    assert [row[:4] for row in predictions] == test_rows
    class_counts = Counter(tag for tag, _ in answer_of)
    for tag, _, _, label, num_classes, probabilities, true_rank in predictions:
        assert num_classes == len(probabilities) == class_counts[tag]
        assert all(0 <= probability <= 1 for probability in probabilities)
        assert (
            true_rank
            == list(np.argsort(-np.array(probabilities), kind="stable")).index(label)
            + 1
        )


def test_class_error_report_matches_predictions(on_sample, predictions, answer_of):
    outcomes_by_class = defaultdict(list)
    for tag, _, answer_id, _, _, probabilities, rank in predictions:
        outcomes_by_class[tag, answer_id].append(
            (answer_of[tag, np.argmax(probabilities)], rank)
        )
    predicted_counts = Counter(
        (tag, predicted_id)
        for (tag, _), outcomes in outcomes_by_class.items()
        for predicted_id, _ in outcomes
    )
    expected = []
    for (tag, answer_id), outcomes in sorted(outcomes_by_class.items()):
        error_counts = Counter(
            sorted(
                predicted_id
                for predicted_id, _ in outcomes
                if predicted_id != answer_id
            )
        )
        mean_rank = pytest.approx(np.mean([rank for _, rank in outcomes]))
        expected.append(
            (
                tag,
                answer_id,
                len(outcomes),
                len(outcomes) - error_counts.total(),
                predicted_counts[tag, answer_id],
                mean_rank,
                max(error_counts, key=error_counts.get, default=None),
            )
        )
    assert (
        rows(on_sample(rankers.class_error_report).drop_columns("train_rows"))
        == expected
    )


def test_hit_rates_and_cutoff_metrics_match_predictions(on_sample, predictions):
    ranks = np.array([row[6] for row in predictions if row[0] == "java"])
    top_scores = np.array([max(row[5]) for row in predictions if row[0] == "java"])
    hit_rates = [(ranks <= k).mean() for k in (1, 3, 5, 10)]
    assert rows(on_sample(rankers.ranker_hit_rates))[0][1:] == pytest.approx(
        (len(ranks), *hit_rates, (1 / ranks).mean())
    )

    cutoff_rows = [
        row for row in rows(on_sample(rankers.suggestion_cutoffs)) if row[0] == "java"
    ]
    assert len(cutoff_rows) == 6
    for _, cutoff, *metrics in cutoff_rows:
        is_correct = ranks[top_scores >= cutoff] == 1
        assert metrics == pytest.approx(
            [
                len(is_correct),
                is_correct.sum(),
                len(is_correct) / len(ranks),
                is_correct.mean(),
            ]
        )


def test_ensemble_reports_component_ranks_and_is_no_worse_than_classifiers(
    on_sample, data_dir, predictions
):
    centroid_rows = rows(run_sql(data_dir, similarity_sql.CENTROID_RANKS))
    for tag, *_, classifier_rank, centroid_rank, ensemble_rank in rows(
        on_sample(rankers.ensemble_ranker)
    ):
        assert classifier_rank == pytest.approx(
            np.mean([row[6] for row in predictions if row[0] == tag])
        )
        assert centroid_rank == pytest.approx(
            np.mean([row[4] for row in centroid_rows if row[0] == tag])
        )
        assert 1 <= ensemble_rank <= classifier_rank


def test_matches_rank_every_class_and_agree_with_word_overlap(
    data_dir, matches, answer_of
):
    rankings = defaultdict(list)
    for id_, tag, *candidate in matches:
        rankings[id_, tag].append(candidate)
    assert sorted(rankings) == rows(
        run_sql(data_dir, f"WITH {BASE_CTES} SELECT id, tag FROM routed")
    )
    for (_, tag), candidates in rankings.items():
        ranks, answer_ids, probabilities = zip(*candidates)
        assert ranks == tuple(range(1, len(candidates) + 1))
        assert sorted(answer_ids) == sorted(
            id_ for key, id_ in answer_of.items() if key[0] == tag
        )
        assert list(probabilities) == sorted(probabilities, reverse=True)
    top_overlap_matches = [
        row[:3]
        for row in rows(run_sql(data_dir, similarity_sql.OVERLAP_SUGGESTIONS))
        if row[4] == 1
    ]
    agreement_count = sum(
        rankings[id_, tag][0][1] == answer_id
        for id_, tag, answer_id in top_overlap_matches
    )
    assert agreement_count > sum(
        answer_of[tag, 0] == answer_id for _, tag, answer_id in top_overlap_matches
    )


def test_streaming_suggestions_equal_top_three_batch_matches(
    on_sample, data_dir, matches
):
    suggestions = rows(on_sample(streams.stream_match_questions))
    top_matches = [row for row in matches if row[2] <= 3]
    assert [row[:4] for row in suggestions] == [row[:4] for row in top_matches]
    np.testing.assert_allclose(
        [row[4] for row in suggestions], [row[4] for row in top_matches], atol=1e-5
    )


def test_flag_duplicates_covers_unseen_questions_and_scores_known_duplicates_higher(
    on_sample, data_dir, predictions, answer_of
):
    unseen_sql = f"""
    WITH {DATASET_CTES}, tested AS (SELECT tag, id FROM model_rows WHERE split = 'test')
    SELECT tag, id, (tag, id) IN (SELECT (tag, id) FROM tested) AS known FROM (
        SELECT tag, id FROM tagged SEMI JOIN classes USING (tag) UNION SELECT * FROM tested
        EXCEPT SELECT tag, id FROM model_rows WHERE split = 'train')"""
    flags = rows(on_sample(rankers.flag_duplicates))
    assert [row[:3] for row in flags] == rows(run_sql(data_dir, unseen_sql))
    top_predictions = {
        row[:2]: (
            answer_of[row[0], np.argmax(row[5])],
            pytest.approx(max(row[5]), abs=1e-5),
        )
        for row in predictions
    }
    assert all(row[3:] == top_predictions[row[:2]] for row in flags if row[2])
    assert np.mean([row[4] for row in flags if row[2]]) > np.mean(
        [row[4] for row in flags if not row[2]]
    )


def test_binary_classifier_separates_largest_class(
    on_sample, data_dir, predictions, answer_of
):
    scored_rows = rows(on_sample(rankers.binary_classifier))
    assert [row[:5] for row in scored_rows] == [
        (*row[:3], answer_of[row[0], 0], row[3] == 0) for row in predictions
    ]
    np.testing.assert_allclose(
        [row[5] for row in scored_rows], [row[5][0] for row in predictions], atol=0.05
    )
    positives, negatives = (
        np.array([row[5] for row in scored_rows if row[4] == label])
        for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() > 0.85


def test_single_class_tag_has_probability_one(on_awkward):
    assert {
        row[4:]
        for row in rows(on_awkward(rankers.binary_classifier))
        if row[0] == "java"
    } == {(True, 1.0)}


def test_variants_have_same_counts_and_different_ranks(
    on_sample, data_dir, predictions
):
    variants = {
        name: metrics
        for name, *metrics in rows(on_sample(rankers.compare_ranker_variants))
    }
    *counts, baseline_rank = rows(run_sql(data_dir, TAG_COUNTS_SQL))[-1][1:]
    assert {name: metrics[0] for name, metrics in variants.items()} == {
        "standard": 300,
        "unweighted": 300,
        "buckets_500": 500,
        "coded_text": 300,
    }
    assert all(
        metrics[1:4] == counts and metrics[4] < baseline_rank
        for metrics in variants.values()
    )
    assert variants["standard"][4] == pytest.approx(
        np.mean([row[6] for row in predictions if row[0] == "python"])
    )
    assert len({metrics[4] for metrics in variants.values()}) > 2


def test_cross_validation_ranks_each_training_row_once_and_selects_best_penalty(
    on_sample, data_dir
):
    results = rows(on_sample(rankers.cross_validate_ranker))
    _, num_classes, train_rows, *_ = rows(run_sql(data_dir, TAG_COUNTS_SQL))[-1]
    assert [row[:4] for row in results] == [
        (n + 1, penalty, num_classes, train_rows)
        for n, penalty in enumerate((0, 0.01, 0.1))
    ]
    (selected_row,) = [row for row in results if row[5]]
    assert selected_row[4] == min(row[4] for row in results) < (num_classes + 1) / 2


def test_backtest_trains_only_on_rows_before_cutoff(on_sample, data_dir):
    expected_sql = f"""
    WITH {BASE_CTES}, sizes AS (
        SELECT tag, count(*) FILTER (date < cutoff) AS earlier,
               count(*) FILTER (date >= cutoff AND kind = 'duplicate') AS later
        FROM corpus, (SELECT max(date) - INTERVAL 365 DAY AS cutoff FROM corpus) GROUP BY tag, answer_id
    )
    SELECT tag, count(*) FILTER (earlier > 20) AS num_classes, sum(earlier) FILTER (earlier > 20)::BIGINT AS train_rows,
           sum(later) FILTER (earlier > 20)::BIGINT AS test_rows, sum(later)::BIGINT AS later_duplicates,
           test_rows / later_duplicates AS coverage
    FROM sizes GROUP BY tag"""
    result = on_sample(rankers.backtest_by_time)
    assert_results_equal(
        result.drop_columns("average_rank"), run_sql(data_dir, expected_sql)
    )
    assert all(
        1 <= rank < (num_classes + 1) / 2
        for num_classes, rank in rows(result, "num_classes", "average_rank")
    )


def test_full_training_stores_one_classifier_per_class(on_sample, data_dir):
    expected_sql = f"""
    WITH {DATASET_CTES}
    SELECT tag, answer_id,
           row_number() OVER (PARTITION BY tag ORDER BY train_rows DESC, answer_id::VARCHAR) - 1 AS label, train_rows
    FROM support WHERE train_rows > 12"""
    classifiers = rows(on_sample(rankers.resume_full_training))
    assert [row[:4] for row in classifiers] == rows(run_sql(data_dir, expected_sql))
    assert np.isfinite([[row[4], *row[5]] for row in classifiers]).sum() == 301 * len(
        classifiers
    )


def test_routing_outperforms_most_frequent_tag_baseline(on_sample, data_dir):
    routes = rows(on_sample(rankers.route_untagged_questions))
    true_tags_sql = f"""
    WITH {BASE_CTES}
    SELECT id, CASE WHEN count(tag) = 1 THEN min(tag) END FROM arrivals LEFT JOIN routed USING (id) GROUP BY id"""
    assert [row[:2] for row in routes] == rows(run_sql(data_dir, true_tags_sql))
    assert all(1 / 3 <= row[3] <= 1 for row in routes)
    assert sum(row[1] == row[2] for row in routes) > max(
        Counter(row[1] for row in routes if row[1]).values()
    )


@pytest.mark.parametrize("query", SUMMARY_QUERIES, ids=by_name)
def test_summary_queries_return_zero_counts_and_null_rank_without_classes(
    on_empty, query
):
    assert set(rows(on_empty(query), *COUNT_COLUMNS, "average_rank")) == {
        (0, 0, 0, None)
    }


@pytest.mark.parametrize("query", PER_ROW_QUERIES, ids=by_name)
def test_per_row_queries_are_empty_without_classes(on_empty, query):
    assert rows(on_empty(query)) == []
