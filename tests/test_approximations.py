"""Check that approximate queries stay within their error bounds."""

import math
from collections import defaultdict

import pytest

from askedbefore.execution import create_local_df
from askedbefore.operators import neighbours
from askedbefore.operators.corpus import build_original_pairs
from askedbefore.operators.vocabulary import (
    approx_vocabulary_size,
    prepare_questions_for_matching,
    with_terms,
)
from askedbefore.queries import similarity, similarity_sql, text, text_sql
from askedbefore.sources.forum import Forum, read_stop_words, read_table
from tests.helpers import get_physical_plan, rows, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_vocabulary_size_is_within_error_bounds(spark, folder):
    approx_rows = rows(text.approx_vocabulary_size(spark, folder))
    exact_rows = rows(run_sql(folder, text_sql.EXACT_VOCABULARY_SIZES))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    errors = [
        (abs(approx[3] - exact[3]), exact[3])
        for approx, exact in zip(approx_rows, exact_rows)
    ]
    assert all(error <= max(5, 0.15 * size) for error, size in errors)
    assert sum(error <= max(2, 0.05 * size) for error, size in errors) >= 0.95 * len(
        errors
    )


def test_approx_frequent_terms_are_within_error_bounds(spark, folder):
    approx_counts = {
        (tag, term): counts
        for tag, term, *counts in rows(text.approx_frequent_terms(spark, folder))
    }
    for tag, term, occurrences, total in rows(
        run_sql(folder, text_sql.EXACT_TERM_COUNTS)
    ):
        if (tag, term) in approx_counts:
            assert occurrences >= 0.001 * total
            assert approx_counts.pop((tag, term)) == [
                pytest.approx(occurrences, abs=0.0005 * total),
                total,
            ]
        else:
            assert occurrences < 0.002 * total
    assert not approx_counts


def assert_close_to_exact_matches(matches_df, folder, accuracy):
    exact_cosines = {
        row[:4]: row[4]
        for row in rows(run_sql(folder, similarity_sql.EXACT_CLOSE_ORIGINALS))
    }
    exact_by_question = defaultdict(list)
    approx_by_question = defaultdict(list)
    for key, cosine in exact_cosines.items():
        exact_by_question[key[:2]].append(cosine)
    for row in rows(matches_df):
        assert row[4] == pytest.approx(exact_cosines.pop(row[:4]))
        approx_by_question[row[:2]].append(row[4])
    for question, cosines in exact_by_question.items():
        pairs = zip(
            sorted(approx_by_question[question], reverse=True),
            sorted(cosines, reverse=True)[:5],
            strict=True,
        )
        assert all(approx >= accuracy * exact - 1e-9 for approx, exact in pairs)


def test_approx_similar_originals_are_close_to_exact_matches(spark, folder):
    assert_close_to_exact_matches(
        similarity.approx_similar_originals(spark, folder), folder, 0.9
    )


def test_full_accuracy_search_is_exact_regardless_of_first_pass(
    spark, data_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbours, "FIRST_PASS_POSTINGS", 1)
    stop_words = read_stop_words(spark, data_dir)
    questions_df = with_terms(
        prepare_questions_for_matching(
            read_table(spark, data_dir, "incoming_questions")
        ),
        stop_words,
    )
    originals_df = with_terms(
        build_original_pairs(Forum.read(spark, data_dir)).select(
            "id", "tag", "answer_id", "text"
        ),
        stop_words,
    )
    assert_close_to_exact_matches(
        neighbours.find_similar_originals(questions_df, originals_df, accuracy=1),
        data_dir,
        1,
    )


def test_identical_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    docs_df = create_local_df(
        spark,
        [(n, "java", n, ["same", "text"] if n % 3 else [str(n)]) for n in range(900)],
        "id bigint, tag string, answer_id bigint, terms array<string>",
    )
    pair_counts = []
    with_cosine = neighbours._with_cosine
    monkeypatch.setattr(
        neighbours,
        "_with_cosine",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or with_cosine(pairs_df, *args),
    )
    assert (
        neighbours.find_similar_originals(docs_df.drop("answer_id"), docs_df).count()
        == 600 * 5 + 300
    )
    assert sum(pair_counts) < 900 * 15


def test_vocabulary_sketches_use_hash_aggregate_with_many_tags(spark):
    docs_df = create_local_df(
        spark, [(1, ["a", "b", "a"])], "id bigint, terms array<string>"
    )
    tags_df = create_local_df(
        spark, [(1, f"tag{n}") for n in range(500)], "id bigint, tag string"
    )
    sizes_df = approx_vocabulary_size(docs_df, tags_df)
    assert [row[1:] for row in rows(sizes_df)] == [(1, 3, 2)] * 500
    assert "ObjectHashAggregate" not in get_physical_plan(
        sizes_df
    ) and "SortAggregate" not in get_physical_plan(sizes_df)
