"""Tests for hashed features and individual classifiers against NumPy reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array

from askedbefore.execution import create_local_df
from askedbefore.models.word_vectors import train_word_vectors
from askedbefore.plans.training import fit_feature_pipeline, apply_feature_pipeline
from askedbefore.queries import rankers, text, text_sql
from askedbefore.queries.inputs import build_default_featurizer, build_text_datasets
from askedbefore.sources.tables import Table
from tests.helpers import rows, run_sql


@pytest.fixture(scope="module")
def bucket_of(spark, awkward_dir):
    hasher = HashingTF(numFeatures=300)
    return {
        term: hasher.indexOf(term)
        for (term,) in set(rows(run_sql(awkward_dir, text_sql.TERM_WEIGHTS), "term"))
    }


@pytest.fixture(scope="module")
def model_rows(awkward_dir):
    return rows(run_sql(awkward_dir, text_sql.MODEL_ROW_TERMS))


def test_hashed_term_counts(spark, awkward_dir, bucket_of):
    expected = []
    for id_, _, terms in rows(run_sql(awkward_dir, text_sql.QUESTION_TERMS)):
        counts = dict(sorted(Counter(map(bucket_of.get, terms)).items()))
        expected.append(
            (id_, len(terms), len(set(terms)), list(counts), list(counts.values()))
        )
    assert rows(text.hashed_term_counts(spark, awkward_dir)) == expected


def test_feature_vectors(spark, awkward_dir, bucket_of, model_rows):
    actual = rows(text.feature_vectors(spark, awkward_dir))
    assert [row[:6] for row in actual] == [
        (*key, split, label, len(terms)) for *key, label, split, terms in model_rows
    ]
    counts = np.array(
        [
            np.bincount([bucket_of[term] for term in row[-1]], minlength=300)
            for row in model_rows
        ]
    )
    for tag in ("python", "java"):
        tag_mask = np.array([row[0] == tag for row in model_rows])
        train_counts = counts[
            tag_mask & np.array([row[4] == "train" for row in model_rows])
        ]
        idf = np.log((len(train_counts) + 1) / ((train_counts > 0).sum(axis=0) + 1))
        np.testing.assert_allclose(
            [row[-1] for row in actual if row[0] == tag], counts[tag_mask] * idf
        )


def test_bucket_collisions(spark, awkward_dir, bucket_of, model_rows):
    term_counts = Counter(
        (row[0], term) for row in model_rows if row[4] == "train" for term in row[-1]
    )
    counts_by_bucket = defaultdict(list)
    for (tag, term), count in term_counts.items():
        counts_by_bucket[tag, bucket_of[term]].append(count)
    expected = [
        (
            tag,
            term,
            count,
            bucket_of[term],
            len(counts_by_bucket[tag, bucket_of[term]]),
            count / sum(counts_by_bucket[tag, bucket_of[term]]),
        )
        for (tag, term), count in sorted(term_counts.items())
    ]
    assert rows(text.bucket_collisions(spark, awkward_dir)) == expected


def test_vocabulary_classifier_matches_newton_method_solution(spark, data_dir):
    vocabulary = [
        (term, idf)
        for tag, term, idf in rows(
            run_sql(data_dir, text_sql.TOP_VOCABULARY), "tag", "term", "idf"
        )
        if tag == "python"
    ]
    python_rows = [
        row
        for row in rows(run_sql(data_dir, text_sql.MODEL_ROW_TERMS))
        if row[0] == "python"
    ]
    features = np.array(
        [
            [row[-1].count(term) * idf for term, idf in vocabulary] + [1]
            for row in python_rows
        ]
    )
    is_train = np.array([row[4] == "train" for row in python_rows])
    is_positive = np.array([row[3] == 0 for row in python_rows])
    x, y = features[is_train], is_positive[is_train]
    sample_weights = np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum())
    l2_penalty = np.append(np.full(len(vocabulary), 0.1), 0)
    coefficients = np.zeros(len(l2_penalty))
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x @ coefficients))
        hessian = x.T * (
            sample_weights * probabilities * (1 - probabilities)
        ) @ x + np.diag(l2_penalty)
        coefficients -= np.linalg.solve(
            hessian,
            x.T @ (sample_weights * (probabilities - y)) + l2_penalty * coefficients,
        )
    loss = (
        sample_weights @ np.logaddexp(0, np.where(y, -1, 1) * (x @ coefficients))
        + l2_penalty @ coefficients**2 / 2
    )

    actual = rows(rankers.vocabulary_classifier(spark, data_dir))
    assert [row[2] for row in actual] == list(is_positive[~is_train])
    np.testing.assert_allclose(
        [row[3] for row in actual],
        1 / (1 + np.exp(-features[~is_train] @ coefficients)),
        atol=1e-3,
    )
    np.testing.assert_allclose([row[4] for row in actual], loss, rtol=1e-9)


def test_word_vectors_are_similar_for_cooccurring_words(spark, tmp_path):
    bodies = [
        (n, ["sort list", "open file"][n % 2] + f" rare{n}") for n in range(200)
    ] + [(200, None)]
    featurizer = train_word_vectors(
        create_local_df(spark, bodies, "id bigint, text string"),
        str(tmp_path),
        [],
        dimensions=70,
    )
    vectors = {
        term: np.array(vector)
        for term, vector in rows(Table(spark, str(tmp_path)).read())
    }
    assert set(vectors) == {
        "sort",
        "list",
        "open",
        "file",
        *(f"rare{n}" for n in range(200)),
    }
    assert vectors["sort"] @ vectors["list"] > 2 * abs(
        vectors["sort"] @ vectors["file"]
    )

    train_word_vectors(
        create_local_df(spark, bodies, "id bigint, text string"),
        str(tmp_path),
        [],
        min_questions=3,
    )
    assert {term for term, _ in rows(Table(spark, str(tmp_path)).read())} == {
        "sort",
        "list",
        "open",
        "file",
    }
    train_word_vectors(
        create_local_df(spark, [], "id bigint, text string"), str(tmp_path)
    )
    questions_df = create_local_df(
        spark,
        [(1, "sort sort unknown file"), (2, "unknown"), (3, None)],
        "id bigint, text string",
    )
    mean_vectors_df = featurizer.transform(questions_df)
    expected = [(2 * vectors["sort"] + vectors["file"]) / 3, np.zeros(70), np.zeros(70)]
    np.testing.assert_allclose(
        [
            row[1]
            for row in rows(
                mean_vectors_df.select("id", vector_to_array(mean_vectors_df["vector"]))
            )
        ],
        expected,
        atol=1e-9,
    )


def test_saved_feature_pipeline_reproduces_features_at_inference(
    spark, awkward_dir, tmp_path
):
    datasets = build_text_datasets(spark, awkward_dir).stored()
    columns = ("tag", "id", "answer_id", "features")
    features_df = fit_feature_pipeline(
        datasets, build_default_featurizer(spark, awkward_dir), str(tmp_path)
    )
    inference_df = datasets.test.select("tag", "id", "answer_id", "text")
    assert rows(apply_feature_pipeline(inference_df, str(tmp_path)), *columns) == rows(
        features_df.filter("split = 'test'"), *columns
    )
