"""Tests that a model ranks each row's true label without materializing or shuffling the scores."""

import numpy as np
import pytest

from askedbefore.execution import create_local_df, materialize
from askedbefore.models import scoring
from askedbefore.models.features import HashedTerms
from askedbefore.models.lbfgs import BatchedLbfgs
from askedbefore.operators.ranking import with_true_rank
from tests.helpers import assert_results_equal


@pytest.mark.parametrize("coefficient_limit", [10**6, 2 * 11 * 70])
def test_ranked_matches_ranks_from_score_arrays_including_ties(
    spark, monkeypatch, coefficient_limit
):
    weights = np.random.default_rng(0).normal(size=(50, 10)).tolist()
    classifiers = [
        ("python", label, label, 1, 0.0, weights[label % 50]) for label in range(200)
    ]
    classifiers = create_local_df(
        spark, [*classifiers, ("java", 0, 0, 1, None, None)], scoring.CLASSIFIER_SCHEMA
    )
    class_counts = {"python": 200, "java": 1}
    model = scoring.OneVsRestModel(
        classifiers, dict.fromkeys(class_counts, np.ones(10)), class_counts
    )
    tag_expr = "CASE WHEN id < 200 THEN 'python' WHEN id < 205 THEN 'java' ELSE 'go' END AS tag"
    questions_df = spark.range(0, 210, 1, 2).selectExpr(
        "id", tag_expr, "int(if(id < 200, id, 0)) AS label", "string(id) AS text"
    )
    questions_df = HashedTerms((), 10).transform(questions_df)
    expected = with_true_rank(model.transform(questions_df)).drop("scores").toArrow()
    materialized_dtypes = []

    monkeypatch.setattr(scoring, "MAX_BROADCAST_COEFFICIENTS", coefficient_limit)
    monkeypatch.setattr(
        scoring,
        "materialize",
        lambda df: materialized_dtypes.extend(df.dtypes) or materialize(df),
    )
    assert_results_equal(model.ranked(questions_df), expected)
    assert "array<double>" not in dict(materialized_dtypes).values()


def test_batched_lbfgs_skips_converged_problems():
    curvature = np.array([[1.0, 30, 900], *[[1.0, 1, 1]] * 9])
    batch_sizes = []
    optimizer = BatchedLbfgs(
        np.zeros((10, 3)),
        lambda gradient: batch_sizes.append(len(gradient)) or gradient,
        100,
        1e-14,
    )
    while optimizer.active.any():
        offset = optimizer.trial - 1
        active = optimizer.active
        optimizer.update(
            (curvature * offset**2 / 2).sum(axis=1)[active],
            (curvature * offset)[active],
        )
    np.testing.assert_allclose(optimizer.point, 1, atol=1e-5)
    assert (batch_sizes[0], batch_sizes[-1]) == (10, 1)
