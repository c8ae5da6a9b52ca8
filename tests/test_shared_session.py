"""Tests that file loading and MLlib training can share a SparkSession without interference."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql.functions import array, count

from askedbefore.execution import create_local_df
from askedbefore.models import binary
from tests.helpers import rows


@pytest.fixture
def session(spark):
    return spark.newSession()


def make_separable_df(session):
    records = [
        ("java", n, 1, 1, float(n % 2), 1.0, "train" if n < 4 else "test")
        for n in range(6)
    ]
    key_schema = "tag string, id bigint, answer_id bigint, target_answer_id bigint"
    labelled_df = create_local_df(
        session,
        records,
        f"{key_schema}, binary_label double, weight double, split string",
    )
    return labelled_df.withColumn(
        "vector", array_to_vector(array("binary_label"))
    ).repartition(2)


def test_binary_classifier_scores_in_session_with_observed_metrics(session):
    session.range(1).observe(Observation(), count("*")).collect()
    _, scored_df = binary._fit_and_score(
        make_separable_df(session), [1.0], regParam=0.1
    )
    (_, negative_score), (_, positive_score) = rows(scored_df, "id", "probability")
    assert 0 < negative_score < 0.5 < positive_score < 1
