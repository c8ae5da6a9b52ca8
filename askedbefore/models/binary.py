"""Binary classifiers for a single answer class, trained with MLlib."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, exp, lit, zip_with

from askedbefore.execution import (
    map_concurrently,
    create_local_df,
    materialize,
    union_all,
)
from askedbefore.functions.ranking import positive_probability
from askedbefore.models.features import summarize_features
from askedbefore.operators.classes import count_classes_per_tag
from askedbefore.operators.splitting import ModelDatasets, with_weighted_binary_labels
from askedbefore.operators.vocabulary import build_top_vocabulary

PREDICTION_SCHEMA = "tag string, id bigint, answer_id bigint, target_answer_id bigint, is_positive boolean, probability double"


def _fit_and_score(
    df: DataFrame, scale: Sequence[float], **solver_params
) -> tuple[LogisticRegressionModel, DataFrame]:
    """Scale ``vector``, fit a logistic regression on the training split, and score the test split."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(scale), inputCol="vector", outputCol="features"
    )
    scaled_df = scaler.transform(df)
    regression = LogisticRegression(
        labelCol="binary_label",
        weightCol="weight",
        family="binomial",
        standardization=False,
        **solver_params,
    )
    train_df = scaled_df.filter(col("split") == "train").select(
        "id", "features", "binary_label", "weight"
    )
    # Each iteration runs a job over all partitions, so rebalance to size them by data volume, not cluster size.
    model = regression.fit(materialize(train_df.hint("rebalance", "id")))
    test_df = scaled_df.filter(col("split") == "test")
    return model, _select_predictions(
        test_df.withColumn(
            "probability", positive_probability(_predict_probabilities(model))
        )
    )


def _predict_probabilities(model: LogisticRegressionModel) -> Column:
    """Compute the probability vector for ``features`` directly from the model's coefficients.

    ``model.transform`` serializes the training summary and its SparkSession into tasks, which fails once the
    session has observed metrics.
    """
    products = zip_with(
        vector_to_array(col("features")),
        lit(model.coefficients.toArray()),
        lambda x, w: x * w,
    )
    margin = (
        aggregate(products, lit(0.0), lambda total, product: total + product)
        + model.intercept
    )
    negative_prob = 1 / (1 + exp(margin))
    return array_to_vector(array(negative_prob, 1 - negative_prob))


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    is_positive = (col("binary_label") == 1).alias("is_positive")
    return scored_df.select(
        "tag", "id", "answer_id", "target_answer_id", is_positive, "probability"
    )


def binary_classifier(
    datasets: ModelDatasets,
    target_label: int = 0,
    penalty: float = 0.1,
    max_iterations: int = 100,
) -> DataFrame:
    """Fit ``target_label`` against the rest on TF-IDF features for each tag, and return test set probabilities.

    ``datasets`` must have a ``vector`` column of term counts. Single-class tags get probability 1.
    """
    labeled_df = with_weighted_binary_labels(datasets, target_label)
    summaries = summarize_features(datasets.train)
    trainable_tags = [
        tag
        for tag, num_classes in count_classes_per_tag(datasets.classes).items()
        if num_classes > max(target_label, 1)
    ]

    def score_tag(tag: str) -> DataFrame:
        tag_df = labeled_df.filter(col("tag") == tag)
        return _fit_and_score(
            tag_df,
            summaries[tag].scale(),
            regParam=penalty,
            maxIter=max_iterations,
            tol=1e-4,
        )[1]

    untrained_test_df = labeled_df.filter(
        (col("split") == "test") & ~col("tag").isin(trainable_tags)
    )
    default_predictions_df = _select_predictions(
        untrained_test_df.withColumn("probability", lit(1.0))
    )
    return union_all(
        [
            default_predictions_df,
            *map_concurrently(labeled_df.sparkSession, score_tag, trainable_tags),
        ]
    )


def vocabulary_classifier(
    datasets: ModelDatasets, tag: str, vocab_size: int = 500, penalty: float = 0.1
) -> DataFrame:
    """Fit a tag's largest class against the rest to convergence, using its ``vocab_size`` most frequent terms.

    ``datasets`` must have a ``terms`` column. The optimum is unique, so any solver can reproduce the probabilities
    and ``train_loss`` (the minimum regularized loss). The result is empty if the tag has fewer than two classes.
    """
    tag_filter = col("tag") == tag
    labeled_df = with_weighted_binary_labels(datasets).filter(tag_filter)
    if count_classes_per_tag(datasets.classes).get(tag, 0) < 2:
        return create_local_df(
            labeled_df.sparkSession, [], f"{PREDICTION_SCHEMA}, train_loss double"
        )

    vocabulary = (
        build_top_vocabulary(
            datasets.train.filter(tag_filter), datasets.classes, vocab_size
        )
        .select("term", "idf")
        .collect()
    )
    # If the vocabulary is empty, use a single all-zero feature to fit an intercept-only model.
    terms, idf = zip(*sorted(vocabulary or [("", 0.0)]))
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(terms), inputCol="terms", outputCol="vector"
    )
    model, predictions_df = _fit_and_score(
        vectorizer.transform(labeled_df), idf, regParam=penalty, maxIter=1000, tol=1e-8
    )
    return predictions_df.withColumn(
        "train_loss", lit(model.summary.objectiveHistory[-1])
    )
