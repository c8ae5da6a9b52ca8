"""Ranking with one multilayer perceptron per tag, over the same hashed TF-IDF features as the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from askedbefore.execution import map_concurrently, union_all
from askedbefore.models.features import HashedTerms
from askedbefore.operators.classes import count_classes_per_tag
from askedbefore.operators.splitting import ModelDatasets

ROW_COLUMNS = ("tag", "id", "answer_id", "label")


def neural_scores(
    datasets: ModelDatasets,
    featurizer: HashedTerms,
    hidden_layers: Sequence[int] = (48,),
    max_iterations: int = 25,
    seed: int = 42,
) -> DataFrame:
    """Fit one network per tag on the training split and return test rows with ``scores`` that sum to 1.

    MLlib's multilayer perceptron has no regularization, so a low ``max_iterations`` is what prevents overfitting.
    """
    datasets = datasets.with_rows(
        featurizer.transform(datasets.rows.select(*ROW_COLUMNS, "split", "text"))
    ).stored()
    num_classes = count_classes_per_tag(datasets.classes)
    trainable_tags = [tag for tag, count in num_classes.items() if count > 1]

    def score_tag(tag: str) -> DataFrame:
        layers = [featurizer.num_features, *hidden_layers, num_classes[tag]]
        tag_filter = col("tag") == tag
        pipeline = Pipeline(
            stages=[
                IDF(inputCol="vector", outputCol="weighted"),
                Normalizer(inputCol="weighted", outputCol="features"),
                MultilayerPerceptronClassifier(
                    layers=layers, maxIter=max_iterations, seed=seed
                ),
            ]
        )
        scored_df = pipeline.fit(datasets.train.filter(tag_filter)).transform(
            datasets.test.filter(tag_filter)
        )
        return scored_df.select(
            *ROW_COLUMNS, vector_to_array(col("probability")).alias("scores")
        )

    single_class_df = datasets.test.filter(~col("tag").isin(trainable_tags)).select(
        *ROW_COLUMNS, lit([1.0]).alias("scores")
    )
    return union_all(
        [
            single_class_df,
            *map_concurrently(datasets.rows.sparkSession, score_tag, trainable_tags),
        ]
    )
