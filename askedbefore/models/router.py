"""Predict the tag, and therefore the ranker, for questions with missing or incorrect tags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, lit, size, when

from askedbefore.execution import create_local_df, materialize
from askedbefore.models.features import HashedTerms
from askedbefore.operators.corpus import DEFAULT_TAGS, filter_tag_list
from askedbefore.operators.vocabulary import deduplicate_questions

NUM_ROUTING_FEATURES = 2**16
ROUTE_SCHEMA = "id bigint, own_tag string, predicted_tag string, confidence double"


def _single_matching_tag(tags: Sequence[str]) -> Column:
    matching_tags = filter_tag_list(col("tag_list"), tags)
    return when(size(matching_tags) == 1, matching_tags[0])


@dataclass(frozen=True)
class TagRouter:
    """A fixed-size naive Bayes classifier over hashed terms, fitted in a single aggregation.

    ``learned`` is the subset of ``tags`` that had training questions, ordered by model label.
    """

    tags: Sequence[str]
    learned: Sequence[str]
    features: HashedTerms
    model: NaiveBayesModel | None

    @classmethod
    def fit(
        cls,
        questions: DataFrame,
        stop_words: Sequence[str] | None,
        tags: Sequence[str] = DEFAULT_TAGS,
    ) -> TagRouter:
        """Fit on the ``(tag_list, text)`` rows that have exactly one of ``tags``."""
        features = HashedTerms(stop_words, NUM_ROUTING_FEATURES)
        labelled = questions.select(
            _single_matching_tag(tags).alias("tag"), "text"
        ).dropna(subset="tag")
        train = materialize(features.transform(labelled))
        train_tags = sorted(row.tag for row in train.select("tag").distinct().collect())
        if not train_tags:
            return cls(tags, train_tags, features, None)
        label = array_position(lit(train_tags), col("tag")) - 1
        return cls(
            tags,
            train_tags,
            features,
            NaiveBayes(featuresCol="vector").fit(train.withColumn("label", label)),
        )

    def route(self, incoming: DataFrame) -> DataFrame:
        """Predict each distinct question's tag from its body alone; return no rows if no model was fitted."""
        if self.model is None:
            return create_local_df(incoming.sparkSession, [], ROUTE_SCHEMA)
        questions = incoming.select(
            "id",
            _single_matching_tag(self.tags).alias("own_tag"),
            col("body").alias("text"),
        )
        return self.model.transform(
            self.features.transform(deduplicate_questions(questions))
        ).select(
            "id",
            "own_tag",
            lit(list(self.learned))[col("prediction").cast("int")].alias(
                "predicted_tag"
            ),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )
