"""End-to-end rankers that map the body of a new question to ranked answer ids."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from askedbefore.models.features import Featurizer, HashedTerms
from askedbefore.models.phrases import PhraseFeatures
from askedbefore.models.scoring import OneVsRestModel
from askedbefore.models.syntax import SyntaxFeatures
from askedbefore.models.word_vectors import MeanWordVectors
from askedbefore.operators.ranking import with_answer_id
from askedbefore.operators.vocabulary import prepare_questions_for_matching
from askedbefore.sources.tables import Table

FEATURIZERS = {
    cls.__name__: cls
    for cls in (HashedTerms, MeanWordVectors, PhraseFeatures, SyntaxFeatures)
}


@dataclass(frozen=True)
class Rankers:
    """One ranker per tag: a shared featurizer, and each tag's feature scaling, classifiers and answer ids."""

    features: Featurizer
    model: OneVsRestModel

    @property
    def tags(self) -> list[str]:
        """Sorted tags that have at least one class."""
        return sorted(self.model.num_classes)

    def score(self, questions_df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``scores``: the class probabilities for the row's ``tag``, in label order."""
        return self.model.transform(self.features.transform(questions_df))

    def best_answers(self, questions_df: DataFrame, k: int | None = None) -> DataFrame:
        """Replace ``text`` with ``probability, answer_rank, answer_id``, one row per top-``k`` class (all if None)."""
        top_k_df = self.model.best(
            self.features.transform(questions_df), k
        ).withColumnRenamed("place", "answer_rank")
        return with_answer_id(top_k_df, self.model.classifiers, "label", "answer_id")

    def match(self, questions_df: DataFrame, k: int | None = None) -> DataFrame:
        """Rank the top ``k`` classes (all if None) for each distinct question and supported tag in its ``tag_list``."""
        top_k_df = self.best_answers(
            prepare_questions_for_matching(questions_df, self.tags), k
        )
        return top_k_df.select("id", "tag", "answer_id", "probability", "answer_rank")

    def save(self, folder: str) -> None:
        """Save the rankers atomically; concurrent readers see the previous version until the write commits."""
        Table(
            self.model.classifiers.sparkSession, folder, partition_by=("tag",)
        ).replace(
            self.model.classifiers,
            featurizer=type(self.features).__name__,
            features=asdict(self.features),
            scales={tag: scale.tolist() for tag, scale in self.model.scales.items()},
            num_classes=dict(self.model.num_classes),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Rankers:
        """Load the rankers saved in ``folder``."""
        table = Table(spark, folder)
        manifest = table.manifest()
        classifiers_df = table.read(manifest)
        properties = manifest.properties
        scales = {tag: np.array(scale) for tag, scale in properties["scales"].items()}
        featurizer = FEATURIZERS[properties["featurizer"]](**properties["features"])
        return cls(
            featurizer,
            OneVsRestModel(classifiers_df, scales, properties["num_classes"]),
        )
