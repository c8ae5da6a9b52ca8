"""Bigram phrase features, learned from each tag's training rows and used alongside unigrams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, concat_ws, inline

from askedbefore.execution import materialize
from askedbefore.functions.arrays import neighbours
from askedbefore.models.features import DEFAULT_NUM_FEATURES, hashing_tf
from askedbefore.operators.skew import lookup_join
from askedbefore.operators.vocabulary import find_collocations, with_terms
from askedbefore.sources.tables import Table

PHRASE_KEY = ["tag", "first_term", "second_term"]


@dataclass(frozen=True)
class PhraseFeatures:
    """Hashes learned phrases into separate buckets, appended after the ``num_features`` term buckets.

    Phrases are read from a pinned ``version`` of the table in ``folder``, so relearning doesn't affect saved rankers.
    """

    folder: str
    version: int
    stop_words: Sequence[str] | None = None
    num_features: int = DEFAULT_NUM_FEATURES
    phrase_features: int = 512

    def with_phrases(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``terms`` and the tag's learned ``phrases`` found in it.

        The remaining columns must uniquely identify a row.
        """
        key_cols = df.drop("text").columns
        table = Table(df.sparkSession, self.folder)
        documents_df = materialize(with_terms(df, self.stop_words))
        bigrams_df = documents_df.select(
            *key_cols, inline(neighbours(col("terms"))).alias(*PHRASE_KEY[1:])
        )
        learned_phrases_df = table.read(table.manifest(self.version))
        matched_df = lookup_join(
            bigrams_df,
            learned_phrases_df,
            PHRASE_KEY,
            "semi",
            spread_by="id",
            may_broadcast=False,
        )
        phrases_df = matched_df.groupBy(*key_cols).agg(
            collect_list(concat_ws(" ", *PHRASE_KEY[1:])).alias("phrases")
        )
        # Force a sort-merge join: the arrays compress so well that Spark would underestimate and broadcast them.
        joined_df = documents_df.join(phrases_df.hint("merge"), key_cols, "left")
        return joined_df.withColumn("phrases", coalesce("phrases", array()))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``vector`` of hashed term and phrase counts."""
        hashed_df = hashing_tf(
            self.with_phrases(df), self.num_features, "terms", "term_counts"
        )
        hashed_df = hashing_tf(
            hashed_df, self.phrase_features, "phrases", "phrase_counts"
        )
        assembled_df = VectorAssembler(
            inputCols=["term_counts", "phrase_counts"], outputCol="vector"
        ).transform(hashed_df)
        return assembled_df.select(
            *df.drop("text").columns, col("vector").alias("vector", metadata={})
        )


def learn_phrases(
    train_df: DataFrame, folder: str, stop_words: Sequence[str] | None = None
) -> PhraseFeatures:
    """Save each tag's bigrams that occur at least three times in ``text`` with positive PMI; return a featurizer."""
    documents_df = with_terms(train_df, stop_words).withColumn("tag_list", array("tag"))
    table = Table(train_df.sparkSession, folder).replace(
        find_collocations(documents_df).filter(col("pmi") > 0)
    )
    return PhraseFeatures(folder, table.manifest().version, stop_words)
