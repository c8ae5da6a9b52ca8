"""Syntax features that capture how a question is written, combined with its term features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from askedbefore.functions.syntax import syntax_tokens
from askedbefore.functions.text import terms
from askedbefore.models.features import DEFAULT_NUM_FEATURES, hashing_tf


@dataclass(frozen=True)
class SyntaxFeatures:
    """Hashed term counts in ``num_features`` buckets, followed by syntax token counts in separate buckets."""

    stop_words: Sequence[str] | None = None
    num_features: int = DEFAULT_NUM_FEATURES
    syntax_features: int = 256

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``vector``."""
        keys = [column for column in df.columns if column != "text"]
        feature_groups = {
            "terms": (terms(col("text"), self.stop_words), self.num_features),
            "syntax": (syntax_tokens(col("text")), self.syntax_features),
        }
        for name, (tokens, num_buckets) in feature_groups.items():
            df = hashing_tf(
                df.withColumn(name, tokens), num_buckets, name, f"{name}_counts"
            )
        assembler = VectorAssembler(
            inputCols=[f"{name}_counts" for name in feature_groups], outputCol="vector"
        )
        return assembler.transform(df).select(
            *keys, col("vector").alias("vector", metadata={})
        )
