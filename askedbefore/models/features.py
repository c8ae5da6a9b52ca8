"""Feature extraction from question text, and per-tag feature scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, Protocol

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    col,
    unwrap_udt,
    xxhash64,
    zip_with,
)

from askedbefore.execution import collect_at_most, create_local_df, materialize
from askedbefore.functions.text import remove_stop_words, strip_markup, terms, tokenize
from askedbefore.operators.classes import MAX_TAGS
from askedbefore.operators.vocabulary import aggregate_term_counts

DEFAULT_NUM_FEATURES = 300

Scaling = Literal["idf", "unit_variance"]


class Featurizer(Protocol):
    """Converts text to feature vectors. Implementations are dataclasses of JSON-serializable values."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``vector``, computed from that row's text alone."""


def hashing_tf(
    df: DataFrame,
    num_features: int = DEFAULT_NUM_FEATURES,
    input_col: str = "terms",
    output_col: str = "vector",
) -> DataFrame:
    """Add a sparse vector of hashed term frequencies for the tokens in ``input_col``."""
    return HashingTF(
        inputCol=input_col, outputCol=output_col, numFeatures=num_features
    ).transform(df)


@dataclass(frozen=True)
class HashedTerms:
    """Computes term frequencies of a question body with feature hashing, so no vocabulary is needed.

    'thorough' cleaning keeps only prose. 'light' cleaning only strips HTML tags and single-line code blocks, and
    keeps empty tokens. ``stop_words`` defaults to MLlib's English list.
    """

    stop_words: Sequence[str] | None = None
    num_features: int = DEFAULT_NUM_FEATURES
    cleaning: Literal["thorough", "light"] = "thorough"

    def __post_init__(self) -> None:
        if self.cleaning not in ("thorough", "light"):
            raise ValueError(
                f"cleaning is 'thorough' or 'light', not {self.cleaning!r}."
            )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``vector`` of hashed term frequencies."""
        text = col("text")
        if self.cleaning == "light":
            tokens = remove_stop_words(
                tokenize(strip_markup(text), keep_empty=True), self.stop_words
            )
        else:
            tokens = terms(text, self.stop_words)
        return hashing_tf(df.withColumn("terms", tokens), self.num_features).drop(
            "text", "terms"
        )


@dataclass(frozen=True)
class FeatureSummary:
    """Summary statistics of one tag's training vectors.

    ``holding`` is each feature's document frequency. ``digest`` is a checksum that changes whenever a row, label
    or vector changes.
    """

    rows: int
    holding: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    digest: int

    def scale(self, scaling: Scaling = "idf") -> np.ndarray:
        """Return each feature's scale factor: its smoothed IDF or its inverse standard deviation."""
        if scaling == "idf":
            return np.log((self.rows + 1) / (self.holding + 1))
        return np.divide(
            1,
            np.sqrt(self.variance),
            out=np.zeros_like(self.variance),
            where=self.variance > 0,
        )


def summarize_features(train_df: DataFrame) -> dict[str, FeatureSummary]:
    """Summarize the training vectors of every tag in one aggregation."""
    moments = Summarizer.metrics("count", "numNonZeros", "mean", "variance").summary(
        col("vector")
    )
    digest = bit_xor(xxhash64("id", "answer_id", "label", unwrap_udt("vector")))
    tag_stats_df = train_df.groupBy("tag").agg(
        moments.alias("moments"), digest.alias("digest")
    )
    return {
        tag: FeatureSummary(
            count, doc_freq.toArray(), mean.toArray(), variance.toArray(), digest
        )
        for tag, (count, doc_freq, mean, variance), digest in sorted(
            collect_at_most(tag_stats_df, MAX_TAGS, "tags")
        )
    }


def apply_scales(df: DataFrame, scales: Mapping[str, np.ndarray]) -> DataFrame:
    """Add a dense ``features`` array by multiplying ``vector`` element-wise by the tag's scale factors."""
    scale_rows = [(tag, scale.tolist()) for tag, scale in scales.items()]
    scales_df = create_local_df(
        df.sparkSession, scale_rows, "tag string, scale array<double>"
    )
    features = zip_with(
        vector_to_array(col("vector")), "scale", lambda count, factor: count * factor
    )
    return (
        df.join(broadcast(scales_df), "tag")
        .withColumn("features", features)
        .drop("scale")
    )


def bucket_collisions(
    train_df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Return each training term's hash bucket, the bucket's term count, and the term's share of its occurrences."""
    hashed_df = hashing_tf(
        aggregate_term_counts(train_df, "tag").withColumn("terms", array("term")),
        num_features,
    )
    bucket = unwrap_udt("vector")["indices"][0]
    term_buckets_df = materialize(
        hashed_df.select("tag", "term", "occurrences", bucket.alias("bucket"))
    )
    # Small enough to broadcast: at most num_features rows per tag.
    bucket_stats_df = term_buckets_df.groupBy("tag", "bucket").agg(
        F.count("*").alias("bucket_terms"), F.sum("occurrences").alias("total")
    )
    return term_buckets_df.join(broadcast(bucket_stats_df), ["tag", "bucket"]).select(
        *term_buckets_df.columns,
        "bucket_terms",
        (col("occurrences") / col("total")).alias("bucket_share"),
    )
