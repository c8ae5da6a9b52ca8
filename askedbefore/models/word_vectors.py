"""Word vectors trained on the forum's questions, for use as ranker features.

The method is random indexing (Kanerva, Kristoferson and Holst, "Random Indexing of Text Samples for Latent
Semantic Analysis", 2000). Each question gets a random index vector of +1 and -1 values. A word's vector is the sum
of the index vectors of the questions containing it, so co-occurring words get similar vectors. This takes a single
aggregation for any vocabulary size, whereas MLlib's Word2Vec has to hold its whole vocabulary in one process.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    getbit,
    lit,
    sqrt,
    xxhash64,
)

from askedbefore.functions.arrays import let
from askedbefore.functions.text import inverse_document_frequency, terms
from askedbefore.operators.lexicon import combine_word_vectors
from askedbefore.operators.vocabulary import with_terms
from askedbefore.sources.tables import Table

HASH_BITS = 64


@dataclass(frozen=True)
class MeanWordVectors:
    """Embeds a question body as the mean vector of its in-vocabulary terms, or a zero vector if it has none.

    The vectors are pinned to one ``version`` of the table in ``folder``, so retraining does not affect saved rankers.
    """

    folder: str
    version: int
    dimensions: int
    stop_words: Sequence[str] | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``vector``."""
        keys = [
            "id",
            *(column for column in df.columns if column not in ("id", "text")),
        ]
        table = Table(df.sparkSession, self.folder)
        vectors = table.read(table.manifest(self.version)).withColumnRenamed(
            "term", "word"
        )
        texts = with_terms(df, self.stop_words)
        means = combine_word_vectors(
            texts,
            col("terms"),
            lambda _: vectors,
            self.dimensions,
            _mean,
            "array<double>",
        )
        return means.select(*keys, array_to_vector(col("combined")).alias("vector"))


def _mean(vectors: np.ndarray, is_known: np.ndarray, bounds: np.ndarray) -> pa.Array:
    means = np.zeros((len(bounds) - 1, vectors.shape[1]))
    nonempty = np.diff(bounds) > 0
    num_known = np.add.reduceat(is_known, bounds[:-1][nonempty], dtype=np.int64)
    means[nonempty] = (
        np.add.reduceat(vectors.astype(float), bounds[:-1][nonempty])
        / np.maximum(num_known, 1)[:, None]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(bounds), dtype=np.int32) * means.shape[1], means.ravel()
    )


def train_word_vectors(
    questions: DataFrame,
    folder: str,
    stop_words: Sequence[str] | None = None,
    dimensions: int = 64,
    seed: int = 42,
    min_questions: int = 1,
) -> MeanWordVectors:
    """Train word vectors on the ``id`` and ``text`` of ``questions`` and write them to a ``term, vector`` table.

    Every term gets a vector by default. Raise ``min_questions``, the minimum document frequency, to exclude rare
    terms whose vectors only reflect one or two index vectors.
    """
    hashes = [
        xxhash64(lit(seed + n), "id").alias(f"bits_{n}")
        for n in range(math.ceil(dimensions / HASH_BITS))
    ]
    doc_terms = questions.select(
        *hashes, explode(array_distinct(terms(col("text"), stop_words))).alias("term")
    )
    bit_counts = [
        F.sum(getbit(f"bits_{n // HASH_BITS}", lit(n % HASH_BITS)))
        for n in range(dimensions)
    ]
    term_stats = doc_terms.groupBy("term").agg(
        array(*bit_counts).alias("ones"), F.count("*").alias("df")
    )
    # A sum of doc_freq random vectors grows as sqrt(doc_freq). Normalize so that only the IDF sets a term's weight.
    doc_freq = col("df")
    scale = inverse_document_frequency(lit(questions.count()), doc_freq) / sqrt(
        doc_freq
    )
    vector = let(
        scale,
        lambda factor: F.transform(
            "ones", lambda count: ((2 * count - doc_freq) * factor).cast("float")
        ),
    )
    vectors = term_stats.filter(doc_freq >= min_questions).select(
        "term", vector.alias("vector")
    )
    table = Table(questions.sparkSession, folder).replace(vectors)
    return MeanWordVectors(folder, table.manifest().version, dimensions, stop_words)
