"""Word vector lookup that scales to a vector table of any size.

Joining every token to its vector would shuffle many times the size of the text. A few words account for most tokens,
so the vectors of a bounded number of the most frequent words are broadcast, and only the remaining tokens are joined.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from askedbefore.execution import materialize
from askedbefore.functions.batches import slice_by_size, find
from askedbefore.operators.skew import lookup_join

# Maximum number of float32 values to broadcast (16 MB).
MAX_BROADCAST_VALUES = 4_000_000
VALUES_PER_BATCH = 2_000_000

# Takes a matrix with one row per token, an in-vocabulary mask and the text offsets; returns one value per text.
VectorCombiner = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Array]


def combine_word_vectors(
    texts: DataFrame,
    words: Column,
    get_vectors: Callable[[DataFrame], DataFrame],
    vector_size: int,
    combine: VectorCombiner,
    data_type: str,
) -> DataFrame:
    """Add a ``combined`` column by applying ``combine`` to the vectors of each text's ``words``.

    ``get_vectors`` takes the distinct ``word`` values and returns a float ``vector`` for each one in its vocabulary.
    Out-of-vocabulary words get zero vectors.
    """
    helper_columns = {
        "_text": monotonically_increasing_id(),
        "_words": coalesce(words, array()),
    }
    indexed_texts = materialize(texts.withColumns(helper_columns))
    tokens = indexed_texts.select("_text", posexplode("_words").alias("place", "word"))
    word_counts = materialize(tokens.groupBy("word").count())
    vectors = materialize(
        get_vectors(word_counts.select("word")).join(word_counts, "word")
    )
    frequent_words = materialize(
        vectors.select("word", "count")
        .orderBy(desc("count"), "word")
        .limit(_max_broadcast_words(vector_size))
    )
    frequent_vectors = vectors.join(frequent_words, "word", "semi").select(
        xxhash64("word").alias("key"), "vector"
    )
    frequent_vectors = frequent_vectors.toArrow().sort_by("key")
    broadcast_vectors = texts.sparkSession.sparkContext.broadcast(
        (
            frequent_vectors["key"].to_numpy(),
            frequent_vectors["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vector_size),
        )
    )

    rare_vectors = materialize(vectors.join(frequent_words, "word", "anti"))
    if rare_vectors.isEmpty():
        joined = indexed_texts.withColumn(
            "_joined", lit(None).cast("array<struct<place: int, vector: array<float>>>")
        )
    else:
        rare_tokens = tokens.join(broadcast(frequent_words), "word", "anti")
        matched = lookup_join(
            rare_tokens,
            rare_vectors.drop("count"),
            "word",
            spread_by="_text",
            key_counts=rare_vectors,
        )
        vectors_by_text = matched.groupBy("_text").agg(
            collect_list(struct("place", "vector")).alias("_joined")
        )
        joined = indexed_texts.join(vectors_by_text, "_text", "left")

    def combine_batch(hashes: pa.ListArray, joined_vectors: pa.ListArray) -> pa.Array:
        (vocabulary, embeddings), offsets = (
            broadcast_vectors.value,
            hashes.offsets.to_numpy() - hashes.offsets[0].as_py(),
        )
        matrix = np.zeros((offsets[-1], vector_size), np.float32)
        in_vocabulary = np.zeros(offsets[-1], bool)
        rows, vocabulary_indices = find(vocabulary, hashes.flatten().to_numpy())
        matrix[rows], in_vocabulary[rows] = embeddings[vocabulary_indices], True
        entries = joined_vectors.flatten()
        sizes = joined_vectors.value_lengths().fill_null(0).to_numpy()
        rows = np.repeat(offsets[:-1], sizes) + entries.field("place").to_numpy()
        matrix[rows], in_vocabulary[rows] = (
            entries.field("vector").flatten().to_numpy().reshape(-1, vector_size),
            True,
        )
        return combine(matrix, in_vocabulary, offsets)

    @arrow_udf(data_type)
    def combine_udf(hashes: pa.Array, joined_vectors: pa.Array) -> pa.Array:
        batches = slice_by_size(
            (hashes.value_lengths().to_numpy().astype(np.int64) + 1) * vector_size,
            VALUES_PER_BATCH,
        )
        return pa.concat_arrays(
            [combine_batch(hashes[batch], joined_vectors[batch]) for batch in batches]
        )

    word_hashes = transform("_words", lambda word: xxhash64(word))
    return joined.select(
        *texts.columns, combine_udf(word_hashes, "_joined").alias("combined")
    )


def _max_broadcast_words(vector_size: int) -> int:
    """Return the maximum number of words to broadcast, counting each 64-bit hash key as two float32 values."""
    return MAX_BROADCAST_VALUES // (vector_size + 2)
