"""A bag-of-subwords toxicity classifier: subword embeddings are averaged and fed to a linear softmax layer.

This is the model of Joulin et al. (2017) with the character n-grams of Bojanowski et al. (2017), so an unseen
misspelling shares most of its embeddings with the intended word. Averaging over a long text would dilute a few toxic
words, so only subwords that are significantly more common in toxic texts get their own embedding. All others share a
single embedding with a low weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, log, when

from askedbefore.execution import materialize
from askedbefore.llm.arrays import distinct, expand_runs, run_start_mask
from askedbefore.llm.descent import minimise_adam
from askedbefore.llm.tasks import (
    to_list_array,
    map_text_batches,
    sample_texts,
    to_struct_array,
    iter_text_slices,
    utf8_bytes,
)
from askedbefore.llm.words import WHITESPACE, split_words

MAX_SAMPLE_ROWS = 20_000
MAX_SUBWORDS = 4096
SUBWORD_BYTES = (3, 4, 5, 6)
BUCKET_BITS = 22
DEDUP_SHINGLE_WORDS = 5
# Each bag counts the shared embedding once, plus once per this many bytes of text.
BYTES_PER_SHARED_ENTRY = 100
EMBEDDING_DIM = 16
BATCH_ROWS = 256
TRAINING_STEPS = 1000
# Likelihood-ratio threshold; about one in a million unrelated subwords exceeds it by chance.
MIN_EVIDENCE = 22.0

WORD_SEPARATORS = WHITESPACE + b'.,;:?"()[]{}<>/|'


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Row 0 of ``embeddings`` is the shared embedding; the rest map to the hash ``buckets``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    classes: np.ndarray

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that each text, taken as a whole, is toxic.

        Null and empty texts get the same score as any text without predictive subwords.
        """

        def score_batch(texts: list[bytes]) -> pa.Array:
            text_idx, embedding_idx, bag_weights = build_subword_bags(
                texts, self.buckets
            )
            return pa.array(
                _softmax(
                    _mean_pool_embeddings(
                        self.embeddings, text_idx, embedding_idx, bag_weights
                    )
                    @ self.classes.T
                )[:, 1]
            )

        return map_text_batches(score_batch, "double", text_col)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_subwords: int = MAX_SUBWORDS,
    seed: int = 42,
) -> ToxicityModel:
    """Fit embeddings and softmax jointly on at most ``max_rows`` whole texts whose ``labels.toxic`` is 0 or 1.

    Texts stay on the executors; only their bags, over a vocabulary of at most ``max_subwords`` subwords, are
    collected for training. Rows with a null id or label are excluded. A duplicate id is sampled once and is toxic if
    any of its labels is. If there are no labelled texts, every score is 0.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    sample = _deduplicate_sample(sample_texts(docs, valid_labels, max_rows, seed))
    buckets = _select_predictive_buckets(sample, max_subwords)

    def featurize_batch(texts: list[bytes]) -> pa.Array:
        text_idx, embedding_idx, bag_weights = build_subword_bags(texts, buckets)
        return to_list_array(
            to_struct_array(
                row=embedding_idx.astype(np.int32), share=bag_weights.astype(np.float32)
            ),
            text_idx,
            len(texts),
        )

    bag = map_text_batches(
        featurize_batch, "array<struct<row: int, share: float>>", "text"
    )
    examples = (
        sample.select("doc_id", "toxic", bag.alias("bag")).toArrow().sort_by("doc_id")
    )
    if not len(examples):
        return ToxicityModel(buckets, np.ones((1, 1)), np.array([[1000.0], [0.0]]))
    weights = _fit(
        examples["bag"].combine_chunks(),
        examples["toxic"].to_numpy(),
        len(buckets) + 1,
        seed,
    )
    return ToxicityModel(buckets, weights[:-2], weights[-2:])


def hash_subwords(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the text index and hash bucket of every subword, including word boundary markers."""
    separators_to_spaces = bytes.maketrans(WORD_SEPARATORS, b" " * len(WORD_SEPARATORS))
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).lower().translate(separators_to_spaces), np.uint8
    )
    text_idx = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    packed_ngrams = data[:-1].astype(np.uint64) << 8 | data[1:]
    within_word = np.ones(len(packed_ngrams), bool)
    for length in range(3, max(SUBWORD_BYTES) + 1):
        packed_ngrams = packed_ngrams[:-1] << 8 | data[length - 1 :]
        within_word = within_word[:-1] & (data[length - 2 : -1] != ord(" "))
        if length in SUBWORD_BYTES:
            bucket_ids = packed_ngrams[within_word] * 0x9E3779B97F4A7C15 >> (
                64 - BUCKET_BITS
            )
            yield text_idx[: len(packed_ngrams)][within_word], bucket_ids.view(np.int64)


def build_subword_bags(
    texts: Sequence[bytes], buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse bags as parallel arrays of text index, embedding index and normalized weight, sorted by text."""
    bucket_to_embedding = np.zeros(1 << BUCKET_BITS, np.min_scalar_type(len(buckets)))
    bucket_to_embedding[buckets] = np.arange(1, len(buckets) + 1)
    entries = [np.arange(len(texts)) << 32]
    for text_idx, bucket_ids in hash_subwords(texts):
        embedding_idx = bucket_to_embedding[bucket_ids]
        entries.append(
            text_idx[embedding_idx > 0] << 32 | embedding_idx[embedding_idx > 0]
        )
    entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    (text_idx, embedding_idx), weights = np.divmod(entries, 1 << 32), counts.astype(
        float
    )
    weights[embedding_idx == 0] += [
        len(text) / BYTES_PER_SHARED_ENTRY for text in texts
    ]
    return text_idx, embedding_idx, weights / np.bincount(text_idx, weights)[text_idx]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash. Otherwise every word of a heavily duplicated text would look predictive."""

    def compute_min_hashes(texts: list[bytes]) -> pa.Array:
        words = split_words(texts)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        last_word_idx, hashes = words.windows(DEDUP_SHINGLE_WORDS)
        np.minimum.at(min_hashes, words.text[last_word_idx], hashes.view(np.int64))
        return pa.array(min_hashes)

    hashed_sample = materialize(
        sample.withColumn(
            "shingle", map_text_batches(compute_min_hashes, "long", "text")
        )
    )
    canonical_ids = materialize(
        hashed_sample.groupBy("toxic", "shingle")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return hashed_sample.join(broadcast(canonical_ids), "doc_id", "semi")


def _select_predictive_buckets(sample: DataFrame, limit: int) -> np.ndarray:
    """Select up to ``limit`` buckets most strongly associated with toxic texts, using a likelihood-ratio test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                for text_idx, bucket_ids in hash_subwords(texts):
                    text_idx, bucket_ids = np.divmod(
                        distinct(text_idx << 32 | bucket_ids), 1 << 32
                    )
                    flat_idx = (
                        batch["toxic"][row_slice].to_numpy()[text_idx] << BUCKET_BITS
                        | bucket_ids
                    )
                    np.add.at(doc_freq.ravel(), flat_idx, np.int32(1))
        used_buckets = np.flatnonzero(doc_freq.any(axis=0))
        yield pa.record_batch(
            [used_buckets, *doc_freq[:, used_buckets]], ["bucket", "clean", "toxic"]
        )

    num_docs, num_toxic = sample.agg(count("*"), count_if(col("toxic") == 1)).first()
    if not 0 < num_toxic < num_docs:
        return np.empty(0, np.int64)
    partial_counts = sample.select("toxic", utf8_bytes().alias("text")).mapInArrow(
        count_doc_frequencies, "bucket long, clean int, toxic int"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )

    def deviance(toxic: Column, clean: Column) -> Column:
        cells = [(toxic, num_toxic / num_docs), (clean, 1 - num_toxic / num_docs)]
        return sum(
            when(n > 0, 2 * n * log(n / (toxic + clean) / prior)).otherwise(0.0)
            for n, prior in cells
        )

    toxic, clean = col("toxic"), col("clean")
    g_statistic = deviance(toxic, clean) + deviance(
        num_toxic - toxic, num_docs - num_toxic - clean
    )
    predictive = counts.filter(
        (toxic * num_docs > (toxic + clean) * num_toxic) & (g_statistic >= MIN_EVIDENCE)
    )
    return (
        predictive.orderBy(g_statistic.desc(), "bucket")
        .limit(limit)
        .toArrow()["bucket"]
        .to_numpy()
    )


def _fit(
    bags: pa.ListArray, labels: np.ndarray, vocab_size: int, seed: int
) -> np.ndarray:
    """Minimise cross-entropy on random mini-batches. Returns the embeddings, followed by the two class vectors."""
    offsets = bags.offsets.to_numpy()
    all_embedding_idx, all_bag_weights = (
        field.to_numpy() for field in bags.values.flatten()
    )
    rng = np.random.default_rng(seed)

    def gradient(weights: np.ndarray) -> np.ndarray:
        embeddings = weights[:-2]
        class_vectors = weights[-2:]
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        text_idx, positions = expand_runs(offsets[batch + 1] - offsets[batch])
        entry_idx = offsets[batch[text_idx]] + positions
        embedding_idx = all_embedding_idx[entry_idx]
        bag_weights = all_bag_weights[entry_idx]
        pooled = _mean_pool_embeddings(embeddings, text_idx, embedding_idx, bag_weights)
        errors = (
            _softmax(pooled @ class_vectors.T) - np.eye(2)[labels[batch]]
        ) / BATCH_ROWS
        errors_by_embedding = np.column_stack(
            [
                np.bincount(embedding_idx, bag_weights * error[text_idx], vocab_size)
                for error in errors.T
            ]
        )
        return np.vstack([errors_by_embedding @ class_vectors, errors.T @ pooled])

    return minimise_adam(
        gradient,
        rng.normal(0, 0.1, (vocab_size + 2, EMBEDDING_DIM)),
        TRAINING_STEPS,
        rate=0.02,
    )


def _mean_pool_embeddings(
    embeddings: np.ndarray,
    text_idx: np.ndarray,
    embedding_idx: np.ndarray,
    bag_weights: np.ndarray,
) -> np.ndarray:
    return np.add.reduceat(
        embeddings[embedding_idx] * bag_weights[:, None],
        np.flatnonzero(run_start_mask(text_idx)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
