"""A text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

The class prior (the fraction of unlabelled text that is good) is estimated with the best-bin method (Garg et al.,
2021). A linear model then minimises the non-negative PU risk (Kiryo et al., 2017).
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from askedbefore.llm.arrays import run_start_mask
from askedbefore.llm.descent import minimise_adam, sigmoid
from askedbefore.llm.tasks import (
    matrix_to_binary,
    binary_to_matrix,
    ensure_min_partitions,
    map_text_batches,
    sample_texts,
)
from askedbefore.llm.words import split_words

MAX_SAMPLE_ROWS = 20_000
L2_PENALTY = 1e-3

BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#$%&*+=@^~",
    "()<>[]{}/\\_`",
)
NUM_FEATURES = len(BYTE_CLASSES) + 7


@dataclass(frozen=True)
class QualityModel:
    """A linear model over :func:`text_statistics` features, with the class ``prior`` used to fit it."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1 by its similarity to the trusted text. Null and blank texts score 0."""

        def score_batch(texts: list[bytes]) -> pa.Array:
            is_non_blank = [bool(text.strip()) for text in texts]
            return pa.array(
                sigmoid((text_statistics(texts) * self.weights).sum(axis=1) + self.bias)
                * is_non_blank
            )

        return map_text_batches(score_batch, "double", text)

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to the rows whose ``text`` scores at least ``threshold``."""
        return ensure_min_partitions(docs).filter(self.score() >= threshold)


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_rows: int = MAX_SAMPLE_ROWS,
    seed: int = 42,
) -> QualityModel:
    """Train on ``docs`` as unlabelled examples, using those with a ``doc_id`` in ``trusted`` as positives.

    Features come from two independent samples of at most ``max_rows`` full texts each. ``prior`` is estimated if not
    provided. Sampling skips null ids and deduplicates repeated ids. If either sample is empty, the returned model
    scores every non-blank text 0.5.
    """
    samples = [
        sample_texts(docs, ids.select("doc_id"), max_rows, seed + label).withColumn(
            "side", lit(label)
        )
        for label, ids in enumerate([docs, trusted])
    ]
    features_col = map_text_batches(
        lambda texts: matrix_to_binary(text_statistics(texts)), "binary", "text"
    )
    table = (
        samples[0]
        .union(samples[1])
        .select("side", "doc_id", features_col.alias("statistics"))
        .toArrow()
    )
    table = table.sort_by([("side", "ascending"), ("doc_id", "ascending")])
    is_trusted = table["side"].to_numpy() == 1
    if is_trusted.all() or not is_trusted.any():
        return QualityModel(np.zeros(NUM_FEATURES), 0.0, 0.5)

    features = binary_to_matrix(table["statistics"], float)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    positive = (features[is_trusted] - mean) / scale
    unlabelled = (features[~is_trusted] - mean) / scale
    prior = estimate_prior(positive, unlabelled) if prior is None else prior
    *weights, bias = fit_non_negative_risk(positive, unlabelled, prior)
    return QualityModel(weights / scale, bias - (weights / scale) @ mean, prior)


def text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Compute language-agnostic features for each text: character class, repetition and word length ratios."""
    words = split_words(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = histograms.sum(axis=1)
    n_words = words.counts
    *_, trigrams = words.ngrams(3)
    lengths = words.end_byte - words.start_byte

    def is_repeat(hashes: np.ndarray) -> np.ndarray:
        return ~run_start_mask(
            np.sort(words.text.astype(np.uint64) << 44 | hashes >> 20)
        )

    def equals_lag(lag: int) -> np.ndarray:
        return (words.hashes == np.roll(words.hashes, lag)) & (words.place >= lag)

    masks = (
        equals_lag(1),
        equals_lag(2),
        is_repeat(words.hashes),
        is_repeat(trigrams),
        lengths == 1,
        lengths <= 3,
        lengths > 20,
    )
    # Smooth the denominators to shrink the noisy ratios of very short texts towards zero.
    return np.column_stack(
        [
            histograms[:, list(chars.encode())].sum(axis=1) / (n_bytes + 20)
            for chars in BYTE_CLASSES
        ]
        + [
            np.bincount(words.text[mask], minlength=len(texts)) / (n_words + 4)
            for mask in masks
        ]
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    Fits a positive-vs-unlabelled classifier on half of the rows and scores the other half. Only positives score above
    a high enough threshold, so the ratio of the two samples' rates above it estimates the prior. The threshold is
    chosen to minimise the upper confidence bound on that ratio.
    """
    x_pos = _add_bias_column(positive)
    x_unl = _add_bias_column(unlabelled)
    if min(len(x_pos), len(x_unl)) < 2:
        return 0.5

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            _logistic_gradient(x_pos[::2], weights, 1)
            + _logistic_gradient(x_unl[::2], weights, 0)
            + L2_PENALTY * weights
        )

    weights = minimise_adam(gradient, np.zeros(x_pos.shape[1]))
    pos_scores = np.sort(x_pos[1::2] @ weights)
    unl_scores = np.sort(x_unl[1::2] @ weights)
    pos_rate = 1 - np.searchsorted(pos_scores, pos_scores) / len(pos_scores)
    unl_rate = 1 - np.searchsorted(unl_scores, pos_scores) / len(unl_scores)
    error_bound = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * len(sample)))
        for sample in (pos_scores, unl_scores)
    )
    best_index = np.argmin((unl_rate + error_bound) / pos_rate)
    return float(np.clip(unl_rate[best_index] / pos_rate[best_index], 0.01, 0.99))


def fit_non_negative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights and bias to minimise ``prior * R_p(+) + max(0, R_u(-) - prior * R_p(-))`` under the logistic loss.

    The second term estimates the loss on the unobserved negatives. An estimate below zero indicates overfitting, so
    the update switches to gradient ascent on that term.
    """
    x_pos = _add_bias_column(positive)
    x_unl = _add_bias_column(unlabelled)

    def gradient(weights: np.ndarray) -> np.ndarray:
        negative_risk = (
            np.logaddexp(0, x_unl @ weights).mean()
            - prior * np.logaddexp(0, x_pos @ weights).mean()
        )
        negative_risk_grad = _logistic_gradient(
            x_unl, weights, 0
        ) - prior * _logistic_gradient(x_pos, weights, 0)
        if negative_risk < 0:
            return -negative_risk_grad
        return (
            prior * _logistic_gradient(x_pos, weights, 1)
            + negative_risk_grad
            + L2_PENALTY * weights
        )

    return minimise_adam(gradient, np.zeros(x_pos.shape[1]))


def _add_bias_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _logistic_gradient(
    features: np.ndarray, weights: np.ndarray, label: int
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss, using ``label`` as the target for every row."""
    return (sigmoid(features @ weights) - label) @ features / len(features)
