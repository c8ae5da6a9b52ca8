"""NumPy kernels that run on executors to train and score logistic classifiers.

Rows are processed in small sparse batches that are densified only over the columns they use, so one matrix
multiplication evaluates all classifiers on a batch. Each classifier is one row of a coefficient matrix, with
its intercept in the last column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_BATCH = 1024
# Beyond this margin the loss is linear or zero; clipping keeps exp() within the fast range of single precision.
MAX_EXPONENT = 30
# Margins are converted to errors in chunks of this many elements, small enough to fit in the CPU cache.
CACHED_CELLS = 32_000

# (number of rows, used columns, flat indices of the non-zero entries, their values)
Batch = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# The classifiers to evaluate: (ascending labels, coefficients, weight of a negative row, weight of a positive row)
LossRequest = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def iter_batches(
    tags: pa.Array, vectors: pa.StructArray, batch_size: int = ROWS_PER_BATCH
) -> Iterator[tuple[str, np.ndarray, Batch]]:
    """Split unwrapped MLlib vectors into single-tag batches, yielding ``(tag, row_indices, batch)``."""
    for tag in tags.unique().to_pylist():
        tag_indices = np.flatnonzero(pc.equal(tags, tag).to_numpy(zero_copy_only=False))
        for start in range(0, len(tag_indices), batch_size):
            row_indices = tag_indices[start : start + batch_size]
            yield tag, row_indices, _build_batch(vectors.take(row_indices))


def _build_batch(vectors: pa.StructArray) -> Batch:
    values = vectors.field("values")
    sparse_indices = vectors.field("indices")
    row_indices = pc.list_parent_indices(values).to_numpy()
    # Dense vectors store no indices, so default to each value's position within its row.
    feature_indices = (
        np.arange(len(row_indices)) - values.offsets.to_numpy()[row_indices]
    )
    feature_indices[
        sparse_indices.is_valid().to_numpy(zero_copy_only=False)[row_indices]
    ] = sparse_indices.flatten().to_numpy()
    columns, column_indices = np.unique(feature_indices, return_inverse=True)
    return (
        len(vectors),
        columns,
        row_indices * len(columns) + column_indices,
        values.flatten().to_numpy(),
    )


def _compute_margins(
    batch: Batch, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_rows, columns, flat_indices, values = batch
    dense = np.zeros((num_rows, len(columns)), coefficients.dtype)
    dense.reshape(-1)[flat_indices] = values
    margins = dense @ coefficients[:, columns].T
    margins += coefficients[:, -1]
    return dense, margins


def predict_probabilities(batch: Batch, coefficients: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for every row and classifier."""
    _, values = _compute_margins(batch, -coefficients)
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.reciprocal(values, out=values)


def top_k_columns(scores: np.ndarray, k: int | None) -> np.ndarray:
    """Return each row's top ``k`` column indices (all if None) by descending score, breaking ties by lowest index."""
    if k is None or k >= scores.shape[1]:
        return np.argsort(-scores, axis=1, kind="stable")
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    is_top_k = is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )
    columns = np.nonzero(is_top_k)[1].reshape(len(scores), k)
    return np.take_along_axis(
        columns,
        top_k_columns(np.take_along_axis(scores, columns, axis=1), None),
        axis=1,
    )


def accumulate_loss_and_gradient(
    total: np.ndarray, batch: Batch, row_labels: np.ndarray, request: LossRequest
) -> None:
    """Add a batch's weighted log loss and gradient to ``total``, which holds each classifier's gradient, then loss.

    All (row, classifier) pairs are computed in place as negatives, with a correction for each row's positive class.
    """
    labels, coefficients, negative_weight, positive_weight = request
    dense, errors = _compute_margins(batch, coefficients)
    label_indices = np.searchsorted(labels, row_labels)
    has_positive = labels.take(label_indices, mode="clip") == row_labels
    relative_weight = positive_weight / negative_weight
    chunk_size = max(1, CACHED_CELLS // len(labels))
    sums = np.zeros((2, len(labels)))
    for start in range(0, len(errors), chunk_size):
        margins = errors[start : start + chunk_size]
        positive_rows = np.flatnonzero(has_positive[start : start + chunk_size])
        positive_cols = label_indices[start + positive_rows]
        margins[positive_rows, positive_cols] *= -1

        odds = np.clip(margins, -MAX_EXPONENT, MAX_EXPONENT)
        denominators = np.exp(odds, out=odds) + 1
        losses = np.log(denominators)
        np.maximum(losses, margins, out=losses)
        margin_gradients = np.divide(odds, denominators, out=margins)

        losses[positive_rows, positive_cols] *= relative_weight[positive_cols]
        margin_gradients[positive_rows, positive_cols] *= -relative_weight[
            positive_cols
        ]
        sums += margin_gradients.sum(axis=0), losses.sum(axis=0)
    total.T[batch[1]] += negative_weight * (dense.T @ errors)
    total.T[-2:] += negative_weight * sums
