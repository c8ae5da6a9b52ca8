"""NumPy helpers for processing the list columns of Arrow batches on executors."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose ``sizes`` sum to less than ``limit``, excluding each slice's last item."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def flatten_sparse_vectors(
    vectors: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten sparse vectors into row index, term and weight arrays. Unweighted terms get a weight of 1."""
    row_indices = np.repeat(
        np.arange(len(vectors)), np.diff(vectors.offsets.to_numpy())
    )
    entries = vectors.flatten()
    if not pa.types.is_struct(entries.type):
        return row_indices, entries.to_numpy(), np.ones(len(row_indices))
    return (
        row_indices,
        entries.field("term").to_numpy(),
        entries.field("weight").to_numpy(),
    )


def find(sorted_array: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` by binary search, returning the indices of matches in ``values`` and in ``sorted_array``."""
    positions = np.searchsorted(sorted_array, values)
    matched_indices = (
        np.flatnonzero(sorted_array.take(positions, mode="clip") == values)
        if len(sorted_array)
        else positions[:0]
    )
    return matched_indices, positions[matched_indices]
