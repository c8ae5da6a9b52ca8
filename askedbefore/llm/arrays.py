"""NumPy idioms for ragged arrays and hashing, used inside tasks."""

from __future__ import annotations

import numpy as np


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where each of consecutive runs of ``sizes`` starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs of ``sizes``: the number of its run, and its place in that run."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - sizes_to_offsets(sizes)[runs]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks the elements that differ from the one before."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the shifts and multipliers of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
