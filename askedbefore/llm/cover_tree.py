"""Cover trees over a block of points, with dual-tree traversal (Beygelzimer, Kakade and Langford, 2006)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from askedbefore.llm.arrays import sizes_to_offsets, expand_runs

# Added to every bound, so that rounding can never prune a true pair or accept a false one.
DISTANCE_TOLERANCE = 1e-6
DENSE_PAIRS = 512
PAIRS_PER_STEP = 16_384


@dataclass(frozen=True)
class Level:
    """The nodes of one tree level: their centre ``points`` and maximum distance to a descendant (``reach``).

    ``families`` holds child offsets: the children of node k in the level above are ``families[k]:families[k + 1]``.
    """

    points: np.ndarray
    reach: np.ndarray
    families: np.ndarray


class CoverTree:
    """A cover tree over unit ``vectors``, with level radii 1, 1/2, 1/4, ... and a leaf level containing every point.

    A node is its own first child. Siblings are further apart than their level's radius, and every point lies
    within that radius of its ancestor on the level.
    """

    def __init__(self, vectors: np.ndarray, depth: int):
        self.vectors, self.levels = vectors, []
        clusters = [np.arange(len(vectors))]
        for level in range(depth):
            sibling_groups = [
                list(self._cover(points, 0.5**level)) for points in clusters
            ]
            clusters = [points for siblings in sibling_groups for points, _ in siblings]
            radii = np.array(
                [radius for siblings in sibling_groups for _, radius in siblings]
            )
            centres = np.array([points[0] for points in clusters])
            self.levels.append(
                Level(
                    centres,
                    radii,
                    sizes_to_offsets([len(siblings) for siblings in sibling_groups]),
                )
            )
        leaf_offsets = sizes_to_offsets([len(points) for points in clusters])
        self.levels.append(
            Level(np.concatenate(clusters), np.zeros(len(vectors)), leaf_offsets)
        )

    def _cover(
        self, points: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Greedily partition points into balls of ``radius``, each centred on the first uncovered point."""
        while len(points) > 1:
            distances = chord_distance(self.vectors[points] @ self.vectors[points[0]])
            inside = distances <= radius
            inside[0] = True
            yield points[inside], distances[inside].max()
            points = points[~inside]
        if len(points):
            yield points, 0.0


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Return the Euclidean distance between unit vectors with the given cosine similarity."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def depth_for_threshold(threshold: float) -> int:
    """Return the depth at which the radius is at most half the match distance for ``threshold``, capped at 12."""
    return int(
        np.clip(
            np.ceil(-np.log2(chord_distance(threshold) + DISTANCE_TOLERANCE)) + 2, 1, 12
        )
    )


def find_similar_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return exactly the pairs of points whose cosine similarity is at least ``threshold``.

    Both trees are traversed together. A pair of nodes is pruned when the distance between their centres exceeds
    the match distance plus both covering radii.
    """
    node_pairs = np.zeros((2, 1), np.int64)
    for left_level, right_level in zip(left.levels, right.levels, strict=True):
        candidates = [np.empty((2, 0), np.int64)]
        for a, b, cosine in _child_pairs(
            node_pairs,
            left_level,
            right_level,
            left.vectors[left_level.points],
            right.vectors[right_level.points],
        ):
            if left_level is left.levels[-1]:
                keep_mask = cosine >= threshold
            else:
                keep_mask = (
                    chord_distance(cosine)
                    <= chord_distance(threshold)
                    + left_level.reach[a]
                    + right_level.reach[b]
                    + DISTANCE_TOLERANCE
                )
            candidates.append(
                np.stack([side[keep_mask] for side in np.broadcast_arrays(a, b)])
            )
        node_pairs = np.hstack(candidates)
    return left.levels[-1].points[node_pairs[0]], right.levels[-1].points[node_pairs[1]]


def _child_pairs(
    parents: np.ndarray,
    own: Level,
    other: Level,
    own_vectors: np.ndarray,
    other_vectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the child pairs of each parent pair, with their cosine similarities.

    Parents with many child pairs use one matrix product each; the rest are batched together.
    """
    starts = np.stack([own.families[parents[0]], other.families[parents[1]]])
    sizes = (
        np.stack([own.families[parents[0] + 1], other.families[parents[1] + 1]])
        - starts
    )
    is_dense = sizes.prod(axis=0) >= DENSE_PAIRS
    for pair in np.flatnonzero(is_dense):
        a, b = (
            start + np.arange(size)
            for start, size in zip(starts[:, pair], sizes[:, pair])
        )
        yield a[:, None], b[None, :], own_vectors[a] @ other_vectors[b].T
    pairs, offsets = expand_runs(np.where(is_dense, 0, sizes.prod(axis=0)))
    for i in range(0, len(pairs), PAIRS_PER_STEP):
        pair, offset = pairs[i : i + PAIRS_PER_STEP], offsets[i : i + PAIRS_PER_STEP]
        a, b = starts[:, pair] + np.divmod(offset, sizes[1, pair])
        yield a, b, np.einsum("ij,ij->i", own_vectors[a], other_vectors[b])
