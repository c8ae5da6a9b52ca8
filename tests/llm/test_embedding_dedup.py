"""Test cover trees and embedding duplicate groups against the full cosine similarity matrix."""

from collections import Counter, defaultdict
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest

from askedbefore.execution import create_local_df
from askedbefore.llm import cover_tree, embedding_dedup, queries
from askedbefore.llm.cover_tree import (
    CoverTree,
    chord_distance,
    depth_for_threshold,
    find_similar_pairs,
)
from askedbefore.llm.embedding_dedup import group_duplicate_embeddings
from tests.helpers import rows
from tests.llm.corpora import read_sample_rows, find_connected_components


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(seed, count, dimensions, spread=0.12):
    rng = np.random.default_rng(seed)
    centres = l2_normalize(rng.normal(size=(12, dimensions)))
    return l2_normalize(
        centres[rng.integers(12, size=count)]
        + rng.normal(size=(count, dimensions)) * spread
    )


def embeddings(spark, records):
    return create_local_df(
        spark, records, "vec_id long, embedding array<double>, label int"
    ).selectExpr("*", "1 AS cell")


def reference_duplicate_groups(records):
    ids, vectors, labels = map(np.array, zip(*records))
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, n, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    )


def test_levels_satisfy_nesting_separation_and_covering_invariants():
    vectors = generate_clustered_vectors(0, 400, 5)
    levels = CoverTree(vectors, depth=4).levels
    assert sorted(levels[-1].points) == list(range(400))
    for depth, (level, child_level) in enumerate(pairwise(levels)):
        assert (child_level.points[child_level.families[:-1]] == level.points).all()
        assert level.reach.max() <= 0.5**depth
        for start, end in pairwise(level.families):
            siblings = vectors[level.points[start:end]]
            assert (chord_distance(siblings @ siblings.T) > 0.5**depth).sum() == len(
                siblings
            ) * (len(siblings) - 1)


@pytest.mark.parametrize(
    "dimensions, threshold", [(2, 0.999), (8, 0.93), (64, 0.5), (3, -0.2)]
)
def test_similar_pairs_match_brute_force(dimensions, threshold):
    left, right = np.split(
        generate_clustered_vectors(dimensions, 700, dimensions), [300]
    )
    pairs = find_similar_pairs(
        *(CoverTree(side, depth_for_threshold(threshold)) for side in (left, right)),
        threshold,
    )
    assert sorted(zip(*pairs)) == list(zip(*np.nonzero(left @ right.T >= threshold)))


def test_prunes_distant_nodes():
    tree = CoverTree(generate_clustered_vectors(1, 1500, 4), depth_for_threshold(0.99))
    comparison_counts = []
    original_child_pairs = cover_tree._child_pairs

    def count_comparisons(*args):
        for batch in original_child_pairs(*args):
            comparison_counts.append(batch[2].size)
            yield batch

    with mock.patch.object(cover_tree, "_child_pairs", count_comparisons):
        find_similar_pairs(tree, tree, 0.99)
    assert sum(comparison_counts) < 0.15 * 1500**2


def test_finds_duplicates_across_cells_and_handles_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_PIVOTS", 8)
    vectors = np.vstack(
        [
            generate_clustered_vectors(2, 400, 8),
            generate_clustered_vectors(2, 150, 8, spread=0.01),
            np.ones((100, 8)),
        ]
    )
    valid_rows = [
        (3 * n - 50, (vector * (n + 1)).tolist(), int(n % 5 == 0))
        for n, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *([value] + [1.0] * 7 for value in (None, np.nan, np.inf)),
        [1.0] * 7,
    ]
    singleton_rows = [
        (10_000 + n, vector, 0) for n, vector in enumerate(invalid_vectors)
    ] + [(20_000, [1.0] * 8, None)]
    extreme_rows = [(30_000, [1e300, 1e300], 0), (30_001, [1e-300, 1e-300], 0)]
    input_df = embeddings(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            *singleton_rows,
            *extreme_rows,
            (None, [1.0] * 8, 0),
        ],
    )
    groups = group_duplicate_embeddings(input_df, cell_size=60)
    expected = reference_duplicate_groups(valid_rows)
    assert Counter(rows(groups)) == Counter(
        [
            *expected,
            expected[0],
            *((vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows),
            (30_000, 1, 30_000, True),
            (30_001, 1, 30_000, False),
            (None, 0, None, True),
        ]
    )


def test_counts_large_duplicate_group_without_pairwise_comparisons(spark):
    duplicates_df = embeddings(
        spark, [(n, [1.0, 2.0, n % 7 / 1000], 1) for n in range(3000)]
    )
    with mock.patch.object(
        embedding_dedup, "_traversed", wraps=embedding_dedup._traversed
    ) as traverse_spy:
        assert set(
            rows(
                group_duplicate_embeddings(duplicates_df, cell_size=100),
                "n_links",
                "component_id",
            )
        ) == {(2999, 0)}
    assert traverse_spy.call_args.args[1].count() == 0


def test_unprunable_cells_share_tiles_of_bounded_size(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 64))
    records = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(
            [*vectors, *(vectors[:200] + 0.3 * vectors[200:400])]
        )
    ]
    with mock.patch.object(
        embedding_dedup, "_traversed", wraps=embedding_dedup._traversed
    ) as traverse_spy:
        assert rows(
            group_duplicate_embeddings(embeddings(spark, records), cell_size=80)
        ) == reference_duplicate_groups(records)
    points, pairs, _ = traverse_spy.call_args.args
    cell_sizes = Counter(cell for cell, in rows(points, "cell"))
    tiles = defaultdict(set)
    for left_cell, right_cell, *tile in rows(pairs):
        tiles[tuple(tile)] |= {left_cell, right_cell}
    tile_sizes = [sum(cell_sizes[cell] for cell in cells) for cells in tiles.values()]
    assert (
        len(cell_sizes) >= 20
        and sum(tile_sizes) == 3 * len(records)
        and max(tile_sizes) < len(records)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(group_duplicate_embeddings(embeddings(spark, []))) == []


def test_sample_embeddings_match_reference(spark, data_dir):
    records = read_sample_rows(data_dir, "embeddings", ("vec_id", "embedding", "label"))
    assert rows(
        queries.embedding_duplicates(spark, data_dir)
    ) == reference_duplicate_groups(records)
