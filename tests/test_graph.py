"""Tests for graph operators against breadth-first search and dense-matrix reference implementations."""

import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from askedbefore.execution import create_local_df
from askedbefore.operators import graph
from tests.helpers import rows


@pytest.fixture(scope="module")
def pairs():
    """Return an edge list with a 130-edge chain, an 8-cycle with a tail, a 2-cycle, a star, a diamond and random edges."""
    rng = random.Random(5)
    edge_list = (
        [(n, n + 1) for n in range(130)]
        + [(200 + n, 200 + (n + 1) % 8) for n in range(8)]
        + [(209, 208), (208, 200)]
    )
    edge_list += (
        [(300, 301), (301, 300)]
        + [(400 + n, 2**62) for n in range(80)]
        + [
            (-1, -2),
            (-1, -3),
            (-2, -4),
            (-3, -5),
            (-5, -4),
        ]
    )
    edge_list += [tuple(rng.sample(range(500, 560), 2)) for _ in range(55)]
    return sorted(set(edge_list))


@pytest.fixture
def edges(spark, pairs):
    return create_local_df(spark, pairs, "id bigint, original_id bigint")


def compute_shortest_distances(pairs, start):
    adjacency = defaultdict(set)
    for source, target in pairs:
        adjacency[source].add(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node] - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def test_chain_roots(edges, pairs):
    parents = dict(reversed(pairs))
    expected = []
    for post, original in sorted(parents.items()):
        last_node, hops = list(
            compute_shortest_distances(parents.items(), post).items()
        )[-1]
        expected.append(
            (post, original, None, None, True)
            if last_node in parents
            else (post, original, last_node, hops, False)
        )
    assert rows(graph.find_chain_roots(edges)) == expected


def test_connected_components(edges, pairs):
    undirected_edges = pairs + [pair[::-1] for pair in pairs]
    components = {
        post: compute_shortest_distances(undirected_edges, post)
        for post, _ in undirected_edges
    }
    assert rows(graph.find_connected_components(edges)) == sorted(
        (post, min(component), len(component)) for post, component in components.items()
    )


def test_shortest_paths(edges, pairs):
    expected = [
        (post, target, hops)
        for post in dict(pairs)
        for target, hops in compute_shortest_distances(pairs, post).items()
        if hops
    ]
    assert rows(graph.find_shortest_paths(edges)) == sorted(expected)


@pytest.mark.parametrize("out_links", [1, 10])
def test_shortest_paths_are_computed_only_for_requested_targets(spark, out_links):
    target_component_edges = (
        [(n + 1, n) for n in range(6)] + [(100 + n, 3) for n in range(200)] + [(0, 2)]
    )
    cycle_edges = [
        (1000 + n, 1000 + (n + 2**step) % 1500)
        for n in range(1500)
        for step in range(out_links)
    ]
    edges_df = create_local_df(
        spark, target_component_edges + cycle_edges, "id bigint, original_id bigint"
    )
    with mock.patch.object(
        graph, "materialize", wraps=graph.materialize
    ) as materialize_spy:
        paths_df = graph.find_shortest_paths(
            edges_df, create_local_df(spark, [(0,)], "original_id bigint")
        )
    assert rows(paths_df) == sorted(
        (post, 0, compute_shortest_distances(target_component_edges, post)[0])
        for post, _ in target_component_edges
        if post
    )
    assert (
        max(call.args[0].count() for call in materialize_spy.call_args_list)
        < 2 * edges_df.count()
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank(edges, pairs, iterations):
    posts = sorted({post for pair in pairs for post in pair})
    adjacency = np.zeros((len(posts), len(posts)))
    for source, target in pairs:
        adjacency[posts.index(source), posts.index(target)] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected_scores = np.full(len(posts), 1 / len(posts))
    for _ in range(iterations):
        expected_scores = 0.15 / len(posts) + 0.85 * expected_scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    actual = rows(graph.compute_page_rank(edges, iterations), "id", "importance")
    assert dict(actual) == pytest.approx(dict(zip(posts, expected_scores)), rel=1e-12)
