"""Graph algorithms on post links: chain roots, connected components, shortest paths and PageRank.

Edges are distinct ``(id, original_id)`` rows without self-loops. Chains are traversed by pointer jumping or edge
contraction, so the iteration count is logarithmic in chain length. Every iteration is checkpointed to shared
scratch storage, which truncates the query plan and lets the job survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from askedbefore.execution import materialize, release, union_all
from askedbefore.operators.skew import grid_join, lookup_join

WALK_CHECKPOINT_INTERVAL = 4
# Double the stride length only if the self-join produces at most this many rows per edge.
MAX_STRIDE_GROWTH = 8


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Find each post's root by following the lowest ``original_id``; flag chains that enter a cycle as ``endless``.

    Uses pointer jumping: each iteration advances an unresolved post to its target's target, doubling the distance
    covered. If any unresolved chain has a root, the shortest such chain reaches it in the next iteration. So once
    an iteration resolves nothing, all remaining chains must lead into cycles.
    """
    pointers = edges.groupBy("id").agg(F.min("original_id").alias("original_id"))
    unresolved = materialize(
        pointers.withColumns(
            {
                "target": col("original_id"),
                "hops": lit(1).cast("bigint"),
                "ended": lit(False),
            }
        )
    )
    resolved: list[DataFrame] = []
    while True:
        next_pointers = union_all([*resolved, unresolved]).select(
            col("id").alias("target"), struct("target", "hops", "ended").alias("onward")
        )
        advanced = materialize(
            lookup_join(
                unresolved, next_pointers, "target", "left", spread_by="id"
            ).select(
                "id",
                "original_id",
                coalesce("onward.target", "target").alias("target"),
                (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
                coalesce("onward.ended", lit(True)).alias("ended"),
            )
        )
        if advanced.filter("ended").isEmpty():
            break
        resolved.append(advanced.filter("ended"))
        unresolved = advanced.filter(~col("ended"))
    return union_all([*resolved, unresolved]).select(
        "id",
        "original_id",
        when(col("ended"), col("target")).alias("root_id"),
        when(col("ended"), col("hops").cast("int")).alias("hops"),
        (~col("ended")).alias("endless"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, group_id, group_size)`` for every node, where ``group_id`` is the lowest id in its component.

    Each iteration maps every node to a representative at most two hops away and drops the resulting self-loops.
    Choosing representatives by hash merges a steady fraction of the nodes regardless of id order, as in Boegeholz,
    Brand and Todor, "In-database Connected Component Analysis", ICDE 2020.
    """
    remaining = materialize(
        edges.select(col("id").alias("a"), col("original_id").alias("b"))
    )
    mappings = []
    while not mappings or not remaining.isEmpty():
        mappings.append(
            materialize(_assign_representatives(remaining, seed=len(mappings)))
        )
        previous = remaining
        remaining = materialize(_contract_edges(remaining, mappings[-1]))
        release(previous)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        later_labels = labels.select(
            col("id").alias("name"), col("name").alias("later_name")
        )
        joined = lookup_join(mapping, later_labels, "name", "left", spread_by="id")
        labels = joined.select("id", coalesce("later_name", "name").alias("name"))
    labels = materialize(labels)
    components = labels.groupBy("name").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labels, components, "name", spread_by="id").drop("name")


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that node's own lowest-hash neighbour, whichever hashes lower.

    Looking two hops ahead merges a high-degree original with all its duplicates in a single iteration.
    """

    def seeded_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    both_directions = array(
        *(
            struct(col(src).alias("id"), col(dst).alias("pick"))
            for src, dst in ("ab", "ba")
        )
    )
    first_hop = (
        edges.select(inline(both_directions))
        .groupBy("id")
        .agg(min_by("pick", seeded_hash("pick")).alias("pick"))
    )
    second_hop = first_hop.select(col("id").alias("pick"), col("pick").alias("onward"))
    representative = when(
        seeded_hash("pick") < seeded_hash("onward"), col("pick")
    ).otherwise(col("onward"))
    return lookup_join(first_hop, second_hop, "pick", spread_by="id").select(
        "id", representative.alias("name")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        labels = representatives.select(
            col("id").alias(endpoint), col("name").alias(f"{endpoint}_name")
        )
        relabelled = lookup_join(
            relabelled, labels, endpoint, spread_by=other_endpoint, keys_like=edges
        )
    return (
        relabelled.filter(col("a_name") != col("b_name"))
        .select(
            least("a_name", "b_name").alias("a"),
            greatest("a_name", "b_name").alias("b"),
        )
        .distinct()
    )


def find_shortest_paths(
    edges: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, original_id, hops)`` for the shortest directed paths to each ``original_id`` in ``targets``.

    The search runs backwards from the targets (all posts by default), so it computes only the requested paths.
    Paths from a post to itself are excluded. Each iteration extends the frontier using ``strides``, the pairs of
    posts connected by a walk of a fixed length. That length doubles between iterations while the number of pairs
    stays small, as it does for chains and cycles.
    """
    strides = materialize(edges.select("id", col("original_id").alias("via")))
    max_join_rows = MAX_STRIDE_GROWTH * strides.count()
    direct_paths = strides.select(
        "id", col("via").alias("original_id"), lit(1).alias("hops")
    )
    if targets is not None:
        direct_paths = lookup_join(
            direct_paths,
            targets.select("original_id").distinct(),
            "original_id",
            "semi",
            spread_by="id",
        )
    path_dfs = [materialize(direct_paths.select("id", "original_id", "hops"))]
    depth = 1
    stride_length = 1
    while not path_dfs[-1].filter(col("hops") == depth).isEmpty():
        if (
            2 * stride_length == depth
            and _count_self_join_rows(strides) <= max_join_rows
        ):
            doubled = grid_join(
                strides, strides.toDF("via", "onward"), "via", "id", "onward"
            )
            strides = materialize(
                doubled.select("id", col("onward").alias("via")).distinct()
            )
            stride_length = 2 * stride_length
        visited = union_all(path_dfs)
        frontier = visited.filter(
            col("hops") > depth - stride_length
        ).withColumnRenamed("id", "via")
        extended = (
            grid_join(frontier, strides, "via", "original_id", "id")
            .filter(col("id") != col("original_id"))
            .groupBy("id", "original_id")
            .agg((F.min("hops") + stride_length).alias("hops"))
        )
        path_dfs.append(
            materialize(extended.join(visited, ["id", "original_id"], "anti"))
        )
        depth += stride_length
    return union_all(path_dfs)


def _count_self_join_rows(strides: DataFrame) -> float:
    """Count the rows that joining ``strides`` to itself would produce, using node degrees."""
    degrees = _compute_degrees(strides.toDF("id", "original_id"))
    return (
        degrees.agg(F.sum(col("in_links").cast("double") * col("out_links"))).first()[0]
        or 0
    )


def build_transitive_pairs(
    edges: DataFrame, classes: DataFrame, questions: DataFrame
) -> DataFrame:
    """Assign each post in ``questions`` to the classes of every original reachable from it in any number of hops."""
    classes = materialize(classes)
    paths = find_shortest_paths(edges, classes)
    labelled = lookup_join(paths, classes, "original_id", spread_by="id")
    matched = lookup_join(
        labelled,
        questions.select("id"),
        "id",
        "semi",
        spread_by="original_id",
        keys_like=paths,
    )
    return matched.select("tag", "id", "answer_id", "original_id", "hops")


def compute_page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(id, importance, in_links, out_links)`` after exactly ``iterations`` PageRank steps.

    Ranks start uniform. Each step distributes the mass from teleportation and dangling nodes uniformly, and
    propagates the rest along edges. PageRank is therefore a weighted sum of *walks*, where walk j is the mass at
    each post after j hops if every post starts with 1. Walk j covers only posts with an incoming path of length j,
    so walks shrink quickly, and no step blocks on a global aggregate. The weights are derived at the end from each
    walk's total mass.
    """
    edges = materialize(edges)
    degrees = materialize(_compute_degrees(edges))
    walks = _propagate_walk_mass(edges, degrees, iterations, damping)
    mass_by_step = dict(walks.groupBy("step").sum("mass").collect())
    weights = lit(
        _compute_walk_weights(
            [mass_by_step.get(step, 0.0) for step in range(iterations + 1)]
        )
    )
    page_ranks = walks.groupBy("id").agg(
        F.sum(weights[col("step")] * col("mass")).alias("importance")
    )
    return page_ranks.join(degrees, "id")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(posexplode(array("id", "original_id")).alias("end", "id"))
    is_target = col("end") == 1
    return endpoints.groupBy("id").agg(
        count_if(is_target).alias("in_links"), count_if(~is_target).alias("out_links")
    )


def _propagate_walk_mass(
    edges: DataFrame, degrees: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return ``(id, mass, step)``: the damped mass at each post for every step from 0 to ``steps``."""
    transitions = materialize(
        lookup_join(
            edges, degrees.select("id", "out_links"), "id", spread_by="original_id"
        )
    )
    walk = degrees.select("id", lit(1.0).alias("mass"), lit(0).alias("step"))
    checkpointed, pending = [walk], []
    for step in range(1, steps + 1):
        walk = (
            lookup_join(transitions, walk.drop("step"), "id", spread_by="original_id")
            .groupBy(col("original_id").alias("id"))
            .agg(F.sum(damping * col("mass") / col("out_links")).alias("mass"))
            .withColumn("step", lit(step))
        )
        pending.append(walk)
        if step % WALK_CHECKPOINT_INTERVAL == 0 or step == steps:
            checkpointed.append(materialize(union_all(pending)))
            walk = checkpointed[-1].filter(col("step") == step)
            pending = []
    return union_all(checkpointed)


def _compute_walk_weights(mass_by_step: list[float]) -> list[float]:
    """Compute each walk j's weight: the uniform mass added j steps before the end so that ranks sum to 1."""
    weights: list[float] = []
    for _ in mass_by_step:
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, mass_by_step[1:])
        )
        weights.insert(0, (1 - propagated_mass) / max(mass_by_step[0], 1))
    return weights
