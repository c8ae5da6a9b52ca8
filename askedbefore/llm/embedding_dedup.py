"""Exact near-duplicate grouping of embeddings, using a dual-tree traversal whose upper levels are Spark tables.

Each label's vectors are recursively partitioned around pivots into cells that fit in a task. Cell pairs are expanded
at each level and resolved from their covering radii as early as possible: they are either too far apart to contain a
link, or so close that all their vectors are linked, which handles very large duplicate groups by counting alone. Each
remaining cell pair gets one dual cover-tree traversal, which emits link counts and a spanning forest rather than every
matching pair. Neighbouring cells are grouped into blocks, so a cell is shuffled and its tree is built once per block
it is compared with, rather than once per cell.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from askedbefore.execution import materialize, repartition_by_keys, union_all
from askedbefore.llm.arrays import mix64, run_start_mask
from askedbefore.llm.components import connected_components, spanning_forest_edges
from askedbefore.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    depth_for_threshold,
    find_similar_pairs,
)
from askedbefore.operators.skew import lookup_join, with_running_total, top_k_per_group

COSINE_THRESHOLD = 0.93
VECTORS_PER_CELL = 1536
FULL_CELLS_PER_BLOCK = 4
MAX_PIVOTS = 64

POINTS_SCHEMA = "cell long, vec_id long, vector array<double>"
MATCHES_SCHEMA = "vec_id long, n_links long, partner long"


def group_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    cell_size: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Vectors are linked if they have the same ``label`` and dimension and the cosine similarity of their ``embedding``,
    in double precision, is at least ``threshold``. A row has no links and is kept if its id, label or vector is null,
    or if the vector is empty, zero, or has a null or non-finite element. Duplicate rows count as one vector. Links of
    different vectors with the same id are combined.

    Runtime scales with the number of unresolved cell pairs, so it is quadratic for a label whose vectors are spread
    evenly over many dimensions, as with any exact method. No task holds more than ten times ``cell_size`` vectors.
    """
    points = materialize(_normalize_embeddings(embeddings))
    cells = materialize(points.groupBy("cell").agg(count("*").alias("size")))
    pairs = cells.select(col("cell").alias("one"), col("cell").alias("other"))
    partial_matches = []
    while (cells.agg(F.max("size")).first()[0] or 0) > cell_size:
        points, cells = _split_cells(points, cells, cell_size)
        child_pairs = materialize(
            _expand_cell_pairs(pairs, cells, float(chord_distance(threshold)))
        )
        partial_matches.append(
            _summarize_fully_linked_cells(points, child_pairs.filter("all_linked"))
        )
        pairs = (
            child_pairs.filter(~col("all_linked"))
            .select("one.cell", "other.cell")
            .toDF("one", "other")
        )
        unresolved_cells = pairs.select(
            explode(array("one", "other")).alias("cell")
        ).distinct()
        cells = materialize(
            cells.select("cell", "size").join(unresolved_cells, "cell", "semi")
        )
    tiled_pairs = materialize(
        _assign_tiles(pairs, cells, FULL_CELLS_PER_BLOCK * cell_size)
    )
    matches = materialize(
        union_all([*partial_matches, _traversed(points, tiled_pairs, threshold)])
    )

    roots = connected_components(
        matches.select("vec_id", "partner").distinct()
    ).withColumnRenamed("node", "vec_id")
    link_counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    ids = embeddings.select(col("vec_id").cast("long"))
    return (
        ids.join(link_counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("root", "vec_id").alias("component_id"),
            isnull("root").alias("kept"),
        )
    )


def _sum_of_squares(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value * value)


def _normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop invalid rows, L2-normalize the vectors and assign one cell per label and dimension."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    max_abs = array_max(transform(vector, lambda value: F.abs(value)))
    valid_embeddings = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite & (max_abs > 0)
    ).select(
        xxhash64("label", F.size(vector)).alias("cell"),
        col("vec_id").cast("long"),
        vector.alias("vector"),
        max_abs.alias("scale"),
    )
    scaled_vector = transform("vector", lambda value: value / col("scale"))
    # Divide by the largest absolute value first so the squares cannot overflow.
    scaled = (
        valid_embeddings.distinct()
        .withColumn("vector", scaled_vector)
        .withColumn("scale", sqrt(_sum_of_squares("vector")))
    )
    unit_vector = zip_with(
        "vector",
        array_repeat("scale", F.size("vector")),
        lambda value, norm: value / norm,
    )
    return scaled.select("cell", "vec_id", unit_vector.alias("vector"))


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _split_cells(
    points: DataFrame, cells: DataFrame, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each point in ``cells`` to the nearest pivot of its cell. A cell within ``cell_size`` has one pivot.

    Returns the points with their new cells, and those cells with ``parent``, ``centre``, ``radius`` and ``size``.
    """

    def assign_to_nearest_pivot(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("child")
        child_ids = pivots["child"].to_numpy()
        cosines = (
            _to_vector_matrix(rows) @ _to_vector_matrix(pivots).T
            if len(rows)
            else np.empty((0, len(pivots)))
        )
        # Break ties with deterministic jitter so identical vectors spread evenly across identical pivots.
        jitter = (
            mix64((rows["vec_id"].to_numpy()[:, None] ^ child_ids).view(np.uint64))
            / 2**64
            * 1e-12
        )
        nearest = (cosines + jitter).argmax(axis=1)
        distances = chord_distance(cosines[np.arange(len(rows)), nearest])
        reassigned = rows.select(["vec_id", "vector"]).add_column(
            0, "cell", [child_ids[nearest]]
        )
        return reassigned.append_column("distance", [distances])

    size = col("size")
    num_pivots = when(
        size > cell_size, least(ceil(2 * size / cell_size), lit(MAX_PIVOTS))
    ).otherwise(1)
    split_plans = cells.select(
        "cell", num_pivots.alias("pivots"), ceil(size / cell_size).alias("slices")
    )
    pivot_candidates = top_k_per_group(
        points, ["cell"], [xxhash64("cell", "vec_id", "vector")], MAX_PIVOTS
    )
    pivots = pivot_candidates.join(split_plans, "cell").filter(
        col("place") <= col("pivots")
    )
    pivots = materialize(
        pivots.select(
            "cell", xxhash64("cell", "place").alias("child"), "vector", "slices"
        )
    )

    cell_counts = cells.select("cell", size.alias("count"))
    salted_points = lookup_join(
        points.select("cell", "vec_id", "vector"),
        split_plans,
        "cell",
        spread_by="vec_id",
        key_counts=cell_counts,
    )
    salted_points = salted_points.withColumn(
        "slice", pmod(xxhash64("vec_id", "vector"), "slices")
    )
    replicated_pivots = pivots.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    cogrouped = salted_points.groupBy("cell", "slice").cogroup(
        replicated_pivots.groupBy("cell", "slice")
    )
    reassigned = materialize(
        cogrouped.applyInArrow(
            assign_to_nearest_pivot, f"{POINTS_SCHEMA}, distance double"
        )
    )
    cell_stats = reassigned.groupBy("cell").agg(
        count("*").alias("size"),
        F.max("distance").alias("radius"),
        F.min("vec_id").alias("first_id"),
    )
    centres = pivots.select("cell", "child", "vector").toDF("parent", "cell", "centre")
    return reassigned, materialize(cell_stats.join(centres, "cell"))


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, link_distance: float
) -> DataFrame:
    """Expand ``pairs`` into the child cell pairs that may contain a link, flagging those that are ``all_linked``."""

    def build_join_side(name: str) -> DataFrame:
        return cells.select(
            col("parent").alias(f"{name}_parent"), struct(*cells.columns).alias(name)
        )

    child_pairs = pairs.toDF("one_parent", "other_parent").join(
        build_join_side("one"), "one_parent"
    )
    child_pairs = child_pairs.join(build_join_side("other"), "other_parent")
    centre_distance = sqrt(
        _sum_of_squares(zip_with("one.centre", "other.centre", lambda a, b: a - b))
    )
    radius_sum = col("one.radius") + col("other.radius") + DISTANCE_TOLERANCE
    return (
        child_pairs.filter(
            (col("one_parent") != col("other_parent"))
            | (col("one.cell") <= col("other.cell"))
        )
        .filter(centre_distance - radius_sum <= link_distance)
        .select(
            *(col(name).dropFields("centre").alias(name) for name in ("one", "other")),
            (centre_distance + radius_sum <= link_distance).alias("all_linked"),
        )
    )


def _symmetrize_pairs(pairs: DataFrame, is_self_pair: Column) -> DataFrame:
    return pairs.select("one", "other").union(
        pairs.filter(~is_self_pair).select("other", "one")
    )


def _summarize_fully_linked_cells(
    points: DataFrame, linked_pairs: DataFrame
) -> DataFrame:
    """Compute link counts and connecting edges for fully linked cell pairs, without comparing any vectors."""
    is_self_pair = col("one.cell") == col("other.cell")
    cell_links = (
        _symmetrize_pairs(linked_pairs, is_self_pair)
        .groupBy(col("one.cell").alias("cell"))
        .agg(
            F.sum(col("other.size") - is_self_pair.cast("long")).alias("n_links"),
            F.min("one.first_id").alias("partner"),
        )
    )
    members = lookup_join(
        points.select("cell", "vec_id"), cell_links, "cell", spread_by="vec_id"
    )
    cross_cell_edges = linked_pairs.select("one.first_id", lit(0), "other.first_id")
    return members.select("vec_id", "n_links", "partner").union(cross_cell_edges)


def _assign_tiles(pairs: DataFrame, cells: DataFrame, block_size: int) -> DataFrame:
    """Assign each cell pair to a tile, identified by the ``low`` and ``high`` block ids of its two cells.

    Cells with the same minimum neighbour id are close together, so they are grouped into blocks of about
    ``block_size`` vectors.
    """
    neighbours = _symmetrize_pairs(pairs, col("one") == col("other")).groupBy(
        col("one").alias("cell")
    )
    with_anchors = cells.join(neighbours.agg(F.min("other").alias("anchor")), "cell")
    running_totals = with_running_total(
        with_anchors,
        "filled",
        col("size"),
        ["anchor"],
        shiftright("cell", 56),
        ["cell"],
        cells,
    )
    block_id = xxhash64("anchor", floor((col("filled") - col("size")) / block_size))
    for side in ("one", "other"):
        pairs = pairs.join(
            running_totals.select(
                col("cell").alias(side), block_id.alias(f"{side}_block")
            ),
            side,
        )
    block_cols = ("one_block", "other_block")
    return pairs.select(
        "one",
        "other",
        least(*block_cols).alias("low"),
        greatest(*block_cols).alias("high"),
    )


def _traversed(points: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Compute link counts and connecting edges for the pairs from :func:`_assign_tiles`, with a cover tree per cell."""
    depth = depth_for_threshold(threshold)

    def traverse_tile(tile: pa.Table, cell_pairs: pa.Table) -> pa.Table:
        tile = tile.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        ids = tile["vec_id"].to_numpy()
        cell_ids = tile["cell"].to_numpy()
        vectors = _to_vector_matrix(tile)
        cell_offsets = [*np.flatnonzero(run_start_mask(cell_ids)), len(ids)]
        trees = {
            cell_ids[start]: (start, CoverTree(vectors[start:end], depth))
            for start, end in pairwise(cell_offsets)
        }
        n_links = np.zeros(len(ids), np.int64)
        forest = np.empty((2, 0), np.int64)
        for pair in cell_pairs.select(["one", "other"]).to_pylist():
            (start, tree), (other_start, other_tree) = (
                trees[cell_id] for cell_id in sorted(pair.values())
            )
            links = np.stack(find_similar_pairs(tree, other_tree, threshold)) + [
                [start],
                [other_start],
            ]
            links = links[:, (links[0] < links[1]) & (ids[links[0]] != ids[links[1]])]
            n_links += np.bincount(links.ravel(), minlength=len(ids))
            forest = np.stack(
                spanning_forest_edges(*np.hstack([forest, links]), len(ids))
            )
        root_ids = ids.copy()
        root_ids[forest[0]] = ids[forest[1]]
        return pa.table(
            {"vec_id": ids, "n_links": n_links, "partner": root_ids}
        ).filter(n_links > 0)

    tile_cells = (
        pairs.select("low", "high", explode(array("one", "other")))
        .distinct()
        .toDF("row", "column", "cell")
    )
    tiles = repartition_by_keys(
        points.select("cell", "vec_id", "vector").join(tile_cells, "cell"),
        "row",
        "column",
    )
    return (
        tiles.groupBy("row", "column")
        .cogroup(pairs.groupBy("low", "high"))
        .applyInArrow(traverse_tile, MATCHES_SCHEMA)
    )
