"""Near-duplicate document clustering with MinHash LSH, without enumerating the pairs within a group.

1. Collapse documents with identical shingle sets into one representative.
2. Compare each document with one of its bucket leaders. This resolves groups of any size in linear time.
3. In buckets that still contain several groups, compare signatures in tiles of bounded size. Only cross-group pairs
   are considered, which skips edges that are already implied without missing any others.
4. Join the remaining candidates to their texts and emit one edge per group merge in each tile.

Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

from askedbefore.execution import materialize
from askedbefore.llm.arrays import expand_runs
from askedbefore.llm.components import connected_components
from askedbefore.llm.minhash import MinHash
from askedbefore.llm.tasks import (
    filter_by_ids,
    map_groups,
    binary_to_matrix,
    ensure_min_partitions,
    utf8_bytes,
)
from askedbefore.operators.skew import lookup_join

TILE_SIDE = 512
PAIRS_PER_STEP = 16_384

TILE_KEY = ["bucket", "row", "column"]


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each row.

    Words are split on whitespace, with A-Z lowercased. Text shorter than a shingle counts as one shingle. Null or
    blank text has no shingles and never matches. Rows that share an id are treated as one document, which can match
    on any of its texts. Rows with a null id never match, get a null component and are kept.
    """
    sketched = ensure_min_partitions(docs).select(
        col("doc_id").cast("long"), minhash.sketch("text").alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    eligible = sketches.filter((col("n_shingles") > 0) & isnotnull("doc_id"))
    agg_exprs = (F.min("doc_id").alias("doc_id"), first("signature").alias("signature"))
    representatives = materialize(
        eligible.groupBy("digest").agg(*agg_exprs, count("*").alias("copies"))
    )
    duplicated = representatives.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("other_id")
    )
    exact_edges = lookup_join(
        eligible.select("doc_id", "digest"), duplicated, "digest", spread_by="doc_id"
    ).drop("digest")

    signatures = representatives.select("doc_id", "signature")
    members = _get_shared_bucket_members(signatures, minhash)
    texts = materialize(filter_by_ids(docs.select("doc_id", "text"), members, "semi"))
    groups = connected_components(
        _verify_pairs(
            _find_nearest_leaders(members, signatures, minhash), texts, minhash
        )
    )
    cross_edges = _find_cross_group_edges(
        _find_cross_group_candidates(members, groups, signatures, minhash, tile_side),
        texts,
        minhash,
    )
    roots = connected_components(
        groups.union(cross_edges).union(exact_edges)
    ).withColumnRenamed("node", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(roots, "doc_id", "left")
        .withColumns(
            {"component_id": coalesce("root", "doc_id"), "kept": isnull("root")}
        )
        .drop("root")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each group, and deduplicate rows on ``doc_id`` and ``text``."""
    groups = materialize(group_near_duplicates(docs, minhash))
    deduped = filter_by_ids(docs, groups.filter(~col("kept")), "anti").select(
        *(docs[f"`{c}`"] for c in docs.columns)
    )
    has_duplicate_ids = (
        groups.groupBy("doc_id").count().filter(col("count") > 1).count() > 0
    )
    return deduped.dropDuplicates(["doc_id", "text"]) if has_duplicate_ids else deduped


def _get_shared_bucket_members(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket``, ``band``, ``doc_id`` and ``leader`` (the smallest id) for buckets with multiple documents."""
    banded = signatures.select(
        "doc_id", posexplode_outer(minhash.buckets("signature")).alias("band", "bucket")
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(bucket_stats.filter(col("size") > 1))
    sizes = shared_buckets.select("bucket", col("size").alias("count"))
    return materialize(
        lookup_join(
            banded,
            shared_buckets.drop("size"),
            "bucket",
            spread_by="doc_id",
            key_counts=sizes,
        )
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Look up the second column of ``values`` by ``doc_id`` and ``other_id``, adding it as ``own`` and ``other``."""
    joined = lookup_join(
        pairs, values.toDF("doc_id", "own"), "doc_id", spread_by="other_id"
    )
    return lookup_join(
        joined,
        values.toDF("other_id", "other"),
        "other_id",
        spread_by="doc_id",
        keys_like=pairs,
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    return (
        _join_pair_values(materialize(pairs), texts)
        .filter(minhash.are_similar("own", "other"))
        .select("doc_id", "other_id")
    )


def _find_nearest_leaders(
    members: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair each document with its most similar bucket leader, provided the pair passes the signature check."""
    pairs = members.filter(col("doc_id") != col("leader")).select(
        "doc_id", col("leader").alias("other_id")
    )
    return (
        _join_pair_values(materialize(pairs.distinct()), signatures)
        .select(
            "doc_id", "other_id", minhash.agreement("own", "other").alias("agreement")
        )
        .filter(col("agreement") >= minhash.least_agreement)
        .groupBy("doc_id")
        .agg(F.min(struct(-col("agreement"), "other_id"))["other_id"].alias("other_id"))
    )


def _find_cross_group_candidates(
    members: DataFrame,
    groups: DataFrame,
    signatures: DataFrame,
    minhash: MinHash,
    tile_side: int,
) -> DataFrame:
    """Return the :func:`_assign_tiles` rows paired by :func:`_iter_candidate_pairs`, with their ``signature``."""

    def filter_candidates(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        is_candidate = np.zeros(len(table), bool)
        for pairs in _iter_candidate_pairs(table, bounds, minhash):
            is_candidate[pairs] = True
        return table.filter(is_candidate)

    with_roots = members.join(groups.toDF("doc_id", "root"), "doc_id", "left")
    tiled = _assign_tiles(
        materialize(with_roots.withColumn("group", coalesce("root", "doc_id"))),
        tile_side,
    )
    with_signatures = tiled.join(signatures, "doc_id")
    return map_groups(
        with_signatures,
        TILE_KEY,
        ["block"],
        filter_candidates,
        with_signatures.schema.simpleString(),
    )


def _find_cross_group_edges(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between groups, skipping pairs whose groups have already merged within the tile."""

    def iter_tile_edges(tile: pa.Table) -> Iterator[tuple[int, int]]:
        group_ids = tile["group"].to_numpy().copy()
        sets = [minhash.shingle_sets([text.as_py()])[0] for text in tile["text"]]
        for pairs in _iter_candidate_pairs(tile, np.array([0, len(tile)]), minhash):
            for left, right in pairs.T.tolist():
                if group_ids[left] != group_ids[right] and minhash.overlap_suffices(
                    sets[left], sets[right]
                ):
                    yield group_ids[left], group_ids[right]
                    group_ids[group_ids == group_ids[right]] = group_ids[left]

    def verify_tiles(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        edges = [
            edge
            for start, end in pairwise(bounds)
            for edge in iter_tile_edges(table[start:end])
        ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other_id"]
        )

    with_texts = candidates.join(texts.withColumn("text", utf8_bytes()), "doc_id")
    return map_groups(
        with_texts, TILE_KEY, ["block"], verify_tiles, "doc_id long, other_id long"
    ).distinct()


def _iter_candidate_pairs(
    table: pa.Table, bounds: np.ndarray, minhash: MinHash
) -> Iterator[np.ndarray]:
    """Yield batches of same-tile, cross-group index pairs that pass the signature check and share no earlier band."""
    group, band, block, row, column = (
        table[name].to_numpy() for name in ("group", "band", "block", "row", "column")
    )
    signatures = binary_to_matrix(table["signature"], np.uint16)
    tile, _ = expand_runs(np.diff(bounds))
    # Rows are sorted by block. Pair each with later rows in diagonal tiles, otherwise with the whole second block.
    second_block_start = bounds[:-1] + np.bincount(
        tile[block == row], minlength=len(bounds) - 1
    )
    right_start = np.where(
        row == column, np.arange(len(table)) + 1, second_block_start[tile]
    )
    pair_counts = np.where(block == row, bounds[tile + 1] - right_start, 0)
    split_points = np.flatnonzero(np.diff(np.cumsum(pair_counts) // PAIRS_PER_STEP)) + 1
    for batch in np.split(np.arange(len(table)), split_points):
        positions, offsets = expand_runs(pair_counts[batch])
        pairs = np.stack([batch[positions], right_start[batch[positions]] + offsets])
        pairs = pairs[:, group[pairs[0]] != group[pairs[1]]]
        matches = signatures[pairs[0]] == signatures[pairs[1]]
        is_candidate = matches.sum(axis=1, dtype=np.uint16) >= minhash.least_agreement
        first_band = (
            matches[is_candidate]
            .reshape(-1, minhash.bands, minhash.rows)
            .all(axis=2)
            .argmax(axis=1)
        )
        yield pairs[:, is_candidate][:, first_band == band[pairs[0, is_candidate]]]


def _assign_tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Replicate members of multi-group buckets to their tiles. Each tile pairs a ``row`` and a ``column`` block.

    The largest group in a bucket is assigned the last blocks, which are never paired with each other.
    """
    group_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group")).alias("largest"), F.sum("count").alias("size")
    )
    multi_group_buckets = bucket_stats.filter(
        col("largest.count") < col("size")
    ).select(
        "bucket",
        col("largest.group").alias("largest"),
        ceil((col("size") - col("largest.count")) / tile_side).alias("outer"),
        ceil(col("largest.count") / tile_side).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    id_hash = xxhash64("doc_id")
    in_largest_group = col("group") == col("largest")
    block = when(in_largest_group, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest_group, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        lookup_join(members, multi_group_buckets, "bucket", spread_by="doc_id")
        .select(
            "bucket",
            "band",
            "doc_id",
            "group",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {"row": least("block", "partner"), "column": greatest("block", "partner")}
        )
        .drop("partner")
    )
