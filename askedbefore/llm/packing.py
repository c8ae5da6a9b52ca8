"""Bin-pack document chunks into training sequences, using local search to reduce the sequence count."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from askedbefore.execution import materialize, repartition_by_keys
from askedbefore.llm.bins import pack_sizes
from askedbefore.llm.tasks import temp_column_name
from askedbefore.llm.token_ids import SEQUENCE_TOKENS

PIECES_PER_GROUP = 50_000

PLACEMENT_SCHEMA = (
    "row long, length long, sequence_id long, offset long, is_full boolean"
)


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` based on its ``length``. Offsets are contiguous from 0.

    Chunks are hash-partitioned into groups of about ``pieces_per_group``. Each group is packed by best fit and refined
    with swaps. Chunks in underfilled sequences are then repartitioned and repacked, so leftovers from one group can
    fill gaps in another. The second packing is used only if it needs fewer sequences. The search operates only on row
    ids and lengths.

    Every row is placed exactly once, including duplicates. Chunks with a null or non-positive length get a null
    placement. Raises ``ValueError`` if a chunk is longer than ``capacity``.
    """
    id_col = temp_column_name()
    indexed = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    sizes = indexed.select(col(id_col).alias("row"), col("length").cast("long")).filter(
        col("length") > 0
    )
    n_chunks, max_length = sizes.agg(count("*"), F.max("length")).first()
    if n_chunks and max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a sequence of {capacity}."
        )

    placements = _pack_in_groups(sizes, n_chunks // pieces_per_group + 1, capacity)
    underfilled = placements.filter(~col("is_full"))
    sequence_count = count_if(col("offset") == 0)
    n_to_repack, n_underfilled_sequences = underfilled.agg(
        count("*"), sequence_count
    ).first()
    repacked = _pack_in_groups(
        underfilled.select("row", "length"),
        n_to_repack // pieces_per_group + 1,
        capacity,
    )
    if repacked.agg(sequence_count).first()[0] < n_underfilled_sequences:
        placements = placements.filter("is_full").unionByName(repacked)
    return indexed.join(
        placements.select(col("row").alias(id_col), "sequence_id", "offset"),
        id_col,
        "left",
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: token ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _pack_in_groups(sizes: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    """Hash chunks into groups and pack each group. A sequence's id is the row id of its first chunk."""

    def pack_group(group: pa.Table) -> pa.Table:
        row_ids = group["row"].to_pylist()
        lengths = group["length"].to_pylist()
        row_ids_by_length = defaultdict(list)
        for row_id, length in sorted(zip(row_ids, lengths)):
            row_ids_by_length[length].append(row_id)
        placements = []
        for chunk_lengths in pack_sizes(lengths, capacity):
            sequence_id = row_ids_by_length[chunk_lengths[0]][-1]
            offset = 0
            is_full = sum(chunk_lengths) == capacity
            for length in chunk_lengths:
                placements.append(
                    (
                        row_ids_by_length[length].pop(),
                        length,
                        sequence_id,
                        offset,
                        is_full,
                    )
                )
                offset += length
        *int_columns, full_flags = np.array(placements, np.int64).T
        return pa.table(
            [*int_columns, full_flags == 1],
            ["row", "length", "sequence_id", "offset", "is_full"],
        )

    bucketed = sizes.withColumn(
        "group", pmod(xxhash64("row", lit(n_groups)), lit(n_groups))
    )
    return materialize(
        repartition_by_keys(bucketed, "group")
        .groupBy("group")
        .applyInArrow(pack_group, PLACEMENT_SCHEMA)
    )
