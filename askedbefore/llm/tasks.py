"""Helpers for vectorized text processing in Spark tasks with bounded memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    lit,
    struct,
    xxhash64,
)

from askedbefore.execution import estimate_size_bytes, materialize, repartition_by_keys
from askedbefore.llm.arrays import sizes_to_offsets, run_start_mask

Built = TypeVar("Built")

SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048
NARROW_BYTES_PER_CORE = 4 << 20
MAX_BROADCAST_IDS = 4_000_000


def utf8_bytes(text_col: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text_col, lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield consecutive (row slice, texts) batches of about ``slice_bytes`` each, without splitting any text."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), SLICE_BYTES // SLICE_ROWS)
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // slice_bytes)
    ).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield slice(start, end), texts[start:end].to_pylist()


def map_text_batches(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text_col: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to batches of UTF-8 texts in an Arrow UDF, producing one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for _, batch in iter_text_slices(texts, slice_bytes)]
        )

    # The UDF is deterministic; asNondeterministic only stops the optimizer from duplicating the call into filters.
    return arrow_udf(apply, result_type).asNondeterministic()(utf8_bytes(text_col))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups. Intended for groups that are bounded in size and mostly small.

    ``func`` receives rows sorted by the integer ``keys`` and then by ``order_by``, along with the group offsets.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending_batches, batch])
            group_starts = np.flatnonzero(
                np.any([run_start_mask(rows[key].to_numpy()) for key in keys], axis=0)
            )
            if len(group_starts) > 1:
                yield from func(rows[: group_starts[-1]], group_starts).to_batches()
            pending_batches = rows[group_starts[-1] :].to_batches()
        if pending_batches:
            rows = pa.Table.from_batches(pending_batches)
            yield from func(rows, np.array([0, len(rows)])).to_batches()

    return (
        repartition_by_keys(df, *keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(apply, schema)
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, parent_indices: np.ndarray, num_lists: int) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def binary_to_matrix(rows: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Decode one or more equal-length binary values into the rows of a matrix."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that tasks call to obtain ``factory(*args)``.

    ``args`` must be plain data of bounded size. Each Python worker builds the instance once and reuses it across
    tasks, along with anything the instance has cached.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a split. Tiny and large inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if SLICE_BYTES < estimate_size_bytes(df) < cores * NARROW_BYTES_PER_CORE
        else df
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``. Counts the ids first and broadcasts a small set to avoid shuffling text."""
    ids = materialize(ids.select("doc_id").distinct())
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def sample_texts(
    docs: DataFrame, candidates: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` of the ``candidates`` that exist in ``docs`` and add their ``text``.

    Rows are sampled by a hash of ``doc_id``, so the sample does not depend on partitioning. Duplicate ids are
    reduced to one row, keeping the maximum candidate row and the maximum text.
    """
    eligible = candidates.join(docs.select("doc_id"), "doc_id", "semi")
    # Prefilter on the hash to about twice the sample size, so that few rows reach the single top-N task.
    sample_hash = xxhash64("doc_id", lit(seed))
    fraction = (2 * max_rows + 1000) / max(
        eligible.agg(approx_count_distinct("doc_id")).first()[0], 1
    )
    prefiltered = eligible.filter(sample_hash / 2.0**64 + 0.5 <= fraction).groupBy(
        "doc_id"
    )
    deduplicated = prefiltered.agg(
        F.max(struct(*candidates.columns)).alias("row")
    ).select("row.*")
    sampled = deduplicated.orderBy(sample_hash, "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        texts.repartition(cores, "doc_id")
        .groupBy(*candidates.columns)
        .agg(F.max("text").alias("text"))
    )
