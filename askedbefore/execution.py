"""Spark execution helpers: scratch directories, lineage truncation, size checks and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askedbefore.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

# Track each materialized DataFrame's scratch directory, and the intermediates of the active ``materialize_with_cleanup``.
_SCRATCH_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_INTERMEDIATE_DFS: ContextVar[list[DataFrame]] = ContextVar("intermediate")


def new_scratch_dir(spark: SparkSession) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which is removed when the application ends."""
    scratch_dir = files.join(
        _get_checkpoint_dir(spark), f"askedbefore-{uuid.uuid4().hex}"
    )
    file_system, path = files.resolve(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="askedbefore-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in a shared scratch directory and read it back.

    This truncates lineage. The result survives executor loss, supports column pruning, and has accurate size
    statistics, so the planner can decide whether to broadcast it.
    """
    scratch_dir = new_scratch_dir(df.sparkSession)
    df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(scratch_dir)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(scratch_dir)
    _SCRATCH_DIRS[materialized_df] = scratch_dir
    _INTERMEDIATE_DFS.get([]).append(materialized_df)
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the scratch directory of a :func:`materialize` result, which must not be read afterwards.

    This is a no-op for any other DataFrame.
    """
    if scratch_dir := _SCRATCH_DIRS.pop(df, None):
        file_system, path = files.resolve(df.sparkSession, scratch_dir)
        file_system.delete(path, True)


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then release the intermediate DataFrames it materialized."""
    intermediate_dfs: list[DataFrame] = []
    token = _INTERMEDIATE_DFS.set(intermediate_dfs)
    try:
        df = build_df()
    finally:
        _INTERMEDIATE_DFS.reset(token)
    materialized_df = materialize(df)
    for intermediate_df in intermediate_dfs:
        release(intermediate_df)
    return materialized_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the planner's size estimate for ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def repartition_if_small(
    df: DataFrame, size_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; large inputs have enough splits."""
    if not is_broadcastable(df if size_like is None else size_like):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "id")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before work that is expensive relative to its input size."""
    spark = df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_broadcastable(df):
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.repartition(num_partitions, *keys)


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, such as the tags or thresholds that a report must always include."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def iter_concurrent_results(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> Iterator[Result]:
    """Yield the results of ``jobs`` in submission order, bounding the number of running jobs and buffered results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = deque()
        for job in jobs:
            futures.append(pool.submit(inheritable_thread_target(spark)(job)))
            if len(futures) > MAX_CONCURRENT_JOBS:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run zero-argument ``jobs`` with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
