"""Shared streaming utilities: file sources, checkpointing and idempotent sinks.

Each job stores its checkpoint and tables in one folder. With ``interval=None``, it processes all available data
and stops; with a trigger interval such as ``"1 minute"``, it keeps running.

No job sets a watermark, because forum rows can arrive months late and must not be dropped. State is stored in
RocksDB, so it is limited by executor disk space rather than memory.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from askedbefore.execution import cached
from askedbefore.sources import files
from askedbefore.sources.forum import SCHEMAS, find_table
from askedbefore.sources.tables import Manifest, Table

MAX_BYTES_PER_BATCH = 64 * 2**30

# Defaults applied to each query at startup, unless already set on the session.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    job_folder: str | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first, in micro-batches of bounded size.

    For a :class:`Table`, only currently committed parts are read; later appends are picked up when the job
    restarts. A stream cannot retract rows, so this raises ``ValueError`` if the table has uncompacted upserts or
    was rewritten since the job in ``job_folder`` last read it.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    reader = spark.readStream.options(**rate_limit)
    table = Table(spark, find_table(spark, data_dir, name))
    if table.was_started():
        manifest = table.manifest()
        _validate_append_only(
            table, manifest, job_folder and files.join(job_folder, "inputs", name)
        )
        return reader.schema(StructType.fromJson(manifest.schema)).parquet(
            _build_glob(table.folder, manifest.parts)
        )
    folder, _, base_name = table.folder.rpartition("/")
    # The file source requires a folder or a glob, so wrap a single file in a glob.
    path = (
        _build_glob(folder, [base_name])
        if files.is_file(spark, table.folder)
        else table.folder
    )
    return reader.schema(SCHEMAS[name]).parquet(path)


def _build_glob(folder: str, names: Sequence[str]) -> str:
    return files.join(folder, "{" + ",".join(names) + "}")


def _validate_append_only(
    table: Table, manifest: Manifest, log_folder: str | None
) -> None:
    """Validate that the table is committed and append-only, and record the parts to be read in ``log_folder``."""
    if not manifest.parts:
        raise FileNotFoundError(f"{table.folder} holds no finished table.")
    if manifest.key and len(manifest.parts) > 1:
        raise ValueError(
            f"{table.folder} has updated rows, which a stream cannot follow; export it first."
        )
    if log_folder is None:
        return
    latest_log_path = files.find_last_glob_match(
        table.spark, files.join(log_folder, "parts-*.json")
    )
    previous_parts = (
        json.loads(files.read_text(table.spark, latest_log_path))
        if latest_log_path
        else []
    )
    if not set(previous_parts) <= set(manifest.parts):
        raise ValueError(
            f"{table.folder} was rewritten since this job read it; start the job in a new folder."
        )
    if previous_parts != list(manifest.parts):
        path = files.join(log_folder, f"parts-{manifest.version:08d}.json")
        files.publish_text(
            table.spark,
            files.join(log_folder, uuid.uuid4().hex),
            path,
            json.dumps(manifest.parts),
        )


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start ``writer`` from the checkpoint in ``folder``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = dict(STATE_STORE_CONFIG)
    if spark.sparkContext._jsc.isLocal():
        # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            return (
                writer.option("checkpointLocation", files.join(folder, "checkpoint"))
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handle`` with each micro-batch's new or updated rows. The last batch may be replayed on restart."""
    return start(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(handle),
        folder,
        interval,
    )


@contextmanager
def whole_batch(batch: DataFrame) -> Iterator[None]:
    """Cache and materialize a batch so its stateful operators run once in full, despite repeated or partial reads."""
    with cached(batch):
        batch.count()
        yield


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: Table,
    key: Sequence[str],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``. Batches contain totals, not deltas, so replays are idempotent."""
    return for_each_batch(
        aggregated_df, lambda batch, _: table.upsert(batch, key), folder, interval
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the latest commit to ``table`` came from ``batch_id``, which indicates a replay."""
    return table.properties().get("batch_id") == batch_id


def append_batch_idempotently(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch's rows unless the batch has already been committed to ``table``."""
    if not is_batch_committed(table, batch_id):
        table.append(rows, batch_id=batch_id)
    else:
        # A replayed batch must still be evaluated so that its stateful operators commit their state.
        rows.write.format("noop").mode("append").save()
