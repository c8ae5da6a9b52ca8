"""Parquet directories that are bucketed and sorted by a join key, so joins on that key avoid a shuffle.

Spark stores bucketing metadata in its catalog. These functions register the directory temporarily as an external
table, so later jobs need only the path. Other readers can treat it as plain Parquet.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from askedbefore.sources import files

LAYOUT_FILE = "_buckets.json"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write the DataFrame to a new directory with one sorted file per bucket."""
    spark = df.sparkSession
    if files.is_file_or_nonempty_dir(spark, path):
        raise FileExistsError(f"{path} already holds output.")
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.repartition(buckets, key)
            .write.format("parquet")
            .bucketBy(buckets, key)
            .sortBy(key)
        )
        writer.option("path", files.qualify_path(spark, path)).saveAsTable(table_name)
    layout = json.dumps(
        {"schema": df.schema.toNullable().toDDL(), "key": key, "buckets": buckets}
    )
    files.publish_text(
        spark, files.join(path, "_buckets.draft"), files.join(path, LAYOUT_FILE), layout
    )


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_bucketed` has finished writing this directory."""
    return files.exists(spark, files.join(path, LAYOUT_FILE))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory written by :func:`write_bucketed` in this job or an earlier one."""
    layout = json.loads(files.read_text(spark, files.join(path, LAYOUT_FILE)))
    schema = layout["schema"]
    key = layout["key"]
    buckets = layout["buckets"]
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table does not delete its files."""
    table_name = f"askedbefore_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
