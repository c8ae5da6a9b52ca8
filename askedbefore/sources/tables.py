"""Versioned Parquet tables with atomic commits.

Each write creates a new subfolder (a *part*), then commits a versioned manifest listing the parts that make up
the table. Readers use the latest manifest. As a result, a failed job leaves the previous version intact,
a table can be rebuilt from itself, and no files are ever overwritten or deleted.
"""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split_part, substring_index
from pyspark.sql.types import StructType

from askedbefore.execution import create_local_df
from askedbefore.sources import files
from askedbefore.sources.buckets import is_bucketed, read_bucketed

PARTS_PER_MERGE = 16


def create_isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df`` that uses its own staging folder.

    By default, all writes to a path share a staging folder, so an append would also commit any files left
    there by a killed write.
    """
    return df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    by: Sequence[str] = ("tag",),
    mode: str = "errorifexists",
    rows_per_file: int = 0,
) -> None:
    """Write plain Parquet partitioned on the ``by`` columns; ``rows_per_file=0`` means no limit."""
    create_isolated_writer(df).mode(mode).partitionBy(*by).option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def read_parquet(
    spark: SparkSession, path: str, tag: str | None = None, schema: str | None = None
) -> DataFrame:
    """Read a :class:`Table` or a plain Parquet dataset, optionally filtered by ``tag`` with partition pruning.

    Tables store their own schema. For plain Parquet, pass ``schema`` to avoid a schema inference job.
    """
    table = Table(spark, path)
    if table.was_started():
        df = table.read()
    elif is_bucketed(spark, path):
        df = read_bucketed(spark, path)
    else:
        df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df if tag is None else df.filter(col("tag") == tag)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one committed table version. Version 0 means the table has no commits."""

    version: int = 0
    parts: Sequence[str] = ()
    key: Sequence[str] = ()
    schema: dict = field(default_factory=dict)
    properties: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned table in ``folder``. Extra keyword arguments to a write are committed as table properties."""

    spark: SparkSession
    folder: str
    partition_by: Sequence[str] = ()
    rows_per_file: int = 0

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for ``version``, defaulting to the latest."""
        version_pattern = "*" if version is None else f"{version:08d}"
        path = files.find_last_glob_match(
            self.spark, files.join(self.folder, f"_manifest-{version_pattern}.json")
        )
        return (
            Manifest(**json.loads(files.read_text(self.spark, path)))
            if path
            else Manifest()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.manifest().version > 0

    def was_started(self) -> bool:
        """Return whether any write has started, even if it was never committed."""
        return (
            files.find_last_glob_match(
                self.spark, files.join(self.folder, "part-????????-????????")
            )
            is not None
        )

    def properties(self) -> dict:
        """Return the properties of the latest commit, such as the inputs the table was built from."""
        return self.manifest().properties

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """Read the snapshot for ``manifest``, defaulting to the latest. Later writes don't affect the result."""
        manifest = manifest or self.manifest()
        if not manifest.parts:
            raise FileNotFoundError(f"{self.folder} holds no finished table.")
        schema = StructType.fromJson(manifest.schema)

        def read_parts(*parts: str) -> DataFrame:
            paths = [files.join(self.folder, part) for part in parts]
            return self.spark.read.schema(schema).parquet(*paths)

        base, *updates = manifest.parts
        if manifest.key and updates:
            base_df = read_parts(base).withColumns(self._added_since(base, schema))
            return _apply_upserts(
                base_df, read_parts(*updates), list(manifest.key), len(updates) == 1
            ).select(schema.names)
        return read_parts(base, *updates).select(schema.names)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else create_local_df(self.spark, [], schema)

    def create(self, df: DataFrame, **properties) -> Table:
        """Create the table, failing if the folder contains output other than an uncommitted write."""
        if self.exists() or (
            files.is_file_or_nonempty_dir(self.spark, self.folder)
            and not self.was_started()
        ):
            raise FileExistsError(f"{self.folder} already holds output.")
        return self.replace(df, **properties)

    def replace(self, df: DataFrame, **properties) -> Table:
        """Replace the table's contents with ``df``."""
        return self._publish(df, Manifest(self.manifest().version), properties)

    def append(self, df: DataFrame, **properties) -> Table:
        """Append ``df`` to the table, with tiered compaction.

        Every 16th write compacts the previous 15 parts, every 256th also the 15 larger parts before those, and so on.
        This keeps the table at a few dozen parts even after years of streaming appends.
        """
        manifest = self.manifest()
        if manifest.key:
            raise ValueError("A table that has taken upserts cannot be appended to.")
        num_to_compact = 0
        num_writes = manifest.version + 1
        while num_writes % PARTS_PER_MERGE == 0:
            num_to_compact = num_to_compact + PARTS_PER_MERGE - 1
            num_writes = num_writes // PARTS_PER_MERGE
        if num_to_compact:
            df = self.read(
                replace(manifest, parts=manifest.parts[-num_to_compact:])
            ).unionByName(df)
            manifest = replace(manifest, parts=manifest.parts[:-num_to_compact])
        return self._publish(df, manifest, properties)

    def upsert(self, df: DataFrame, key: Sequence[str], **properties) -> Table:
        """Upsert ``df``, replacing all existing rows with the same non-null ``key`` and inserting unmatched rows.

        Uses merge-on-read, so only ``df`` is written. After :data:`PARTS_PER_MERGE` update parts accumulate,
        the table is compacted into a single part.
        """
        manifest = self.manifest()
        if len(manifest.parts) > 1 and list(manifest.key) != list(key):
            raise ValueError(
                f"The parts of {self.folder} were not written by the key {list(key)}."
            )
        self._publish(df, replace(manifest, key=key), properties)
        return (
            self.replace(self.read(), **properties)
            if len(manifest.parts) >= PARTS_PER_MERGE
            else self
        )

    def _added_since(self, part: str, schema: StructType) -> dict[str, Column]:
        """Map columns missing from ``part`` to null literals, so value filters on them can skip its files."""
        part_schema = self.manifest(int(part.split("-")[1])).schema
        part_columns = (
            StructType.fromJson(part_schema) if part_schema else schema
        ).names
        return {
            column.name: lit(None).cast(column.dataType)
            for column in schema
            if column.name not in part_columns
        }

    def _check_addition(self, df: DataFrame, table_schema: StructType) -> None:
        """Validate that the table is unpartitioned and ``df`` preserves its columns and types.

        New columns are allowed and read as null for existing rows.
        """
        if self.partition_by:
            raise ValueError("A partitioned table can only be replaced.")
        mismatched = [
            column.name
            for column in table_schema
            if (column.name, column.dataType.simpleString()) not in df.dtypes
        ]
        if mismatched:
            raise ValueError(
                f"The new rows lack or retype columns of {self.folder}: {', '.join(mismatched)}."
            )

    def _publish(self, df: DataFrame, kept: Manifest, properties: dict) -> Table:
        if kept.parts:
            self._check_addition(df, StructType.fromJson(kept.schema))
        version = kept.version + 1
        part = f"part-{version:08d}-{uuid.uuid4().hex[:8]}"
        write_partitioned_parquet(
            df,
            files.join(self.folder, part),
            self.partition_by,
            rows_per_file=self.rows_per_file,
        )
        manifest = Manifest(
            version, [*kept.parts, part], kept.key, df.schema.jsonValue(), properties
        )
        files.publish_text(
            self.spark,
            files.join(self.folder, part, "_draft.json"),
            files.join(self.folder, f"_manifest-{version:08d}.json"),
            json.dumps(asdict(manifest)),
        )
        return self


def _apply_upserts(
    base_df: DataFrame, updates_df: DataFrame, key: list[str], is_single_update: bool
) -> DataFrame:
    """Return each key's rows from the latest part that contains that key."""
    unchanged_df = base_df.join(updates_df.select(key).distinct(), key, "anti")
    if is_single_update:
        return unchanged_df.unionByName(updates_df)
    relative_path = substring_index("_metadata.file_path", "/", -2)
    versioned_df = updates_df.withColumn(
        "_version", split_part(relative_path, lit("-"), lit(2)).cast("int")
    )
    latest_versions = versioned_df.groupBy(*key).agg(
        F.max("_version").alias("_version")
    )
    return unchanged_df.unionByName(
        versioned_df.join(latest_versions, [*key, "_version"], "semi").drop("_version")
    )
