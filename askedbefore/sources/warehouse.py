"""A file-based warehouse of named tables, each with a quarantine table for rejected records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from askedbefore.execution import map_concurrently
from askedbefore.sources import files
from askedbefore.sources.forum import FORUM_TABLES, Forum, find_table, with_parsed_date
from askedbefore.sources.jdbc import jdbc_sink
from askedbefore.sources.tables import Table

DEFAULT_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str, rows_per_file: int = 0) -> Table:
        """Return a handle to table ``name``, which may not exist yet."""
        folder = find_table(self.spark, self.folder, files.validate_folder_name(name))
        return Table(self.spark, folder, rows_per_file=rows_per_file)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for ``name``, with columns ``file_name, position, record, reason``."""
        return Table(
            self.spark,
            files.join(self.folder, "quarantine", files.validate_folder_name(name)),
        )

    def forum(self) -> Forum:
        """Read the current snapshots of the four forum tables."""
        return Forum(*(self.table(name).read() for name in FORUM_TABLES))

    def seed(self, tables: Mapping[str, DataFrame]) -> Warehouse:
        """Seed the warehouse from staged tables, parsing their dates. Existing tables are skipped."""
        missing = [name for name in tables if not self.table(name).exists()]
        map_concurrently(
            self.spark,
            lambda name: self.table(name).replace(with_parsed_date(tables[name])),
            missing,
        )
        return self


def write_warehouse_table(
    df: DataFrame, target: str, table_name: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> None:
    """Create or replace ``table_name`` with ``df``. ``target`` is a warehouse folder or a JDBC URL.

    ``batch_size`` is the maximum number of rows per file or per JDBC insert batch.
    """
    if target.startswith("jdbc:"):
        jdbc_sink(df, target, table_name, batch_size)
    else:
        Warehouse(df.sparkSession, target).table(
            table_name, rows_per_file=batch_size
        ).replace(df)
