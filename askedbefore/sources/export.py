"""Read raw forum exports: CSV files of questions, answers and tags, and XML dumps of post links."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from askedbefore.operators.skew import first_per_group
from askedbefore.sources import csv_files, files, xml_dumps
from askedbefore.sources.forum import read_table, table_path
from askedbefore.sources.records import select_valid_records

# Maps each export table to its target forum table.
EXPORT_TABLES = {
    "questions": "questions",
    "answers": "answers",
    "tags": "question_tags",
    "postlinks": "post_links",
}
LINK_DUMP = "postlinks"
DATE_FIELD = "CreationDate"


@dataclass(frozen=True)
class RawExport:
    """A raw forum export, read one table at a time.

    ``raw`` returns a table's CSV records or XML lines. ``export_id`` is recorded on every output built from
    the export, so a restarted job can distinguish its own completed outputs from those of an earlier export.
    """

    export_id: str
    raw: Callable[[str], DataFrame]

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> RawExport:
        """Create an export backed by the ``csv_files`` and ``xml_lines`` tables, each read only when needed."""

        def read_raw(table_name: str) -> DataFrame:
            if table_name == LINK_DUMP:
                return filter_dump_lines(
                    read_table(spark, data_dir, "xml_lines"), table_name
                )
            return filter_table_records(
                read_table(spark, data_dir, "csv_files"), table_name
            )

        return cls(
            files.fingerprint(spark, [table_path(data_dir, "{csv_files,xml_lines}")]),
            read_raw,
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        questions: str,
        answers: str,
        tags: str,
        postlinks: str,
    ) -> RawExport:
        """Create an export backed by files. Each path may be a file, a directory or a glob."""
        paths = {
            "questions": questions,
            "answers": answers,
            "tags": tags,
            LINK_DUMP: postlinks,
        }

        def read_raw(table_name: str) -> DataFrame:
            read = (
                xml_dumps.xml_scan
                if table_name == LINK_DUMP
                else csv_files.records_of_files
            )
            return read(spark, paths[table_name])

        return cls(files.fingerprint(spark, list(paths.values())), read_raw)

    def parse(self, table_name: str) -> DataFrame:
        """Return the parsed records of a table in :data:`EXPORT_TABLES`."""
        if table_name == LINK_DUMP:
            return xml_dumps.parse_links(self.raw(table_name))
        layout = csv_files.LAYOUTS[table_name]
        return csv_files.parse_records(
            self.raw(table_name), layout, DATE_FIELD if DATE_FIELD in layout else None
        )


def filter_table_records(csv_rows: DataFrame, table_name: str) -> DataFrame:
    """Extract the CSV records from the ``csv_files`` rows that belong to ``table_name``."""
    return csv_files.extract_records_from_bytes(
        csv_rows.filter(col("table_name") == table_name)
    )


def filter_dump_lines(xml_lines: DataFrame, dump_name: str) -> DataFrame:
    """Return the rows of ``xml_lines`` that belong to ``dump_name``."""
    return xml_lines.filter(col("dump_name") == dump_name).drop("dump_name")


def get_latest_records(parsed: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the latest valid record for each id, with any ``extra_columns`` appended."""
    return first_per_group(
        select_valid_records(parsed, *extra_columns, "sequence"),
        ["id"],
        [desc("sequence")],
    ).drop("sequence")


def deduplicate_export_rows(parsed: DataFrame, table_name: str) -> DataFrame:
    """Deduplicate valid records, keeping distinct rows for tags and the latest record per id for other tables."""
    return (
        select_valid_records(parsed).distinct()
        if table_name == "tags"
        else get_latest_records(parsed)
    )
