"""Schemas and readers for the input tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askedbefore.execution import collect_at_most, map_concurrently
from askedbefore.functions.parsing import parse_timestamp
from askedbefore.functions.text import english_stop_words
from askedbefore.sources import files
from askedbefore.sources.buckets import write_bucketed
from askedbefore.sources.tables import read_parquet

SCHEMAS = {
    "questions": "id bigint, owner_user_id bigint, creation_date string, closed_date string, score int, "
    "title string, body string",
    "answers": "id bigint, owner_user_id bigint, creation_date string, parent_id bigint, score int, body string",
    "question_tags": "id bigint, tag string",
    "post_links": "id bigint, creation_date string, post_id bigint, related_post_id bigint, link_type_id int",
    "incoming_questions": "id bigint, owner_user_id bigint, asked_at timestamp, sent_at timestamp, "
    "title string, body string, tag_list array<string>",
    "csv_files": "file_id bigint, table_name string, file_name string, file_bytes binary",
    "xml_lines": "line_id bigint, dump_name string, file_name string, line_text string",
    "stop_words": "word string",
    "prose_bodies": "id bigint, body string",
    "annotated_sentences": "sentence_id bigint, tokens array<struct<word:string,pos:string>>",
}

# The columns that each of the four forum tables must have to build a corpus.
REQUIRED_COLUMNS = {
    "questions": ("id", "creation_date", "body"),
    "answers": ("id", "parent_id", "score"),
    "question_tags": ("id", "tag"),
    "post_links": ("post_id", "related_post_id", "link_type_id"),
}
FORUM_TABLES = tuple(REQUIRED_COLUMNS)
# Table names used in exports, which are also accepted in a data directory.
TABLE_ALIASES = {"question_tags": "tags", "post_links": "postlinks"}

MAX_STOP_WORDS = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return files.join(data_dir, f"{name}.parquet")


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return :func:`table_path`, falling back to the path of the table's alias if only that exists."""
    path = table_path(data_dir, name)
    alias_path = table_path(data_dir, TABLE_ALIASES.get(name, name))
    return (
        alias_path
        if alias_path != path
        and not files.exists(spark, path)
        and files.exists(spark, alias_path)
        else path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: either a warehouse table or plain Parquet with the declared schema."""
    return read_parquet(spark, find_table(spark, data_dir, name), schema=SCHEMAS[name])


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the forum's stop words, lowercased and sorted, or MLlib's English list if the table is missing."""
    if not files.exists(spark, table_path(data_dir, "stop_words")):
        return english_stop_words()
    rows = collect_at_most(
        read_table(spark, data_dir, "stop_words"), MAX_STOP_WORDS, "stop words"
    )
    return tuple(sorted({row.word.lower() for row in rows}))


def with_parsed_date(df: DataFrame) -> DataFrame:
    """Parse ``creation_date`` as a timestamp if it is a string; otherwise return ``df`` unchanged."""
    if dict(df.dtypes).get("creation_date") != "string":
        return df
    return df.withColumn("creation_date", parse_timestamp(col("creation_date")))


@dataclass(frozen=True)
class Forum:
    """The four tables that describe a forum.

    Questions and answers have unique ids; tags and links may contain duplicates. ``creation_date`` may be a
    timestamp or an unparsed string from staging.
    """

    questions: DataFrame
    answers: DataFrame
    question_tags: DataFrame
    post_links: DataFrame

    def __post_init__(self) -> None:
        missing = [
            f"{name}.{column}"
            for name, table in self.tables().items()
            for column in REQUIRED_COLUMNS[name]
            if column not in table.columns
        ]
        if missing:
            raise ValueError(f"Missing columns: {', '.join(missing)}.")

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Forum:
        """Read the four tables with their declared schemas, without triggering a Spark job."""
        return cls(*(read_table(spark, data_dir, name) for name in FORUM_TABLES))

    @classmethod
    def read_checked(cls, spark: SparkSession, data_dir: str) -> Forum:
        """Read the four tables with their stored schemas, failing fast if a table or required column is missing."""
        paths = [find_table(spark, data_dir, name) for name in FORUM_TABLES]
        missing = [path for path in paths if not files.exists(spark, path)]
        if missing:
            raise FileNotFoundError(f"Missing tables: {', '.join(missing)}.")
        return cls(
            *map_concurrently(spark, lambda path: read_parquet(spark, path), paths)
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.questions.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by name."""
        return {name: getattr(self, name) for name in FORUM_TABLES}

    def with_bucketed_questions(self, data_dir: str, num_buckets: int) -> Forum:
        """Write the questions to a new table in ``data_dir``, bucketed and sorted by id, and return a forum using it.

        Bodies account for most of a forum's size. Bucketing shuffles them once instead of in every job that joins them.
        Later jobs that read the directory detect the bucketing automatically.
        """
        write_bucketed(
            self.questions, table_path(data_dir, "questions"), "id", num_buckets
        )
        return replace(self, questions=read_table(self.spark, data_dir, "questions"))
