"""Intermediate results of the corpus and training jobs, for inspecting each step in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askedbefore.execution import repartition_if_small
from askedbefore.functions import parsing, text
from askedbefore.operators import classes, corpus, splitting
from askedbefore.sources.forum import Forum, read_table


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's staged creation date and its parsed UTC timestamp (null if unparseable)."""
    date = parsing.parse_timestamp(col("creation_date"))
    return read_table(spark, data_dir, "questions").select(
        "id", "creation_date", date.alias("date")
    )


def filter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct language tags for each question."""
    return corpus.filter_tags(read_table(spark, data_dir, "question_tags"))


def filter_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that mark one post as a duplicate of another."""
    return corpus.filter_duplicate_links(read_table(spark, data_dir, "post_links"))


def original_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus rows for original questions without writing them."""
    return corpus.build_original_pairs(Forum.read(spark, data_dir)).drop("kind")


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus rows for duplicate questions without writing them."""
    return corpus.duplicate_pairs(Forum.read(spark, data_dir)).drop("kind")


def class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the classes (one classifier each), training rows and test rows for each tag's ranker."""
    return classes.summarize_classes_by_tag(
        splitting.select_forum_classes(Forum.read(spark, data_dir)), corpus.DEFAULT_TAGS
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup from each question body and tokenize it, keeping empty tokens."""
    tokens = text.tokenize(text.strip_markup(col("body")), keep_empty=True)
    return repartition_if_small(read_table(spark, data_dir, "questions")).select(
        "id", tokens.alias("tokens")
    )
