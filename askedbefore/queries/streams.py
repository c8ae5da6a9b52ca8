"""Queries that run each streaming job over all available input and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askedbefore.execution import new_scratch_dir
from askedbefore.queries.inputs import train_and_save_rankers
from askedbefore.sources.forum import Forum, read_stop_words, read_table
from askedbefore.streaming import answers, duplicates, feed, links
from askedbefore.streaming.runtime import read_table_stream


def stream_xml_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged links with records from the XML dump stream upserted by id."""
    output_dir = new_scratch_dir(spark)
    staged_links = read_table(spark, data_dir, "post_links")
    links.follow_link_dump(
        read_table_stream(spark, data_dir, "xml_lines"), staged_links, output_dir
    ).awaitTermination()
    return links.link_table(spark, output_dir).read()


def stream_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled duplicates incrementally from the link stream."""
    output_dir = new_scratch_dir(spark)
    forum = Forum.read(spark, data_dir)
    duplicates.grow_duplicates(
        read_table_stream(spark, data_dir, "post_links"), forum, output_dir
    ).awaitTermination()
    return duplicates.read_streamed_duplicates(spark, output_dir)


def stream_class_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates per class from the link stream and report when each class became large enough to train."""
    output_dir = new_scratch_dir(spark)
    forum = Forum.read(spark, data_dir)
    duplicates.follow_class_growth(
        read_table_stream(spark, data_dir, "post_links"), forum, output_dir
    ).awaitTermination()
    return duplicates.class_growth(spark, output_dir)


def stream_quick_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate links created within a day of their question, using a stream-stream join."""
    output_dir = new_scratch_dir(spark)
    streams = read_table_stream(spark, data_dir, "questions"), read_table_stream(
        spark, data_dir, "post_links"
    )
    links.follow_quick_duplicates(*streams, output_dir).awaitTermination()
    return links.quick_duplicates(spark, output_dir)


def stream_best_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's best answer, updated incrementally from the answer stream."""
    output_dir = new_scratch_dir(spark)
    answers.follow_best_answers(
        read_table_stream(spark, data_dir, "answers"), output_dir
    ).awaitTermination()
    return answers.best_answers(spark, output_dir)


def stream_match_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three answers for each incoming question, scored by saved rankers."""
    output_dir = new_scratch_dir(spark)
    rankers = train_and_save_rankers(spark, data_dir)
    feed.suggest_answers(
        read_table_stream(spark, data_dir, "incoming_questions"), rankers, output_dir
    ).awaitTermination()
    return feed.suggestions(spark, output_dir)


def stream_intake_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming questions and late arrivals per ranker and hour."""
    output_dir = new_scratch_dir(spark)
    feed.monitor_intake(
        read_table_stream(spark, data_dir, "incoming_questions"), output_dir
    ).awaitTermination()
    return feed.read_hourly_intake(spark, output_dir)


def stream_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and IDF across staged and incoming questions."""
    output_dir = new_scratch_dir(spark)
    staged_questions = read_table(spark, data_dir, "questions")
    incoming_questions = read_table_stream(spark, data_dir, "incoming_questions")
    feed.follow_document_frequencies(
        incoming_questions,
        staged_questions,
        read_stop_words(spark, data_dir),
        output_dir,
    ).awaitTermination()
    return feed.read_document_frequencies(spark, output_dir)
