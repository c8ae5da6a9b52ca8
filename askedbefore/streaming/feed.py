"""Streaming jobs over the feed of new questions. Questions are deduplicated, so redeliveries are not counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    size,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from askedbefore.functions.text import inverse_document_frequency, terms
from askedbefore.models.rankers import Rankers
from askedbefore.operators.corpus import DEFAULT_TAGS, filter_tag_list
from askedbefore.operators.vocabulary import deduplicate_questions
from askedbefore.sources import files
from askedbefore.sources.tables import Table
from askedbefore.streaming.runtime import (
    append_batch_idempotently,
    for_each_batch,
    start_upsert_stream,
    whole_batch,
)

OTHER_TAG = "other"
MICROSECONDS_PER_HOUR = 3_600_000_000
# Sentinel added to every document, so its frequency equals the document count. Real terms are never empty.
DOCUMENT_COUNT_TERM = ""


def suggestion_table(spark: SparkSession, folder: str) -> Table:
    """Return the output table of :func:`suggest_answers`."""
    return Table(spark, files.join(folder, "suggestions"))


def suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current suggestions, or return an empty DataFrame if none have been written."""
    schema = (
        "id bigint, tag string, answer_rank int, answer_id bigint, probability double"
    )
    return suggestion_table(spark, folder).read_or_empty(schema)


def suggest_answers(
    incoming: DataFrame,
    rankers_folder: str,
    folder: str,
    k: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends the saved rankers' top ``k`` answers for each new question and ranked tag."""
    rankers = Rankers.load(incoming.sparkSession, rankers_folder)
    table = suggestion_table(incoming.sparkSession, folder)

    def append_suggestions(batch: DataFrame, batch_id: int) -> None:
        with whole_batch(batch):
            matches = rankers.match(batch, k).select(
                "id", "tag", "answer_rank", "answer_id", "probability"
            )
            append_batch_idempotently(table, matches, batch_id)

    return for_each_batch(
        deduplicate_questions(incoming.select("id", "tag_list", "body")),
        append_suggestions,
        folder,
        interval,
    )


def intake_table(spark: SparkSession, folder: str) -> Table:
    """Return the output table of :func:`monitor_intake`."""
    return Table(spark, files.join(folder, "hours"))


def read_hourly_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly question counts, or return an empty DataFrame if none have been written."""
    schema = (
        "tag string, hour_start timestamp, question_count bigint, late_count bigint"
    )
    return intake_table(spark, folder).read_or_empty(schema)


def monitor_intake(
    incoming: DataFrame,
    folder: str,
    tags: Sequence[str] = DEFAULT_TAGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts total and late questions per tag and UTC hour of ``asked_at``.

    A question is late if the feed sent it more than an hour after it was asked.
    """
    matched_tags = filter_tag_list(col("tag_list"), tags)
    asked_micros = unix_micros("asked_at")
    questions = incoming.dropna(subset="asked_at").select(
        "id",
        when(size(matched_tags) > 0, matched_tags)
        .otherwise(lit([OTHER_TAG]))
        .alias("tags"),
        timestamp_micros(
            asked_micros - pmod(asked_micros, MICROSECONDS_PER_HOUR)
        ).alias("hour_start"),
        (unix_micros("sent_at") - asked_micros > MICROSECONDS_PER_HOUR).alias("late"),
    )
    hourly_counts = (
        deduplicate_questions(questions)
        .withColumn("tag", explode("tags"))
        .groupBy("tag", "hour_start")
        .agg(count("*").alias("question_count"), count_if("late").alias("late_count"))
    )
    return start_upsert_stream(
        hourly_counts,
        intake_table(incoming.sparkSession, folder),
        ["tag", "hour_start"],
        folder,
        interval,
    )


def follow_document_frequencies(
    incoming: DataFrame,
    staged: DataFrame,
    stop_words: Sequence[str] | None,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Compute document frequencies once for ``staged`` questions and incrementally for ``incoming`` questions."""

    def compute_frequencies(questions: DataFrame) -> DataFrame:
        distinct_terms = array_union(
            terms(col("body"), stop_words), lit([DOCUMENT_COUNT_TERM])
        )
        return (
            questions.select(explode(distinct_terms).alias("term"))
            .groupBy("term")
            .count()
        )

    staged_table, incoming_table = _frequency_tables(staged.sparkSession, folder)
    if not staged_table.exists():
        staged_table.replace(compute_frequencies(staged))
    counts = compute_frequencies(deduplicate_questions(incoming.select("id", "body")))
    return start_upsert_stream(counts, incoming_table, ["term"], folder, interval)


def read_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current ``(term, staged_df, incoming_df, idf)`` rows.

    IDF is computed on read because each new question changes it for every term.
    """
    staged, incoming = (
        table.read_or_empty("term string, count bigint")
        for table in _frequency_tables(spark, folder)
    )
    num_docs = (
        staged.unionByName(incoming)
        .filter(col("term") == DOCUMENT_COUNT_TERM)
        .agg(F.sum("count"))
        .first()[0]
    )
    return (
        staged.withColumnRenamed("count", "staged_df")
        .join(incoming.withColumnRenamed("count", "incoming_df"), "term", "full")
        .filter(col("term") != DOCUMENT_COUNT_TERM)
        .fillna(0)
        .withColumn(
            "idf",
            inverse_document_frequency(
                lit(num_docs or 0), col("staged_df") + col("incoming_df")
            ),
        )
    )


def _frequency_tables(spark: SparkSession, folder: str) -> tuple[Table, Table]:
    return Table(spark, files.join(folder, "staged_terms")), Table(
        spark, files.join(folder, "incoming_terms")
    )
