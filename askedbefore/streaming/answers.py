"""Streaming job that maintains the best answer for each question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, count, struct
from pyspark.sql.streaming import StreamingQuery

from askedbefore.operators.corpus import select_question_answers
from askedbefore.sources import files
from askedbefore.sources.tables import Table
from askedbefore.streaming.runtime import start_upsert_stream


def best_answer_table(spark: SparkSession, folder: str) -> Table:
    """Return the output table of :func:`follow_best_answers`."""
    return Table(spark, files.join(folder, "best_answers"))


def best_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current best answers, or return an empty DataFrame if none have been written."""
    schema = "question_id bigint, answer_id bigint, score int, answer_count bigint"
    return best_answer_table(spark, folder).read_or_empty(schema)


def follow_best_answers(
    answers: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts ``(question_id, answer_id, score, answer_count)``, with one state row per question."""
    # Null scores sort lowest. Inverting the ID's bits breaks ties in favour of the lowest ID.
    best_answer = F.max(struct("score", bitwise_not("answer_id").alias("inverted_id")))
    aggregated_df = (
        select_question_answers(answers)
        .groupBy("question_id")
        .agg(best_answer.alias("best"), count("*").alias("answer_count"))
        .select(
            "question_id",
            bitwise_not("best.inverted_id").alias("answer_id"),
            "best.score",
            "answer_count",
        )
    )
    return start_upsert_stream(
        aggregated_df,
        best_answer_table(answers.sparkSession, folder),
        ["question_id"],
        folder,
        interval,
    )
