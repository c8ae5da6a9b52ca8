"""Merge duplicates into their root questions, producing one thread per problem."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from askedbefore.operators.corpus import (
    select_question_answers,
    build_duplicate_edges,
    filter_tags,
)
from askedbefore.operators.graph import find_chain_roots
from askedbefore.operators.skew import lookup_join
from askedbefore.sources.forum import Forum


def build_redirects(forum: Forum) -> DataFrame:
    """Return ``(id, thread_id)`` for each question whose duplicate chain resolves to a known question."""
    question_ids = forum.questions.select("id")
    roots = (
        find_chain_roots(build_duplicate_edges(forum.post_links))
        .select("id", col("root_id").alias("thread_id"))
        .dropna()
    )
    known_roots = lookup_join(
        roots, question_ids.toDF("thread_id"), "thread_id", "semi", spread_by="id"
    )
    return known_roots.join(question_ids, "id", "semi").select("id", "thread_id")


def build_threads(forum: Forum, redirects: DataFrame) -> DataFrame:
    """Return each non-redirected question, with tags and answers aggregated over it and its duplicates.

    Tags and answers are aggregated per question before the join to ``redirects``, then partially aggregated before
    the shuffle by thread. Even for a thread with millions of questions, a task receives only its distinct tags.
    """

    def resolve_thread_ids(per_question: DataFrame, spread_by: str) -> DataFrame:
        joined = lookup_join(per_question, redirects, "id", "left", spread_by=spread_by)
        return joined.withColumn("id", coalesce("thread_id", "id")).drop("thread_id")

    thread_tags = resolve_thread_ids(
        filter_tags(forum.question_tags, keep=None), "tag"
    ).distinct()
    # Null scores sort lowest. The bitwise NOT makes max() break ties by the lowest answer id.
    sort_key = struct("score", bitwise_not("answer_id").alias("inverted_id"))
    grouped_answers = select_question_answers(forum.answers).groupBy(
        col("question_id").alias("id")
    )
    answer_stats = (
        resolve_thread_ids(
            grouped_answers.agg(
                count("*").alias("count"), F.max(sort_key).alias("merit")
            ),
            "id",
        )
        .groupBy("id")
        .agg(
            F.sum("count").alias("answer_count"),
            bitwise_not(F.max("merit")["inverted_id"]).alias("best_answer_id"),
        )
    )
    return (
        forum.questions.select("id", "title")
        .join(redirects, "id", "anti")
        .join(
            redirects.groupBy(col("thread_id").alias("id")).agg(
                count("*").alias("folded_questions")
            ),
            "id",
            "left",
        )
        .join(
            thread_tags.groupBy("id").agg(
                sort_array(collect_list("tag")).alias("tag_list")
            ),
            "id",
            "left",
        )
        .join(answer_stats, "id", "left")
        .fillna(0, ["folded_questions", "answer_count"])
        .withColumn("tag_list", coalesce("tag_list", array()))
    )
