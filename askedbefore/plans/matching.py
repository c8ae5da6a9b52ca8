"""Batch inference jobs that use saved rankers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from askedbefore.models.rankers import Rankers
from askedbefore.operators.corpus import filter_tags
from askedbefore.operators.splitting import ModelDatasets
from askedbefore.sources.forum import Forum
from askedbefore.sources.tables import Table


def match_questions(
    rankers_path: str, questions: DataFrame, output_path: str, k: int | None = None
) -> Table:
    """Rank answers for new ``(id, body, tag_list)`` rows with saved rankers and write the matches, partitioned by tag."""
    spark = questions.sparkSession
    return Table(spark, output_path, partition_by=("tag",)).replace(
        Rankers.load(spark, rankers_path).match(questions, k)
    )


def flag_duplicates(
    rankers: Rankers, datasets: ModelDatasets, forum: Forum, output_path: str
) -> Table:
    """Write the top-ranked answer for every archived question outside the training set, partitioned by tag.

    Held-out duplicates are flagged as ``known_duplicate`` to give moderators reference scores for true duplicates.
    """
    tagged = filter_tags(forum.question_tags, rankers.tags).withColumn(
        "split", lit("archive")
    )
    unseen = (
        tagged.unionByName(datasets.rows.select("id", "tag", "split"))
        .groupBy("id", "tag")
        .agg(
            bool_or(col("split") == "test").alias("known_duplicate"),
            bool_or(col("split") == "train").alias("seen"),
        )
        .filter(~col("seen"))
        .drop("seen")
    )
    unseen_with_text = unseen.join(
        forum.questions.select("id", col("body").alias("text")), "id"
    )
    predictions = rankers.best_answers(unseen_with_text, k=1).select(
        "tag",
        "id",
        "known_duplicate",
        col("answer_id").alias("suggested_answer_id"),
        "probability",
    )
    return Table(forum.spark, output_path, partition_by=("tag",)).replace(predictions)
