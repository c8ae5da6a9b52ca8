"""Per-tag statistics for the selected classes, given as rows of ``tag, answer_id, label, train_rows, test_rows``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from askedbefore.execution import collect_at_most, create_local_df
from askedbefore.functions.labels import class_weights
from askedbefore.operators.corpus import CLASS_KEY

# Maximum number of tags that one run can train rankers for.
MAX_TAGS = 1_000
TOTAL_COLUMNS = ["num_classes", "train_rows", "test_rows"]


def summarize_classes_by_tag(
    classes: DataFrame, tags: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate ``num_classes``, ``train_rows`` and ``test_rows`` by tag, with zeros for ``tags`` without classes."""
    totals = classes.groupBy("tag").agg(
        count("*").alias("num_classes"),
        F.sum("train_rows").alias("train_rows"),
        F.sum("test_rows").alias("test_rows"),
    )
    return (
        totals
        if tags is None
        else fill_missing_tags(totals, tags).fillna(0, TOTAL_COLUMNS)
    )


def count_classes_per_tag(classes: DataFrame) -> dict[str, int]:
    """Return the number of classes for each tag that has at least one."""
    return dict(collect_at_most(classes.groupBy("tag").count(), MAX_TAGS, "tags"))


def fill_missing_tags(report: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return a per-tag report with a row for each of ``tags``, filled with nulls where the tag was missing."""
    requested_tags = create_local_df(
        report.sparkSession, [(tag,) for tag in tags], "tag string"
    )
    return requested_tags.join(report, "tag", "left")


def with_tag_total(df: DataFrame, classes: DataFrame, total_col: str) -> DataFrame:
    """Add ``total_col`` from :func:`summarize_classes_by_tag`, dropping rows whose tag has no classes.

    The broadcast table has only one row for each tag that the caller chose to model.
    """
    return df.join(
        broadcast(summarize_classes_by_tag(classes).select("tag", total_col)), "tag"
    )


def compute_class_weights(classes: DataFrame) -> DataFrame:
    """Compute each class's positive and negative counts in its tag's ``train_rows``, and weights that balance them."""
    class_counts = with_tag_total(
        classes.withColumnRenamed("train_rows", "positives"), classes, "train_rows"
    )
    positives = col("positives")
    train_rows = col("train_rows")
    return class_counts.select(
        *CLASS_KEY,
        "label",
        "train_rows",
        "positives",
        (train_rows - positives).alias("negatives"),
        class_weights(lit(1), positives, train_rows).alias("positive_weight"),
        class_weights(lit(0), positives, train_rows).alias("negative_weight"),
    )
