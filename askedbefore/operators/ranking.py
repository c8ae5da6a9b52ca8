"""Rank answers from per-class scores and compute ranking metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from askedbefore.execution import materialize
from askedbefore.functions.ranking import assemble_scores, top_label, true_class_rank
from askedbefore.operators.classes import summarize_classes_by_tag, with_tag_total
from askedbefore.operators.corpus import CLASS_KEY
from askedbefore.operators.skew import first_per_group, lookup_join, top_k_per_group


def merge_class_scores(
    df: DataFrame, scores: DataFrame, on: Sequence[str], classes: DataFrame
) -> DataFrame:
    """Add a dense ``scores`` array to ``df`` from rows of ``on, class_label, score``. Missing classes score 0.

    A single aggregation collects all classes, whereas joining one table per class would take K - 1 joins.
    """
    entry = struct(col("class_label").alias("label"), "score")
    merged = df.join(
        scores.groupBy(*on).agg(collect_list(entry).alias("entries")), list(on), "left"
    )
    dense_scores = assemble_scores(coalesce("entries", array()), col("num_classes"))
    return with_tag_total(merged, classes, "num_classes").select(
        *df.columns, dense_scores.alias("scores")
    )


def with_answer_id(
    df: DataFrame,
    classes: DataFrame,
    label_col: str,
    output_col: str,
    spread_by: str = "id",
) -> DataFrame:
    """Replace ``label_col`` with ``output_col``, which holds the answer id of that class."""
    answer_ids = classes.select(
        "tag", col("label").alias(label_col), col("answer_id").alias(output_col)
    )
    # An inner join would add a filter for null labels, and that filter would compute the scores a second time.
    return lookup_join(
        df, answer_ids, ["tag", label_col], "left", spread_by=spread_by
    ).drop(label_col)


def rank_answers(
    df: DataFrame, scores: DataFrame, on: Sequence[str], classes: DataFrame, k: int
) -> DataFrame:
    """Return ``(id, tag, answer_id, score, answer_rank)`` for the top ``k`` classes of each row in ``df``.

    ``scores`` has ``on, class_label, score`` for the classes that score above 0. Ties go to the lower label, so a
    zero-score class can rank in the top ``k`` only if its label is below ``k``. This avoids padding each row to all
    the classes of its tag.
    """
    lowest_labels = explode(
        sequence(lit(0), least(lit(k), col("num_classes").cast("int")) - 1)
    )
    padding = with_tag_total(df, classes, "num_classes").select(
        *on, lowest_labels.alias("class_label")
    )
    order = [desc("score"), "class_label"]
    scored = top_k_per_group(scores, on, order, k).select(*on, "class_label", "score")
    candidates = scored.unionByName(padding.withColumn("score", lit(0.0))).groupBy(
        *on, "class_label"
    )
    top_k = top_k_per_group(
        candidates.agg(F.max("score").alias("score")), on, order, k, "answer_rank"
    )
    answers = with_answer_id(
        top_k.join(df, list(on)), classes, "class_label", "answer_id"
    )
    return answers.select("id", "tag", "answer_id", "score", "answer_rank")


def with_sparse_true_rank(
    df: DataFrame, scores: DataFrame, on: Sequence[str], classes: DataFrame
) -> DataFrame:
    """Add ``true_score``, ``true_rank`` and ``tied_classes`` for each row's ``label`` by counting sparse scores.

    ``scores`` has the same format as in :func:`rank_answers`. Missing classes score 0, and affect the result only
    if the true class also scores 0.
    """
    score = col("score")
    true_score = col("true_score")
    label_score = F.max(when(col("class_label") == col("label"), score)).over(
        Window.partitionBy(*on)
    )
    joined = df.join(scores.select(*on, "class_label", "score"), list(on), "left")
    is_lower_label = col("class_label") < col("label")
    counts = (
        joined.withColumn("true_score", coalesce(label_score, lit(0.0)))
        .groupBy(*df.columns, "true_score")
        .agg(
            count_if(
                (score > true_score) | ((score == true_score) & is_lower_label)
            ).alias("ahead"),
            count_if(score == true_score).alias("level"),
            count_if(is_lower_label).alias("scored_lower"),
            count("score").alias("scored"),
        )
    )
    unscored_ahead = when(
        true_score == 0, col("label") - col("scored_lower")
    ).otherwise(0)
    unscored_tied = when(true_score == 0, col("num_classes") - col("scored")).otherwise(
        0
    )
    return with_tag_total(counts, classes, "num_classes").select(
        *df.columns,
        "true_score",
        (col("ahead") + unscored_ahead + 1).cast("int").alias("true_rank"),
        (col("level") + unscored_tied - 1).cast("int").alias("tied_classes"),
    )


def with_true_rank(scored: DataFrame) -> DataFrame:
    """Add ``true_rank``: the rank of each row's true ``label`` according to its ``scores``."""
    return scored.withColumn("true_rank", true_class_rank(col("scores"), col("label")))


def average_rank(
    ranked: DataFrame, classes: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Return the class count, row counts and mean ``true_rank`` (1 is best) for each tag in ``tags``."""
    mean_ranks = ranked.groupBy("tag").agg(avg("true_rank").alias("average_rank"))
    return summarize_classes_by_tag(classes, tags).join(mean_ranks, "tag", "left")


def compute_hit_rates(
    ranked: DataFrame, k_values: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Compute the hit rate at each of ``k_values`` and the mean reciprocal rank, per tag.

    A few outliers can dominate the average rank; these metrics show the quality of the top results.
    """
    rank = col("true_rank")
    hit_rates = [avg((rank <= k).cast("int")).alias(f"top_{k}_share") for k in k_values]
    return ranked.groupBy("tag").agg(
        count("*").alias("test_rows"),
        *hit_rates,
        avg(1 / rank).alias("reciprocal_rank"),
    )


def evaluate_score_cutoffs(
    ranked: DataFrame, cutoffs: Sequence[float] = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95)
) -> DataFrame:
    """Compute coverage and precision per tag when the top answer is shown only if it scores at least ``cutoff``."""
    top_answers = ranked.select(
        "tag",
        array_max("scores").alias("score"),
        (col("true_rank") == 1).alias("is_right"),
    )
    is_shown = col("score") >= col("cutoff")
    shown_count = count_if(is_shown)
    correct_count = count_if(is_shown & col("is_right"))
    return (
        top_answers.withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy("tag", "cutoff")
        .agg(
            shown_count.alias("shown_rows"),
            correct_count.alias("correct_rows"),
            (shown_count / count("*")).alias("coverage"),
            try_divide(correct_count, shown_count).alias("precision"),
        )
    )


def evaluate_baselines(
    overlap_ranked: DataFrame, classes: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Compare the class size ('popularity') and word overlap baselines with random ranking on the test rows."""
    ranks = overlap_ranked.select(
        "tag", (col("label") + 1).alias("popularity"), col("true_rank").alias("overlap")
    )
    baselines = ranks.columns[1:]
    metrics = (
        ranks.unpivot("tag", baselines, "baseline", "rank")
        .groupBy("tag", "baseline")
        .agg(
            avg("rank").alias("average_rank"),
            avg((col("rank") == 1).cast("int")).alias("first_share"),
        )
    )
    num_classes = col("num_classes")
    return (
        summarize_classes_by_tag(classes, tags)
        .select(
            "tag", explode(lit(baselines)).alias("baseline"), num_classes, "test_rows"
        )
        .join(metrics, ["tag", "baseline"], "left")
        .withColumn("chance_rank", when(num_classes > 0, (num_classes + 1) / 2))
    )


def summarize_class_errors(ranked: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each class's correct and predicted counts, average rank, and the class it is most often confused with."""
    confusion_counts = ranked.groupBy(
        *CLASS_KEY, top_label(col("scores")).alias("predicted_label")
    ).agg(count("*").alias("rows"), F.sum("true_rank").alias("rank_sum"))
    confusion = materialize(
        with_answer_id(
            confusion_counts,
            classes,
            "predicted_label",
            "predicted",
            spread_by="answer_id",
        )
    )
    is_correct = col("predicted") == col("answer_id")
    true_class_metrics = confusion.groupBy(*CLASS_KEY).agg(
        F.sum(when(is_correct, col("rows"))).alias("correct_rows"),
        (F.sum("rank_sum") / F.sum("rows")).alias("average_rank"),
    )
    predicted_counts = confusion.groupBy(
        "tag", col("predicted").alias("answer_id")
    ).agg(F.sum("rows").alias("predicted_rows"))
    top_confusions = first_per_group(
        confusion.filter(~is_correct), CLASS_KEY, [desc("rows"), "predicted"]
    )
    return (
        classes.join(true_class_metrics, CLASS_KEY, "left")
        .join(predicted_counts, CLASS_KEY, "left")
        .join(
            top_confusions.select(*CLASS_KEY, col("predicted").alias("confused_with")),
            CLASS_KEY,
            "left",
        )
        .fillna(0, ["correct_rows", "predicted_rows"])
        .select(
            *CLASS_KEY,
            "train_rows",
            "test_rows",
            "correct_rows",
            "predicted_rows",
            "average_rank",
            "confused_with",
        )
    )


def find_suspect_labels(
    scored: DataFrame, classes: DataFrame, margin: float = 0.1
) -> DataFrame:
    """Return rows whose ``top_score`` exceeds ``true_score`` by at least ``margin``, with the top-scoring class."""
    renamed = scored.withColumnsRenamed(
        {
            "true_score": "own_score",
            "top_label": "closer_label",
            "top_score": "closer_score",
        }
    )
    suspects = renamed.filter(col("closer_score") - col("own_score") >= margin)
    suspects_with_answers = with_answer_id(
        suspects, classes, "closer_label", "closer_answer_id"
    )
    return suspects_with_answers.select(
        "tag", "id", "answer_id", "own_score", "closer_answer_id", "closer_score"
    )
