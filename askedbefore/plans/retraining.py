"""Retrain the rankers on a newer export and compare them with the previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, when

from askedbefore.execution import materialize
from askedbefore.models.one_vs_rest import CheckpointConfig
from askedbefore.models.rankers import Rankers
from askedbefore.models.scoring import OneVsRestModel
from askedbefore.operators.classes import count_classes_per_tag
from askedbefore.operators.corpus import CLASS_KEY
from askedbefore.operators.skew import lookup_join, with_running_total
from askedbefore.operators.splitting import build_model_datasets
from askedbefore.plans.corpus import get_corpus_table
from askedbefore.plans.refresh import refresh_corpus
from askedbefore.plans.training import Recipe, train_rankers
from askedbefore.sources import files
from askedbefore.sources.export import RawExport
from askedbefore.sources.tables import Table
from askedbefore.sources.warehouse import Warehouse

# Best answers can change, so old and new classes are joined on their original question.
ORIGINAL_KEY = ["tag", "original_id"]
LABELS_PER_SECTION = 100_000


def retrain_on_export(
    export: RawExport,
    warehouse: Warehouse,
    corpus_path: str,
    rankers_path: str,
    output_path: str,
    config: Recipe,
) -> DataFrame:
    """Refresh the corpus, train and save new rankers under ``output_path``, and compare both versions per class.

    The comparison uses only shared classes and duplicates that neither version was trained on. The old training
    set is snapshotted before the corpus changes, so an interrupted run can be restarted.
    """
    spark = warehouse.spark
    tag_filter = col("tag").isin(list(config.tags))
    corpus = get_corpus_table(spark, corpus_path)
    old_train_table = Table(spark, files.join(output_path, "old_training_rows"))
    old_rankers = Rankers.load(spark, rankers_path)
    if old_train_table.properties().get("before") != export.export_id:
        old_train = build_model_datasets(
            corpus.read().filter(tag_filter).drop("date", "text"), config.split
        ).train
        old_train_table.replace(old_train, before=export.export_id)
    refresh_corpus(export, warehouse, corpus_path)

    datasets = build_model_datasets(
        corpus.read().filter(tag_filter), config.split
    ).stored()
    checkpoint_config = CheckpointConfig(
        files.join(output_path, "progress"), config.block_size
    )
    new_rankers = train_rankers(
        datasets, config.features, config.training, checkpoint_config
    ).rankers
    new_rankers.save(files.join(output_path, "rankers"))

    classes = materialize(
        _select_side_classes(old_train_table.read(), "old").join(
            _select_side_classes(datasets.train, "new"), ORIGINAL_KEY, "full"
        )
    )
    shared_classes = classes.dropna()
    unseen = datasets.test.join(
        old_train_table.read().select("tag", "id"), ["tag", "id"], "anti"
    )
    test_questions = unseen.select(
        "tag", "id", col("answer_id").alias("new_answer_id"), "text"
    )
    eval_df = materialize(
        lookup_join(
            test_questions, shared_classes, ["tag", "new_answer_id"], spread_by="id"
        )
    )
    return (
        classes.join(
            eval_df.groupBy(ORIGINAL_KEY).agg(count("*").alias("compared_rows")),
            ORIGINAL_KEY,
            "left",
        )
        .join(
            _compute_mean_ranks(old_rankers, shared_classes, eval_df, "old"),
            ORIGINAL_KEY,
            "left",
        )
        .join(
            _compute_mean_ranks(new_rankers, shared_classes, eval_df, "new"),
            ORIGINAL_KEY,
            "left",
        )
        .fillna(0, "compared_rows")
    )


def _select_side_classes(train: DataFrame, version: str) -> DataFrame:
    original_id = F.max(when(col("kind") == "original", col("id")))
    classes = train.groupBy(CLASS_KEY).agg(
        original_id.alias("original_id"), count("*").alias(f"{version}_train_rows")
    )
    return classes.withColumnRenamed("answer_id", f"{version}_answer_id")


def _compute_mean_ranks(
    rankers: Rankers, shared_classes: DataFrame, eval_df: DataFrame, version: str
) -> DataFrame:
    """Compute the mean true rank per class, restricting ``rankers`` to the shared classes and preserving label order."""
    class_keys = shared_classes.select(
        *ORIGINAL_KEY, col(f"{version}_answer_id").alias("answer_id")
    )
    shared_classifiers = materialize(
        rankers.model.classifiers.join(class_keys, CLASS_KEY)
    )
    numbered = with_running_total(
        shared_classifiers,
        "place",
        lit(1),
        ["tag"],
        floor(col("label") / LABELS_PER_SECTION),
        ["label"],
    )
    classifiers = materialize(
        numbered.withColumn("label", (col("place") - 1).cast("int"))
    )
    model = OneVsRestModel(
        classifiers, rankers.model.scales, count_classes_per_tag(classifiers)
    )
    labels = classifiers.select(*ORIGINAL_KEY, "label")
    labelled_df = lookup_join(
        eval_df.select(*ORIGINAL_KEY, "id", "text"),
        labels,
        ORIGINAL_KEY,
        spread_by="id",
    )
    ranked = model.ranked(rankers.features.transform(labelled_df))
    return ranked.groupBy(ORIGINAL_KEY).agg(avg("true_rank").alias(f"{version}_rank"))
