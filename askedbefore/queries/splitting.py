"""Train/test splitting and selection of classes with enough training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askedbefore.execution import materialize
from askedbefore.operators import classes, splitting
from askedbefore.operators.corpus import compute_class_sizes, build_pair_keys
from askedbefore.queries.inputs import build_text_datasets
from askedbefore.sources.forum import Forum

CANDIDATE_THRESHOLDS = (12, 13, 20, 30, 50)


def _load_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_class_sizes(Forum.read(spark, data_dir))


def _load_id_datasets(spark: SparkSession, data_dir: str) -> splitting.ModelDatasets:
    return splitting.build_forum_id_datasets(Forum.read(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each class's duplicates deterministically into 75% training and 25% test rows."""
    duplicates = build_pair_keys(Forum.read(spark, data_dir)).filter(
        col("kind") == "duplicate"
    )
    return splitting.stratified_split(
        materialize(duplicates.select("tag", "id", "answer_id"))
    )


def model_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test rows for classes with more than 20 training rows."""
    return build_text_datasets(spark, data_dir).rows.select(
        "tag", "id", "answer_id", "split", "kind", "date", "text"
    )


def class_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's training and test row counts, and whether it passes the support threshold."""
    support = splitting.with_class_support(_load_class_sizes(spark, data_dir))
    return support.select("tag", "answer_id", "train_rows", "test_rows", "kept")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping between labels and answer ids for each tag; label 0 is the largest class."""
    return splitting.select_forum_classes(Forum.read(spark, data_dir)).select(
        "tag", "answer_id", "train_rows", "label"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive and negative counts and the balancing weights for each selected class."""
    return classes.compute_class_weights(
        splitting.select_forum_classes(Forum.read(spark, data_dir))
    ).drop("label")


def weighted_binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's training rows with one-vs-rest labels and weights for its largest class."""
    train_rows = splitting.with_weighted_binary_labels(
        _load_id_datasets(spark, data_dir)
    ).filter(col("split") == "train")
    return train_rows.select(
        "tag", "id", "answer_id", "target_answer_id", "binary_label", "weight"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class count, row counts and share of duplicates retained at each threshold, without training."""
    return splitting.sweep_thresholds(
        splitting.with_class_support(_load_class_sizes(spark, data_dir)),
        CANDIDATE_THRESHOLDS,
    )


def ambiguous_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions in multiple selected classes, including those that leak across the train/test split."""
    return splitting.find_ambiguous_questions(_load_id_datasets(spark, data_dir).rows)
