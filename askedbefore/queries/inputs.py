"""Input helpers shared by the query modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from askedbefore.execution import new_scratch_dir
from askedbefore.models.features import HashedTerms
from askedbefore.operators.corpus import DEFAULT_TAGS
from askedbefore.operators.splitting import (
    ModelDatasets,
    SplitRules,
    build_forum_model_datasets,
)
from askedbefore.operators.vocabulary import with_terms
from askedbefore.plans.training import TrainingResult, train_rankers
from askedbefore.sources.forum import Forum, read_stop_words, read_table
from askedbefore.sources.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, new_scratch_dir(spark))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def build_default_featurizer(spark: SparkSession, data_dir: str) -> HashedTerms:
    """Build the default featurizer with the forum's stop words."""
    return HashedTerms(read_stop_words(spark, data_dir))


def build_text_datasets(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = DEFAULT_TAGS,
    rules: SplitRules = SplitRules(),
) -> ModelDatasets:
    """Build the training and test sets with a ``text`` column."""
    return build_forum_model_datasets(Forum.read(spark, data_dir), tags, rules)


def build_term_datasets(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = DEFAULT_TAGS
) -> ModelDatasets:
    """Build the training and test sets with a ``terms`` column."""
    datasets = build_text_datasets(spark, data_dir, tags)
    return datasets.with_rows(
        with_terms(datasets.rows.drop("date"), read_stop_words(spark, data_dir))
    )


def train_default_rankers(spark: SparkSession, data_dir: str) -> TrainingResult:
    """Train the default rankers for the language tags and return them with their datasets."""
    return train_rankers(
        build_text_datasets(spark, data_dir), build_default_featurizer(spark, data_dir)
    )


def train_and_save_rankers(spark: SparkSession, data_dir: str) -> str:
    """Train and save the default rankers, and return the model directory."""
    model_dir = new_scratch_dir(spark)
    train_default_rankers(spark, data_dir).rankers.save(model_dir)
    return model_dir
