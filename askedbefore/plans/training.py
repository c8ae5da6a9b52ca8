"""Jobs that train rankers, evaluate them on held-out duplicates, and write the results.

An evaluation directory contains the ``rankers``, ``predictions`` and ``summary`` tables. Its ``reports``
directory has one subdirectory per run, with a four-line text report for each tag.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from askedbefore.execution import materialize, run_concurrently
from askedbefore.models.features import (
    DEFAULT_NUM_FEATURES,
    Featurizer,
    HashedTerms,
    apply_scales,
    summarize_features,
)
from askedbefore.models.one_vs_rest import CheckpointConfig, Training, fit_one_vs_rest
from askedbefore.models.rankers import Rankers
from askedbefore.operators.corpus import DEFAULT_TAGS, CorpusRules
from askedbefore.operators.ranking import average_rank, with_true_rank
from askedbefore.operators.splitting import (
    ModelDatasets,
    SplitRules,
    build_model_datasets,
)
from askedbefore.plans.corpus import build_corpus_from_export, read_pairs
from askedbefore.sources import files
from askedbefore.sources.export import RawExport
from askedbefore.sources.reports import write_reports
from askedbefore.sources.tables import Table
from askedbefore.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Recipe:
    """Settings for training rankers from a corpus. Classifiers are checkpointed in blocks of ``block_size``."""

    tags: Sequence[str] = DEFAULT_TAGS
    split: SplitRules = SplitRules()
    features: HashedTerms = HashedTerms()
    training: Training = Training()
    block_size: int = field(default=128, repr=False)


@dataclass(frozen=True)
class TrainingResult:
    """Trained rankers and their vectorized training and test sets."""

    rankers: Rankers
    sets: ModelDatasets

    def ranked_test_rows(self) -> DataFrame:
        """Return each held-out duplicate with its ``scores`` and ``true_rank``."""
        test_df = self.sets.test.select("tag", "id", "answer_id", "label", "vector")
        return with_true_rank(self.rankers.model.transform(test_df))


def vectorize(datasets: ModelDatasets, featurizer: Featurizer) -> ModelDatasets:
    """Replace each row's text with a feature ``vector`` and materialize the datasets."""
    text_df = datasets.rows.select("tag", "id", "answer_id", "label", "split", "text")
    return datasets.with_rows(featurizer.transform(text_df)).stored()


def fit_feature_pipeline(
    datasets: ModelDatasets, featurizer: HashedTerms, pipeline_dir: str
) -> DataFrame:
    """Fit each tag's IDF on its training rows, save it with the labels, and add ``features`` to all rows."""
    datasets = vectorize(datasets, featurizer)
    scales = {
        tag: summary.scale()
        for tag, summary in summarize_features(datasets.train).items()
    }
    Table(datasets.rows.sparkSession, pipeline_dir).replace(
        datasets.classes,
        features=asdict(featurizer),
        scales={tag: scale.tolist() for tag, scale in scales.items()},
    )
    return apply_scales(datasets.rows, scales)


def apply_feature_pipeline(questions_df: DataFrame, pipeline_dir: str) -> DataFrame:
    """Replace ``text`` with ``features`` using the pipeline saved by :func:`fit_feature_pipeline`.

    Rows with a tag that the pipeline was not fitted on are dropped.
    """
    table = Table(questions_df.sparkSession, pipeline_dir)
    if not table.exists():
        raise FileNotFoundError(f"{pipeline_dir} holds no fitted features.")
    properties = table.properties()
    scales = {tag: np.array(scale) for tag, scale in properties["scales"].items()}
    return apply_scales(
        HashedTerms(**properties["features"]).transform(questions_df), scales
    ).drop("vector")


def train_rankers(
    datasets: ModelDatasets,
    featurizer: Featurizer,
    training_config: Training = Training(),
    checkpoint: CheckpointConfig | None = None,
) -> TrainingResult:
    """Fit a ranker for every tag in ``datasets``. The scaling and classifiers are fitted on training rows only."""
    datasets = vectorize(datasets, featurizer)
    return TrainingResult(
        Rankers(
            featurizer,
            fit_one_vs_rest(
                datasets.train, datasets.classes, training_config, checkpoint
            ),
        ),
        datasets,
    )


def write_predictions(training_result: TrainingResult, output_dir: str) -> Table:
    """Write the class probabilities and true rank of every held-out duplicate, partitioned by tag."""
    predictions_df = training_result.ranked_test_rows().select(
        "tag",
        "id",
        "answer_id",
        "label",
        size("scores").cast("bigint").alias("num_classes"),
        col("scores").alias("probabilities"),
        "true_rank",
    )
    return Table(
        predictions_df.sparkSession, output_dir, partition_by=("tag",)
    ).replace(predictions_df)


def evaluate_by_tag(
    datasets: ModelDatasets, output_dir: str, config: Recipe = Recipe(), **properties
) -> DataFrame:
    """Train, save and evaluate a ranker per tag, and return a summary with one row per tag in ``config``.

    The summary is written last, with ``properties`` and the ``reports`` path, so it serves as the completion
    marker. An interrupted run leaves its checkpointed classifiers for the next run to reuse.
    """
    spark = datasets.rows.sparkSession
    checkpoint = CheckpointConfig(files.join(output_dir, "progress"), config.block_size)
    training_result = train_rankers(
        datasets, config.features, config.training, checkpoint
    )
    _, predictions_table = run_concurrently(
        spark,
        lambda: training_result.rankers.save(files.join(output_dir, "rankers")),
        lambda: write_predictions(
            training_result, files.join(output_dir, "predictions")
        ),
    )
    summary_df = materialize(
        average_rank(predictions_table.read(), datasets.classes, config.tags).select(
            "tag",
            lit(config.split.threshold).alias("threshold"),
            lit(config.features.num_features).alias("num_features"),
            "num_classes",
            "train_rows",
            "test_rows",
            "average_rank",
        )
    )
    summary_table = Table(spark, files.join(output_dir, "summary"))
    reports_dir = files.join(
        output_dir,
        "reports",
        f"run-{summary_table.manifest().version + 1:04d}-{uuid.uuid4().hex[:8]}",
    )
    write_reports(summary_df, reports_dir)
    return summary_table.replace(summary_df, reports=reports_dir, **properties).read()


def train_and_evaluate(
    spark: SparkSession,
    originals_path: str,
    duplicates_path: str,
    output_dir: str,
    tag: str,
    threshold: int = SplitRules.threshold,
    num_features: int = DEFAULT_NUM_FEATURES,
    stop_words: Sequence[str] | None = None,
    training_config: Training = Training(),
) -> DataFrame:
    """Run :func:`evaluate_by_tag` for one tag of the saved pair datasets, reading only that tag's files."""
    config = Recipe(
        [tag],
        SplitRules(threshold),
        HashedTerms(stop_words, num_features),
        training_config,
    )
    return evaluate_by_tag(
        build_model_datasets(
            read_pairs(spark, originals_path, duplicates_path, [tag]), config.split
        ),
        output_dir,
        config,
    )


def run_full_pipeline(
    spark: SparkSession, export: RawExport, output_dir: str, config: Recipe = Recipe()
) -> DataFrame:
    """Build the ``staged`` tables, ``corpus`` and ``evaluation`` under ``output_dir`` from a raw export.

    Each stage records a fingerprint of its inputs. A rerun skips the stages already completed for the same
    export and config, and recomputes the rest.
    """
    warehouse = Warehouse(spark, files.join(output_dir, "staged"))
    corpus = build_corpus_from_export(
        export, warehouse, files.join(output_dir, "corpus"), CorpusRules(config.tags)
    )
    fingerprint = hashlib.sha256(
        f"{corpus.properties()['built_from']} {config}".encode()
    ).hexdigest()
    evaluation_dir = files.join(output_dir, "evaluation")
    summary_table = Table(spark, files.join(evaluation_dir, "summary"))
    if summary_table.properties().get("built_from") == fingerprint:
        return summary_table.read()
    return evaluate_by_tag(
        build_model_datasets(corpus.read(), config.split),
        evaluation_dir,
        config,
        built_from=fingerprint,
    )
