"""Similarity-based answer ranking that requires no trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askedbefore.operators import ranking
from askedbefore.operators.corpus import DEFAULT_TAGS, build_original_pairs
from askedbefore.operators.neighbours import find_similar_originals
from askedbefore.operators.similarity import (
    ROW_KEY,
    Centroids,
    overlap_answers,
    overlap_ranks,
    overlap_scores,
)
from askedbefore.operators.splitting import ModelDatasets
from askedbefore.operators.vocabulary import prepare_questions_for_matching, with_terms
from askedbefore.queries.inputs import build_term_datasets
from askedbefore.sources.forum import Forum, read_stop_words, read_table


def _select_test_terms(datasets: ModelDatasets) -> DataFrame:
    return datasets.test.select(*ROW_KEY, "terms")


def _read_incoming_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = prepare_questions_for_matching(
        read_table(spark, data_dir, "incoming_questions")
    )
    return with_terms(questions, read_stop_words(spark, data_dir))


def merge_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test duplicate's Jaccard similarity to every class in its tag, as an array in label order."""
    datasets = build_term_datasets(spark, data_dir)
    return overlap_scores(_select_test_terms(datasets), datasets).select(
        "tag", "id", "answer_id", "label", "scores"
    )


def rank_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five answers per incoming question, ranked by Jaccard similarity to their original questions."""
    datasets = build_term_datasets(spark, data_dir)
    return overlap_answers(_read_incoming_terms(spark, data_dir), datasets, k=5)


def true_class_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each test duplicate's true class by Jaccard similarity, and the number of tied classes."""
    datasets = build_term_datasets(spark, data_dir)
    ranked = overlap_ranks(_select_test_terms(datasets), datasets)
    return ranked.select(
        "tag", "id", "answer_id", "true_score", "true_rank", "tied_classes"
    )


def baseline_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rank for the class-size and term-overlap baselines, to benchmark trained rankers."""
    datasets = build_term_datasets(spark, data_dir)
    return ranking.evaluate_baselines(
        overlap_ranks(_select_test_terms(datasets), datasets),
        datasets.classes,
        DEFAULT_TAGS,
    )


def centroid_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true class's rank and the top answer, by cosine similarity to each class's TF-IDF centroid."""
    datasets = build_term_datasets(spark, data_dir).stored()
    ranked = (
        Centroids.fit(datasets)
        .ranks()
        .select("tag", "id", "answer_id", "true_score", "true_rank", "top_label")
    )
    return ranking.with_answer_id(
        ranked, datasets.classes, "top_label", "top_answer_id"
    )


def suspect_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that are much more similar to another class than their own, and so may be mislabelled."""
    datasets = build_term_datasets(spark, data_dir).stored()
    return ranking.find_suspect_labels(
        Centroids.fit(datasets).leave_one_out_scores("duplicate"), datasets.classes
    )


def approx_similar_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest answered questions for each incoming question, covering answers too rare to have a classifier."""
    originals = build_original_pairs(Forum.read(spark, data_dir)).select(
        "id", "tag", "answer_id", "text"
    )
    return find_similar_originals(
        _read_incoming_terms(spark, data_dir),
        with_terms(originals, read_stop_words(spark, data_dir)),
    )
