"""Queries that train, evaluate and apply the answer rankers."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from askedbefore.execution import new_scratch_dir, run_concurrently
from askedbefore.models import binary
from askedbefore.models.boosted import boosted_ranks
from askedbefore.models.features import HashedTerms
from askedbefore.models.neural import neural_scores
from askedbefore.models.one_vs_rest import (
    CheckpointConfig,
    TrainingPaused,
    fit_one_vs_rest,
)
from askedbefore.models.rankers import Rankers
from askedbefore.models.router import TagRouter
from askedbefore.models.syntax import SyntaxFeatures
from askedbefore.operators import ranking
from askedbefore.operators.corpus import DEFAULT_TAGS
from askedbefore.operators.splitting import SplitRules
from askedbefore.operators.vocabulary import select_tagged_questions
from askedbefore.plans import experiments, matching, retraining, training
from askedbefore.plans.corpus import build_corpus
from askedbefore.queries.inputs import (
    build_default_featurizer,
    create_scratch_warehouse,
    train_and_save_rankers,
    tables,
    build_term_datasets,
    build_text_datasets,
    train_default_rankers,
)
from askedbefore.sources.export import RawExport
from askedbefore.sources.forum import Forum, read_stop_words, read_table

# Tag used by the single-tag queries.
TAG = "python"
FULL_TRAINING_THRESHOLD = 12
NEURAL_FEATURES = 1024


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus, train the python ranker from its files, and report the correct answer's average rank."""
    corpus_dir = build_corpus(
        Forum.read(spark, data_dir), new_scratch_dir(spark)
    ).folder
    stop_words = read_stop_words(spark, data_dir)
    return training.train_and_evaluate(
        spark,
        corpus_dir,
        corpus_dir,
        new_scratch_dir(spark),
        TAG,
        stop_words=stop_words,
    )


def evaluate_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate a ranker for each language tag, and return the evaluation summary."""
    config = training.Recipe(features=build_default_featurizer(spark, data_dir))
    return training.evaluate_by_tag(
        build_text_datasets(spark, data_dir), new_scratch_dir(spark), config
    )


def export_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw CSV and XML export alone, and return the evaluation summary."""
    config = training.Recipe(features=build_default_featurizer(spark, data_dir))
    return training.run_full_pipeline(
        spark, RawExport.from_tables(spark, data_dir), new_scratch_dir(spark), config
    )


def resume_full_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train at the low threshold, pause halfway, resume from the checkpoint, and return the saved classifiers."""
    featurizer = build_default_featurizer(spark, data_dir)
    checkpoint_dir = new_scratch_dir(spark)
    model_dir = new_scratch_dir(spark)
    datasets = training.vectorize(
        build_text_datasets(spark, data_dir, rules=SplitRules(FULL_TRAINING_THRESHOLD)),
        featurizer,
    )
    with suppress(TrainingPaused):
        halfway_checkpoint = CheckpointConfig(
            checkpoint_dir, block_size=datasets.classes.count() // 2, max_blocks=1
        )
        fit_one_vs_rest(datasets.train, datasets.classes, progress=halfway_checkpoint)
    Rankers(
        featurizer,
        fit_one_vs_rest(
            datasets.train, datasets.classes, progress=CheckpointConfig(checkpoint_dir)
        ),
    ).save(model_dir)
    return Rankers.load(spark, model_dir).model.classifiers


def retrain_on_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the incremental export and compare old and new rankers per class on duplicates unseen by both."""
    forum = Forum.read(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    corpus_dir = new_scratch_dir(spark)
    old_model_dir, *_ = run_concurrently(
        spark,
        lambda: train_and_save_rankers(spark, data_dir),
        lambda: warehouse.seed(forum.tables()),
        lambda: build_corpus(forum, corpus_dir),
    )
    export = RawExport.from_tables(spark, data_dir)
    config = training.Recipe(features=build_default_featurizer(spark, data_dir))
    return retraining.retrain_on_export(
        export, warehouse, corpus_dir, old_model_dir, new_scratch_dir(spark), config
    )


def one_vs_rest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities and the correct answer's rank for every held-out duplicate."""
    return training.write_predictions(
        train_default_rankers(spark, data_dir), new_scratch_dir(spark)
    ).read()


def class_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranking quality for each class and the class it is confused with."""
    training_result = train_default_rankers(spark, data_dir)
    return ranking.summarize_class_errors(
        training_result.ranked_test_rows(), training_result.sets.classes
    )


def ranker_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-1, top-3, top-5 and top-10 hit rates of each tag's ranker."""
    return ranking.compute_hit_rates(
        train_default_rankers(spark, data_dir).ranked_test_rows()
    )


def suggestion_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and precision on held-out duplicates, to help choose a score cutoff for suggestions."""
    return ranking.evaluate_score_cutoffs(
        train_default_rankers(spark, data_dir).ranked_test_rows()
    )


def match_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every answer class in each incoming question's tags using saved rankers."""
    incoming_df = read_table(spark, data_dir, "incoming_questions")
    return matching.match_questions(
        train_and_save_rankers(spark, data_dir), incoming_df, new_scratch_dir(spark)
    ).read()


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely answer class for every archived question, for moderator review."""
    training_result = train_default_rankers(spark, data_dir)
    forum = Forum.read(spark, data_dir)
    return matching.flag_duplicates(
        training_result.rankers, training_result.sets, forum, new_scratch_dir(spark)
    ).read()


def binary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out duplicate's probability of belonging to the largest class of its tag."""
    return binary.binary_classifier(
        training.vectorize(
            build_text_datasets(spark, data_dir),
            build_default_featurizer(spark, data_dir),
        )
    )


def vocabulary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the binary classifier on the python tag's 500-word vocabulary, fitted to convergence for reproducibility."""
    predictions_df = binary.vocabulary_classifier(
        build_term_datasets(spark, data_dir, [TAG]).stored(), TAG
    )
    return predictions_df.select(
        "id", "answer_id", "is_positive", "probability", "train_loss"
    )


def compare_ranker_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how class weights, text cleaning and hash bucket count each affect the python tag's average rank."""
    variants = experiments.standard_variants(read_stop_words(spark, data_dir))
    num_features_exprs = [
        when(col("variant") == name, variant.features.num_features)
        for name, variant in variants.items()
    ]
    return experiments.compare_variants(
        build_text_datasets(spark, data_dir, [TAG]), [TAG], variants
    ).select(
        "variant",
        coalesce(*num_features_exprs).alias("num_features"),
        "num_classes",
        "train_rows",
        "test_rows",
        "average_rank",
    )


def cross_validate_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation for the python tag over three regularization strengths.

    Return the average rank for each strength and indicate which one was selected.
    """
    datasets = build_text_datasets(spark, data_dir, [TAG])
    return experiments.cross_validate(
        datasets, TAG, build_default_featurizer(spark, data_dir), new_scratch_dir(spark)
    )


def backtest_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rankers with a cutoff one year before the latest question and evaluate on that year's duplicates."""
    pairs_df = build_corpus(Forum.read(spark, data_dir), new_scratch_dir(spark)).read()
    return experiments.backtest(
        pairs_df, DEFAULT_TAGS, build_default_featurizer(spark, data_dir)
    )


def embedding_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's average rank using mean word vectors instead of TF-IDF."""
    questions_df = read_table(spark, data_dir, "questions")
    stop_words = read_stop_words(spark, data_dir)
    datasets = build_text_datasets(spark, data_dir)
    return experiments.evaluate_word_vectors(
        datasets, questions_df, DEFAULT_TAGS, stop_words, new_scratch_dir(spark)
    )


def boosted_answer_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's average rank using a single boosted-tree model to score all of its classes."""
    datasets = build_term_datasets(spark, data_dir).stored()
    return ranking.average_rank(boosted_ranks(datasets), datasets.classes, DEFAULT_TAGS)


def phrase_feature_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tag's average rank with and without phrase features learned from its training rows."""
    datasets = build_text_datasets(spark, data_dir)
    featurizer = build_default_featurizer(spark, data_dir)
    return experiments.evaluate_phrases(
        datasets, DEFAULT_TAGS, featurizer, new_scratch_dir(spark)
    )


def neural_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every held-out duplicate's class probabilities and true rank, using one neural network per tag."""
    datasets = build_text_datasets(spark, data_dir)
    featurizer = HashedTerms(read_stop_words(spark, data_dir), NEURAL_FEATURES)
    return experiments.evaluate_scores(
        neural_scores(datasets, featurizer),
        datasets,
        DEFAULT_TAGS,
        new_scratch_dir(spark),
    )


def ensemble_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tag's average rank using classifiers, centroids, and an ensemble of the two."""
    return experiments.evaluate_ensemble(
        build_text_datasets(spark, data_dir),
        DEFAULT_TAGS,
        build_default_featurizer(spark, data_dir),
    )


def syntax_feature_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tag's average rank with and without syntax features. A negative ``rank_change`` is better."""
    stop_words = read_stop_words(spark, data_dir)
    variants = {
        "terms": experiments.Variant(HashedTerms(stop_words)),
        "terms_and_syntax": experiments.Variant(SyntaxFeatures(stop_words)),
    }
    comparison_df = experiments.compare_variants(
        build_text_datasets(spark, data_dir), DEFAULT_TAGS, variants
    )
    baseline_rank = F.max(when(col("variant") == "terms", col("average_rank"))).over(
        Window.partitionBy("tag")
    )
    return comparison_df.withColumn("rank_change", col("average_rank") - baseline_rank)


def route_untagged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming question's language tag from its body and return it alongside the actual tag."""
    tagged_df = select_tagged_questions(
        *tables(spark, data_dir, "questions", "question_tags")
    )
    router = TagRouter.fit(tagged_df, read_stop_words(spark, data_dir))
    return router.route(read_table(spark, data_dir, "incoming_questions"))
