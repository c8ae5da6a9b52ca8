"""Cleaned text, terms, term statistics and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    lit,
    size,
    unwrap_udt,
)

from askedbefore.execution import new_scratch_dir, repartition_if_small
from askedbefore.functions import sentences, text
from askedbefore.functions.labels import shuffle_key
from askedbefore.models import features
from askedbefore.models.tagger import PosTagger
from askedbefore.operators import vocabulary
from askedbefore.plans.training import fit_feature_pipeline
from askedbefore.queries.inputs import (
    build_default_featurizer,
    tables,
    build_term_datasets,
    build_text_datasets,
)
from askedbefore.sources.forum import read_stop_words, read_table


def _read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "questions").select("id", "body")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.with_terms(
        _read_bodies(spark, data_dir), read_stop_words(spark, data_dir), "body"
    )


def _read_tagged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged_questions = vocabulary.select_tagged_questions(
        *tables(spark, data_dir, "questions", "question_tags")
    )
    return vocabulary.with_terms(tagged_questions, read_stop_words(spark, data_dir))


def _read_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_body = text.clean_text(coalesce("body", lit("")))
    return repartition_if_small(read_table(spark, data_dir, "prose_bodies")).select(
        "id", cleaned_body.alias("prose")
    )


def _bucket_counts() -> Column:
    return unwrap_udt("vector")["values"].cast("array<int>")


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove HTML tags and single-line code blocks from each question body."""
    return read_table(spark, data_dir, "questions").select(
        "id", text.strip_markup(col("body")).alias("stripped")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove code blocks, links, HTML tags and URLs from each question body."""
    return read_table(spark, data_dir, "questions").select(
        "id", text.clean_text(col("body")).alias("cleaned")
    )


def question_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's token count and its terms (tokens with stop words removed)."""
    tokenized = _read_bodies(spark, data_dir).select(
        "id", text.prose_tokens(col("body")).alias("tokens")
    )
    terms = text.remove_stop_words(col("tokens"), read_stop_words(spark, data_dir))
    return tokenized.select(
        "id", size("tokens").alias("token_count"), terms.alias("terms")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's term frequencies over 300 hash buckets."""
    return features.hashing_tf(_read_documents(spark, data_dir)).select(
        "id",
        size("terms").alias("term_count"),
        size(array_distinct("terms")).alias("distinct_terms"),
        unwrap_udt("vector")["indices"].alias("buckets"),
        _bucket_counts().alias("counts"),
    )


def term_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each question."""
    return vocabulary.compute_tf_idf(_read_documents(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and hashed TF-IDF features for training and test rows, fitting on training rows only."""
    feature_rows = fit_feature_pipeline(
        build_text_datasets(spark, data_dir),
        build_default_featurizer(spark, data_dir),
        new_scratch_dir(spark),
    )
    term_count = aggregate(_bucket_counts(), lit(0), lambda total, count: total + count)
    return feature_rows.select(
        "tag",
        "id",
        "answer_id",
        "split",
        "label",
        term_count.alias("term_count"),
        "features",
    )


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent training terms per tag, as an interpretable alternative to feature hashing."""
    datasets = build_term_datasets(spark, data_dir)
    return vocabulary.build_top_vocabulary(datasets.train, datasets.classes)


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training term's hash bucket and its share of that bucket, to help interpret hashed weights."""
    return features.bucket_collisions(build_term_datasets(spark, data_dir).train)


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by TF-IDF weight for each selected class."""
    datasets = build_term_datasets(spark, data_dir)
    return vocabulary.find_top_terms_per_class(datasets.train, datasets.classes)


def term_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bigrams that occur at least three times within a language tag."""
    return vocabulary.find_collocations(_read_tagged_documents(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per tag, to size its hashed feature space."""
    return vocabulary.approx_vocabulary_size(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "question_tags")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms per language tag, as candidates for tag-specific stop words."""
    return vocabulary.approx_frequent_terms(_read_tagged_documents(spark, data_dir))


def sentence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence, question and word-type counts, plus sentence and word lengths, for each prose body."""
    return (
        _read_prose(spark, data_dir)
        .withColumns(sentences.sentence_features(col("prose")))
        .drop("prose")
    )


def learn_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a part-of-speech tagger, then tag all prose bodies and the held-out 25% of annotated sentences."""
    tokens = F.filter("tokens", lambda token: token["word"].isNotNull())
    annotated = read_table(spark, data_dir, "annotated_sentences").withColumn(
        "tokens", tokens
    )
    is_held_out = shuffle_key(col("sentence_id")) >= "c"
    held_out = annotated.filter(is_held_out).select(
        lit("sentence"), "sentence_id", "tokens.word"
    )
    bodies = _read_prose(spark, data_dir).select(
        lit("body"), "id", sentences.tokenize_with_punctuation(col("prose"))
    )
    return PosTagger.fit(annotated.filter(~is_held_out)).tag(
        held_out.union(bodies).toDF("source", "id", "words")
    )
