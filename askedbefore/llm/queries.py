"""Queries that run each operator on a full table with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, regexp_extract, sha2, size

from askedbefore.llm.backoff import score_leave_one_out
from askedbefore.llm.decontamination import find_contamination
from askedbefore.llm.embedding_dedup import group_duplicate_embeddings
from askedbefore.llm.inputs import (
    is_held_out,
    read_table,
    tokenizer_path,
    read_training_labels,
)
from askedbefore.llm.line_dedup import dedup_lines
from askedbefore.llm.near_duplicates import group_near_duplicates
from askedbefore.llm.packing import pack
from askedbefore.llm.quality import train_quality_model
from askedbefore.llm.tasks import ensure_min_partitions, utf8_bytes
from askedbefore.llm.token_counts import count_tokens
from askedbefore.llm.token_ids import tokenize_and_chunk
from askedbefore.llm.toxicity import train_toxicity_model
from askedbefore.llm.url_rules import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_rules,
    url_path,
)
from askedbefore.operators.skew import lookup_join

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
CONTEXT_TOKENS = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Training uses only the positive labels."""
    docs = read_table(spark, data_dir, "documents")
    trusted = read_training_labels(spark, data_dir).filter(col("quality") == 1)
    return _predictions(
        docs,
        train_quality_model(docs.filter(~is_held_out()), trusted).score(),
        QUALITY_THRESHOLD,
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's leave-one-out trigram score and perplexity."""
    return score_leave_one_out(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2(utf8_bytes(), 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's placement in the training sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    return _predictions(
        docs,
        train_toxicity_model(docs, read_training_labels(spark, data_dir)).score(),
        TOXICITY_THRESHOLD,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate matches and group among embeddings with the same label."""
    return group_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from labelled pages.

    Pages are joined to labels on the document id in their URL path. A page is labelled as blocked if its document is
    labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path("url"), r"/(\d+)", 1).try_cast("long")
    with_doc_id = pages.withColumn("doc_id", doc_id)
    labelled = lookup_join(
        with_doc_id,
        read_training_labels(spark, data_dir),
        "doc_id",
        spread_by="page_id",
    )
    mined_rules = mine_rules(
        labelled.withColumn("blocked", (col("toxic") == 1) | (col("quality") == 0))
    )
    return classify_urls(pages, mined_rules, SITE_RULES).drop("url")


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = ensure_min_partitions(docs).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
