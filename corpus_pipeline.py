"""Corpus pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with ``labels`` and ``benchmark``.
All stages except the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import string
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, crc32, lit, when

from askedbefore.execution import release, materialize_with_cleanup
from askedbefore.llm.decontamination import find_contamination
from askedbefore.llm.inputs import (
    is_held_out,
    read_table,
    tokenizer_path,
    read_training_labels,
)
from askedbefore.llm.line_dedup import dedup_lines
from askedbefore.llm.near_duplicates import drop_near_duplicates
from askedbefore.llm.packing import pack
from askedbefore.llm.quality import train_quality_model
from askedbefore.llm.queries import PACKING_TOKENIZER, QUALITY_THRESHOLD
from askedbefore.llm.token_ids import tokenize_and_chunk


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or blank text."""
    positive_labels = read_training_labels(spark, sf_dir).filter(col("quality") == 1)
    return train_quality_model(docs.filter(~is_held_out()), positive_labels).keep(
        docs, QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents that become blank as a result."""
    aliased_df = _alias_passthrough_columns(docs)
    is_changed = col("n_dropped") > 0
    deduped_df = dedup_lines(aliased_df).filter(
        ~is_changed | (btrim("text", lit(string.whitespace)) != "")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_changed, length).otherwise(col("n_chars"))
        )
    return deduped_df.select(aliased_df.columns).toDF(*docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group. Documents without words are always kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark passage, since the surrounding text may leak the answer."""
    aliased_df = _alias_passthrough_columns(docs)
    contamination_df = find_contamination(
        aliased_df, read_table(spark, sf_dir, "benchmark")
    )
    return (
        contamination_df.filter(col("n_hit") == 0)
        .select(aliased_df.columns)
        .toDF(*docs.columns)
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a packed sequence."""
    return pack(tokenize_and_chunk(docs, tokenizer_path(PACKING_TOKENIZER))).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(previous_df)
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Give passthrough columns positional aliases so that columns added by an operator cannot overwrite them."""
    stage_columns = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in stage_columns else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
