"""Helpers for reading corpus tables, selecting the training split, and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from askedbefore.sources import files

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the holdout fold: the 20% of documents whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout fold."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
