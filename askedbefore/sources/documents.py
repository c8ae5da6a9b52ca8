"""Append-only collections of schemaless documents, stored as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askedbefore.sources import files
from askedbefore.sources.tables import create_isolated_writer
from askedbefore.sources.warehouse import DEFAULT_BATCH_SIZE

DOCUMENT_SCHEMA = "line_id bigint, attributes map<string, string>"


def write_documents(
    documents: DataFrame,
    base_dir: str,
    collection: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Append ``documents`` to a collection, writing at most ``batch_size`` records per file."""
    create_isolated_writer(documents).mode("append").option(
        "maxRecordsPerFile", batch_size
    ).json(_collection_path(base_dir, collection))


def read_documents(spark: SparkSession, base_dir: str, collection: str) -> DataFrame:
    """Read all documents in a collection."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(
        _collection_path(base_dir, collection)
    )


def _collection_path(base_dir: str, collection: str) -> str:
    return files.join(base_dir, "collections", files.validate_folder_name(collection))
