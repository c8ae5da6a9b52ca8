"""Queries that merge the incremental export into the staged tables and their downstream datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from askedbefore.execution import (
    materialize,
    new_scratch_dir,
    run_concurrently,
    union_all,
)
from askedbefore.operators.corpus import PAIR_COLUMNS
from askedbefore.plans import refresh
from askedbefore.plans.corpus import build_corpus
from askedbefore.queries.inputs import create_scratch_warehouse
from askedbefore.sources.export import RawExport
from askedbefore.sources.forum import TABLE_ALIASES, Forum, read_table
from askedbefore.sources.published import DATASETS, PublishedCorpus


def upsert_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the questions table, marking each row as 'kept', 'inserted' or 'replaced'."""
    warehouse = create_scratch_warehouse(spark).seed(
        {"questions": read_table(spark, data_dir, "questions")}
    )
    merged_df = refresh.upsert_export(
        RawExport.from_tables(spark, data_dir), warehouse, "questions"
    ).read()
    return merged_df.drop("closed_date").fillna("kept", "origin")


def best_answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions whose best answer, and therefore class, changes with the exported answers and votes."""
    warehouse = create_scratch_warehouse(spark).seed(
        {"answers": read_table(spark, data_dir, "answers")}
    )
    return refresh.update_best_answers(
        RawExport.from_tables(spark, data_dir), warehouse
    )


def refresh_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the export to the saved corpus and return the inserted, updated and deleted pairs."""
    forum = Forum.read(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    corpus_dir = new_scratch_dir(spark)
    run_concurrently(
        spark,
        lambda: warehouse.seed(forum.tables()),
        lambda: build_corpus(forum, corpus_dir),
    )
    return refresh.refresh_corpus(
        RawExport.from_tables(spark, data_dir), warehouse, corpus_dir
    )


def publish_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pairs and read them as plain Parquet before (edition 1) and after (edition 2) merging the export."""
    tables = {
        TABLE_ALIASES.get(name, name): table
        for name, table in Forum.read(spark, data_dir).tables().items()
    }
    warehouse = create_scratch_warehouse(spark).seed(tables)
    published = PublishedCorpus(spark, new_scratch_dir(spark)).publish(
        Forum.read_checked(spark, warehouse.folder)
    )

    def read_current_snapshot(version: int) -> DataFrame:
        datasets = (
            spark.read.parquet(published.path(kind)).withColumn("kind", lit(kind))
            for kind in DATASETS
        )
        return union_all(datasets).select(
            lit(version).alias("edition"), "kind", *PAIR_COLUMNS
        )

    initial_snapshot_df = materialize(read_current_snapshot(1))
    refresh.refresh_corpus(
        RawExport.from_tables(spark, data_dir), warehouse, published.folder
    )
    return initial_snapshot_df.unionByName(read_current_snapshot(2))
