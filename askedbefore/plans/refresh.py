"""Jobs that incrementally update stored tables, best answers and the corpus from a newer export.

A merge writes only the exported rows, with ``origin`` set to 'inserted' or 'replaced'. Rows that no export has
modified have no ``origin``. Downstream steps determine what to process from that column and the stored results,
not from the export, so each can be safely interrupted and rerun.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from askedbefore.execution import cached, map_concurrently, materialize
from askedbefore.operators import changes
from askedbefore.operators.corpus import CorpusRules, select_best_answers
from askedbefore.plans.corpus import get_corpus_table
from askedbefore.sources.export import EXPORT_TABLES, RawExport, deduplicate_export_rows
from askedbefore.sources.published import PublishedCorpus
from askedbefore.sources.records import rejected
from askedbefore.sources.tables import Table
from askedbefore.sources.warehouse import Warehouse


def upsert_export(export: RawExport, warehouse: Warehouse, table_name: str) -> Table:
    """Upsert one table of ``export`` into the warehouse, replacing all existing rows for each exported id."""
    table = warehouse.table(EXPORT_TABLES[table_name])
    if table.properties().get("merged") == export.export_id:
        return table
    with cached(export.parse(table_name)) as parsed:
        warehouse.quarantine(EXPORT_TABLES[table_name]).replace(rejected(parsed))
        existing_df = table.read()
        updates = changes.with_merge_status(
            deduplicate_export_rows(parsed, table_name), existing_df
        )
        # Align schemas: a table loaded from CSV may have wider integer types and more columns than an export.
        aligned_updates = existing_df.limit(0).unionByName(
            updates, allowMissingColumns=True
        )
        return table.upsert(aligned_updates, ["id"], merged=export.export_id)


def update_best_answers(export: RawExport, warehouse: Warehouse) -> DataFrame:
    """Upsert exported answers, update the ``best_answers`` table, and return questions whose best answer changed."""
    best_answers_table = warehouse.table("best_answers")
    if not best_answers_table.exists():
        best_answers_table.replace(
            select_best_answers(warehouse.table("answers").read())
        )
    old_best_answers = best_answers_table.read()
    comparison = materialize(
        changes.compare_best_answers(
            old_best_answers, upsert_export(export, warehouse, "answers").read()
        )
    )
    changes_table = warehouse.table("best_answer_changes")
    changes_table.replace(
        comparison.filter(~col("old_answer_id").eqNullSafe(col("new_answer_id")))
    )
    best_answers_table.replace(
        changes.apply_best_answer_changes(old_best_answers, comparison)
    )
    return changes_table.read()


def refresh_corpus(
    export: RawExport, warehouse: Warehouse, corpus_path: str
) -> DataFrame:
    """Upsert ``export`` into the four warehouse tables, update the corpus at ``corpus_path``, and return the diff.

    For a published corpus, only the affected files are rewritten. A corpus table is atomically replaced in full.
    """
    published = PublishedCorpus(warehouse.spark, corpus_path)
    table = get_corpus_table(warehouse.spark, corpus_path)
    if published.exists():
        existing_df = published.read()
        config = published.rules()
    else:
        existing_df = table.read()
        config = CorpusRules(**table.properties()["rules"])
    map_concurrently(
        warehouse.spark,
        lambda table_name: upsert_export(export, warehouse, table_name),
        EXPORT_TABLES,
    )
    changes_table = warehouse.table("corpus_changes")
    diff_df = changes_table.replace(
        changes.diff_corpus(existing_df, warehouse.forum(), config)
    ).read()
    if published.exists():
        published.apply(diff_df)
    elif not diff_df.isEmpty():
        table.replace(
            changes.apply_corpus_changes(existing_df, diff_df), rules=asdict(config)
        )
    return diff_df
