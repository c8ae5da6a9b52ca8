"""Jobs that build, read and publish the corpus of labelled pairs.

A corpus is one :class:`~askedbefore.sources.tables.Table` that holds two Parquet datasets,
``kind=original`` and ``kind=duplicate``, each partitioned by tag. They are published atomically, so a
reader never sees new originals with old duplicates. External consumers can use
:class:`~askedbefore.sources.published.PublishedCorpus`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from askedbefore.execution import map_concurrently, materialize
from askedbefore.operators import demand, threads
from askedbefore.operators.corpus import (
    DEFAULT_TAGS,
    PAIR_COLUMNS,
    PAIR_SCHEMA,
    CorpusRules,
    duplicate_pairs,
    build_labelled_pairs,
    build_original_pairs,
)
from askedbefore.operators.skew import first_per_group
from askedbefore.plans.ingest import stage_export
from askedbefore.sources import files, jdbc
from askedbefore.sources.export import RawExport
from askedbefore.sources.forum import FORUM_TABLES, REQUIRED_COLUMNS, Forum
from askedbefore.sources.records import snake_case
from askedbefore.sources.tables import Table, read_parquet
from askedbefore.sources.warehouse import Warehouse


def get_corpus_table(spark: SparkSession, path: str) -> Table:
    """Return the corpus table at ``path``."""
    return Table(spark, path, partition_by=("kind", "tag"))


def build_corpus(
    forum: Forum, output_path: str, config: CorpusRules = CorpusRules()
) -> Table:
    """Write the originals and duplicates of ``forum``, partitioned by tag. Fails if the output already exists."""
    return get_corpus_table(forum.spark, output_path).create(
        build_labelled_pairs(forum, config), rules=asdict(config)
    )


def build_corpus_from_database(
    spark: SparkSession,
    url: str,
    output_path: str,
    config: CorpusRules = CorpusRules(),
    tables: Sequence[str] = FORUM_TABLES,
    **options,
) -> Table:
    """Run :func:`build_corpus` on tables read from a staging database over JDBC.

    The required columns are materialized once, so joins and their retries don't query the database again.
    """
    jdbc_tables = jdbc.read_forum(spark, url, tables, **options).tables()
    materialized_tables = map_concurrently(
        spark,
        lambda name: materialize(jdbc_tables[name].select(*REQUIRED_COLUMNS[name])),
        jdbc_tables,
    )
    return build_corpus(Forum(*materialized_tables), output_path, config)


def build_corpus_from_export(
    export: RawExport,
    warehouse: Warehouse,
    output_path: str,
    config: CorpusRules = CorpusRules(),
) -> Table:
    """Stage a raw export in ``warehouse`` and build its corpus, skipping steps completed by a previous run."""
    stage_export(export, warehouse)
    corpus = get_corpus_table(warehouse.spark, output_path)
    fingerprint = (
        f"{export.export_id} {sorted(config.tags)} {config.which} {config.text_from}"
    )
    if corpus.properties().get("built_from") != fingerprint:
        corpus.replace(
            build_labelled_pairs(warehouse.forum(), config),
            rules=asdict(config),
            built_from=fingerprint,
        )
    return corpus


def read_pairs(
    spark: SparkSession,
    originals_path: str,
    duplicates_path: str,
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Read original and duplicate pairs, with partition pruning on ``tags``.

    Each path is either a corpus or a plain Parquet dataset of that kind. Column names such as ``answerId`` are
    normalized to snake case. If a single tag is requested, a path may also be that tag's partition directory.
    """

    def read_kind(path: str, kind: str) -> DataFrame:
        raw_df = read_parquet(spark, path)
        pairs = raw_df.toDF(*map(snake_case, raw_df.columns))
        partition_values = (
            {"kind": kind, "tag": tags[0]}
            if tags and len(tags) == 1
            else {"kind": kind}
        )
        pairs = pairs.withColumns(
            {
                name: lit(value)
                for name, value in partition_values.items()
                if name not in pairs.columns
            }
        )
        return pairs.filter(col("kind") == kind).to(
            StructType.fromDDL(f"kind string, {PAIR_SCHEMA}")
        )

    pairs = read_kind(originals_path, "original").unionByName(
        read_kind(duplicates_path, "duplicate")
    )
    if tags is not None:
        pairs = pairs.filter(col("tag").isin(list(tags)))
    if originals_path == duplicates_path:
        return pairs
    # Deduplicate: separately written datasets may repeat a pair or list an original among its own duplicates.
    return first_per_group(pairs, ["tag", "id", "answer_id"], [desc("kind")])


def query_temp_views(
    spark: SparkSession, tables: Mapping[str, DataFrame], query: str, **parameters
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query``, binding ``parameters`` to ``:name`` markers."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query, args=parameters)


def run_sql(
    forum: Forum, query: str, config: CorpusRules = CorpusRules(), **parameters
) -> DataFrame:
    """Run SQL over the four forum tables and the views ``originals`` and ``duplicates``."""
    pairs = {
        "originals": build_original_pairs(forum, config),
        "duplicates": duplicate_pairs(forum, config),
    }
    views = {
        **forum.tables(),
        **{name: df.select(*PAIR_COLUMNS) for name, df in pairs.items()},
    }
    return query_temp_views(forum.spark, views, query, **parameters)


def publish_catalog(
    forum: Forum, output_path: str, tags: Sequence[str] = DEFAULT_TAGS
) -> Table:
    """Write the catalog that maps predicted answer ids to human-readable details, partitioned by tag."""
    return Table(forum.spark, output_path, partition_by=("tag",)).replace(
        demand.answer_catalog(forum, tags)
    )


def merge_threads(forum: Forum, output_path: str) -> Table:
    """Merge duplicates into their root questions. Write the ``redirects`` and ``threads`` tables and return the latter."""
    redirects_table = Table(forum.spark, files.join(output_path, "redirects")).replace(
        threads.build_redirects(forum)
    )
    return Table(forum.spark, files.join(output_path, "threads")).replace(
        threads.build_threads(forum, redirects_table.read())
    )
