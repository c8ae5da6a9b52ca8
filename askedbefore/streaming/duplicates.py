"""Streaming jobs that build labelled pairs and class sizes from incoming duplicate links.

The other forum tables are treated as static. These jobs deduplicate against their own tables instead of using
streaming state, so a link can be redelivered after any delay. Most links are created soon after their question,
so a batch's duplicate questions fall into a few narrow ID ranges, and lookups are limited to those ranges.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
    width_bucket,
)
from pyspark.sql.streaming import StreamingQuery

from askedbefore.execution import cached, materialize
from askedbefore.operators.corpus import (
    CLASS_KEY,
    DEFAULT_TAGS,
    PAIR_COLUMNS,
    PAIR_SCHEMA,
    CorpusRules,
    build_answer_classes,
    attach_text,
    assign_class_members,
    build_duplicate_edges,
    filter_duplicate_links,
)
from askedbefore.operators.skew import lookup_join, top_k_per_group
from askedbefore.operators.splitting import SplitRules
from askedbefore.sources import files
from askedbefore.sources.forum import Forum, with_parsed_date
from askedbefore.sources.tables import Table, write_partitioned_parquet
from askedbefore.streaming.runtime import (
    append_batch_idempotently,
    for_each_batch,
    is_batch_committed,
)

EDGE_KEY = ["id", "original_id"]
RANGES_PER_BATCH = 32


def build_id_range_filter(links: DataFrame) -> Column:
    """Build a range predicate on a batch's duplicate question IDs, for data skipping with Parquet statistics.

    IDs are grouped into equal-width buckets, each narrowed to its min and max, so an isolated late link adds one ID.
    """
    ids = filter_duplicate_links(links).select("post_id")
    bounds = F.min("post_id").alias("lowest"), F.max("post_id").alias("highest")
    min_id, max_id = ids.agg(*bounds).first()
    buckets = (
        ids.groupBy(width_bucket("post_id", lit(min_id), lit(max_id), RANGES_PER_BATCH))
        .agg(*bounds)
        .collect()
    )
    return reduce(
        operator.or_,
        (col("id").between(bucket.lowest, bucket.highest) for bucket in buckets),
        lit(False),
    )


def grow_duplicates(
    links: DataFrame,
    forum: Forum,
    folder: str,
    tags: Sequence[str] = DEFAULT_TAGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that labels incoming duplicate links and appends pairs not already in the dataset.

    The anti-join against existing pairs handles redelivered links, replayed batches and partially written batches.
    """
    classes = materialize(build_answer_classes(forum, CorpusRules(tags)))
    output_path = files.join(folder, "duplicates")
    files.make_folder(forum.spark, output_path)

    def append_new_pairs(batch: DataFrame, _: int) -> None:
        edges = build_duplicate_edges(batch)
        in_range = build_id_range_filter(batch)
        existing_pairs = read_streamed_duplicates(forum.spark, folder).filter(in_range)
        new_members = assign_class_members(edges, classes).join(
            existing_pairs, ["tag", "id", "answer_id"], "anti"
        )
        pairs = attach_text(
            new_members, forum.questions.filter(in_range), keys_like=edges
        ).select(*PAIR_COLUMNS)
        write_partitioned_parquet(pairs, output_path, mode="append")

    return for_each_batch(links, append_new_pairs, folder, interval)


def read_streamed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`grow_duplicates`, a plain Parquet dataset partitioned by tag."""
    return (
        spark.read.schema(PAIR_SCHEMA)
        .parquet(files.join(folder, "duplicates"))
        .select(*PAIR_COLUMNS)
    )


def follow_class_growth(
    links: DataFrame,
    forum: Forum,
    folder: str,
    tags: Sequence[str] = DEFAULT_TAGS,
    rules: SplitRules = SplitRules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks each class's ``duplicates`` count, ``trainable`` flag and ``trainable_at`` time.

    A late link can move a duplicate's timestamp earlier. Each class therefore also stores its ``earliest``
    duplicates, up to the number required for training, so batches never need to rescan the rest.
    """
    classes = materialize(build_answer_classes(forum, CorpusRules(tags)))
    size_table = _class_size_table(forum.spark, folder)
    counted_table = Table(forum.spark, files.join(folder, "counted_links"))

    def update_class_sizes(batch: DataFrame, batch_id: int) -> None:
        with cached(
            _get_earliest_links(batch, forum.questions, counted_table)
        ) as edges:
            # Commit the counts first: until the links are recorded as counted, a replay still treats them as new.
            if not is_batch_committed(size_table, batch_id):
                sizes = _compute_updated_class_sizes(
                    edges, size_table, rules.duplicates_needed()
                )
                size_table.upsert(
                    sizes.join(classes, "original_id"),
                    ["original_id"],
                    batch_id=batch_id,
                )
            append_batch_idempotently(
                counted_table, edges.filter("is_new").select(EDGE_KEY), batch_id
            )

    return for_each_batch(links, update_class_sizes, folder, interval)


def class_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current class statistics written by :func:`follow_class_growth`."""
    schema = "tag string, answer_id bigint, duplicates bigint, trainable boolean, trainable_at timestamp"
    class_stats = _class_size_table(spark, folder).read_or_empty(schema)
    return class_stats.select(*CLASS_KEY, "duplicates", "trainable", "trainable_at")


def _class_size_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, files.join(folder, "classes"))


def _get_earliest_links(
    batch: DataFrame, questions: DataFrame, counted_table: Table
) -> DataFrame:
    """Return a batch's edges from known questions, each with its earliest ``linked_at`` and an ``is_new`` flag."""
    in_range = build_id_range_filter(batch)
    edges = (
        with_parsed_date(filter_duplicate_links(batch))
        .groupBy(
            col("post_id").alias("id"), col("related_post_id").alias("original_id")
        )
        .agg(F.min("creation_date").alias("linked_at"))
    )
    matched_edges = lookup_join(
        edges,
        questions.filter(in_range).select("id"),
        "id",
        "semi",
        spread_by="original_id",
    )
    if not counted_table.exists():
        return matched_edges.withColumn("is_new", lit(True))
    counted_edges = (
        counted_table.read().filter(in_range).withColumn("is_new", lit(False))
    )
    return matched_edges.join(counted_edges, EDGE_KEY, "left").fillna(True, "is_new")


def _compute_updated_class_sizes(
    edges: DataFrame, size_table: Table, min_duplicates: int
) -> DataFrame:
    """Merge ``edges`` with the stored class statistics, returning one row per affected original question."""
    counts = edges.select(
        "original_id", col("is_new").cast("bigint").alias("duplicates")
    )
    link_times = edges.select(*EDGE_KEY, "linked_at").dropna()
    if size_table.exists():
        affected_classes = size_table.read().join(
            edges.select("original_id").distinct(), "original_id", "semi"
        )
        previous_stats = affected_classes.select(
            "original_id", "duplicates", "earliest"
        ).dropDuplicates(["original_id"])
        counts = counts.unionByName(previous_stats.drop("earliest"))
        link_times = link_times.unionByName(
            previous_stats.select("original_id", inline("earliest"))
        )
        link_times = link_times.groupBy(EDGE_KEY).agg(
            F.min("linked_at").alias("linked_at")
        )
    earliest_links = top_k_per_group(
        link_times, ["original_id"], ["linked_at", "id"], min_duplicates
    )
    earliest_by_original = earliest_links.groupBy("original_id").agg(
        collect_list(struct("id", "linked_at")).alias("earliest"),
        when(count("*") == min_duplicates, F.max("linked_at")).alias("trainable_at"),
    )
    sizes = counts.groupBy("original_id").agg(F.sum("duplicates").alias("duplicates"))
    return sizes.join(earliest_by_original, "original_id", "left").withColumn(
        "trainable", col("duplicates") >= min_duplicates
    )
