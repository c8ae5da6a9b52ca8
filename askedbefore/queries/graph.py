"""Multi-hop queries over the post link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askedbefore.execution import new_scratch_dir
from askedbefore.operators import graph
from askedbefore.operators.corpus import (
    DUPLICATE_LINK,
    RELATED_LINK,
    build_answer_classes,
    build_duplicate_edges,
)
from askedbefore.plans.corpus import merge_threads
from askedbefore.sources.forum import Forum, read_table


def duplicate_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root post of each duplicate chain, flagging chains that lead to a cycle."""
    return graph.find_chain_roots(
        build_duplicate_edges(read_table(spark, data_dir, "post_links"))
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equivalent posts by finding the connected components of the duplicate link graph."""
    return graph.find_connected_components(
        build_duplicate_edges(read_table(spark, data_dir, "post_links"))
    )


def transitive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled duplicate pairs from the transitive closure, each with its shortest path length."""
    forum = Forum.read(spark, data_dir)
    return graph.build_transitive_pairs(
        build_duplicate_edges(forum.post_links),
        build_answer_classes(forum),
        forum.questions,
    )


def merge_duplicate_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every duplicate into its root question, combining their tags and answers."""
    return merge_threads(Forum.read(spark, data_dir), new_scratch_dir(spark)).read()


def link_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's PageRank over duplicate and related links to identify canonical questions."""
    return graph.compute_page_rank(
        build_duplicate_edges(
            read_table(spark, data_dir, "post_links"), (RELATED_LINK, DUPLICATE_LINK)
        )
    )
