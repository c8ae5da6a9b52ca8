"""Build labelled question-answer pairs from the forum tables.

An *original* is an answered question. A *duplicate* is another question with a duplicate link pointing to
an original. A *class* is an original's answer under one of its tags, and a *pair* assigns a question, original or
duplicate, to a class. Ids are joined first; question bodies are attached once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from askedbefore.execution import is_broadcastable, materialize
from askedbefore.operators.skew import first_per_group, has_hot_keys, lookup_join
from askedbefore.sources.forum import Forum, with_parsed_date

DEFAULT_TAGS = ("python", "java", "javascript")
RELATED_LINK = 1
DUPLICATE_LINK = 3

PAIR_SCHEMA = "tag string, id bigint, answer_id bigint, date timestamp, text string"
PAIR_COLUMNS = ("tag", "id", "answer_id", "date", "text")
CLASS_KEY = ["tag", "answer_id"]


@dataclass(frozen=True)
class CorpusRules:
    """Options for building a corpus.

    ``which`` selects whether each original's best answer or all its answers become classes. ``text_from`` selects
    whether a duplicate uses its own text and date or its original's. In the latter case, the duplicate need not
    exist in the questions table.
    """

    tags: Sequence[str] = DEFAULT_TAGS
    which: Literal["best", "all"] = "best"
    text_from: Literal["duplicate", "original"] = "duplicate"

    def __post_init__(self) -> None:
        if self.which not in ("best", "all"):
            raise ValueError(f"which is 'best' or 'all', not {self.which!r}.")
        if self.text_from not in ("duplicate", "original"):
            raise ValueError(
                f"text_from is 'duplicate' or 'original', not {self.text_from!r}."
            )


def filter_tags(
    question_tags: DataFrame, keep: Sequence[str] | None = DEFAULT_TAGS
) -> DataFrame:
    """Return distinct ``(id, tag)`` rows that exactly match a tag in ``keep``; ``None`` keeps every non-empty tag."""
    condition = col("tag") != "" if keep is None else col("tag").isin(list(keep))
    return question_tags.filter(condition).select("id", "tag").distinct()


def collect_tag_lists(
    question_tags: DataFrame, keep: Sequence[str] = DEFAULT_TAGS
) -> DataFrame:
    """Return ``(id, tag_list)`` for questions with a tag in ``keep``; each list has at most ``len(keep)`` tags."""
    matching_tags = question_tags.filter(col("tag").isin(list(keep)))
    return matching_tags.groupBy("id").agg(collect_set("tag").alias("tag_list"))


def filter_tag_list(tag_list: Column, keep: Sequence[str] = DEFAULT_TAGS) -> Column:
    """Return the distinct tags in both ``keep`` and ``tag_list``, treating a null list as empty."""
    return coalesce(
        array_intersect(lit(list(keep)).cast("array<string>"), tag_list), array()
    )


def filter_duplicate_links(
    links: DataFrame, link_types: Sequence[int] = (DUPLICATE_LINK,)
) -> DataFrame:
    """Return the links of the given types, excluding self-links."""
    return links.filter(
        col("link_type_id").isin(list(link_types))
        & (col("post_id") != col("related_post_id"))
    )


def build_duplicate_edges(
    links: DataFrame, link_types: Sequence[int] = (DUPLICATE_LINK,)
) -> DataFrame:
    """Return distinct ``(id, original_id)`` edges for the given link types (duplicate links by default)."""
    endpoints = col("post_id").alias("id"), col("related_post_id").alias("original_id")
    return filter_duplicate_links(links, link_types).select(*endpoints).distinct()


def build_known_duplicate_edges(forum: Forum) -> DataFrame:
    """Return the duplicate edges whose source exists in the questions table."""
    edges = build_duplicate_edges(forum.post_links)
    return lookup_join(
        edges, forum.questions.select("id"), "id", "semi", spread_by="original_id"
    )


def best_answer_ordering() -> list[Column]:
    """Return the sort order for answers: score descending, nulls last, ties broken by lowest id."""
    return [desc_nulls_last("score"), asc("answer_id")]


def select_question_answers(answers: DataFrame) -> DataFrame:
    """Return ``(question_id, answer_id, score)`` for every answer with a non-null ``parent_id``."""
    columns = (
        col("parent_id").alias("question_id"),
        col("id").alias("answer_id"),
        "score",
    )
    return answers.filter(col("parent_id").isNotNull()).select(*columns)


def select_best_answers(answers: DataFrame) -> DataFrame:
    """Return ``(question_id, answer_id, score)`` for each question's best answer, a proxy for the accepted answer."""
    return first_per_group(
        select_question_answers(answers), ["question_id"], best_answer_ordering()
    )


def summarize_best_answers(answers: DataFrame) -> DataFrame:
    """Like :func:`select_best_answers`, but add ``answer_count`` and the count of ``tied_answers`` at the top score."""
    per_score = (
        select_question_answers(answers)
        .groupBy("question_id", "score")
        .agg(F.min("answer_id").alias("answer_id"), count("*").alias("tied_answers"))
    )
    return (
        per_score.groupBy("question_id")
        .agg(
            F.max(struct("score", "answer_id", "tied_answers")).alias("best"),
            F.sum("tied_answers").alias("answer_count"),
        )
        .select(
            "question_id",
            "best.answer_id",
            "best.score",
            "answer_count",
            "best.tied_answers",
        )
    )


def build_answer_classes(
    forum: Forum, config: CorpusRules = CorpusRules()
) -> DataFrame:
    """Return one ``(tag, original_id, answer_id)`` row per class."""
    answers = (
        select_best_answers(forum.answers)
        if config.which == "best"
        else select_question_answers(forum.answers)
    )
    question_tags = filter_tags(forum.question_tags, config.tags).join(
        forum.questions.select("id"), "id", "semi"
    )
    question_tags = question_tags.withColumnRenamed("id", "question_id")
    if config.which == "best":
        classes = answers.join(question_tags, "question_id")
    else:
        classes = lookup_join(
            answers, question_tags, "question_id", spread_by="answer_id"
        )
    return classes.select("tag", col("question_id").alias("original_id"), "answer_id")


def assign_class_members(
    edges: DataFrame, classes: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Assign each edge's source to its target's classes, returning ``(kind, tag, id, answer_id, original_id)``."""
    kind = when(col("id") == col("original_id"), "original").otherwise("duplicate")
    members = lookup_join(
        edges, classes, "original_id", spread_by="id", keys_like=keys_like
    )
    return members.select(kind.alias("kind"), "tag", "id", "answer_id", "original_id")


def select_question_texts(questions: DataFrame) -> DataFrame:
    """Return ``(id, date, text)`` for every question."""
    return with_parsed_date(questions).select(
        "id", col("creation_date").alias("date"), col("body").alias("text")
    )


def attach_text(
    pairs: DataFrame, questions: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the ``date`` and ``text`` of each pair's question, dropping pairs with no match in ``questions``.

    This is the only join that shuffles question bodies. Bucketing ``questions`` by id avoids shuffling them.
    """
    if has_hot_keys(pairs if keys_like is None else keys_like, "id"):
        return lookup_join(
            pairs,
            select_question_texts(questions),
            "id",
            spread_by="answer_id",
            keys_like=keys_like,
        )
    return pairs.join(select_question_texts(questions), "id")


def project_pairs(pairs: DataFrame) -> DataFrame:
    """Select ``kind`` and the columns of the pair schema."""
    return pairs.select("kind", *PAIR_COLUMNS)


def build_original_pairs(
    forum: Forum, config: CorpusRules = CorpusRules()
) -> DataFrame:
    """Return every answered question under each of its selected tags, labelled with its answer."""
    return _build_pairs(forum, _build_self_loops(forum), config)


def duplicate_pairs(forum: Forum, config: CorpusRules = CorpusRules()) -> DataFrame:
    """Label every duplicate with the tags and answer of its original, following links for one hop only."""
    return _build_pairs(forum, build_duplicate_edges(forum.post_links), config)


def build_labelled_pairs(
    forum: Forum, config: CorpusRules = CorpusRules()
) -> DataFrame:
    """Build the full corpus of original and duplicate pairs in one pass over each table's text."""
    return _build_pairs(
        forum,
        _build_self_loops(forum).unionByName(build_duplicate_edges(forum.post_links)),
        config,
    )


def build_pair_keys(forum: Forum, config: CorpusRules = CorpusRules()) -> DataFrame:
    """Build the corpus without dates or text, returning ``(kind, tag, id, answer_id, original_id)``."""
    links = build_duplicate_edges(forum.post_links)
    edges = (
        build_known_duplicate_edges(forum) if config.text_from == "duplicate" else links
    )
    return assign_class_members(
        _build_self_loops(forum).unionByName(edges),
        build_answer_classes(forum, config),
        keys_like=links,
    )


def _build_self_loops(forum: Forum) -> DataFrame:
    """Return an edge from each question to itself, so originals can go through the same joins as duplicates."""
    return forum.questions.select("id", col("id").alias("original_id"))


def _build_pairs(forum: Forum, edges: DataFrame, config: CorpusRules) -> DataFrame:
    links = build_duplicate_edges(forum.post_links)
    members = assign_class_members(
        edges, build_answer_classes(forum, config), keys_like=links
    )
    keys_like = links
    if config.which == "all":
        # A question with many answers is also a hot key. The links don't show that skew, so count the members instead.
        members, keys_like = materialize(members), None
    if config.text_from == "duplicate":
        return project_pairs(attach_text(members, forum.questions, keys_like))
    texts = select_question_texts(forum.questions).withColumnRenamed(
        "id", "original_id"
    )
    return project_pairs(
        lookup_join(
            members,
            texts,
            "original_id",
            spread_by=["id", "answer_id"],
            keys_like=keys_like,
        )
    )


def count_duplicates_per_original(forum: Forum) -> DataFrame:
    """Count the known questions that link to each post as their original, returning ``(original_id, duplicates)``."""
    return (
        build_known_duplicate_edges(forum)
        .groupBy("original_id")
        .agg(count("*").alias("duplicates"))
    )


def compute_class_sizes(forum: Forum, tags: Sequence[str] = DEFAULT_TAGS) -> DataFrame:
    """Return every class with its ``duplicates`` count. Links are aggregated before the join to avoid skew."""
    classes = build_answer_classes(forum, CorpusRules(tags))
    return classes.join(
        count_duplicates_per_original(forum), "original_id", "left"
    ).fillna(0, "duplicates")


def find_frequent_classes(
    forum: Forum, edges: DataFrame, tags: Sequence[str], min_duplicates: int
) -> DataFrame:
    """Return the classes with at least ``min_duplicates`` incoming ``edges``, with that count as ``duplicates``.

    Few originals meet the threshold, so finding them first lets the answer and tag scans filter out the rest.
    """
    duplicate_counts = edges.groupBy(col("original_id").alias("id")).agg(
        count("*").alias("duplicates")
    )
    frequent_originals = duplicate_counts.filter(col("duplicates") >= min_duplicates)
    frequent_originals = (
        frequent_originals
        if is_broadcastable(frequent_originals)
        else materialize(frequent_originals)
    )
    parent_ids = frequent_originals.select(col("id").alias("parent_id"))
    filtered_forum = replace(
        forum,
        questions=forum.questions.join(frequent_originals, "id", "semi"),
        answers=lookup_join(
            forum.answers, parent_ids, "parent_id", "semi", spread_by="id"
        ),
        question_tags=filter_tags(forum.question_tags, tags).join(
            frequent_originals, "id", "semi"
        ),
    )
    classes = build_answer_classes(filtered_forum, CorpusRules(tags))
    return classes.join(
        frequent_originals.withColumnRenamed("id", "original_id"), "original_id"
    )


def get_top_tags(forum: Forum, limit: int) -> list[str]:
    """Return the top ``limit`` tags by number of known questions, breaking ties by code point order."""
    tags = filter_tags(forum.question_tags, keep=None)
    matched_tags = lookup_join(
        tags, forum.questions.select("id"), "id", "semi", spread_by="tag"
    )
    return [
        row.tag
        for row in matched_tags.groupBy("tag")
        .count()
        .orderBy(desc("count"), "tag")
        .take(limit)
    ]
