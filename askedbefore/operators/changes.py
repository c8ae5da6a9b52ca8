"""Incremental updates to derived results after an export is merged into the source tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from askedbefore.execution import materialize
from askedbefore.operators.corpus import (
    CorpusRules,
    select_best_answers,
    build_duplicate_edges,
    build_pair_keys,
    project_pairs,
    select_question_texts,
)
from askedbefore.operators.skew import lookup_join
from askedbefore.sources.forum import Forum

PAIR_KEY = ["kind", "tag", "id", "answer_id"]
# 2**26 bits in at most about a million broadcast rows, regardless of the number of ids.
BLOOM_FILTER_WORDS = 2**20


def with_merge_status(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``origin``: 'replaced' for rows whose id is already stored, otherwise 'inserted'."""
    existing_ids = stored.select("id").distinct().withColumn("origin", lit("replaced"))
    return incoming.join(existing_ids, "id", "left").fillna("inserted", "origin")


def filter_upserted_rows(table: DataFrame) -> DataFrame:
    """Return the rows of a stored table that were inserted or replaced by a merge."""
    return table.filter(col("origin").isNotNull())


def compare_best_answers(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the stored and current best answer for every question that an upserted answer could affect.

    A question is affected if an upserted answer now belongs to it or if its stored best answer was upserted.
    """
    upserted = filter_upserted_rows(answers)
    new_parents = upserted.select(col("parent_id").alias("question_id"))
    old_parents = stored.join(
        upserted.select(col("id").alias("answer_id")), "answer_id", "semi"
    ).select("question_id")
    affected_ids = materialize(new_parents.unionByName(old_parents).dropna().distinct())
    parent_ids = affected_ids.withColumnRenamed("question_id", "parent_id")
    current = select_best_answers(
        lookup_join(answers, parent_ids, "parent_id", "semi", spread_by="id")
    )
    old = stored.withColumnsRenamed(
        {"answer_id": "old_answer_id", "score": "old_score"}
    )
    new = current.withColumnsRenamed(
        {"answer_id": "new_answer_id", "score": "new_score"}
    )
    return old.join(affected_ids, "question_id", "semi").join(
        new, "question_id", "full"
    )


def apply_best_answer_changes(stored: DataFrame, comparison: DataFrame) -> DataFrame:
    """Apply the output of :func:`compare_best_answers` to ``stored``, dropping questions with no answers left."""
    current = comparison.filter(col("new_answer_id").isNotNull()).select(
        "question_id",
        col("new_answer_id").alias("answer_id"),
        col("new_score").alias("score"),
    )
    return stored.join(
        comparison.select("question_id"), "question_id", "anti"
    ).unionByName(current)


def _bloom_filter_position(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key.cast("bigint"))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_WORDS)), bit_mask


def _split_by_bloom_filter(
    df: DataFrame, changes: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` is possibly in ``changes`` and definitely not.

    Spark pushes filters, unlike joins, down to the scans, so a merged table is filtered before its parts are joined.
    """
    word_index, mask = _bloom_filter_position(col(key))
    bitmap = broadcast(
        changes.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probe_index, probe_mask = _bloom_filter_position(col(key).outer())
    might_contain = bitmap.filter(
        (col("_word") == probe_index) & (col("_bits").bitwiseAND(probe_mask) != 0)
    ).exists()
    return df.filter(might_contain), df.filter(~might_contain)


def diff_corpus(stored: DataFrame, forum: Forum, config: CorpusRules) -> DataFrame:
    """Return the pairs that differ between ``stored`` and the corpus of ``forum``, each with its ``change_type``.

    Only the keys are compared in full. Text is fetched for pairs that were inserted or deleted, or whose text
    comes from an upserted question.
    """
    text_key = "id" if config.text_from == "duplicate" else "original_id"
    # Three joins need the question ids. They reuse this shuffle, so the table's parts are merged only once.
    repartitioned = replace(
        forum, questions=forum.questions.filter(col("id").isNotNull()).repartition("id")
    )
    pair_keys = build_pair_keys(repartitioned, config)
    keys_like = build_duplicate_edges(forum.post_links)
    if config.which == "all":
        # A question with many answers is also a hot key. The links don't show that skew, so count the pairs instead.
        pair_keys = materialize(pair_keys)
        keys_like = None
    upserted_ids = filter_upserted_rows(forum.questions).select(
        col("id").alias(text_key), lit(True).alias("edited")
    )
    flagged = lookup_join(
        pair_keys,
        upserted_ids,
        text_key,
        "left",
        spread_by=["id", "answer_id"],
        keys_like=keys_like,
    )
    comparison = flagged.join(
        stored.select(*PAIR_KEY, lit(True).alias("was_stored")), PAIR_KEY, "full"
    )
    change_type = (
        when(col("original_id").isNull(), "deleted")
        .when(col("was_stored").isNull(), "inserted")
        .when(col("edited"), "updated")
    )
    classified = comparison.select(
        *PAIR_KEY, "original_id", change_type.alias("change_type")
    )
    candidates = materialize(classified.dropna(subset="change_type"))

    content = struct("date", "text")
    texts = select_question_texts(forum.questions).select(
        col("id").alias(text_key), content.alias("new")
    )
    upserts = candidates.filter(col("change_type") != "deleted")
    new = lookup_join(
        upserts,
        _split_by_bloom_filter(texts, candidates, text_key)[0],
        text_key,
        spread_by=["id", "answer_id"],
    )
    maybe_changed, _ = _split_by_bloom_filter(stored, candidates, "id")
    old = maybe_changed.select(*PAIR_KEY, content.alias("old")).join(
        candidates.drop("original_id"), PAIR_KEY
    )
    return (
        new.join(old, [*PAIR_KEY, "change_type"], "full")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(*PAIR_KEY, coalesce("new", "old").alias("content"), "change_type")
        .select(*PAIR_KEY, "content.*", "change_type")
    )


def apply_corpus_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from :func:`diff_corpus` to the stored corpus."""
    upserts = project_pairs(changes.filter(col("change_type") != "deleted"))
    maybe_changed, unchanged = _split_by_bloom_filter(stored, changes, "id")
    return (
        maybe_changed.join(changes.select(*PAIR_KEY), PAIR_KEY, "anti")
        .unionByName(unchanged)
        .unionByName(upserts)
    )
