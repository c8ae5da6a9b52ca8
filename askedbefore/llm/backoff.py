"""Stupid-backoff language-model scores from hash-partitioned n-gram counts (Brants et al., 2007).

    documents --by shard--> exploded n-grams --by hash partition--> joined to the count table --by shard--> sums

A shard (or slab) is a few megabytes of documents. See :mod:`askedbefore.llm.ngram_exchange` for the n-gram shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from askedbefore.llm import ngram_exchange as exchange
from askedbefore.llm.arrays import run_start_mask
from askedbefore.llm.ngram_exchange import MAX_FAN_OUT, RoutingPlan, group_by_node
from askedbefore.llm.tasks import utf8_bytes
from askedbefore.llm.words import Words, split_words

BACKOFF_FACTOR = 0.4

SCORES_SCHEMA = (
    "doc_id long, n_words long, log10_score double, n_backed_off long, n_unknown long"
)


@dataclass(frozen=True)
class NgramConfig:
    """N-gram counting settings. ``order`` is the maximum n-gram length; the others control task and row sizes."""

    order: int = 3
    slab_bytes: int = 4 << 20
    max_fan_out: int = MAX_FAN_OUT


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for a corpus. ``table`` has one row per non-empty hash partition."""

    table: DataFrame
    counting: NgramConfig
    routes: RoutingPlan


def count_ngrams(docs: DataFrame, config: NgramConfig = NgramConfig()) -> NgramCounts:
    """Count every n-gram in a reference corpus so that other documents can be scored against it."""
    num_shards = _compute_num_shards(docs, config)
    routes = RoutingPlan.for_slabs(num_shards, config.max_fan_out)
    requests = routes.forward(
        _explode_ngrams(_group_by_shard(docs, num_shards), config.order, routes)
    )[-1]
    return NgramCounts(routes.summed(requests, routes.hops), config, routes)


def score_with_counts(
    docs: DataFrame, counts: NgramCounts, factor: float = BACKOFF_FACTOR
) -> DataFrame:
    """Score documents against another corpus's counts. Returns the same columns as :func:`score_leave_one_out`."""
    num_shards = _compute_num_shards(docs, counts.counting)
    order = counts.counting.order
    routes = counts.routes
    *earlier_hops, requests = routes.forward(
        _explode_ngrams(_group_by_shard(docs, num_shards), order, routes)
    )
    # If there are more shards than partitions, replicate the count table to keep the lookups per task bounded.
    offsets = explode(sequence(lit(0), lit(num_shards - 1), lit(routes.partitions)))
    table = counts.table.withColumn("offset", offsets).withColumn(
        "node", col("node") + col("offset")
    )
    responses = (
        group_by_node(requests)
        .cogroup(group_by_node(table))
        .applyInArrow(_join_counts, exchange.RESPONSE_SCHEMA)
    )
    return _aggregate_scores(
        _group_by_shard(docs, num_shards),
        exchange.route_responses(earlier_hops, responses),
        order,
        routes,
        factor,
        leave_out=False,
    )


def score_leave_one_out(
    docs: DataFrame, config: NgramConfig = NgramConfig(), factor: float = BACKOFF_FACTOR
) -> DataFrame:
    """Score each document against the counts of all the others, so its own n-grams cannot inflate its score.

    Words are split on whitespace, with A to Z lower-cased. A word's score is the relative frequency of the longest
    counted n-gram that ends in it, multiplied by ``factor`` for each context word dropped. An unknown word backs off
    once more, to ``1 / (counted words + 1)``. No n-grams are pruned.

    Returns ``doc_id``, ``n_words``, the summed ``log10_score``, the word counts ``n_backed_off`` and ``n_unknown``,
    and the per-word ``perplexity``. Every row is a separate document, even if its id is null or duplicated. A null
    or blank text has no words, scores 0 and has a null perplexity.
    """
    num_shards = _compute_num_shards(docs, config)
    order = config.order
    routes = RoutingPlan.for_slabs(num_shards, config.max_fan_out)
    *earlier_hops, requests = routes.forward(
        _explode_ngrams(_group_by_shard(docs, num_shards), order, routes)
    )
    # Each partition of the count table is aggregated from the same rows it is then joined to.
    responses = group_by_node(requests).applyInArrow(
        lambda rows: _join_counts(rows, rows), exchange.RESPONSE_SCHEMA
    )
    return _aggregate_scores(
        _group_by_shard(docs, num_shards),
        exchange.route_responses(earlier_hops, responses),
        order,
        routes,
        factor,
        leave_out=True,
    )


def _compute_num_shards(docs: DataFrame, config: NgramConfig) -> int:
    return (
        docs.agg(F.sum(length(utf8_bytes()) + 16)).first()[0] or 0
    ) // config.slab_bytes + 1


def _group_by_shard(docs: DataFrame, num_shards: int) -> GroupedData:
    shard_id = pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    return group_by_node(
        docs.select(
            shard_id.alias("node"),
            col("doc_id").cast("long"),
            utf8_bytes().alias("text"),
        )
    )


def _keys(words: Words, order: int, routes: RoutingPlan) -> np.ndarray:
    """Return the key of the n-gram ending at each word, one row per n. Row 0, the empty n-gram, counts all words."""
    return routes.keys(np.stack([np.zeros_like(words.hashes), *words.ngrams(order)]))


def _explode_ngrams(shards: GroupedData, order: int, routes: RoutingPlan) -> DataFrame:
    def explode_shard(key: tuple[pa.Scalar], docs: pa.Table) -> pa.Table:
        ngram_keys = _keys(split_words(docs["text"].to_pylist()), order, routes)
        return routes.send(
            key[0].as_py(), *np.unique(ngram_keys, return_counts=True), hop=1
        )

    return shards.applyInArrow(explode_shard, exchange.REQUEST_SCHEMA)


def _join_counts(exploded: pa.Table, counted: pa.Table) -> pa.Table:
    return exchange.join(exploded, *exchange.sum_counts_by_key(counted))


def _aggregate_scores(
    shards: GroupedData,
    responses: DataFrame,
    order: int,
    routes: RoutingPlan,
    factor: float,
    leave_out: bool,
) -> DataFrame:
    def score_shard(docs: pa.Table, shard_responses: pa.Table) -> pa.Table:
        words = split_words(docs["text"].to_pylist())
        counts = _lookup_word_counts(
            words,
            _keys(words, order, routes),
            exchange.unpack_response_counts(shard_responses),
            leave_out,
        )
        max_order = np.minimum(words.place + 1, order)
        matched_order = np.zeros(len(max_order), np.int64)
        frequency = 1 / (counts[0] + 1)
        for n in range(1, order + 1):
            seen = np.flatnonzero(
                (matched_order == n - 1) & (n <= max_order) & (counts[n] > 0)
            )
            context_counts = counts[n - 1, seen - (n > 1)]
            matched_order[seen], frequency[seen] = n, counts[n, seen] / np.maximum(
                context_counts, counts[n, seen]
            )
        log_scores = np.log10(frequency) + (max_order - matched_order) * math.log10(
            factor
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "log10_score": np.bincount(words.text, log_scores, len(docs)).astype(
                    float
                ),
                "n_backed_off": np.bincount(
                    words.text[matched_order < max_order], minlength=len(docs)
                ),
                "n_unknown": np.bincount(
                    words.text[matched_order == 0], minlength=len(docs)
                ),
            }
        )

    scores = shards.cogroup(group_by_node(responses)).applyInArrow(
        score_shard, SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, try_divide(-col("log10_score"), "n_words"))
    )


def _lookup_word_counts(
    words: Words, keys: np.ndarray, totals: np.ndarray, leave_out: bool
) -> np.ndarray:
    """Overwrite ``keys`` with their ``totals`` (sorted by key). ``leave_out`` subtracts each document's own counts."""
    unique_keys = np.sort(keys, axis=None)
    unique_keys = unique_keys[run_start_mask(unique_keys)]
    for row in keys:
        sort_idx = np.argsort(row, kind="stable")
        sorted_keys = row[sort_idx]
        counts = totals[np.searchsorted(unique_keys, sorted_keys)]
        if leave_out:
            own_counts = np.diff(
                np.flatnonzero(
                    run_start_mask(sorted_keys) | run_start_mask(words.text[sort_idx])
                ),
                append=len(sort_idx),
            )
            counts -= np.repeat(own_counts, own_counts)
        row[sort_idx] = counts
    return keys
