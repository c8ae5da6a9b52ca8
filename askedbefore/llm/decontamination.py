"""Detect and remove evaluation benchmark contamination, using an FM-index per shard of training text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    length,
    lit,
    pmod,
    signum,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from askedbefore.execution import materialize, release
from askedbefore.functions.arrays import let
from askedbefore.llm.arrays import distinct, expand_runs, run_start_mask
from askedbefore.llm.fm_index import FMIndex
from askedbefore.llm.tasks import (
    to_list_array,
    ensure_min_partitions,
    map_text_batches,
    broadcast_with_worker_cache,
    to_struct_array,
    temp_column_name,
    utf8_bytes,
)
from askedbefore.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start_byte: long, end_byte: long>>"
)
CONTAMINATION_SCHEMA = (
    f"struct<n_words: long, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)

# Symbol 1 terminates every document in an index, so matches cannot cross document boundaries.
BOUNDARY, FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``item_ids``, describing each text's overlap with ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Every sequence of
    ``window`` consecutive words in an item is searched for; shorter items must match in full. Overlapping or adjacent
    matches are merged into ``spans`` with zero-based, end-exclusive word and UTF-8 byte offsets. ``n_hit`` counts the
    words in those spans, and ``item_ids`` lists the matched items, sorted as strings.

    Each task indexes its own texts shard by shard, so the search needs no shuffle. The benchmark is broadcast in
    blocks of about ``block_bytes``; each additional block costs one more pass over the documents.

    Every row is searched independently and in full. Null and empty texts have no words, in either input. A duplicate
    ``item_id`` is listed once; an item with a null id produces matches but is not listed.
    """
    spark = docs.sparkSession
    matches_col = temp_column_name()
    new_matches_col = temp_column_name()
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    materialized = annotated = ensure_min_partitions(docs).withColumn(
        matches_col, _find_benchmark_matches(spark, next(blocks), window)
    )
    for block in blocks:
        previous = materialized
        materialized = materialize(annotated)
        release(previous)
        annotated = materialized.withColumn(
            new_matches_col, _find_benchmark_matches(spark, block, window)
        )
        annotated = annotated.withColumn(
            matches_col, _merge_matches(col(matches_col), col(new_matches_col))
        ).drop(new_matches_col)
    columns = {
        name: col(matches_col)[name] for name in ("n_words", "spans", "item_ids")
    }
    n_hit = aggregate(
        columns["spans"],
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return annotated.withColumns({**columns, "n_hit": n_hit}).drop(matches_col)


def remove_spans(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Remove the spans reported by :func:`find_contamination` from ``text``, leaving the rest unchanged."""
    text_bytes = utf8_bytes(text)
    starts = array_prepend(
        transform(spans, lambda span: span.end_byte), lit(0).cast("long")
    )
    ends = array_append(
        transform(spans, lambda span: span.start_byte), length(text_bytes).cast("long")
    )

    def extract_clean_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return when(
        isnotnull(text), array_join(let(text_bytes, extract_clean_segments), "")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    items = benchmark.select(
        col("item_id").cast("string"), utf8_bytes().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(length("text") + length(utf8_bytes("item_id")))).first()[0] or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_id in range(num_blocks):
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).collect()
        yield [(row.item_id, bytes(row.text)) for row in rows]


def _find_benchmark_matches(
    spark: SparkSession, items: Sequence[tuple[str | None, bytes]], window: int
) -> Column:
    get_phrase_index = broadcast_with_worker_cache(spark, PhraseIndex, items, window)
    return map_text_batches(
        lambda texts: get_phrase_index().search(texts),
        CONTAMINATION_SCHEMA,
        "text",
        SHARD_BYTES,
    )


def _merge_matches(left: Column, right: Column) -> Column:
    """Merge the matches from two benchmark blocks.

    With span starts and ends sorted independently, there is a gap wherever an end comes before the next start.
    """

    def merge_intervals(sorted_spans: Column) -> Column:
        by_start = sorted_spans[0]
        by_end = sorted_spans[1]

        def follows_gap(i: Column) -> Column:
            return coalesce(
                get(by_end, i - 1).end_word < get(by_start, i).first_word, lit(True)
            )

        return zip_with(
            F.filter(by_start, lambda _, i: follows_gap(i)),
            F.filter(by_end, lambda _, i: follows_gap(i + 1)),
            lambda first, last: first.withField("end_word", last.end_word).withField(
                "end_byte", last.end_byte
            ),
        )

    all_spans = concat(left.spans, right.spans)
    sorted_by_end = array_sort(
        all_spans, lambda a, b: signum(a.end_word - b.end_word).cast("int")
    )
    spans = let(array(array_sort(all_spans), sorted_by_end), merge_intervals)
    item_ids = array_sort(array_union(left.item_ids, right.item_ids))
    return left.withField("spans", spans).withField("item_ids", item_ids)


class PhraseIndex:
    """An inverted index from each distinct phrase (word window) to the benchmark items that contain it."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        words = split_words([text for _, text in items], ASCII_NON_ALPHANUMERIC)
        last_words, hashes = words.windows(window)
        _, first_occurrences, phrase_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self.vocabulary, self.words = np.unique(words.hashes, return_inverse=True)
        self.last_words = last_words[first_occurrences]
        self.lengths = np.minimum(words.place[self.last_words] + 1, window)

        ids = pa.array([item_id for item_id, _ in items], pa.string())
        self.item_ids = ids.drop_null().unique().sort()
        item_idx = (
            pc.index_in(ids, self.item_ids)
            .fill_null(-1)
            .to_numpy()[words.text[last_words]]
        )
        phrase_ids, self.holders = _distinct_pairs(
            phrase_ids[item_idx >= 0], item_idx[item_idx >= 0]
        )
        self.holder_bounds = np.searchsorted(
            phrase_ids, np.arange(len(first_occurrences) + 1)
        )

    def search(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Build an FM-index over one shard of texts and search it for every phrase."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        encoded = pa.array(words.hashes).dictionary_encode()
        index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + FIRST_WORD, words.bounds[1:], BOUNDARY
            )
        )
        symbols = (
            pc.add(pc.index_in(self.vocabulary, encoded.dictionary), FIRST_WORD)
            .fill_null(0)
            .to_numpy()
        )
        phrase_ids, positions = index.find(
            symbols[self.words], self.last_words, self.lengths
        )
        text_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(texts) + 1), positions, side="right"
            )
            - 1
        )
        return to_struct_array(
            n_words=words.counts,
            spans=_merge_spans(words, positions - text_idx, self.lengths[phrase_ids]),
            item_ids=self._items(text_idx, phrase_ids, len(texts)),
        )

    def _items(
        self, text_idx: np.ndarray, phrase_ids: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        text_idx, phrase_ids = _distinct_pairs(text_idx, phrase_ids)
        match_idx, offsets = expand_runs(
            self.holder_bounds[phrase_ids + 1] - self.holder_bounds[phrase_ids]
        )
        text_idx, item_idx = _distinct_pairs(
            text_idx[match_idx],
            self.holders[self.holder_bounds[phrase_ids[match_idx]] + offsets],
        )
        return to_list_array(self.item_ids.take(item_idx), text_idx, num_texts)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left << 32 | right), 1 << 32)


def _merge_spans(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent matches into maximal spans for each text."""
    match_idx, offsets = expand_runs(lengths)
    matched_words = distinct(starts[match_idx] + offsets)
    is_span_start = run_start_mask(matched_words - np.arange(len(matched_words))) | (
        words.place[matched_words] == 0
    )
    first = matched_words[is_span_start]
    last = matched_words[np.roll(is_span_start, -1)]
    spans = to_struct_array(
        first_word=words.place[first],
        end_word=words.place[last] + 1,
        start_byte=words.start_byte[first],
        end_byte=words.end_byte[last],
    )
    return to_list_array(spans, words.text[first], len(words.counts))
