"""Test the FM-index against brute-force search, and the detection and removal of contaminated spans."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askedbefore.execution import create_local_df
from askedbefore.llm import queries, queries_sql
from askedbefore.llm.decontamination import find_contamination, remove_spans
from askedbefore.llm.fm_index import FMIndex, suffix_array
from tests.helpers import assert_results_equal, rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    text,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONG = generate_words(1, 30)
OTHER = generate_words(2, 14)
BENCHMARK_ITEMS = [
    (2, " ".join(LONG)),
    (10, " ".join(LONG[18:] + OTHER)),
    (10, "Just THREE words"),
    (3, "zebra"),
    (3, "zebra"),
    (None, "unnamed item"),
    (4, None),
    (5, " ... "),
]
CORPUS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            f"é {', '.join(LONG[3:15]).upper().replace('É', 'é')}! Then {' '.join(LONG[20:] + OTHER[:5])}.",
            " ".join(LONG[:9]),
            " ".join(LONG[9:18]),
            "just-three_words zebra Zebra zebras just three",
            "words, an unnamed item",
            "zebra " * 5000 + text(3, 20_000) + " " + " ".join(LONG),
        ]
    )
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def reference_contamination_stats(content):
    words = words_of(content, WORD_PATTERN)
    hits = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = words_of(item, WORD_PATTERN)
        size = min(10, len(item))
        ngrams = {
            tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1) if size
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                hits.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hits),
        sum(pos - 1 not in hits for pos in hits),
        sorted(map(str, matched_ids - {None})),
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 4), min_size=1, max_size=5),
)
def test_fm_index_finds_all_occurrences(sequence, pattern):
    terminated = [*sequence, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    encoded_pattern = np.array(
        [symbol if symbol in sequence else 0 for symbol in pattern]
    )
    _, positions = FMIndex(np.array(sequence, int)).find(
        encoded_pattern, np.array([len(pattern) - 1]), np.array([len(pattern)])
    )
    assert sorted(positions) == [
        i for i in range(len(sequence)) if sequence[i : i + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 120])
def test_edge_cases_match_reference_with_single_or_multiple_benchmark_blocks(
    spark, block_bytes
):
    corpus = [*CORPUS, (99, "zebra"), (99, "zebra"), (None, "zebra")]
    docs = make_documents_df(spark, corpus, ["n_hit", "spans"])
    result_df = find_contamination(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    )
    assert rows(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "size(spans)", "item_ids")
    ) == [
        (doc_id, *reference_contamination_stats(content)) for doc_id, content in corpus
    ]


def test_remove_spans_preserves_surrounding_text(spark):
    docs = make_documents_df(
        spark,
        enumerate(
            ["Zebra: ça va, just three\nWORDS zebra! Ünd zebra", "clean é", None]
        ),
    )
    cleaned_df = find_contamination(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).select("doc_id", remove_spans())
    assert rows(cleaned_df) == [(0, ": ça va, ! Ünd "), (1, "clean é"), (2, None)]


def test_handles_long_text_with_many_spans_from_multiple_blocks(spark):
    docs = make_documents_df(spark, [(1, "one two three, stays " * 50_000)])
    benchmark_df = make_benchmark_df(
        spark, enumerate(["one two", "two", "three", "two three"])
    )
    result_df = find_contamination(docs, benchmark_df, block_bytes=10).select(
        "n_hit", remove_spans(), "item_ids"
    )
    assert rows(result_df) == [(150_000, ", stays " * 50_000, ["0", "1", "2", "3"])]


def test_handles_empty_tables(spark):
    assert (
        rows(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "two words")]), make_benchmark_df(spark, [])
    )
    assert rows(result_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    assert_results_equal(
        queries.benchmark_contamination(spark, data_dir),
        run_sql(data_dir, queries_sql.CONTAMINATION_SQL),
    )
