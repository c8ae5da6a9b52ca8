"""Test stupid-backoff scores against a dictionary-based reference implementation."""

import math
from collections import Counter

import pytest

from askedbefore.llm import queries
from askedbefore.llm.backoff import (
    NgramConfig,
    count_ngrams,
    score_leave_one_out,
    score_with_counts,
)
from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    text,
    words_of,
)

COLUMNS = ("doc_id", "n_words", "n_backed_off", "n_unknown", "log10_score")
CORPUS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(text(seed % 28, 80, 40) for seed in range(30)),
            "ka " * 20_000,
        ]
    )
)


def ngrams(texts, order):
    tokenized_texts = map(words_of, texts)
    return Counter(
        tuple(words[end - n : end])
        for words in tokenized_texts
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def reference_score(doc_id, content, get_count, order):
    words = words_of(content)
    total = 0.0
    n_backed_off = 0
    n_unknown = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        factor = 1.0
        n_backed_off += not get_count(ngram)
        while ngram and not get_count(ngram):
            ngram, factor = ngram[1:], factor * 0.4
        n_unknown += not ngram
        total += math.log10(
            factor
            * (
                get_count(ngram) / get_count(ngram[:-1])
                if ngram
                else 1 / (get_count(()) + 1)
            )
        )
    return doc_id, len(words), n_backed_off, n_unknown, pytest.approx(total)


def reference_leave_one_out_scores(corpus, order=3):
    corpus_counts = ngrams([content for _, content in corpus], order)
    for doc_id, content in corpus:
        doc_counts = ngrams([content], order)
        yield reference_score(
            doc_id,
            content,
            lambda ngram: corpus_counts[ngram] - doc_counts[ngram],
            order,
        )


@pytest.mark.parametrize(
    "counting",
    [NgramConfig(1), NgramConfig(3, 2000), NgramConfig(5, 2000, max_fan_out=4)],
)
def test_leave_one_out_scores_match_reference(spark, counting):
    corpus = [*CORPUS, (99, "ka lo"), (99, "ka lo"), (None, "KA lo mi")]
    scores = score_leave_one_out(
        make_documents_df(spark, corpus, ["node", "counts"]), counting
    )
    assert rows(scores, *COLUMNS) == list(
        reference_leave_one_out_scores(corpus, counting.order)
    )


@pytest.mark.parametrize("trusted", [CORPUS[:25], []])
def test_scores_with_trusted_corpus_counts_match_reference(spark, trusted):
    counts = count_ngrams(
        make_documents_df(spark, trusted), NgramConfig(slab_bytes=2000, max_fan_out=3)
    )
    scores = score_with_counts(make_documents_df(spark, CORPUS), counts)
    ref_counts = ngrams(dict(trusted).values(), 3)
    assert rows(scores, *COLUMNS) == [
        reference_score(*row, ref_counts.__getitem__, 3) for row in CORPUS
    ]


def test_handles_null_text_and_empty_input(spark):
    assert rows(score_leave_one_out(make_documents_df(spark, [(1, None)]))) == [
        (1, 0, 0.0, 0, 0, None)
    ]
    assert rows(score_leave_one_out(make_documents_df(spark, []))) == []


def test_sample_corpus_matches_reference_and_reuses_exchange(spark, data_dir):
    corpus = sorted(read_sample_rows(data_dir))
    scores = queries.backoff_scores(spark, data_dir)
    assert rows(scores, *COLUMNS) == list(reference_leave_one_out_scores(corpus))
    final_plan = get_physical_plan(scores).split("== Initial Plan ==")[0]
    assert (final_plan.count("- Exchange"), final_plan.count("ReusedExchange")) == (
        3,
        1,
    )
