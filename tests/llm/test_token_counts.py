"""Compare the transducer's token counts with the SentencePiece reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from askedbefore.llm import queries
from askedbefore.llm.inputs import tokenizer_path
from askedbefore.llm.token_counts import count_tokens, marked, load_merge_scores
from askedbefore.llm.transducer import CountingTransducer, prefix_scan
from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows, text

TOKENIZER_PATH = tokenizer_path(queries.COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)
MERGE_SCORES = load_merge_scores(TOKENIZER_PATH)
TRANSDUCER = CountingTransducer(MERGE_SCORES)


def expected(content):
    return len(REFERENCE_TOKENIZER.encode(content or ""))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text()
        | st.text(" ab=\r;")
        | st.lists(st.sampled_from(sorted(MERGE_SCORES))).map("".join),
        min_size=1,
    ),
    st.sampled_from([1, 2, 7, 128]),
)
def test_counts_match_reference_for_any_text_and_chunk_size(texts, chunk_size):
    assert TRANSDUCER.count(list(map(marked, texts)), chunk_size).tolist() == list(
        map(expected, texts)
    )


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "the", "-=", "0"])
def test_counts_match_reference_for_long_non_synchronizing_runs(unit):
    texts = [unit * count for count in (*range(1, 70), 50_001)]
    assert TRANSDUCER.count(list(map(marked, texts)), 37).tolist() == list(
        map(expected, texts)
    )


def test_state_table_resets_when_full():
    small_transducer = CountingTransducer(MERGE_SCORES, max_states=20)
    for seed in range(3):
        assert small_transducer.count([marked(text(seed, 200))]).tolist() == [
            expected(text(seed, 200))
        ]


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(0)
    transitions, emissions = rng.integers(3, size=(2, 20, 3))
    positions = np.array([*range(13), 0, *range(6)])
    totals = []
    for position, next_states, token_counts in zip(positions, transitions, emissions):
        if position == 0:
            state, total = 0, 0
        state, total = next_states[state], total + token_counts[state]
        totals.append(total)
    assert prefix_scan(transitions, emissions, positions)[:, 0].tolist() == totals


def test_count_tokens_handles_edge_case_rows(spark):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, text(1, 60_000)]),
        (4, "a"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, input_rows, ["n_tokens"]), TOKENIZER_PATH
    )
    assert sorted(rows(counts_df, "n_bytes", "n_tokens")) == sorted(
        (len((content or "").encode()), expected(content)) for _, content in input_rows
    )
    assert count_tokens(make_documents_df(spark, []), TOKENIZER_PATH).count() == 0


def test_counts_match_reference_on_sample_corpus(spark, data_dir):
    counts = [
        (doc_id, len(content.encode()), expected(content))
        for doc_id, content in read_sample_rows(data_dir)
    ]
    assert rows(queries.token_counts(spark, data_dir)) == sorted(
        (*row, row[2] > 4096) for row in counts
    )


def test_count_tokens_does_not_shuffle(spark):
    docs_df = spark.range(10**9).selectExpr("string(id) AS text")
    assert "Exchange" not in get_physical_plan(count_tokens(docs_df, TOKENIZER_PATH))


def test_rejects_model_that_normalizes_input(tmp_path):
    with open(TOKENIZER_PATH, "rb") as model_file:
        # Append a normalizer setting that enables removal of extra whitespace.
        (tmp_path / "changed.model").write_bytes(
            model_file.read() + b"\x1a\x02\x20\x01"
        )
    with pytest.raises(ValueError, match="leaves its input"):
        load_merge_scores(str(tmp_path / "changed.model"))
