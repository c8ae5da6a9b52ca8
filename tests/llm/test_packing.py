"""Test document chunking and sequence packing with a round trip to the tokenizer's token IDs."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askedbefore.execution import create_local_df
from askedbefore.llm import queries
from askedbefore.llm.bins import best_fit_decreasing, pack_sizes, swap_sweep
from askedbefore.llm.inputs import tokenizer_path
from askedbefore.llm.packing import assemble_sequences, pack
from askedbefore.llm.token_ids import Encoder, tokenize_and_chunk
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows, text

TOKENIZER_PATH = tokenizer_path(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = Encoder(REFERENCE_TOKENIZER.to_str(), max_cached_words=50)


def packed_ids(content, library=REFERENCE_TOKENIZER):
    return np.array(
        library.encode(content or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def reference_chunks(corpus, capacity):
    for doc_id, content in corpus:
        ids = packed_ids(content) + bytes(4)
        for chunk_index, pos in enumerate(range(0, len(ids), 4 * capacity)):
            yield doc_id, chunk_index, pos // 4, len(
                ids[pos : pos + 4 * capacity]
            ) // 4, ids[pos : pos + 4 * capacity]


def validate_and_count_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count and its lower bound."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *starts, end = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == starts and end <= capacity
    return len(sequences), -(
        -sum(length for chunks in sequences.values() for _, length in chunks)
        // capacity
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" \n\x0b\x1c\x85`'sΣé1<|>"), max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.drops_whitespace and len(ENCODER.hashes) < 500
    assert ENCODER.encode([content.encode() for content in texts]) == list(
        map(packed_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert Encoder(tokenizer.to_str()).encode([b"a  b\n c"]) == [
        packed_ids("a  b\n c", tokenizer)
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_swap_sweeps_preserve_items_and_increase_squared_fill(sizes):
    bins = [[size] for size in sizes]
    squared_fills = [sum(size**2 for size in sizes)]
    while swap_sweep(bins, 40):
        squared_fills.append(sum(sum(items) ** 2 for items in bins))
    assert squared_fills == sorted(set(squared_fills))
    for packing in (bins, pack_sizes(sizes, 40)):
        assert Counter(size for items in packing for size in items) == Counter(sizes)
        assert all(sum(items) <= 40 for items in packing)


def test_swaps_use_fewer_bins_than_best_fit_decreasing():
    sizes = [4, 4, 3, 3, 3, 3] * 30
    assert (len(best_fit_decreasing(sizes, 10)), len(pack_sizes(sizes, 10))) == (70, 60)


def test_restarts_use_fewer_bins_than_swaps_alone():
    sizes = np.random.default_rng(0).normal(330, 40, 6000).astype(int).tolist()
    swap_only_bins = best_fit_decreasing(sizes, 2048)
    while swap_sweep(swap_only_bins, 2048):
        swap_only_bins = [items for items in swap_only_bins if items]
    assert len(pack_sizes(sizes, 2048)) <= sum(sizes) / 2048 + 2 < len(swap_only_bins)


def test_edge_cases_round_trip_through_packed_sequences(spark):
    corpus = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, *(text(n, n) for n in range(90))]
        ),
        (4, "a"),
        (None, "b"),
    ]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, corpus, ["ids", "piece"]), TOKENIZER_PATH, capacity=64
    )
    packed = pack(
        chunks_df.selectExpr("*", "'clash' AS offset", "'clash' AS row"),
        64,
        pieces_per_group=60,
    )
    expected = Counter(reference_chunks(corpus, 64))
    assert (
        Counter(rows(packed, "doc_id", "piece", "start", "length", "ids")) == expected
    )
    n_sequences, lower_bound = validate_and_count_sequences(packed, 64)
    assert n_sequences <= lower_bound + 2

    unpacked = Counter(
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in rows(assemble_sequences(packed))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], len(ids) // 4])
    )
    assert unpacked == Counter((chunk[0], chunk[4]) for chunk in expected.elements())


def test_handles_empty_input_and_invalid_lengths(spark):
    assert (
        rows(pack(tokenize_and_chunk(make_documents_df(spark, []), TOKENIZER_PATH)))
        == []
    )
    lengths_df = create_local_df(spark, [(0,), (None,), (9,)], "length int")
    assert rows(pack(lengths_df, 9), "length", "offset") == [
        (0, None),
        (9, 0),
        (None, None),
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(lengths_df, 8)


def test_sample_corpus_matches_reference_and_packs_near_optimally(spark, data_dir):
    packed = queries.packed_sequences(spark, data_dir).toArrow()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(read_sample_rows(data_dir), 2048)
    ]
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(
        expected
    )
    n_sequences, lower_bound = validate_and_count_sequences(packed, 2048)
    assert n_sequences <= lower_bound + 1
