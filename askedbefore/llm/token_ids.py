"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import Tokenizer

from askedbefore.llm.arrays import sizes_to_offsets, expand_runs
from askedbefore.llm.tasks import (
    ensure_min_partitions,
    map_text_batches,
    broadcast_with_worker_cache,
)
from askedbefore.llm.words import split_words

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_500_000
SLICE_BYTES = 2 << 20

PROBE_TEXT = "It's  A probe,\twith\r\n12 kinds\x0bof (white)\x0cspace; Ünïcode too. "
# Inserted between words encoded in a single call, so the resulting ids can be split by word.
WORD_DELIMITER = "`"
WORDS_PER_CALL = 256


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split only the documents longer than ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, the zero-based ``piece`` index, ``start`` and ``length`` in tokens, and
    ``ids`` as little-endian 32-bit integers. Each input row is a separate document, even if its id is null or
    duplicated. A null or empty text produces one chunk containing only ``eos_id``.
    """
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    chunk_bytes = capacity * ID_TYPE.itemsize

    def encode_and_chunk(texts: list[bytes]) -> pa.Array:
        documents = [ids + eos_bytes for ids in get_encoder().encode(texts)]
        chunks = [
            [
                ids[offset : offset + chunk_bytes]
                for offset in range(0, len(ids), chunk_bytes)
            ]
            for ids in documents
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    encoded = ensure_min_partitions(docs).select(
        "doc_id",
        map_text_batches(encode_and_chunk, "array<binary>", "text", SLICE_BYTES).alias(
            "pieces"
        ),
    )
    return encoded.select("doc_id", posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a word's ids do not depend on context, so they are cached by the word's
    64-bit hash. Common words appear early, so a full cache stops accepting entries instead of evicting. Other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str, max_cached_words: int = MAX_CACHED_WORDS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_cached_words = max_cached_words
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Sorted word hashes, ending in a sentinel. ``runs`` holds each word's offset into ``ids`` and token count.
        self.hashes = np.array([2**64 - 1], np.uint64)
        self.runs = np.zeros((2, 1), np.int32)
        self.ids = np.empty(
            0, np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        )
        self.divider = self._ids(WORD_DELIMITER)
        per_word_ids = np.concatenate([self._ids(word) for word in PROBE_TEXT.split()])
        self.drops_whitespace = len(self.divider) == 1 and np.array_equal(
            per_word_ids, self._ids(PROBE_TEXT)
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as bytes."""
        if not self.drops_whitespace:
            return [
                self._ids(text.decode(errors="replace")).tobytes() for text in texts
            ]
        words = split_words(texts, keep_case=True)
        hashes, inverse = np.unique(words.hashes, return_inverse=True)
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[inverse] = np.arange(len(inverse))
        cache_idx = np.searchsorted(self.hashes, hashes)
        is_new = self.hashes[cache_idx] != hashes
        runs = self.runs[:, cache_idx]
        spans = (
            column[occurrence_idx[is_new]].tolist()
            for column in (words.text, words.start_byte, words.end_byte)
        )
        new_ids, new_sizes = self._ids_by_word(
            [texts[text_idx][start:end] for text_idx, start, end in zip(*spans)]
        )
        runs[:, is_new] = len(self.ids) + sizes_to_offsets(new_sizes)[:-1], new_sizes
        ids = np.concatenate([self.ids, new_ids.astype(self.ids.dtype)])
        if len(self.hashes) <= self.max_cached_words:
            self.hashes = np.insert(self.hashes, cache_idx[is_new], hashes[is_new])
            self.runs, self.ids = (
                np.insert(self.runs, cache_idx[is_new], runs[:, is_new], axis=1),
                ids,
            )

        starts, sizes = runs[:, inverse]
        word_idx, positions = expand_runs(sizes)
        token_ids = ids[starts[word_idx] + positions].astype(ID_TYPE)
        return [
            token_ids[start:end].tobytes()
            for start, end in pairwise(sizes_to_offsets(sizes)[words.bounds])
        ]

    def _ids_by_word(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        ids, sizes = [np.empty(0, ID_TYPE)], []
        for offset in range(0, len(words), WORDS_PER_CALL):
            batch = [
                word.decode(errors="replace")
                for word in words[offset : offset + WORDS_PER_CALL]
            ]
            delimited_ids = self._ids(
                "".join(f"{word} {WORD_DELIMITER} " for word in batch)
            )
            ends = np.flatnonzero(delimited_ids == self.divider[0])
            if len(ends) == len(batch):
                ids.append(np.delete(delimited_ids, ends))
                sizes += (np.diff(ends, prepend=-1) - 1).tolist()
            else:
                ids += map(self._ids, batch)
                sizes += map(len, ids[-len(batch) :])
        return np.concatenate(ids), np.array(sizes, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
