"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from askedbefore.llm.arrays import sizes_to_offsets, expand_runs, mix64

WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as parallel arrays. Text ``t`` occupies the slice ``bounds[t]:bounds[t + 1]``."""

    hashes: np.ndarray
    text: np.ndarray
    place: np.ndarray
    start_byte: np.ndarray
    end_byte: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """For n from 1 to ``order``, yield the hash of the n-gram ending at each word, padded at the start of a text."""
        ngram_hashes = self.hashes
        is_first = self.place == 0
        yield ngram_hashes
        for n in range(2, order + 1):
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[is_first] = n
            ngram_hashes = mix64(prefix_hashes * 0x9E3779B97F4A7C15 + self.hashes)
            yield ngram_hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and hash of each sliding window of ``size`` words. A shorter text is one window."""
        last_word_idx = np.flatnonzero(
            self.place >= np.minimum(self.counts, size)[self.text] - 1
        )
        *_, ngram_hashes = self.ngrams(size)
        return last_word_idx, ngram_hashes[last_word_idx]


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE, keep_case: bool = False
) -> Words:
    """Split UTF-8 texts on ``separators``, which must include a space. Lower-cases ASCII unless ``keep_case`` is set."""
    data = b" ".join([b"", *texts, b" " * 8])
    data = data if keep_case else data.lower()
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(starts, text_starts)
    text_idx, positions = expand_runs(np.diff(bounds))
    base_offsets = text_starts[text_idx]
    return Words(
        _hash_ranges(data, starts, ends),
        text_idx,
        positions,
        starts - base_offsets,
        ends - base_offsets,
        bounds,
    )


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte blocks, mixing each block with the number of bytes remaining in the range."""
    blocks_by_offset = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    word_idx, block_idx = expand_runs((ends - starts + 7) >> 3)
    offsets = starts[word_idx] + 8 * block_idx
    remaining = (ends[word_idx] - offsets).astype(np.uint64)
    word_bytes = blocks_by_offset[offsets] << (8 * (8 - np.minimum(remaining, 8)))
    return np.add.reduceat(
        mix64(mix64(word_bytes) + remaining), np.flatnonzero(block_idx == 0)
    )
