"""Shingling, MinHash signatures, and banding for locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, lit, substring, xxhash64

from askedbefore.llm.arrays import distinct
from askedbefore.llm.tasks import (
    matrix_to_binary,
    binary_to_matrix,
    map_text_batches,
    to_struct_array,
    iter_text_slices,
    utf8_bytes,
)
from askedbefore.llm.words import split_words

SHINGLES_PER_STEP = 512
# Gives the signature check a false negative rate of about 1 in 100,000 for pairs exactly at the threshold.
TOLERATED_DEVIATIONS = 4.5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose ``shingle_words``-word shingle sets have at least ``percent`` Jaccard similarity.

    With the defaults, the probability that a pair shares no band is 2e-5 at 75% similarity and 1e-7 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5
    seed: int = 42

    @property
    def size(self) -> int:
        """The number of hash functions."""
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions for a pair to qualify for exact comparison."""
        p = self.percent / 100
        return math.floor(
            self.size * p - TOLERATED_DEVIATIONS * math.sqrt(self.size * p * (1 - p))
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_words(texts)
        last_words, hashes = words.windows(self.shingle_words)
        return [
            distinct(hashes[start:end])
            for start, end in pairwise(np.searchsorted(last_words, words.bounds))
        ]

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set, and its MinHash ``signature``.

        Uses the multiply-add-shift universal hash family and keeps 16 bits of each minimum.
        """
        multipliers, addends = np.random.default_rng(self.seed).integers(
            0, 2**64, (2, self.size), np.uint64
        )

        def sketch_batch(texts: list[bytes]) -> pa.Array:
            sets = self.shingle_sets(texts)
            min_hashes = np.full((len(sets), self.size), 2**64 - 1, np.uint64)
            for running_min, shingles in zip(min_hashes, sets):
                for start in range(0, len(shingles), SHINGLES_PER_STEP):
                    hashed = (
                        shingles[start : start + SHINGLES_PER_STEP, None] >> 32
                    ) * multipliers
                    hashed += addends
                    np.minimum(running_min, hashed.min(axis=0), out=running_min)
            return to_struct_array(
                n_shingles=pa.array(map(len, sets), pa.int64()),
                digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                signature=matrix_to_binary((min_hashes >> 32).astype(np.uint16)),
            )

        return map_text_batches(
            sketch_batch,
            "struct<n_shingles: long, digest: binary, signature: binary>",
            text,
        )

    def buckets(self, signature: Column | str) -> Column:
        """Return an array of the signature's LSH buckets, one per band."""
        width = 2 * self.rows
        bands = (
            xxhash64(lit(band), substring(signature, band * width + 1, width))
            for band in range(self.bands)
        )
        return array(*bands)

    def agreement(self, signature: Column | str, other: Column | str) -> Column:
        """Count the positions at which two signatures match."""

        def count_matches(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                (
                    binary_to_matrix(left, np.uint16)
                    == binary_to_matrix(right, np.uint16)
                ).sum(axis=1)
            )

        return arrow_udf(count_matches, "long").asNondeterministic()(signature, other)

    def are_similar(self, text: Column | str, other: Column | str) -> Column:
        """Return whether the exact Jaccard similarity of two texts' shingle sets meets the threshold."""

        def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
            results = []
            for outer_slice, left_texts in iter_text_slices(left):
                for subslice, right_texts in iter_text_slices(right[outer_slice]):
                    texts = list({*left_texts[subslice], *right_texts})
                    sets = dict(zip(texts, self.shingle_sets(texts)))
                    results += [
                        self.overlap_suffices(sets[a], sets[b])
                        for a, b in zip(left_texts[subslice], right_texts)
                    ]
            return pa.array(results, pa.bool_())

        return arrow_udf(compare_batch, "boolean").asNondeterministic()(
            utf8_bytes(text), utf8_bytes(other)
        )

    def overlap_suffices(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the Jaccard similarity threshold."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )
