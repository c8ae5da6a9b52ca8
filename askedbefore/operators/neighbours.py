"""Searching all originals for the ones closest to each new question, by TF-IDF cosine.

Common words are shared by almost all texts, so the search prunes with a bound. Order each vector's terms from rare
to common, and call the length of what remains from a term on that term's *reach*. What two unit vectors gain from
a shared term and all commoner ones is at most the product of their reaches there. A pair therefore has to be looked
at only through terms where that product is large, and common terms rarely are. This is the L2 prefix bound of
Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search with Prefix L-2 Norm Bounds", ICDE 2014.

Questions and originals meet in tiles, and only each question's best few leave a tile. There, a first, cheap pass
over the strongest originals of each term raises every question's bar to what it has already found. The second
pass finds all that can beat the bar, so no original is ruled out by a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    map_keys,
    when,
)

from askedbefore.execution import materialize
from askedbefore.functions.batches import (
    slice_by_size,
    find,
    flatten_sparse_vectors,
    concat_ranges,
)
from askedbefore.functions.text import inverse_document_frequency
from askedbefore.operators.skew import lookup_join, top_k_per_group
from askedbefore.operators.tiles import map_tiles
from askedbefore.operators.vocabulary import aggregate_term_counts, build_unit_vectors

FIRST_PASS_POSTINGS = 8
# A term's postings are ordered by band of reach, so a question meets only those that matter for its bar.
NORM_BOUND_BUCKETS = 256
# Terms that together add less than this share of the bar are left out until a pair is compared in full.
PRUNING_FRACTION = 0.4
ROUNDING_TOLERANCE = 1e-6
QUESTIONS_PER_BATCH = 4096
POSTINGS_PER_BATCH = 100_000
PRODUCT_BITS = 20

QUESTION_KEY = ["id", "tag"]


def find_similar_originals(
    questions: DataFrame,
    originals: DataFrame,
    k: int = 5,
    min_cosine: float = 0.3,
    accuracy: float = 0.9,
) -> DataFrame:
    """Up to ``k`` originals of the same tag for each question, with their true cosine of ``min_cosine`` or more.

    ``questions`` has ``id, tag, terms``; ``originals`` also has ``answer_id``. The n-th match returned is at
    least ``accuracy`` times as close as the true n-th match, so ``accuracy=1`` makes the search exact.
    """
    if not (0 < accuracy <= 1 and 0 < min_cosine <= 1):
        raise ValueError("accuracy and min_cosine must lie in (0, 1].")
    vectors = _build_unit_vectors(
        materialize(originals.unionByName(questions, allowMissingColumns=True))
    )
    asked = vectors.filter(col("answer_id").isNull()).drop("answer_id")
    known = vectors.filter(col("answer_id").isNotNull()).withColumnRenamed(
        "id", "original_id"
    )

    def search(
        rows: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        starts = range(0, len(rows), QUESTIONS_PER_BATCH)
        searches = [
            _TopKSearch(
                rows.slice(at, QUESTIONS_PER_BATCH), max(k, 1), min_cosine, accuracy
            )
            for at in starts
        ]
        for postings in map(_InvertedIndex, blocks):
            for each in searches:
                each.visit(postings, first_pass_postings)
        return (each.matches() for each in searches)

    def best(pairs: DataFrame) -> DataFrame:
        return top_k_per_group(
            pairs, QUESTION_KEY, [desc("cosine"), "original_id"], k
        ).drop("place")

    first_pass_postings = FIRST_PASS_POSTINGS
    schema = "id bigint, tag string, original_id bigint, cosine double"
    found = best(
        map_tiles(asked, known.drop("answer_id"), "original_id", search, schema)
    )
    return best(
        _with_cosine(
            materialize(found.drop("cosine").distinct()), asked, known, min_cosine
        )
    )


def _build_unit_vectors(documents: DataFrame) -> DataFrame:
    """Each non-zero unit vector. Originals are the documents with an ``answer_id``; they alone decide the IDF."""
    originals = documents.filter(col("answer_id").isNotNull())
    per_tag = originals.groupBy("tag").agg(count("*").alias("originals"))
    idf = (
        aggregate_term_counts(originals, "tag")
        .join(broadcast(per_tag), "tag")
        .select(
            "tag",
            "term",
            inverse_document_frequency(col("originals"), col("df")).alias("idf"),
            "df",
        )
    )
    return materialize(build_unit_vectors(documents, [*QUESTION_KEY, "answer_id"], idf))


def _compute_norm_bounds(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Every entry's reach, rounded up. Each earlier unit vector adds 1 to the running sum of squares."""
    squares = weights * weights
    squares[np.flatnonzero(np.diff(rows)) + 1] -= 1
    return np.sqrt(np.cumsum(squares) + ROUNDING_TOLERANCE)


class _InvertedIndex:
    """A block of originals, with its entries both by original and by term and falling reach."""

    def __init__(self, originals: pa.RecordBatch):
        rows, terms, self.weights = flatten_sparse_vectors(originals["entries"])
        self.ids = originals["original_id"].to_numpy()
        self.sizes = np.bincount(rows)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.vocabulary, self.terms = np.unique(terms, return_inverse=True)
        keys = self._key(self.terms, _compute_norm_bounds(rows, self.weights))
        order = np.argsort(keys, kind="stable")
        self._keys, self.holders, self.held_weights = (
            keys[order],
            rows[order],
            self.weights[order],
        )
        self._firsts = np.searchsorted(
            self._keys, np.arange(len(self.vocabulary)) * NORM_BOUND_BUCKETS
        )

    @staticmethod
    def _key(terms: np.ndarray, reaches: np.ndarray) -> np.ndarray:
        return (
            (terms + 1) * NORM_BOUND_BUCKETS
            - 1
            - np.clip(reaches * NORM_BOUND_BUCKETS, 0, NORM_BOUND_BUCKETS - 1).astype(
                np.int64
            )
        )

    def reaching(
        self, terms: np.ndarray, reaches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The start and the number of each term's postings that may have the given reach or more."""
        starts = self._firsts[terms]
        ends = np.searchsorted(self._keys, self._key(terms, reaches), "right")
        return starts, np.where(reaches <= 1, ends - starts, 0)


class _TopKSearch:
    """The best ``k`` originals that a batch of questions has met so far; a free place has cosine 0."""

    def __init__(
        self, questions: pa.RecordBatch, k: int, min_cosine: float, accuracy: float
    ):
        self._questions = questions
        self._min_cosine = min_cosine * (1 - ROUNDING_TOLERANCE)
        self._accuracy = accuracy
        self._ids = np.zeros((len(questions), k), np.int64)
        self._cosines = np.zeros((len(questions), k))

    def visit(self, postings: _InvertedIndex, first_pass_postings: int) -> None:
        """Take in every original of a block that could beat a question's bar."""
        rows, terms, weights = flatten_sparse_vectors(self._questions["entries"])
        shared, terms = find(postings.vocabulary, terms)
        rows, weights, reaches = (
            rows[shared],
            weights[shared],
            _compute_norm_bounds(rows, weights)[shared],
        )
        for most in (first_pass_postings, len(postings.ids)):
            bars = np.maximum(self._cosines[:, -1] / self._accuracy, self._min_cosine)
            starts, counts = postings.reaching(
                terms, PRUNING_FRACTION * bars[rows] / reaches
            )
            counts = np.where(bars[rows] <= 1, np.minimum(counts, most), 0)
            for batch in slice_by_size(np.bincount(rows, counts), POSTINGS_PER_BATCH):
                part = slice(*np.searchsorted(rows, [batch.start, batch.stop]))
                asking, held, sums = _compute_partial_cosines(
                    rows[part], weights[part], starts[part], counts[part], postings
                )
                hopeful = sums >= (1 - PRUNING_FRACTION) * bars[asking]
                asking, held = asking[hopeful], held[hopeful]
                cosines = _cosines(
                    rows[part], terms[part], weights[part], asking, held, postings
                )
                self._keep(asking, postings.ids[held], cosines)

    def _keep(self, rows: np.ndarray, ids: np.ndarray, cosines: np.ndarray) -> None:
        new = np.flatnonzero(
            cosines >= np.maximum(self._cosines[rows, -1], self._min_cosine)
        )
        new = new[
            ~(
                (self._ids[rows[new]] == ids[new, None])
                & (self._cosines[rows[new]] > 0)
            ).any(axis=1)
        ]
        changed = np.unique(rows[new])
        k = self._ids.shape[1]
        rows = np.append(np.repeat(changed, k), rows[new])
        ids = np.append(self._ids[changed], ids[new])
        cosines = np.append(self._cosines[changed], cosines[new])
        order = np.lexsort((ids, -cosines, rows))
        best = order[np.searchsorted(rows[order], changed)[:, None] + np.arange(k)]
        self._ids[changed], self._cosines[changed] = ids[best], cosines[best]

    def matches(self) -> pa.RecordBatch:
        """``id, tag, original_id, cosine`` for every place that is taken."""
        taken = np.nonzero(self._cosines)
        keys = self._questions.select(QUESTION_KEY).take(taken[0])
        columns = [
            keys["id"].cast(pa.int64()),
            keys["tag"],
            self._ids[taken],
            self._cosines[taken],
        ]
        return pa.record_batch(columns, [*QUESTION_KEY, "original_id", "cosine"])


def _compute_partial_cosines(
    rows: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    postings: _InvertedIndex,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The questions and originals that meet in the given postings, and the sum of their products there, rounded up."""
    met = concat_ranges(starts, counts)
    unit = 2 ** (PRODUCT_BITS - 1)
    # With each product in the low bits of its pair's number, one plain sort groups them.
    packed = (np.repeat(rows << 31, counts) | postings.holders[met]) << PRODUCT_BITS
    packed |= (np.repeat(weights * unit, counts) * postings.held_weights[met]).astype(
        np.int64
    ) + 1
    packed.sort()
    pairs = packed >> PRODUCT_BITS
    lasts = np.flatnonzero(np.diff(pairs, append=-1) != 0)
    sums = np.diff(np.cumsum(packed & (2 * unit - 1))[lasts], prepend=0)
    pairs = pairs[lasts]
    return pairs >> 31, pairs & (2**31 - 1), sums / unit


def _cosines(
    rows: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    asking: np.ndarray,
    held: np.ndarray,
    postings: _InvertedIndex,
) -> np.ndarray:
    """The cosine of each question in ``asking`` with its original in ``held``, from the questions' entries."""
    keys = rows * len(postings.vocabulary) + terms
    cosines = np.zeros(len(held))
    order = np.argsort(keys)
    is_asked = np.zeros(len(postings.vocabulary), bool)
    is_asked[terms] = True
    for part in slice_by_size(postings.sizes[held], POSTINGS_PER_BATCH):
        sizes = postings.sizes[held[part]]
        entries = concat_ranges(postings.starts[held[part]], sizes)
        pairs = np.repeat(np.arange(len(sizes)), sizes)
        likely = np.flatnonzero(is_asked[postings.terms[entries]])
        entries, pairs = entries[likely], pairs[likely]
        shared, places = find(
            keys[order], asking[part][pairs] * len(is_asked) + postings.terms[entries]
        )
        products = postings.weights[entries[shared]] * weights[order[places]]
        cosines[part] = np.bincount(pairs[shared], products, len(sizes))
    return cosines


def _with_cosine(
    pairs: DataFrame, asked: DataFrame, known: DataFrame, min_cosine: float
) -> DataFrame:
    """The pairs whose true cosine is at least ``min_cosine``, with that ``cosine`` and the ``answer_id``."""
    weights = map_from_arrays("entries.term", "entries.weight")
    left = asked.select(*QUESTION_KEY, weights.alias("left"))
    right = known.select("original_id", "tag", "answer_id", weights.alias("right"))
    joined = lookup_join(pairs, right, ["original_id", "tag"], spread_by="id")
    joined = lookup_join(
        joined, left, QUESTION_KEY, spread_by="original_id", keys_like=pairs
    )
    cosine_if_close = aggregate(
        array_intersect(map_keys("left"), map_keys("right")),
        lit(0.0),
        lambda total, term: total + col("left")[term] * col("right")[term],
        lambda total: when(total >= min_cosine, array(least(total, lit(1.0)))),
    )
    return joined.select(
        *QUESTION_KEY,
        "original_id",
        "answer_id",
        explode(cosine_if_close).alias("cosine"),
    )
