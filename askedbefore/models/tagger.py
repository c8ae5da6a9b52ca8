"""A count-based hidden Markov model part-of-speech (POS) tagger with suffix backoff for rare words.

The model follows Brants, "TnT: A Statistical Part-of-Speech Tagger", 2000. Word and suffix counts stay in DataFrames
and can be any size. Only the transition matrix and the emission scores of the most frequent words are sent to tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    log,
    posexplode,
    right,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from askedbefore.execution import collect_at_most, materialize
from askedbefore.functions.text import lower_case
from askedbefore.operators.lexicon import combine_word_vectors
from askedbefore.operators.skew import lookup_join

UNKNOWN_POS_TAG = "X"
MAX_POS_TAGS = 200
# Each feature's counts are smoothed with this many pseudocounts from the estimate of the more general features.
PRIOR_WEIGHT = 3.0


def _extract_word_features(word: Column) -> Column:
    """Return a lower-case word's features from general to specific: shape, three suffixes and the word itself."""
    shape = (
        when(word.rlike(r"\A\d"), "number")
        .when(word.rlike(r"\p{L}"), "letters")
        .otherwise("sign")
    )
    suffixes = [
        concat(lit(f"{length}:"), right(word, lit(length))) for length in (1, 2, 3)
    ]
    return array(shape, *suffixes, concat(lit("word:"), word))


@dataclass(frozen=True)
class PosTagger:
    """A fitted POS tagger.

    ``counts`` holds an array of counts by POS tag for each word feature (``cue``). The last row of
    ``transitions`` holds the initial state probabilities.
    """

    parts: Sequence[str]
    shares: np.ndarray
    transitions: np.ndarray
    counts: DataFrame

    @classmethod
    def fit(cls, sentences: DataFrame) -> PosTagger:
        """Fit on ``tokens`` arrays of ``(word, pos)`` structs, ignoring tokens with a null ``pos``."""
        tokens = sentences.select(
            "tokens", posexplode("tokens").alias("place", "token")
        ).select(
            lower_case(col("token.word")).alias("word"),
            col("token.pos"),
            get("tokens", col("place") - 1)["pos"].alias("before"),
            (col("place") == 0).alias("is_first"),
        )
        token_counts = materialize(
            tokens.dropna(subset="pos").groupBy(tokens.columns).count()
        )
        bigram_counts = token_counts.groupBy("is_first", "before", "pos").sum("count")
        bigram_counts = collect_at_most(
            bigram_counts, MAX_POS_TAGS * (MAX_POS_TAGS + 2), "pairs of parts of speech"
        )
        pos_tags = sorted({row.pos for row in bigram_counts}) or [UNKNOWN_POS_TAG]
        totals = np.ones(len(pos_tags))
        transitions = np.ones((len(pos_tags) + 1, len(pos_tags)))
        for is_first, prev_pos, pos, count in bigram_counts:
            totals[pos_tags.index(pos)] += count
            if is_first or prev_pos is not None:
                transitions[
                    -1 if is_first else pos_tags.index(prev_pos), pos_tags.index(pos)
                ] += count
        pos_counts = array(
            *(
                F.sum(when(col("pos") == pos, col("count")).otherwise(0))
                for pos in pos_tags
            )
        )
        counts = (
            token_counts.withColumn("cue", explode(_extract_word_features(col("word"))))
            .groupBy("cue")
            .agg(pos_counts.alias("counts"))
        )
        return cls(
            pos_tags,
            totals / totals.sum(),
            transitions / transitions.sum(axis=1)[:, None],
            materialize(counts),
        )

    def tag(self, texts: DataFrame) -> DataFrame:
        """Add ``parts``, the most likely POS tag sequence for each ``words`` array."""
        keys = texts.drop("words").columns
        pos_tags = pa.array(self.parts)
        log_transitions = np.log(self.transitions)

        def decode(
            emissions: np.ndarray, _: np.ndarray, bounds: np.ndarray
        ) -> pa.Array:
            return pa.ListArray.from_arrays(
                bounds,
                pos_tags.take(viterbi_decode(emissions, bounds, log_transitions)),
            )

        lowercase_words = transform("words", lambda word: lower_case(word))
        tagged = combine_word_vectors(
            texts, lowercase_words, self._fits, len(pos_tags), decode, "array<string>"
        )
        return tagged.select(
            *keys,
            coalesce("words", array()).alias("words"),
            col("combined").alias("parts"),
        )

    def _fits(self, words: DataFrame) -> DataFrame:
        """Compute the emission scores ``log(P(pos | word) / P(pos))`` for each distinct ``word``."""

        def smooth(probs: Column, counts: Column) -> Column:
            total = (
                sum(counts[pos_index] for pos_index in range(len(self.parts)))
                + PRIOR_WEIGHT
            )
            return zip_with(
                counts, probs, lambda count, prob: (count + PRIOR_WEIGHT * prob) / total
            )

        priors = lit(self.shares.tolist())
        features = (
            words.dropna()
            .distinct()
            .select(
                "word",
                posexplode(_extract_word_features(col("word"))).alias("level", "cue"),
            )
        )
        observed_counts = collect_list(
            when(col("counts").isNotNull(), struct("level", "counts"))
        )
        probs = aggregate(sort_array(observed_counts)["counts"], priors, smooth)
        emissions = zip_with(
            probs, priors, lambda prob, prior: log(prob / prior).cast("float")
        )
        return (
            lookup_join(features, self.counts, "cue", "left", spread_by="word")
            .groupBy("word")
            .agg(emissions.alias("vector"))
        )


def viterbi_decode(
    emissions: np.ndarray, bounds: np.ndarray, log_transitions: np.ndarray
) -> np.ndarray:
    """Return each token's Viterbi state, vectorized across texts. Text t spans rows ``bounds[t]:bounds[t + 1]``."""
    lengths = np.diff(bounds)
    indices_by_step = [
        bounds[:-1][lengths > step] + step for step in range(lengths.max(initial=0))
    ]
    path_scores = emissions.astype(float)
    backpointers = np.zeros(emissions.shape, np.int16)
    path_scores[bounds[:-1][lengths > 0]] += log_transitions[-1]
    for indices in indices_by_step[1:]:
        candidate_scores = path_scores[indices - 1, :, None] + log_transitions[:-1]
        path_scores[indices] += candidate_scores.max(axis=1)
        backpointers[indices] = candidate_scores.argmax(axis=1)
    states = path_scores.argmax(axis=1)
    for indices in reversed(indices_by_step[1:]):
        states[indices - 1] = backpointers[indices, states[indices]]
    return states
