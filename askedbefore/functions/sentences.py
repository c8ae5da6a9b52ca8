"""Sentence splitting and tokenization for plain text with normalized whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    try_divide,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_']++"


def split_sentences(text: Column) -> Column:
    """Split ``text`` into sentences at spaces that follow a full stop, question mark or exclamation mark."""
    return array_remove(split(text, "(?<=[.?!]) "), "")


def words(text: Column) -> Column:
    """Extract words: sequences of letters, combining marks, digits, underscores and apostrophes."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def tokenize_with_punctuation(text: Column) -> Column:
    """Tokenize ``text`` in order, emitting one token per word and one per remaining non-space character."""
    return regexp_extract_all(text, lit(f"{WORD_PATTERN}|[^ ]"), 0)


def sentence_features(text: Column) -> dict[str, Column]:
    """Return token, sentence and word statistics for ``text``, keyed by feature name."""
    all_words = words(text)
    all_sentences = split_sentences(text)
    sentence_lengths = transform(all_sentences, lambda sentence: size(words(sentence)))
    return {
        "token_count": size(tokenize_with_punctuation(text)),
        "sentence_count": size(all_sentences),
        "asking_sentences": size(
            F.filter(all_sentences, lambda sentence: sentence.endswith("?"))
        ),
        "longest_sentence": coalesce(array_max(sentence_lengths), lit(0)),
        "word_count": size(all_words),
        "capital_words": size(F.filter(all_words, lambda word: word.rlike(r"\A[A-Z]"))),
        "number_words": size(
            F.filter(all_words, lambda word: word.rlike(r"\A[0-9]+\z"))
        ),
        "mean_word_length": try_divide(
            length(array_join(all_words, "")), size(all_words)
        ),
    }
