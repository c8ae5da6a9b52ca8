"""Part-of-speech (POS) and sentence-level features of a post body, encoded as tokens that can be counted like terms.

The tagger is rule-based and needs no trained model: it looks up function words and tags the rest by shape and suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    size,
    transform,
    try_element_at,
    when,
)

from askedbefore.functions.arrays import let, neighbours
from askedbefore.functions.text import clean_text, lower_case

# English closed-class words, by POS tag.
FUNCTION_WORDS = {
    "DETERMINER": "a an the this that these those each every some any no all both other",
    "PRONOUN": "i me my we us our you your he him his she her it its they them their i'm i've it's",
    "PREPOSITION": "about after at before between by for from in into of on out over than to up with",
    "CONJUNCTION": "and as because but if or so then while",
    "AUXILIARY": "am is are was were be been do does did don't doesn't have has had",
    "MODAL": "can can't could may might must should will would",
    "WH": "how what when where which who why",
    "ADVERB": "again here just more not only there very",
}
# Patterns for all other words. The first match determines the tag; unmatched words default to NOUN.
WORD_SHAPES = {
    "END": r"^[.!?]",
    "NUMBER": r"^\p{N}+$",
    "IDENTIFIER": r"[_\p{N}]",
    "VERB": r"..(?:ing|ed|ize|ify)$",
    "ADVERB": r"..ly$",
    "ADJECTIVE": r"..(?:able|ible|al|ful|ic|ish|ive|less|ous)$",
}
_WORD_OR_SENTENCE_END_PATTERN = r"[\p{L}\p{N}_']++|[.!?]++(?!\S)"


def part_of_speech(word: Column) -> Column:
    """Return the coarse POS tag of a lowercase word."""
    lookup_rules = [
        when(word.isin(words.split()), tag) for tag, words in FUNCTION_WORDS.items()
    ]
    shape_rules = [
        when(word.rlike(pattern), tag) for tag, pattern in WORD_SHAPES.items()
    ]
    return coalesce(*lookup_rules, *shape_rules, lit("NOUN"))


def parts_of_speech(prose: Column) -> Column:
    """Return the POS tag of each word in plain text, with END for sentence-ending punctuation."""
    return transform(
        regexp_extract_all(lower_case(prose), lit(_WORD_OR_SENTENCE_END_PATTERN), 0),
        part_of_speech,
    )


def syntax_tokens(body: Column) -> Column:
    """Return the POS tags, POS bigrams and log2-binned sentence-level counts of a post body as tokens."""
    html = coalesce(body, lit(""))

    def build_tokens(prose: Column, pos_tags: Column) -> Column:
        num_end_tags = size(F.filter(pos_tags, lambda tag: tag == "END"))
        num_words = size(pos_tags) - num_end_tags
        num_sentences = num_end_tags + coalesce(
            try_element_at(pos_tags, lit(-1)) != "END", lit(False)
        ).cast("int")
        counts = {
            "words": num_words,
            "sentences": num_sentences,
            "sentence_length": num_words / greatest(num_sentences, lit(1)),
            "questions": regexp_count(prose, lit(r"\?(?!\S)")),
            "capitals": regexp_count(prose, lit(r"\p{Lu}{2,}")),
            "code_blocks": regexp_count(html, lit(r"(?i)<pre(?!\w)")),
            "links": regexp_count(html, lit(r"(?i)https?://")),
        }
        binned_counts = [
            concat_ws("=", lit(name), floor(log2(count + 1)))
            for name, count in counts.items()
        ]
        bigrams = transform(
            neighbours(pos_tags),
            lambda pair: concat_ws(" ", pair["first"], pair["second"]),
        )
        return concat(pos_tags, bigrams, array(*binned_counts))

    return let(
        clean_text(html),
        lambda prose: let(
            parts_of_speech(prose), lambda pos_tags: build_tokens(prose, pos_tags)
        ),
    )
