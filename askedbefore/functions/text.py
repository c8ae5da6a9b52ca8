"""Text cleaning, tokenization and term extraction for HTML post bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    collate,
    concat,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)

# Matches single-line code blocks and HTML tags.
TAGS_PATTERN = r"<pre><code>.*?</code></pre>|<[^>]+>"
# Matches all code blocks, links (including anchor text), HTML tags and bare URLs.
NON_PROSE_PATTERN = (
    r"(?is:<pre(?!\w)[^>]*+>.*?</pre>|<a(?!\w)[^>]*+>.*?</a>|<[^>]++>|https?://[^\s<]+)"
)
URL_PATTERN = r"(?i:https?://[^\s<]+)"

# These patterns scan to the end for every unclosed tag, which can take quadratic time. For bodies up to this size,
# the scan is fast and cheaper than guarding against it. The result is the same either way.
MAX_UNGUARDED_BYTES = 1024


def strip_markup(body: Column) -> Column:
    """Apply light cleaning: remove single-line code blocks and all tags without inserting spaces."""
    markup, tail = _split_after_last_tag(body)
    guarded_markup = _rename_unclosed_tags(
        markup, "(?m)", "<pre(?=><code>)", "</code></pre>"
    )
    return when(
        octet_length(body) > MAX_UNGUARDED_BYTES,
        concat(regexp_replace(guarded_markup, TAGS_PATTERN, ""), tail),
    ).otherwise(regexp_replace(body, TAGS_PATTERN, ""))


def clean_text(body: Column) -> Column:
    """Apply thorough cleaning: remove code blocks, links, tags and URLs, and normalize whitespace."""
    return trim(regexp_replace(_extract_prose(body), " {2,}", " "))


def _extract_prose(body: Column) -> Column:
    """Replace non-prose content and whitespace with spaces. The lookahead rejects most positions early."""
    pattern = rf"(?=[<hH\t-\r])(?:{NON_PROSE_PATTERN}|\s+)"
    markup, tail = _split_after_last_tag(body)
    for tag_name in ("pre", "a"):
        markup = _rename_unclosed_tags(
            markup, "(?is)", rf"<{tag_name}(?!\w)", f"</{tag_name}>"
        )
    guarded_result = concat(
        regexp_replace(markup, pattern, " "),
        regexp_replace(tail, rf"{URL_PATTERN}|\s+", " "),
    )
    return when(octet_length(body) > MAX_UNGUARDED_BYTES, guarded_result).otherwise(
        regexp_replace(body, pattern, " ")
    )


def _split_after_last_tag(body: Column) -> tuple[Column, Column]:
    """Split ``body`` at the first ``<`` with no later ``>``. No match spans the split, and the tail has no tags."""
    pattern = r"(?s)\A((?:.*>)?+[^<]*+)(.*+)"
    return regexp_extract(body, pattern, 1), regexp_extract(body, pattern, 2)


def _rename_unclosed_tags(
    text: Column, flags: str, opening_tag: str, closing_tag: str
) -> Column:
    """Rename opening tags that follow the last closing tag, since they can only match as plain tags."""
    return regexp_replace(
        text, rf"{flags}((?>^(?:.*{closing_tag})?|\G).*?){opening_tag}", "$1<b"
    )


def lower_case(text: Column) -> Column:
    """Lowercase ``text`` using Unicode case mapping, regardless of the system locale."""
    return lower(collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def tokenize(text: Column, keep_empty: bool = False) -> Column:
    """Lowercase ``text`` and split on ASCII whitespace. Punctuation stays attached and null is treated as empty.

    With ``keep_empty``, each whitespace character is a delimiter and only trailing empty tokens are dropped.
    """
    lowercased = lower_case(coalesce(text, lit("")))
    if not keep_empty:
        return regexp_extract_all(lowercased, lit(r"\S+"), 0)
    trimmed = regexp_replace(lowercased, r"(?<!\s)\s++\z", "")
    return when(trimmed == "", array()).otherwise(split(trimmed, r"\s"))


def prose_tokens(body: Column) -> Column:
    """Compute ``tokenize(clean_text(body))`` with one regex instead of three."""
    return array_remove(
        split(lower_case(_extract_prose(coalesce(body, lit("")))), " "), ""
    )


def english_stop_words() -> tuple[str, ...]:
    """Return MLlib's English stop words, the default for forums without a custom list."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens: Column, words: Sequence[str] | None = None) -> Column:
    """Remove stop words from lowercase ``tokens``, preserving order and duplicates."""
    stop_words = sorted(
        {word.lower() for word in (english_stop_words() if words is None else words)}
    )
    return F.filter(tokens, lambda token: ~token.isin(stop_words))


def terms(body: Column, stop_words: Sequence[str] | None = None) -> Column:
    """Extract terms from a post body by applying thorough cleaning, tokenization and stop word removal."""
    return remove_stop_words(prose_tokens(body), stop_words)


def inverse_document_frequency(documents: Column, doc_freq: Column) -> Column:
    """Compute the smoothed IDF of a term from the total document count and its document frequency."""
    return log((documents + 1) / (doc_freq + 1))
