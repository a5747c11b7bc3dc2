"""Normalization and tokenization of post text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL starts with a lowercase prefix, even mid-word, and ends at Unicode whitespace or a separator
# control character.
URL_PATTERN = r"(?:https?://|www\.)[^\p{IsWhite_Space}\x1c\x1d\x1e\x1f]+"
MENTION_PATTERN = r"@([\p{L}\p{N}_]+)"
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
# Matches anything except token characters and spaces. The characters are listed explicitly because
# Java matches a negated class of ranges about ten times slower when many tasks share a JVM.
SPECIAL_CHARS_PATTERN = f"[^{string.ascii_letters}{string.digits}' ]+"

_ASCII_WHITESPACE = " \t\n\x0b\f\r"


def clean_text(text: Column | str) -> Column:
    """Lowercase text, remove URLs, mentions and special characters, and collapse whitespace.

    Keeps ASCII letters, digits and apostrophes, including those in hashtags. Never returns null.
    """
    return F.array_join(tokenize(text), " ")


def tokenize(text: Column | str) -> Column:
    """Return the cleaned tokens in order, including duplicates. Null text gives an empty array."""
    without_mentions = F.regexp_replace(_remove_urls(text), MENTION_PATTERN, " ")
    normalized = F.lower(F.regexp_replace(without_mentions, SPECIAL_CHARS_PATTERN, " "))
    return F.array_remove(F.split(normalized, " "), "")


def hashtags(text: Column | str) -> Column:
    """Extract distinct hashtags outside URLs, lowercased and without the ``#``."""
    return _extract_distinct_matches(text, HASHTAG_PATTERN)


def mentions(text: Column | str) -> Column:
    """Extract distinct mentions outside URLs, lowercased and without the ``@``."""
    return _extract_distinct_matches(text, MENTION_PATTERN)


def tokenize_raw(text: Column | str) -> Column:
    """Tokenize uncleaned text for the ML model. Null text gives an empty array.

    Matches MLlib's ``Tokenizer``, independent of the JVM locale: the text is lowercased and split
    on every ASCII whitespace character, and only trailing empty tokens are dropped.
    """
    trimmed = F.rtrim(text, F.lit(_ASCII_WHITESPACE))
    has_tokens = (trimmed != "") | (F.octet_length(text) == 0)
    tokens = F.split(unicode_lower(trimmed), r"\s")
    return F.when(has_tokens, tokens).otherwise(F.array().cast("array<string>"))


def unicode_lower(text: Column) -> Column:
    """Lowercase text using locale-independent Unicode rules."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _remove_urls(text: Column | str) -> Column:
    text = F.coalesce(text, F.lit(""))
    may_contain_url = text.contains("://") | text.contains("www.")
    return F.when(may_contain_url, F.regexp_replace(text, URL_PATTERN, " ")).otherwise(
        text
    )


def _extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    matches = F.regexp_extract_all(_remove_urls(text), F.lit(pattern), 1)
    return F.array_distinct(F.transform(matches, unicode_lower))
