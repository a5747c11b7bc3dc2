"""Counts and ratios used by the quality rules, computed over a batch of full texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.words import (
    WHITESPACE,
    TextBytes,
    Words,
    factorize,
    factorize_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def compute_rule_statistics(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return counts keyed by ``COUNT_COLUMNS`` and a row of length-normalised ratios per text."""
    text_bytes = TextBytes.of(texts)
    words = Words.between(text_bytes)
    word_chars = pc.utf8_length(texts).to_numpy() - text_bytes.count(WHITESPACE)
    n_symbols = text_bytes.count(SYMBOLS)
    n_lines, n_dup_lines = _count_lines(text_bytes, words)
    n_repeat_words = _count_repeated_words(words)
    ratio_terms = [
        (words.counts, word_chars),
        (n_symbols, word_chars),
        (n_symbols, words.counts),
        (text_bytes.count(b"!?"), words.counts),
        (text_bytes.count(string.punctuation.encode()), word_chars),
        (text_bytes.count(string.ascii_uppercase.encode()), word_chars),
        (text_bytes.count(string.digits.encode()), word_chars),
        (n_dup_lines, n_lines),
        (n_repeat_words, words.counts),
    ]
    ratios = np.column_stack(
        [count / np.maximum(total, 1) for count, total in ratio_terms]
    )
    counts = words.counts, word_chars, n_symbols, n_dup_lines, n_repeat_words
    return dict(zip(COUNT_COLUMNS, counts)), np.minimum(ratios, 1)


def _count_lines(texts: TextBytes, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = Words.between(texts, b"\n")
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    row_ids = lines.owners[has_word]
    codes = factorize_columns(row_ids, factorize(lines.values)[has_word])
    first_indices = np.unique(codes, return_index=True)[1]
    n_lines = np.bincount(row_ids, minlength=len(words.counts))
    return n_lines, n_lines - np.bincount(
        row_ids[first_indices], minlength=len(n_lines)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    row_ids = words.owners
    codes = factorize(words.values)
    offsets = range(REPEAT_WINDOW)
    starts = np.flatnonzero(
        row_ids[: 1 - REPEAT_WINDOW] == row_ids[REPEAT_WINDOW - 1 :]
    )
    ngram_codes = row_ids[starts]
    # An n-gram can only repeat if its prefix does, so prune the candidates after each word.
    for offset in offsets:
        ngram_codes = factorize_columns(ngram_codes, codes[starts + offset])
        is_duplicate = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_duplicate]
        ngram_codes = ngram_codes[is_duplicate]
    is_repeated = np.zeros(len(codes), bool)
    for offset in offsets:
        is_repeated[starts + offset] = True
    return np.bincount(row_ids[is_repeated], minlength=len(words.counts))
