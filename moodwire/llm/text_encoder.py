"""Encode text to token ids with the Hugging Face ``tokenizers`` library."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from moodwire.llm.vocabulary import WordCache
from moodwire.llm.words import TextBytes, Words, to_list_array, lengths_to_offsets

# In UTF-8, every Unicode whitespace character starts with one of these bytes.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_TEXT = 128
_WORD_CACHE_SIZE = 500_000
# The cache is rehashed for every slice, so use larger slices than usual to amortise the cost.
ENCODER_SLICE_BYTES = 4 * 2**20


class TextEncoder:
    """Encodes Arrow batches without special tokens, and appends ``end_id`` to each text.

    A byte-level tokenizer always splits at a space followed by a non-whitespace character. Texts
    are pre-split there so that each distinct word is encoded once and cached. Other tokenizers
    encode the full text.
    """

    def __init__(self, tokenizer: bytes, end_id: int):
        self._definition = tokenizer
        self._end_id = end_id
        self._cache = WordCache(_WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._is_byte_level:
            text_bytes = TextBytes.of(texts)
            words = Words.cut_at(text_bytes, _find_split_points(text_bytes.data))
            ids = self._cache.ids_per_text(words, self._encode_words)
        else:
            ids = self._encode_whole(texts)
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.values.to_numpy().astype(np.int64), offsets[1:], self._end_id
        )
        return to_list_array(ids_with_eos, offsets + np.arange(len(offsets)))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode one text at a time, because the tokenizer's output takes ~100 bytes per token."""
        encode = self._tokenizer.encode_batch_fast
        ids = (
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(text_ids, np.int32) for text_ids in ids], pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words for speed, then split the ids per word by byte length."""
        word_bytes = TextBytes.of(words)
        starts = word_bytes.offsets[:-1]
        lengths = np.diff(word_bytes.offsets)
        can_concat = np.isin(
            starts, _find_split_points(word_bytes.data), kind="table"
        ) & (lengths > 1)
        can_concat[::_WORDS_PER_TEXT] = False
        concatenated = TextBytes(word_bytes.data, word_bytes.offsets[[0, -1]])
        ids = self._encode_whole(
            Words.cut_at(concatenated, starts[~can_concat]).values
        ).flatten()
        token_offsets = lengths_to_offsets(self._byte_lengths[ids.to_numpy()])
        return to_list_array(ids, np.searchsorted(token_offsets, word_bytes.offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens
            )
        )

    @cached_property
    def _byte_lengths(self) -> np.ndarray:
        """Byte length by token id. A byte-level vocabulary stores each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces guaranteed to be followed by a non-whitespace character."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~_MAYBE_WHITESPACE[data[1:][spaces]]]
