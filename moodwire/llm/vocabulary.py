"""Tokenizer file loading and a per-worker cache that avoids re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.words import Words, to_list_array

MAX_TOKENIZER_BYTES = 256 * 2**20

WordEncoder = Callable[[pa.Array], pa.ListArray]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. Its contents are broadcast, so executors don't need a local copy."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return Path(path).read_bytes()


class WordCache:
    """LFU cache of token ids by word. On overflow, evicts down to half of ``capacity``."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def ids_per_text(self, words: Words, encode: WordEncoder) -> pa.ListArray:
        """Return each text's token ids in word order, calling ``encode`` for cache misses."""
        n_cached = len(self._words)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._words, words.values]))
        word_indices = dict_array.indices[n_cached:]
        self._ids = pa.concat_arrays(
            [self._ids, encode(dict_array.dictionary[n_cached:])]
        )
        self._words = dict_array.dictionary
        ids_per_word = self._ids.take(word_indices)
        self._note_uses(word_indices.to_numpy())
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[words.offsets]
        )

    def _note_uses(self, word_indices: np.ndarray) -> None:
        use_counts = np.bincount(word_indices, minlength=len(self._words))
        use_counts[: len(self._uses)] += self._uses
        self._uses = use_counts
        if len(use_counts) > self._capacity:
            top_indices = np.argsort(-use_counts, kind="stable")[: self._capacity // 2]
            self._words, self._ids = self._words.take(top_indices), self._ids.take(
                top_indices
            )
            self._uses = use_counts[top_indices]
