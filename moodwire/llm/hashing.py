"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the hash of each word, hashing each distinct word only once."""
    encoded = pc.dictionary_encode(words.cast(pa.large_binary()))
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes[encoded.indices.to_numpy()]


def combine_hashes(acc: np.ndarray, columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one order-sensitive hash per row, starting from ``acc``."""
    for column in columns:
        acc = mix64(acc + column)
    return acc


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published constants."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
