"""Prefilter texts against the partitions of a benchmark that is too large for one automaton.

The items' window hashes are inserted into a Bloom filter of bounded size. A single scan probes it
with every word n-gram, and those that pass are joined to the actual window hashes. There are no
false negatives, and a saturated filter only makes the join larger.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import broadcast_if_small, explode_without_recompute
from moodwire.llm.batches import batch_udf, to_struct_array, with_struct_fields
from moodwire.llm.hashing import mix64, hash_words
from moodwire.llm.leak_scanner import normalised_words, window_lengths
from moodwire.llm.words import Words, to_list_array, lengths_to_offsets

# The filter is broadcast. It has one 64-bit slot per window, up to this limit (32 MB).
FILTER_SLOTS = 2**22
# Each hash sets four bits in its slot, indexed by the 6-bit fields at these offsets in the hash.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)


def find_candidate_pairs(
    texts: DataFrame, items: DataFrame, window: int, coverage: float
) -> DataFrame:
    """Return the materialized pairs of text ``key`` and item ``part`` that share a window.

    Both inputs need a non-null ``text`` column. Hash collisions can produce false positives.
    """
    spark, text = texts.sparkSession, F.col("text")
    hash_windows_udf = batch_udf(
        spark,
        partial(_hash_item_windows, window, coverage),
        "length bigint, hashes array<bigint>",
    )
    exploded = explode_without_recompute(
        with_struct_fields(items, hash_windows_udf(text)), "hashes", "hash"
    )
    windows = materialize(exploded.select("part", "length", "hash").distinct())

    bloom_filter_udf = batch_udf(
        spark, WindowFilter.of(windows).passing, "array<bigint>"
    )
    prefiltered = texts.select("key", bloom_filter_udf(text).alias("hashes"))
    candidates = materialize(
        explode_without_recompute(prefiltered, "hashes", "hash").distinct()
    )
    matched_windows = materialize(
        windows.join(candidates.select("hash").distinct(), "hash").drop("length")
    )
    return materialize(
        candidates.join(broadcast_if_small(matched_windows), "hash")
        .select("key", "part")
        .distinct()
    )


@dataclass(frozen=True)
class WindowFilter:
    """A Bloom filter of window hashes, together with the window lengths in words."""

    slots: np.ndarray
    lengths: frozenset[int]

    @classmethod
    def of(cls, windows: DataFrame) -> "WindowFilter":
        """Build the filter, aggregating each slot's bits in Spark so only the filter is collected."""
        counts_by_length = dict(windows.groupBy("length").count().collect())
        slots = np.zeros(
            min(sum(counts_by_length.values()) + 1, FILTER_SLOTS), np.int64
        )
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
        by_slot = windows.groupBy(F.pmod("hash", F.lit(len(slots))).alias("slot"))
        slot_masks = by_slot.agg(
            F.bit_or(F.expr(" | ".join(bit_exprs))).alias("bits")
        ).toArrow()
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots, frozenset(counts_by_length))

    def passing(self, texts: pa.Array) -> pa.ListArray:
        """Return the n-gram hashes of each text that pass the Bloom filter."""
        words = normalised_words(texts)
        return _hash_ngrams(
            words, self.lengths, lambda hashes, *_: self._may_hold(hashes)
        )

    def _may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _BLOOM_BIT_SHIFTS)
        )
        return self.slots[hashes % len(self.slots)] & masks == masks


def _hash_item_windows(window: int, coverage: float, texts: pa.Array) -> pa.StructArray:
    words = normalised_words(texts)
    min_lengths = window_lengths(words.counts, window, coverage)
    hashes = _hash_ngrams(
        words,
        frozenset(min_lengths.tolist()),
        lambda _, rows, length: min_lengths[rows] == length,
    )
    return to_struct_array(length=min_lengths, hashes=hashes)


def _hash_ngrams(
    words: Words,
    lengths: frozenset[int],
    predicate: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> pa.ListArray:
    """Return each text's n-gram hashes for the given ``lengths``, filtered by ``predicate``.

    ``predicate`` is called once per length with the hashes, their row indices and the length.
    """
    word_rows = words.owners
    word_hashes = hash_words(words.values)
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    selected = [np.zeros((2, 0), np.int64)]
    for length in range(1, min(max(lengths, default=0), len(word_hashes)) + 1):
        hashes = mix64(hashes[:-1] + word_hashes[length - 1 :])
        if length in lengths:
            rows = word_rows[length - 1 :]
            signed_hashes = hashes.view(np.int64)
            mask = (word_rows[: len(rows)] == rows) & predicate(
                signed_hashes, rows, length
            )
            selected.append(np.stack([rows[mask], signed_hashes[mask]]))
    rows, signed_hashes = np.hstack(selected)
    counts = np.bincount(rows, minlength=len(words.counts))
    return to_list_array(
        signed_hashes[np.argsort(rows, kind="stable")], lengths_to_offsets(counts)
    )
