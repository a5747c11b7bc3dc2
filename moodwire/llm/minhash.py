"""b-bit MinHash sketches of shingle sets (Li and König, 2010), and exact Jaccard comparison."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from moodwire.llm.batches import to_struct_array
from moodwire.llm.hashing import combine_hashes, mix64, hash_words
from moodwire.llm.linking import Matcher
from moodwire.llm.words import (
    TextBytes,
    Words,
    factorize,
    factorize_columns,
    to_list_array,
    lengths_to_offsets,
)

SKETCH_FIELDS = (
    "n_shingles bigint, fingerprint binary, bands array<bigint>, signature binary"
)


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    LSH banding and the subsequent similarity estimate each have a false negative probability of at
    most ``miss_chance``.
    """

    percent: int = 85
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.permutations % 64 or not 0 < self.percent <= 100 or not self.band_rows:
            raise ValueError(
                "the permutations must be enough for the percentage, in sets of 64"
            )

    @cached_property
    def band_rows(self) -> int:
        """The most rows per LSH band that ``miss_chance`` allows, giving the fewest candidates."""
        similarity = self.percent / 100
        n = self.permutations
        miss_probs = {
            rows: (1 - similarity**rows) ** (n // rows) for rows in range(1, n + 1)
        }
        return max(
            (rows for rows, p in miss_probs.items() if p <= self.miss_chance), default=0
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimated similarity threshold that keeps false negatives within ``miss_chance``."""
        n = self.permutations
        p_collision = 2.0**-self.bits
        p_match = p_collision + (1 - p_collision) * self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(p <= self.miss_chance for p in cdf))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle set size and fingerprint, LSH band keys and signature."""
        offsets, hashes = self._shingle_hashes(texts)
        shingle_sets = [
            _sorted_unique(hashes[start:end]) for start, end in pairwise(offsets)
        ]
        minima = self._minima(hashes, offsets)
        n_bands = self.permutations // self.band_rows
        banded = minima[:, : n_bands * self.band_rows].reshape(
            len(texts), n_bands, self.band_rows
        )
        keys = combine_hashes(
            np.arange(n_bands, dtype=np.uint64), np.moveaxis(banded, 2, 0)
        )
        bit_planes = [
            np.packbits((minima >> bit & 1) != 0, axis=1) for bit in range(self.bits)
        ]
        return to_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            fingerprint=pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            bands=to_list_array(
                keys.ravel().view(np.int64), np.arange(len(texts) + 1) * n_bands
            ),
            signature=pa.array(
                (row.tobytes() for row in np.hstack(bit_planes)), pa.binary()
            ),
        )

    def hashed_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text."""
        offsets, hashes = self._shingle_hashes(texts)
        shingle_sets = [
            _sorted_unique(hashes[start:end].view(np.int64))
            for start, end in pairwise(offsets)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    def estimates(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate an unpacked signature's similarity to each candidate from the differing bits."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ signature, axis=1)
        )
        return self._corrected(
            self.permutations - mismatches.sum(axis=1, dtype=np.int64)
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into 64-bit words, with one bit plane per retained MinHash bit."""
        data = b"".join(signatures.to_numpy(zero_copy_only=False))
        return np.frombuffer(data, np.uint64).reshape(len(signatures), self.bits, -1)

    def may_be_alike(self, signatures: pa.Array) -> Matcher:
        """Build an approximate matcher that compares signatures."""
        sigs = self.unpack(signatures)
        return (
            lambda i, indices: self.estimates(sigs[i], sigs[indices])
            >= self.least_estimate
        )

    def are_alike(self, texts: pa.Array) -> Matcher:
        """Build an exact matcher that compares full shingle sets by their words, not by hashes.

        Frequent shingles are stored as bitsets and rare ones as sparse lists.
        """
        words = _tokenize_lowercase(texts)
        offsets, columns = self._shingles(words, factorize(words.values) + 1)
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        rows, shingles = np.divmod(
            _sorted_unique(rows << 32 | factorize_columns(*columns)), 2**32
        )
        sizes = np.bincount(rows, minlength=len(texts))
        doc_freq = np.bincount(shingles)
        is_frequent = doc_freq >= max(2, len(texts) // 16)
        frequent_mask = is_frequent[shingles]
        incidence = np.zeros((len(texts), math.ceil(is_frequent.sum() / 64) * 64), bool)
        incidence[
            rows[frequent_mask], (np.cumsum(is_frequent) - 1)[shingles[frequent_mask]]
        ] = True
        bitsets = np.packbits(incidence, axis=1).view(np.uint64)
        rare_mask = ~frequent_mask & (doc_freq[shingles] > 1)
        rows, shingles = rows[rare_mask], shingles[rare_mask]

        def matches(i: int, indices: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(bitsets[indices] & bitsets[i]).sum(
                axis=1, dtype=np.int64
            )
            query_shingles = shingles[slice(*rows.searchsorted([i, i + 1]))]
            if len(query_shingles):
                overlapping_rows = rows[np.isin(shingles, query_shingles, kind="table")]
                overlap += np.bincount(overlapping_rows, minlength=len(texts))[indices]
            return 100 * overlap >= self.percent * (sizes[i] + sizes[indices] - overlap)

        return matches

    def _corrected(self, n_matches):
        """Estimate similarity from the count of equal minima, correcting for b-bit collisions."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.permutations - p_collision) / (1 - p_collision)

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _tokenize_lowercase(texts)
        offsets, columns = self._shingles(words, hash_words(words.values))
        return offsets, combine_hashes(np.uint64(self.seed), columns)

    def _shingles(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return per-text shingle offsets and a column of values per word position in a shingle.

        A text with too few words produces a single zero-padded shingle.
        """
        counts, size = words.counts, self.shingle_words
        padding = np.where(counts > 0, np.maximum(size - counts, 0), 0)
        padded = np.insert(values, np.repeat(words.offsets[1:], padding), 0)
        ends = np.cumsum(counts + padding)[counts > 0]
        is_start = np.ones(len(padded), bool)
        is_start[(ends[:, None] - np.arange(1, size)).ravel()] = False
        columns = [padded[pos:][is_start[: len(padded) - pos]] for pos in range(size)]
        return lengths_to_offsets(np.maximum(counts + padding - size + 1, 0)), columns

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a row of MinHash values per text, rehashed so their low bits are independent."""
        values = (hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        non_empty = np.flatnonzero(np.diff(offsets))
        minima = np.zeros((self.permutations, len(offsets) - 1), np.uint64)
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(self.permutations, 2)
        )
        for row, (factor, shift) in zip(minima, coefficients.astype(np.uint32)):
            np.add(np.multiply(values, factor | 1, out=permuted), shift, out=permuted)
            row[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        return mix64(np.ascontiguousarray(minima.T))


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words.between(TextBytes.of(pc.ascii_lower(texts)))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_first]
