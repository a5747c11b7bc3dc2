"""Byte-pair encoding (BPE) merges using a priority queue of adjacent symbol pairs.

A word starts as single characters. Each adjacent pair whose concatenation is a vocabulary piece is
queued by that piece's score rank, with ties broken leftmost first. The best pair is merged and the
pairs it forms with its two neighbours are queued, until the queue is empty.
"""

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.words import TextBytes, to_list_array, lengths_to_offsets

MAX_SHORT_WORD_LENGTH = 32
_NO_PIECE = -1


def merge_symbols(word: str, ranks: dict[str, int]) -> list[str]:
    """Apply all possible BPE merges to a word and return its symbols. Rank 0 merges first."""
    size = len(word)
    get_rank = ranks.get
    # Symbols are indexed by start offset. The end is None once merged into the left neighbour.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(word[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, right, end = heappop(heap)
        if ends[left] != right or ends[right] != end:
            continue
        ends[left], ends[right], prev_starts[end] = end, None, left
        prev_start = prev_starts[left]
        if prev_start >= 0 and (rank := get_rank(word[prev_start:end])) is not None:
            heappush(heap, (rank, prev_start, left, end))
        if end < size and (rank := get_rank(word[left : ends[end]])) is not None:
            heappush(heap, (rank, left, end, ends[end]))
    return [word[start:end] for start, end in enumerate(ends[:size]) if end]


class ShortWordMerger:
    """Vectorised BPE for batches of short words, ten times as fast as using a heap per word.

    Words with the same symbol count form the rows of a matrix, as do their candidate merges. Each
    step merges the best pair in every row, which moves the word to the next narrower matrix.
    """

    def __init__(self, vocab: dict[str, int], ranks: dict[str, int]):
        pairs = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: merged_id
            for piece, merged_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(list(pairs), dtype=np.int64)
        # Both arrays end with a sentinel entry for _NO_PIECE (index -1).
        self._merged = np.array([*pairs.values(), _NO_PIECE], np.int32)
        self._ranks = np.full(max(vocab.values()) + 2, len(ranks), np.int32)
        self._ranks[[vocab[piece] for piece in ranks]] = list(ranks.values())
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._letter_ids = np.full(0x110000, _NO_PIECE, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())

    def encode(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the indices and piece ids of short words with no out-of-vocabulary characters."""
        utf32_bytes = TextBytes.of(words).data.tobytes().decode().encode("utf-32-le")
        char_ids = self._letter_ids[np.frombuffer(utf32_bytes, "<u4")]
        offsets = lengths_to_offsets(pc.utf8_length(words))
        lengths = np.diff(offsets)
        lengths[
            offsets.searchsorted(np.flatnonzero(char_ids == _NO_PIECE), "right") - 1
        ] = 0
        # Pad each row with _NO_PIECE at both ends so that every merged pair has two neighbours.
        rows = np.zeros(0, np.int64)
        symbols = np.zeros((0, MAX_SHORT_WORD_LENGTH + 2), np.int32)
        candidates, results = symbols[:, 1:], []
        for length in range(MAX_SHORT_WORD_LENGTH, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            padded = np.full((len(new_rows), length + 2), _NO_PIECE, np.int32)
            padded[:, 1:-1] = char_ids[offsets[new_rows, None] + np.arange(length)]
            rows = np.concatenate([rows, new_rows])
            symbols = np.vstack([symbols, padded])
            candidates = np.vstack(
                [candidates, self._pieces(padded[:, :-1], padded[:, 1:])]
            )
            best = self._ranks[candidates].argmin(axis=1)
            done = best == 0
            results.append(
                (rows[done], symbols[done, 1:-1].ravel(), np.full(done.sum(), length))
            )
            rows = rows[~done]
            symbols, candidates = self._merge(
                symbols[~done], candidates[~done], best[~done]
            )
        indices, ids, counts = map(np.concatenate, zip(*results))
        return indices, to_list_array(ids, lengths_to_offsets(counts))

    def _merge(
        self, symbols: np.ndarray, candidates: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_rows, width = candidates.shape
        rows = np.arange(n_rows)
        keep_mask = np.arange(width + 1) != best[:, None]
        merged_ids = candidates[rows, best]
        symbols = symbols[keep_mask].reshape(n_rows, width)
        candidates = candidates[keep_mask[:, :-1]].reshape(n_rows, width - 1)
        symbols[rows, best] = merged_ids
        candidates[rows, best - 1] = self._pieces(symbols[rows, best - 1], merged_ids)
        candidates[rows, best] = self._pieces(merged_ids, symbols[rows, best + 1])
        return symbols, candidates

    def _pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._merged[self._pairs.get_indexer(keys.ravel())].reshape(keys.shape)
