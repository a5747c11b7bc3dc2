"""Simple-8b integer compression: bit-packs values into 64-bit words (Anh and Moffat, 2010).

The top 4 bits of a word select the layout of its 60-bit payload, with the first value in the lowest
bits. Selector 0 is an escape for values wider than 60 bits: it holds the top 4 bits of the single
value in the next word. Words are self-describing, so decoding can be vectorised. Words never cross
a block boundary, so decoding can start at any block.
"""

import numpy as np

from moodwire.llm.words import lengths_to_offsets

BLOCK_SIZE = 1024
PAYLOAD_BITS = 60
ESCAPE, SINGLE = 0, 15
# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_PAYLOAD_MASK = 2**PAYLOAD_BITS - 1


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack arbitrary 64-bit integers, returning the words and each block's first word index."""
    values = values.astype(np.int64, copy=False).view(np.uint64)
    best_selectors = _densest_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        payloads = values[offsets] & _PAYLOAD_MASK
        for slot in range(1, SELECTOR_COUNTS[selector]):
            payloads |= values[slot:][offsets] << slot * SELECTOR_BIT_WIDTHS[selector]
        words[word_indices] |= payloads
    overflows = np.flatnonzero(values > _PAYLOAD_MASK)
    words = np.insert(
        words, np.searchsorted(starts, overflows), values[overflows] >> PAYLOAD_BITS
    )
    block_starts = np.arange(0, len(values), BLOCK_SIZE)
    return words, np.searchsorted(starts, block_starts) + np.searchsorted(
        overflows, block_starts
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode the integers from a sequence of complete blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        payloads = words[word_indices]
        width = SELECTOR_BIT_WIDTHS[selector]
        for slot in range(SELECTOR_COUNTS[selector]):
            values[slot:][offsets] = (payloads >> slot * width) & (2**width - 1)
    escapes = np.flatnonzero(selectors == ESCAPE)
    values[starts[escapes]] |= words[escapes] << PAYLOAD_BITS
    return values.view(np.int64)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    size = len(values)
    n_blocks = -(-len(values) // BLOCK_SIZE)
    sentinel = SINGLE + 1
    required = np.full(n_blocks * BLOCK_SIZE, sentinel, np.uint8)
    required[:size] = 1
    for width in SELECTOR_BIT_WIDTHS[1:SINGLE]:
        required[:size] += values >= 2**width
    required = np.pad(
        required.reshape(n_blocks, BLOCK_SIZE),
        ((0, 0), (0, SELECTOR_COUNTS[1])),
        constant_values=sentinel,
    )
    best_selectors = np.full((n_blocks, BLOCK_SIZE), SINGLE, np.uint8)
    max_required = required[:, :BLOCK_SIZE].copy()
    for selector in range(SINGLE - 1, ESCAPE, -1):
        for offset in range(SELECTOR_COUNTS[selector + 1], SELECTOR_COUNTS[selector]):
            np.maximum(
                max_required,
                required[:, offset : offset + BLOCK_SIZE],
                out=max_required,
            )
        fits = max_required <= selector
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors.ravel()[:size]


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return each word's first value index under greedy packing, vectorised across blocks."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE != 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
