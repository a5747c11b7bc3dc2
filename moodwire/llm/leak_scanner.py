"""Scan batches of texts for leaks using a suffix automaton built from benchmark items."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.batches import to_struct_array
from moodwire.llm.suffix_automaton import ROOT, SuffixAutomaton
from moodwire.llm.words import TextBytes, Words, find_true_runs

# Replaces a removed span. It counts as a word, so the text on either side cannot form a new match.
GAP_MARKER = "[…]"
HIT_FIELDS = "item string, start bigint, end bigint, longest bigint"
_HIT_TYPE = pa.struct(
    {"item": pa.string()} | dict.fromkeys(("start", "end", "longest"), pa.int64())
)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class LeakScanner:
    """Finds matches that span at least ``window`` words or a ``coverage`` fraction of an item."""

    def __init__(
        self, item_ids: list[str], texts: pa.Array, window: int, coverage: float
    ):
        words = normalised_words(texts)
        encoded = pc.dictionary_encode(words.values)
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy().tolist()
        min_lengths = window_lengths(words.counts, window, coverage).tolist()
        items = [
            (item_id, word_ids[start:end], min_length)
            for item_id, min_length, (start, end) in zip(
                item_ids, min_lengths, pairwise(words.offsets)
            )
            if start < end
        ]
        self._shortest = min((min_length for _, _, min_length in items), default=window)
        self._automaton = SuffixAutomaton(sequence for _, sequence, _ in items)
        self._limits = self._limits_by_state(items)

    def scan(self, rows: pa.StructArray) -> pa.StructArray:
        """Append new hits to each row's existing ``hits`` and remove all of them from its ``text``.

        Each hit holds a range of word offsets, the item id, and the length of the ``longest`` match
        ending in that range. ``clean_text`` is null for rows with no hits.
        """
        texts, prior_hits = rows.flatten()
        words = normalised_words(texts)
        text_bytes = TextBytes.of(texts)
        hits = prior_hits.to_pylist()
        for row, start, word_ids in self._known_runs(words):
            hits[row].extend(self._hits(word_ids, start))
        hit_word_counts = np.zeros(len(texts), np.int64)
        clean_texts = [None] * len(texts)
        for row in (row for row, row_hits in enumerate(hits) if row_hits):
            spans = _merged(hits[row]) + words.offsets[row]
            hit_word_counts[row] = np.diff(spans).sum()
            starts = [text_bytes.offsets[row], *words.ends[spans[:, 1] - 1]]
            ends = [*words.starts[spans[:, 0]], text_bytes.offsets[row + 1]]
            clean_segments = (
                text_bytes.data[start:end].tobytes() for start, end in zip(starts, ends)
            )
            clean_texts[row] = GAP_MARKER.encode().join(clean_segments).decode()
        return to_struct_array(
            n_words=words.counts,
            n_hit=hit_word_counts,
            hits=pa.array(hits, pa.list_(_HIT_TYPE)),
            clean_text=pa.array(clean_texts, pa.string()),
        )

    def hits_in(self, texts: pa.Array) -> pa.ListArray:
        """Return only the hits for each text, to be removed by a later ``scan``."""
        hits = [[] for _ in range(len(texts))]
        for row, start, word_ids in self._known_runs(normalised_words(texts)):
            hits[row].extend(self._hits(word_ids, start))
        return pa.array(hits, pa.list_(_HIT_TYPE))

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield runs of in-vocabulary words that are long enough to contain a hit.

        Out-of-vocabulary words reset the automaton, so everything else can be skipped.
        """
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        starts, ends = find_true_runs(word_ids >= 0, words.offsets)
        is_long_enough = ends - starts >= self._shortest
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            yield row, start - int(words.offsets[row]), word_ids[start:end].tolist()

    def _hits(self, word_ids: list[int], word_offset: int) -> list[dict]:
        hits, latest_hits = [], {}
        for end, (state, match_length) in enumerate(
            self._automaton.matches(word_ids), word_offset + 1
        ):
            for min_length, item_ids in self._limits[state]:
                for item_id in item_ids if min_length <= match_length else ():
                    hit = latest_hits.get((item_id, min_length))
                    if hit is None or hit["end"] < end - min_length:
                        hit = latest_hits[item_id, min_length] = {
                            "item": item_id,
                            "start": end - min_length,
                        }
                        hits.append(hit)
                    hit.update(
                        end=end, longest=max(hit.get("longest", 0), match_length)
                    )
        return hits

    def _limits_by_state(self, items: list[tuple]) -> list[tuple]:
        """Return (window length, item ids) pairs for the windows that end at each state."""
        automaton = self._automaton
        direct_outputs = defaultdict(lambda: defaultdict(set))
        for item_id, sequence, min_length in items:
            state = ROOT
            for prefix_length, word_id in enumerate(sequence, 1):
                state = automaton.suffix_state(
                    automaton.moves[state][word_id], min(prefix_length, min_length)
                )
                if prefix_length >= min_length:
                    direct_outputs[state][min_length].add(item_id)
        outputs = [()] * len(automaton.lengths)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            windows = (
                (min_length, tuple(sorted(ids)))
                for min_length, ids in direct_outputs.pop(state, {}).items()
            )
            outputs[state] = outputs[automaton.links[state]] + tuple(windows)
        return outputs


def normalised_words(texts: pa.Array) -> Words:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return Words.between(TextBytes.of(pc.ascii_lower(texts)), _SEPARATORS)


def window_lengths(
    item_word_counts: np.ndarray, window: int, coverage: float
) -> np.ndarray:
    """Return the minimum match length, in words, that counts as a leak for each item."""
    return np.minimum(window, np.ceil(coverage * item_word_counts)).astype(np.int64)


def _merged(hits: list[dict]) -> np.ndarray:
    """Merge overlapping or adjacent hits into (start, end) word spans."""
    spans = []
    for start, end in sorted((hit["start"], hit["end"]) for hit in hits):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return np.array(spans)
