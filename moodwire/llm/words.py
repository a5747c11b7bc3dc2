"""Vectorized word splitting for batches of texts, backed by flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class TextBytes:
    """UTF-8 buffer of non-null texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def among(self, values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``values``."""
        lookup_table = bytes(byte in values for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def count(self, values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``values``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.among(values)), self.offsets)
        )


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts, where text ``i`` has ``values[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are each word's byte offsets in the source buffer.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between(cls, texts: TextBytes, separators: bytes = WHITESPACE) -> "Words":
        """Split the texts on the ASCII ``separators``, omitting empty words."""
        word_mask = ~texts.among(separators)
        starts, ends = find_true_runs(word_mask, texts.offsets)
        values = _to_string_array(
            texts.data[word_mask], lengths_to_offsets(ends - starts)
        )
        return cls(values, np.searchsorted(starts, texts.offsets), starts, ends)

    @classmethod
    def cut_at(cls, texts: TextBytes, split_offsets: np.ndarray) -> "Words":
        """Split the texts before each byte offset in ``split_offsets``, keeping every byte."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        offsets = np.searchsorted(bounds, texts.offsets)
        return cls(
            _to_string_array(texts.data, bounds), offsets, bounds[:-1], bounds[1:]
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values, split at ``boundaries``."""
    same_run = np.zeros(len(mask) + 1, bool)
    same_run[1:-1] = mask[:-1] & mask[1:]
    same_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~same_run[:-1]),
        np.flatnonzero(mask & ~same_run[1:]) + 1,
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def factorize(values) -> np.ndarray:
    """Encode values as dense, zero-based integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def factorize_columns(codes: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Combine columns of integer codes into one code per distinct combination."""
    for column in other_columns:
        codes = factorize(codes << 32 | column)
    return codes


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
