"""Exact token counts for texts of any length, using overlapping chunks.

Long texts are encoded in chunks, so the encoder's memory does not grow with the text. Tokens near a
chunk boundary may be wrong, so two chunks are spliced only after a token that both have at the same
offsets. That splice point is provably stable: under BPE, a token sequence is the encoding of its
text if and only if each adjacent pair is the encoding of its own text, and every adjacent pair in
the spliced sequence comes intact from one of the two encodings. See Berglund and
van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from array import array
from bisect import bisect_left
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from moodwire.llm.batches import (
    batch_udf,
    to_struct_array,
    sanitized_text,
    with_struct_fields,
)
from moodwire.llm.vocabulary import read_tokenizer

# Each token is packed into one integer: end offset in the high bits, token id in the low bits.
_ID_BITS = 32
# The encoder prepends a space. This prefix absorbs it, so the start of the chunk is unaffected.
_CHUNK_PREFIX = "\n"


def count_tokens(
    docs: DataFrame, model_path: str, chunk_chars: int = 16_384, overlap_chars: int = 64
) -> DataFrame:
    """Add the token count of each full text, using a SentencePiece BPE model.

    Adds ``n_tokens`` (excluding BOS and EOS), ``n_chunks`` and ``n_widenings`` (the number of times
    an overlap had to be doubled), overwriting existing columns with those names. The token count
    does not depend on the chunk and overlap sizes. Null or empty text has no tokens. Rows are
    processed independently, so duplicates and rows with null ids are preserved.
    """
    counter = ChunkedTokenCounter(
        read_tokenizer(model_path), chunk_chars, overlap_chars
    )
    schema = "n_tokens bigint, n_chunks bigint, n_widenings bigint"
    return with_struct_fields(
        docs, batch_udf(docs.sparkSession, counter.count_all, schema)(sanitized_text())
    )


class ChunkedTokenCounter:
    """Counts tokens by encoding one chunk and its overlap at a time."""

    def __init__(self, model: bytes, chunk_chars: int, overlap_chars: int):
        if min(chunk_chars, overlap_chars) < 1:
            raise ValueError("chunks and overlaps need at least one character")
        self._model = model
        self._chunk = chunk_chars
        self._overlap = overlap_chars

    def count_all(self, texts: pa.Array) -> pa.StructArray:
        counts = np.array([self.count(text) for text in texts.to_pylist()], np.int64)
        n_tokens, n_chunks, n_widenings = counts.T
        return to_struct_array(
            n_tokens=n_tokens, n_chunks=n_chunks, n_widenings=n_widenings
        )

    def count(self, text: str) -> tuple[int, int, int]:
        """Return ``(n_tokens, n_chunks, n_widenings)`` for one text."""
        if len(text) <= self._chunk:
            return len(self._encoder.encode_as_numpy(text)), 1, 0
        # Loop invariant: ``tokens`` is the exact encoding of ``text[:offset]``.
        offset = self._chunk
        overlap = self._overlap
        n_chunks = 1
        n_widenings = 0
        tokens = array("q", self._placed_tokens(text, 0, offset).tobytes())
        while offset < len(text):
            overlap_index = bisect_left(tokens, (offset - overlap + 1) << _ID_BITS)
            start = tokens[overlap_index - 1] >> _ID_BITS if overlap_index else 0
            end = offset + max(self._chunk, overlap)
            next_tokens = self._placed_tokens(text, start, end)
            splice = _align_chunk_overlap(tokens, overlap_index, next_tokens, start)
            if splice is None:
                overlap = 2 * overlap
                n_widenings = n_widenings + 1
                continue
            n_keep, n_skip = splice
            del tokens[n_keep:]
            tokens.frombytes(next_tokens[n_skip:].tobytes())
            offset = end
            overlap = self._overlap
            n_chunks = n_chunks + 1
        return len(tokens), n_chunks, n_widenings

    def _placed_tokens(self, text: str, start: int, end: int) -> np.ndarray:
        prefix = _CHUNK_PREFIX if start else ""
        encoded = self._encoder.encode_as_offset_mapping(prefix + text[start:end])
        ends = np.array([token_end for _, token_end in encoded["offsets"]], np.int64)
        return (ends + start - len(prefix)) << _ID_BITS | np.array(
            encoded["ids"], np.int64
        )

    @cached_property
    def _encoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


def _align_chunk_overlap(
    tokens: array, overlap_index: int, next_tokens: np.ndarray, start: int
) -> tuple[int, int] | None:
    """Return how many ``tokens`` to keep and ``next_tokens`` to skip, or None if none align."""
    if start == 0:
        return 0, 0
    overlap = np.array(tokens[overlap_index:], np.int64)
    common, left, right = np.intersect1d(overlap, next_tokens, return_indices=True)
    matches = np.flatnonzero(common >> _ID_BITS > start)
    return (
        (overlap_index + left[matches[-1]] + 1, right[matches[-1]] + 1)
        if len(matches)
        else None
    )
