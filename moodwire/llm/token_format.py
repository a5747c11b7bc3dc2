"""Binary file format for token ids. All sections consist of little-endian 64-bit words:

    words       the concatenated token ids of all documents, in Simple-8b blocks of 1,024 ids
    blocks      the word offset of each block, followed by the total word count
    doc_ids     one id per document
    positions   the token offset of each document, followed by the total token count
    trailer     block count, document count, count of leading documents with a null id, MAGIC

This layout lets a training data loader fetch any range of token ids with a single read.
"""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.batches import compute_slice_bounds
from moodwire.llm.simple8b import BLOCK_SIZE, pack, unpack
from moodwire.llm.words import lengths_to_offsets

MAGIC = int.from_bytes(b"S8BIDS01", "little")
_WORD_BYTES = 8
_TRAILER_WORDS = 4


class TokenWriter:
    """Writes tokenized documents to an open file. Documents with a null id must be added first."""

    def __init__(self, file: pa.NativeFile):
        self.n_ids = 0
        self._file = file
        self._waiting = np.zeros(0, np.int64)
        self._n_words = self._without_id = 0
        self._blocks = array("q")
        self._doc_ids = array("q")
        self._lengths = array("q")

    @property
    def n_documents(self) -> int:
        return len(self._doc_ids)

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        self._without_id += doc_ids.null_count
        self._doc_ids.extend(doc_ids.fill_null(0).to_numpy())
        self._lengths.extend(pc.list_value_length(token_ids).to_numpy())
        flat_ids = token_ids.flatten().to_numpy()
        self.n_ids += len(flat_ids)
        self._waiting = np.concatenate([self._waiting, flat_ids])
        self._pack(len(self._waiting) // BLOCK_SIZE * BLOCK_SIZE)

    def finish(self) -> None:
        self._pack(len(self._waiting))
        positions = lengths_to_offsets(self._lengths)
        trailer = [len(self._blocks), self.n_documents, self._without_id, MAGIC]
        for section in self._blocks, [self._n_words], self._doc_ids, positions, trailer:
            self._file.write(np.asarray(section, "<i8").tobytes())

    def _pack(self, n_ids: int) -> None:
        words, block_offsets = pack(self._waiting[:n_ids])
        self._file.write(words.astype("<u8", copy=False).tobytes())
        self._blocks.extend(block_offsets + self._n_words)
        self._n_words += len(words)
        self._waiting = self._waiting[n_ids:].copy()


class TokenReader:
    """Provides random access to the token ids in an open file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() // _WORD_BYTES - _TRAILER_WORDS
        trailer = self._read(max(trailer_offset, 0), _TRAILER_WORDS).tolist()
        if trailer_offset < 0 or trailer[-1] != MAGIC:
            raise ValueError("this is not a complete token file")
        n_blocks, n_documents, n_null_doc_ids, _ = trailer
        section_offsets = lengths_to_offsets(
            [n_blocks + 1, n_documents, n_documents + 1]
        )
        index = self._read(trailer_offset - section_offsets[-1], section_offsets[-1])
        self._blocks, doc_ids, self.positions = np.split(index, section_offsets[1:-1])
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_doc_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks needed."""
        start_word, end_word = self._blocks[
            [start // BLOCK_SIZE, -(-end // BLOCK_SIZE)]
        ]
        return unpack(self._read(start_word, end_word - start_word).view("<u8"))[
            start % BLOCK_SIZE :
        ][: end - start]

    def documents(
        self, ids_per_batch: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of ``doc_ids``, ``positions`` (including the end offset) and token ids."""
        for start, end in compute_slice_bounds(np.diff(self.positions), ids_per_batch):
            positions = self.positions[start : end + 1]
            yield self.doc_ids[start:end], positions, self.ids(
                positions[0], positions[-1]
            )

    def _read(self, word_offset: int, n_words: int) -> np.ndarray:
        data = self._file.read_at(n_words * _WORD_BYTES, word_offset * _WORD_BYTES)
        return np.frombuffer(data, "<i8", len(data) // _WORD_BYTES)
