"""SentencePiece encoding and decoding for BPE vocabularies.

Texts are split into words, and each distinct word is encoded once; see ``pair_agenda``.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from moodwire.llm.batches import (
    batch_udf,
    to_struct_array,
    sanitized_text,
    with_struct_fields,
)
from moodwire.llm.pair_agenda import ShortWordMerger, merge_symbols
from moodwire.llm.vocabulary import WordCache, read_tokenizer
from moodwire.llm.words import TextBytes, Words, to_list_array, lengths_to_offsets

SPACE_MARKER = "▁"
_WORD_CACHE_SIZE = 50_000
# Python's "surrogateescape" maps each invalid UTF-8 byte to one of these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model_path: str, check: bool = True) -> DataFrame:
    """Add or replace ``ids`` with the piece ids of the full ``text``, without BOS or EOS ids.

    With ``check``, every batch is validated against the sentencepiece library and any mismatch
    fails the job, as happens with a non-BPE model. Null and empty texts produce no ids. Rows are
    processed independently, so duplicates and null document ids are preserved.
    """
    codec = SentencePieceCodec(read_tokenizer(model_path), check)
    encode_udf = batch_udf(docs.sparkSession, codec.encode, "array<int>")
    return docs.withColumn("ids", encode_udf(sanitized_text()))


def decode_pieces(encoded: DataFrame, model_path: str, check: bool = True) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``ids``.

    Null elements are skipped, and a null array decodes to an empty string. Control ids produce no
    text, and each byte piece that is not part of a valid UTF-8 character decodes to U+FFFD.
    """
    codec = SentencePieceCodec(read_tokenizer(model_path), check)
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    decode_udf = batch_udf(encoded.sparkSession, codec.decode, "string")
    return encoded.withColumn("decoded", decode_udf(ids))


def round_trip(docs: DataFrame, model_path: str, check: bool = True) -> DataFrame:
    """Run the equivalent of ``encode_pieces`` and then ``decode_pieces`` in one Python UDF."""
    codec = SentencePieceCodec(read_tokenizer(model_path), check)
    schema = "ids array<int>, decoded string"
    round_trip_udf = batch_udf(docs.sparkSession, codec.round_trip, schema)
    return with_struct_fields(docs, round_trip_udf(sanitized_text()))


class SentencePieceCodec:
    """Encodes and decodes Arrow batches. Uses sentencepiece for model loading and normalisation."""

    def __init__(self, model: bytes, check: bool = True):
        self._model = model
        self._check = check
        self._cache = WordCache(_WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_pylist()
        normalised = pa.array(
            [self._library.normalize(text) for text in strings], pa.string()
        )
        ids = self._cache.ids_per_text(
            self._words(TextBytes.of(normalised)), self._encode_words
        )
        if self._check and not all(
            np.array_equal(row_ids.values, self._library.encode_as_numpy(text))
            for row_ids, text in zip(ids, strings)
        ):
            raise ValueError(
                "the ids differ from the library's; is the model of the merge type?"
            )
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(ids))
        surfaces = TextBytes.of(self._surfaces.take(flat_ids))
        data = surfaces.data.tobytes()
        byte_offsets = surfaces.offsets[offsets]
        starts = byte_offsets[:-1] + self._opens_with_added_space(flat_ids, offsets)
        # A control id produces no text, but a UTF-8 byte sequence must not span one.
        breaks = surfaces.offsets[:-1][self._is_control[flat_ids]]
        texts = []
        for start, end in zip(starts.tolist(), byte_offsets[1:].tolist()):
            bounds = [start, *breaks[slice(*breaks.searchsorted([start, end]))], end]
            texts.append(
                "".join(_decode_utf8(data[a:b]) for a, b in zip(bounds, bounds[1:]))
            )
        if self._check and not all(
            text == self._library.decode(flat_ids[id_start:id_end])
            for text, id_start, id_end in zip(texts, offsets, offsets[1:])
            if id_start < id_end
        ):
            raise ValueError("the decoded text differs from the library's")
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def _words(self, texts: TextBytes) -> Words:
        """Split before each run of space markers, provided that no piece spans such a boundary."""
        byte0, byte1, byte2 = SPACE_MARKER.encode()
        data = texts.data
        markers = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_run_start = np.diff(markers, prepend=-4) != 3
        return Words.cut_at(texts, markers[is_run_start & self._pieces_stay_in_words])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        short_rows, short_ids = self._short_words.encode(words)
        fallback_rows = np.delete(np.arange(len(words)), short_rows)
        ids = pa.concat_arrays(
            [short_ids, self._encode_one_by_one(words.take(fallback_rows))]
        )
        return ids.take(np.argsort(np.concatenate([short_rows, fallback_rows])))

    def _encode_one_by_one(self, words: pa.Array) -> pa.ListArray:
        ranks, vocab = self._ranks, self._id_of
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            for symbol in merge_symbols(word, ranks):
                if symbol in vocab:
                    ids.append(vocab[symbol])
                elif self._byte_ids:
                    ids.extend(self._byte_ids[byte] for byte in symbol.encode())
                elif len(ids) == offsets[-1] or ids[-1] != self._library.unk_id():
                    ids.append(self._library.unk_id())
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _opens_with_added_space(
        self, flat_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return whether each sequence's first non-control piece has the dummy prefix space."""
        has_prefix = np.zeros(len(offsets) - 1, bool)
        if self._library.normalize("a").startswith(SPACE_MARKER):
            non_control = np.append(
                np.flatnonzero(~self._is_control[flat_ids]), len(flat_ids)
            )
            first = non_control[np.searchsorted(non_control, offsets[:-1])]
            found = first < offsets[1:]
            has_prefix[found] = [
                self._pieces[id_].startswith(SPACE_MARKER)
                for id_ in flat_ids[first[found]]
            ]
        return has_prefix

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _short_words(self) -> ShortWordMerger:
        # An ASCII character without its own piece, such as newline, falls back to one byte piece.
        ascii_ids = {
            chr(byte): id_ for byte, id_ in self._byte_ids.items() if byte < 0x80
        }
        return ShortWordMerger(ascii_ids | self._id_of, self._ranks)

    @cached_property
    def _pieces(self) -> list[str]:
        return self._library.id_to_piece(list(range(self._library.get_piece_size())))

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.array(self._library.is_control(list(range(len(self._pieces)))))

    @cached_property
    def _id_of(self) -> dict[str, int]:
        """Piece-to-id mapping, excluding control, unknown and byte pieces."""
        checks = (
            self._library.is_control,
            self._library.is_unknown,
            self._library.is_byte,
        )
        entries = enumerate(self._pieces)
        return {
            piece: id_
            for id_, piece in entries
            if not any(check(id_) for check in checks)
        }

    @cached_property
    def _ranks(self) -> dict[str, int]:
        scores = np.array(self._library.get_score(list(self._id_of.values())))
        return dict(
            zip(self._id_of, np.unique(-scores, return_inverse=True)[1].tolist())
        )

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        """The ids of the byte fallback pieces ``<0x00>`` to ``<0xFF>``, if the model has them."""
        entries = enumerate(self._pieces)
        return {
            int(piece[1:-1], 16): id_
            for id_, piece in entries
            if self._library.is_byte(id_)
        }

    @cached_property
    def _pieces_stay_in_words(self) -> bool:
        return not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._id_of
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of each piece, indexed by id."""
        surfaces = [b""] * len(self._pieces)
        for piece, id_ in self._id_of.items():
            surfaces[id_] = piece.replace(SPACE_MARKER, " ").encode()
        for byte, id_ in self._byte_ids.items():
            surfaces[id_] = bytes([byte])
        unk_id = self._library.unk_id()
        surfaces[unk_id] = self._library.decode([unk_id]).encode()
        return pa.array(surfaces, pa.large_binary())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
