import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.frames import create_small_df
from moodwire.llm import pieces, queries
from moodwire.llm.pair_agenda import merge_symbols
from moodwire.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from moodwire.llm.vocabulary import WordCache, read_tokenizer
from moodwire.llm.words import TextBytes, Words
from tests.helpers import rows
from tests.llm import plain
from tests.llm.samples import edge_case_texts, table_rows


@pytest.fixture(scope="module")
def codec(piece_model):
    return SentencePieceCodec(read_tokenizer(piece_model), check=False)


def test_round_trip_matches_reference_tokenizer(spark, corpus):
    reference = plain.piece_library()
    encoded = [
        (doc_id, reference.encode(text or "")) for doc_id, text in table_rows(corpus)
    ]
    assert rows(queries.piece_round_trip(spark, corpus)) == plain.sort_rows(
        (
            doc_id,
            len(ids),
            plain.digest(ids),
            plain.sha256(reference.decode(ids) if ids else ""),
        )
        for doc_id, ids in encoded
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert merge_symbols("abc", {"ab": 1, "bc": 0}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 0}) == ["aa", "a"]
    assert merge_symbols("abcd", {"bc": 2, "abc": 0, "bcd": 1}) == ["abc", "d"]
    assert merge_symbols("", {}) == []


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=5))
def test_encode_matches_reference_tokenizer(codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == plain.piece_library().encode(
        texts
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.just(28705), min_size=1),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_reference_tokenizer(codec, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        plain.piece_library().decode(ids) for ids in id_lists
    ]


def test_mismatch_with_reference_tokenizer_raises(piece_model, monkeypatch):
    monkeypatch.setattr(pieces, "merge_symbols", lambda word, ranks: list(word))
    with pytest.raises(ValueError, match="differ"):
        SentencePieceCodec(read_tokenizer(piece_model)).encode(pa.array(["the" * 20]))


def test_handles_null_ids_and_invalid_utf8(spark, piece_model):
    ids_df = create_small_df(
        spark, [(0, None), (1, []), (2, [1, None, 272])], "n int, ids array<int>"
    )
    assert rows(decode_pieces(ids_df, piece_model), "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "the"),
    ]
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    decoded_df = decode_pieces(encode_pieces(invalid_df, piece_model), piece_model)
    assert rows(decoded_df, "decoded") == [("a�b",)]


def test_full_cache_evicts_rare_words_and_returns_correct_ids():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(capacity=4)
    for text in ["a a b", "a c d e f", "a f g"]:
        ids = cache.ids_per_text(
            Words.between(TextBytes.of(pa.array([text, ""]))), encode
        )
        assert ids.to_pylist() == [list(text.replace(" ", "").encode()), []]
    assert cache_misses.count("a") == 1 and cache_misses.count("f") == 2
