from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import queries
from moodwire.llm.token_counts import ChunkedTokenCounter
from moodwire.llm.vocabulary import read_tokenizer
from tests.helpers import get_physical_plan, rows
from tests.llm import plain
from tests.llm.samples import edge_case_texts, prose, table_rows


@cache
def counter(model_path: str, chunk_size: int, overlap: int) -> ChunkedTokenCounter:
    return ChunkedTokenCounter(read_tokenizer(model_path), chunk_size, overlap)


def test_token_counts_match_reference_tokenizer(spark, corpus):
    docs = [(doc_id, text or "") for doc_id, text in table_rows(corpus)]
    sizes = [
        (n, len(text.encode()), len(plain.piece_library().encode(text)))
        for n, text in docs
    ]
    counts_df = queries.token_counts(spark, corpus)
    expected = plain.sort_rows((*row, row[2] > 4096) for row in sizes)
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(max_examples=300, deadline=None, database=None)
@given(edge_case_texts, st.sampled_from([(1, 1), (7, 2), (20, 5)]))
def test_token_count_is_independent_of_chunking(piece_model, text, chunk_params):
    assert counter(piece_model, *chunk_params).count(text)[0] == len(
        plain.piece_library().encode(text)
    )


def test_widens_overlap_when_chunks_share_no_token(piece_model):
    text = "international understanding " * 50
    n_tokens, n_chunks, n_widenings = counter(piece_model, 37, 1).count(text)
    assert n_tokens == len(plain.piece_library().encode(text))
    assert n_chunks > 30 and n_widenings > 0


def test_encoder_input_size_is_bounded(piece_model, monkeypatch):
    input_sizes = []
    original_encode = ChunkedTokenCounter._placed_tokens

    def spy_encode(self, text, start, end):
        input_sizes.append(end - start)
        return original_encode(self, text, start, end)

    monkeypatch.setattr(ChunkedTokenCounter, "_placed_tokens", spy_encode)
    text = prose(1, 5000) + " " * 30_000 + "ab" * 15_000
    assert counter(piece_model, 1000, 64).count(text)[0] == len(
        plain.piece_library().encode(text)
    )
    assert max(input_sizes) < 1200
