import shutil
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import queries
from moodwire.llm.simple8b import (
    BLOCK_SIZE,
    SELECTOR_COUNTS,
    SELECTOR_BIT_WIDTHS,
    pack,
    unpack,
)
from moodwire.llm.text_encoder import TextEncoder
from moodwire.llm.token_files import read_token_files, write_token_files
from moodwire.llm.token_format import TokenReader, TokenWriter
from moodwire.llm.vocabulary import read_tokenizer, tokenizer_path
from tests.helpers import rows
from tests.llm import plain
from tests.llm.samples import documents, edge_case_texts, prose, table_rows


def ids_of(text, name=queries.BYTE_TOKENIZER):
    return plain.tokenizer(name).encode(text or "", add_special_tokens=False).ids + [2]


@cache
def encoder(name):
    return TextEncoder(read_tokenizer(tokenizer_path(name)), end_id=2)


def test_token_files_store_reference_ids_in_order(spark, corpus):
    actual = rows(queries.token_file_round_trip(spark, corpus))
    encoded = [
        (doc_id, np.array(ids_of(text), "<u4")) for doc_id, text in table_rows(corpus)
    ]
    expected = plain.sort_rows(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded
    )
    assert (
        plain.sort_rows((doc_id, size, crc) for doc_id, _, size, crc in actual)
        == expected
    )
    actual.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    assert [row[1] for row in actual] == [0, *accumulate(row[2] for row in actual)][:-1]


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_fills_one_word(selector):
    values = np.full(SELECTOR_COUNTS[selector], 2 ** SELECTOR_BIT_WIDTHS[selector] - 1)
    [word], _ = pack(values)
    assert (
        word
        == selector << 60
        | 2 ** int(SELECTOR_COUNTS[selector] * SELECTOR_BIT_WIDTHS[selector]) - 1
    )


def test_escapes_value_wider_than_60_bits():
    assert pack(np.array([2**62 + 5]))[0].tolist() == [4, 15 << 60 | 5]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8))
def test_packed_values_round_trip_from_any_block(runs):
    rng = np.random.default_rng(0)
    samples = [rng.integers(2**bits, size=size, dtype=np.uint64) for bits, size in runs]
    values = np.concatenate([np.zeros(0, np.uint64), *samples]).view(np.int64)
    words, block_offsets = pack(values)
    assert np.array_equal(unpack(words), values)
    for block_index, offset in enumerate(block_offsets):
        assert np.array_equal(
            unpack(words[offset:]), values[block_index * BLOCK_SIZE :]
        )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=5))
@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert encoder(name).encode(pa.array(texts)).to_pylist() == [
        ids_of(t, name) for t in texts
    ]


def test_reader_supports_range_reads_and_detects_truncation():
    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink)
    writer.add(pa.array([None, 7]), pa.array([list(range(1500)), []]))
    writer.add(pa.array([8]), pa.array([list(range(1500, 3 * BLOCK_SIZE))]))
    writer.finish()
    content = sink.getvalue()
    reader = TokenReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [None, 7, 8]
    for start, end in [
        (0, 1),
        (1023, 1025),
        (1500, 1500),
        (2 * BLOCK_SIZE, 3 * BLOCK_SIZE),
    ]:
        assert reader.ids(start, end).tolist() == list(range(start, end))
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(pa.BufferReader(content[:-8]))


def test_files_roll_over_and_orphaned_task_output_is_ignored(spark, tmp_path):
    texts = [prose(n, 20) for n in range(12)]
    output_dir = tmp_path / "token files"
    docs_df = documents(spark, texts)
    tokenizer = tokenizer_path(queries.BYTE_TOKENIZER)
    write_token_files(docs_df, str(output_dir), tokenizer, 2, ids_per_file=100)
    files = list(output_dir.glob("*.s8b"))
    assert len(files) > 3
    shutil.copy(files[0], output_dir / "ids-00000000-00000000-lost.s8b")
    actual = rows(read_token_files(spark, str(output_dir)), "start", "doc_id", "ids")
    assert [row[1:] for row in actual] == list(enumerate(map(ids_of, texts)))
    with pytest.raises(Exception, match="already exists"):
        write_token_files(docs_df, str(output_dir), tokenizer, 2)
    with pytest.raises(Exception, match="does not fit"):
        read_token_files(spark, str(output_dir), as_bytes="u1").collect()
