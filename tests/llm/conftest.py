import pytest

from moodwire.llm.queries import PIECE_MODEL
from moodwire.llm.vocabulary import tokenizer_path
from tests.llm.samples import DOCUMENTS, ITEMS, LABELS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Corpus with nulls, empty and very long texts, ties, duplicates and column name conflicts."""
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), DOCUMENTS, ITEMS, LABELS)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [], [])


@pytest.fixture(params=["odd_corpus", "empty_corpus", "small_dir"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL)
