import os
from pathlib import Path

import pytest

from moodwire.frames import create_small_df
from moodwire.operators.scoring import LexiconScorer
from moodwire.schemas import LEXICON_SCHEMA
from moodwire.session import session_builder
from moodwire.sources.warehouse import Warehouse
from tests.helpers import write_tables
from tests.samples import LEXICON_ROWS, make_edge_case_tables

QUICK_START_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("moodwire-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Use a time zone with DST and a half-hour offset to verify that no result depends on it.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        # Small jobs do not benefit from the optimising JIT compiler or from checksum files.
        .config("spark.driver.extraJavaOptions", QUICK_START_OPTIONS)
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Small edge-case tables with nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def lexicon(spark):
    return create_small_df(spark, LEXICON_ROWS, LEXICON_SCHEMA)


@pytest.fixture(scope="session")
def scorer(lexicon) -> LexiconScorer:
    return LexiconScorer(lexicon)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")
