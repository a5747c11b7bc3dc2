"""Test loading, appending to, filtering and rewriting the Parquet posts table."""

import shutil

import pytest
from moodwire.jobs.messages import store_backlog
from moodwire.schemas import LEXICON_SCHEMA, MESSAGE_SCHEMA
from moodwire.sources.id_blocks import coalesce_ranges
from tests.helpers import make_posts_df, rows, utc

NOON = utc("2024-03-01 12:00")
MIDNIGHT = utc("2024-03-02")


@pytest.fixture
def archive(spark):
    return make_posts_df(
        spark,
        (1, "good", "ann", NOON),
        (1, "bad", "ann", None),
        (2, "bad", "bo", NOON),
        (3, "awful", None, MIDNIGHT),
        (4, "", "cy", None),
        (5, None, "di", NOON),
    )


def test_coalesce_ranges_merges_closest_ranges_when_over_limit():
    assert coalesce_ranges([(100, 100), (0, 1), (3, 4), (50, 60)], 3) == [
        (0, 4),
        (50, 60),
        (100, 100),
    ]
    assert coalesce_ranges([]) == []
