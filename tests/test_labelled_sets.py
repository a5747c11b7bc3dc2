"""Test synthetic post generation and JSON Lines I/O for labelled datasets."""

import json
import logging
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from moodwire.operators.generators import (
    Pools,
    generate_labelled_corpus,
    generate_load_test_posts,
)
from moodwire.plans import evaluation
from moodwire.sources.jsonl import read_labelled, write_labelled
from moodwire.sources.starter import STARTER_POOLS
from tests.helpers import collect_records, rows, run_sql, utc

PHRASES = """
    SELECT expected_label, text FROM labelled_posts
    WHERE text IS NOT NULL AND expected_label IN ('positive', 'neutral', 'negative')
    QUALIFY row_number() OVER (PARTITION BY expected_label ORDER BY id) <= 5
"""
USERS = "SELECT DISTINCT username FROM labelled_posts WHERE username NOT NULL ORDER BY 1 LIMIT 8"


def assert_shares(values, expected_shares: dict):
    counts = Counter(values)
    assert set(counts) == set(expected_shares)
    for value, share in expected_shares.items():
        assert abs(counts[value] - share * counts.total()) <= 3 * math.sqrt(
            counts.total()
        )


def assert_drawn_from_labelled(posts, data_dir, class_column):
    num_rows = run_sql(data_dir, "FROM labelled_posts").num_rows
    assert sorted(post["id"] for post in posts) == list(range(num_rows))
    phrases = {tuple(row.values()) for row in run_sql(data_dir, PHRASES).to_pylist()}
    assert {(post[class_column], post["text"]) for post in posts} == phrases
    users = run_sql(data_dir, USERS)["username"].to_pylist()
    assert_shares((post["username"] for post in posts), dict.fromkeys(users, 1 / 8))


def write_lines(output_dir: Path, *lines: str) -> str:
    (output_dir / "posts.jsonl").write_text("".join(f"{line}\n" for line in lines))
    return str(output_dir / "posts.jsonl")


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_load_test_posts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    posts = collect_records(evaluation.build_load_test_posts(spark, data_dir))
    assert_drawn_from_labelled(posts, data_dir, "phrase_class")
    weights = {"positive": 0.4, "neutral": 0.4, "negative": 0.2}
    assert_shares((post["phrase_class"] for post in posts), weights)
    assert {post["posted_at"] for post in posts} == {utc("2024-03-11")}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_labelled_corpus(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    posts = collect_records(evaluation.build_labelled_corpus(spark, data_dir))
    assert_drawn_from_labelled(posts, data_dir, "expected_label")
    uniform_shares = dict.fromkeys(["positive", "neutral", "negative"], 1 / 3)
    assert_shares((post["expected_label"] for post in posts), uniform_shares)
    timestamps = [post["posted_at"] for post in posts]
    assert utc("2024-01-01") <= min(timestamps) and max(timestamps) <= utc("2024-12-31")
    assert not any(ts.microsecond for ts in timestamps)
    assert_shares(
        (ts < utc("2024-07-01 12:00") for ts in timestamps), {True: 0.5, False: 0.5}
    )


def test_engagement_counts_span_full_range_and_are_uncorrelated(spark):
    stats = generate_load_test_posts(spark, 200_000, STARTER_POOLS).selectExpr(
        "min(like_count)",
        "max(like_count)",
        "min(retweet_count)",
        "max(retweet_count)",
        "abs(corr(like_count, retweet_count)) < 0.01",
    )
    assert rows(stats) == [(0, 5000, 0, 1000, True)]


def test_generated_rows_are_deterministic_per_seed(spark):
    def generate_rows(size, seed):
        return rows(generate_labelled_corpus(spark, size, STARTER_POOLS, seed))

    assert generate_rows(50, 1) == generate_rows(500, 1)[:50] != generate_rows(50, 2)


def test_empty_pools_yield_nulls_and_weights_are_validated(spark):
    posts = generate_load_test_posts(
        spark, 2, Pools({}, []), weights={"positive": 0, "negative": 1}
    )
    assert (
        rows(posts, "text", "username", "phrase_class")
        == [(None, None, "negative")] * 2
    )
    with pytest.raises(ValueError, match="weights"):
        generate_load_test_posts(spark, 2, STARTER_POOLS, weights={"positive": 0})


def test_export_overwrites_previous_output(spark, tmp_path):
    write_labelled(generate_labelled_corpus(spark, 30, STARTER_POOLS), str(tmp_path))
    new_corpus = generate_labelled_corpus(spark, 4, STARTER_POOLS, seed=1)
    files = Path(write_labelled(new_corpus, str(tmp_path))).glob("part-*")
    assert rows(read_labelled(spark, str(tmp_path))) == rows(new_corpus)
    keys = [
        list(json.loads(line))
        for file in files
        for line in file.read_text().splitlines()
    ]
    wire_keys = ["id", "text", "user", "timestamp", "like_count", "retweet_count"]
    assert keys == [[*wire_keys, "expected_label"]] * 4


# These lines are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "line",
    ['{"id": 2', '{"id": 2} x', "", '{"like_count": "x"}', '{"timestamp": "noon"}'],
)
def test_read_fails_on_malformed_line(spark, tmp_path, line):
    with pytest.raises(PySparkException, match="Malformed line"):
        read_labelled(spark, write_lines(tmp_path, '{"id": 1}', line)).count()
