"""Check the approximate queries against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from moodwire.frames import create_small_df
from moodwire.operators.trends import QUANTILES, author_reach
from moodwire.plans import reports, storage_sql, streams
from moodwire.plans.shared_sql import (
    FEED_CTE,
    NAME_PATTERN,
    unicode_lower,
    strip_urls_sql,
)
from moodwire.schemas import TWEET_SCHEMA
from moodwire.sources.replay import Replay
from moodwire.streaming.hashtags import FrequentHashtags
from moodwire.streaming.runner import DRAIN
from tests.helpers import collect_records, rows, run_sql, utc

parametrize_data_dirs = pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])


def timestamped_posts(data_dir):
    posts = run_sql(data_dir, storage_sql.STORED_POSTS).to_pylist()
    return [post for post in posts if post["posted_at"]]


def assert_heavy_hitters(reported, exact_counts: Counter, min_support: Fraction):
    totals = Counter()
    for (label, _), count in exact_counts.items():
        totals[label] += count
    frequent = {
        key
        for key, count in exact_counts.items()
        if count >= min_support * totals[key[0]]
    }
    assert frequent and frequent <= {row[:2] for row in reported}
    for label, hashtag, estimate, label_total in reported:
        assert label_total == totals[label]
        assert exact_counts[label, hashtag] >= min_support / 2 * label_total
        assert (
            0
            <= exact_counts[label, hashtag] - estimate
            <= min_support / 4 * label_total
        )


@parametrize_data_dirs
def test_author_reach_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    usernames = defaultdict(list)
    for post in timestamped_posts(data_dir):
        if post["username"] is not None:
            usernames[post["posted_at"].date(), post["label"]].append(post["username"])
    actual = rows(reports.approx_author_reach(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(names)) for key, names in usernames.items()
    )
    for day, label, _, *estimates in actual:
        week_authors = {
            name
            for days_ago in range(7)
            for name in usernames[day - timedelta(days_ago), label]
        }
        for estimate, exact in zip(
            estimates, [len(set(usernames[day, label])), len(week_authors)]
        ):
            assert abs(estimate - exact) <= 0.02 * exact


def test_author_reach_is_within_tolerance_at_high_cardinality(spark):
    posts = spark.range(600_000).select(
        F.expr("string(id div 3)").alias("username"),
        F.timestamp_seconds(F.col("id") % 2 * 86_400).alias("posted_at"),
        F.lit("neutral").alias("label"),
    )
    estimates = rows(author_reach(posts), "day_authors", "week_authors")
    assert estimates == [pytest.approx((200_000, 200_000), rel=0.03)] * 2


@parametrize_data_dirs
def test_quantile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = defaultdict(list)
    for post in timestamped_posts(data_dir):
        for name in ("polarity", "subjectivity"):
            scores[post["posted_at"].date(), name].append(post[name])
    actual = collect_records(reports.approx_score_quantiles(spark, data_dir))
    assert len(actual) == len(scores)
    for row in actual:
        values = scores[row["post_date"], row["score_name"]]
        assert row["total"] == len(values)
        for name, probability in QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                probability - 0.01
            ) * len(values)


@parametrize_data_dirs
def test_frequent_hashtags_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = f"""
        WITH {FEED_CTE}
        SELECT DISTINCT row_key, label, {unicode_lower("tag")} AS hashtag
        FROM (
            SELECT *, unnest(regexp_extract_all({strip_urls_sql("text")}, '#{NAME_PATTERN}', 1)) AS tag
            FROM feed
        )
    """
    exact_counts = Counter(
        (row["label"], row["hashtag"])
        for row in run_sql(data_dir, exact_sql).to_pylist()
    )
    reported = rows(streams.stream_frequent_hashtags(spark, data_dir))
    assert_heavy_hitters(reported, exact_counts, Fraction(1, 100))


def test_hashtag_state_is_bounded_at_high_cardinality(
    spark, scorer, tmp_path, checkpoint
):
    tags = [
        "steady" if n % 9 == 0 else f"fad{n // 12}" if n % 2 else f"one{n}"
        for n in range(900)
    ]
    start = utc("2024-03-01")
    tweets = [
        (n, f"#{tag}", "1", None, start + timedelta(seconds=n))
        for n, tag in enumerate(tags)
    ]
    feed = Replay(spark, TWEET_SCHEMA, ["received_at"])
    feed.add(create_small_df(spark, tweets, TWEET_SCHEMA), batches=4)
    summary = FrequentHashtags(spark, str(tmp_path / "tags"), Fraction(1, 10))
    summary.start(feed.stream(), checkpoint, scorer, DRAIN).wait()
    assert summary.counters.read().count() <= 40
    exact_counts = Counter(("neutral", tag) for tag in tags)
    assert_heavy_hitters(rows(summary.read()), exact_counts, Fraction(1, 10))
