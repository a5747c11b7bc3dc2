"""Test reports on small synthetic datasets against hand-calculated expected results.

Lexicon polarities: "good" is 0.6, "quick" 0.25, "okay" 0.1, "meh" -0.1 and "bad" -0.6.
"""

from datetime import date, timedelta
from uuid import uuid4

import pytest

from moodwire.plans import evaluation, intake, reports, scoring
from tests.helpers import payload, rows, utc, write_tables
from tests.samples import LEXICON_ROWS, REVISED_LEXICON_ROWS

START = utc("2024-03-01")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta.resolution


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes the input tables, runs a query and collects its rows.

    Posts passed positionally are assigned sequential IDs starting at 0.
    """

    def run_query(query, *posts, **tables):
        (input_dir := tmp_path / uuid4().hex).mkdir()
        default_tables = {
            "raw_posts": [(post_id, *fields) for post_id, fields in enumerate(posts)],
            "lexicon": LEXICON_ROWS,
            "revised_lexicon": REVISED_LEXICON_ROWS,
        }
        return rows(query(spark, write_tables(input_dir, default_tables | tables)))

    return run_query


def post(text, timestamp=START, user=None, likes=None, retweets=None):
    return text, user, timestamp, likes, retweets


def labelled(*pairs):
    return [
        (i, text, None, None, None, None, label)
        for i, (text, label) in enumerate(pairs)
    ]


def test_hourly_window_includes_start_and_excludes_end(result):
    posts = post("good"), post("quick", START + HOUR - TICK), post("good", START + HOUR)
    assert result(reports.hourly_summary, *posts, post("bad", None)) == [
        (START, START + HOUR, "positive", 2, 0.425),
        (START + HOUR, START + 2 * HOUR, "positive", 1, 0.6),
    ]


def test_daily_trend_has_null_change_after_gap_and_seven_calendar_day_window(result):
    samples = [("good", 0), ("good", 0), ("bad", 1), ("okay", 6), ("quick", 7)]
    assert result(
        reports.daily_trend, *(post(text, START + n * DAY) for text, n in samples)
    ) == [
        (date(2024, 3, 1), 2, 2, 0, 0, 0.6, 0.6, None),
        (date(2024, 3, 2), 1, 0, 0, 1, -0.6, 0.2, -1.2),
        (date(2024, 3, 7), 1, 0, 1, 0, 0.1, 0.175, None),
        (date(2024, 3, 8), 1, 1, 0, 0, 0.25, -0.0833, 0.15),
    ]


@pytest.mark.parametrize(
    ("hours_later", "negative", "total", "is_spike"),
    [(24, 5, 10, True), (24, 4, 10, False), (24, 9, 9, False), (25, 5, 10, False)],
    ids=["more than twice", "exactly twice", "too few posts", "no base"],
)
def test_negative_spike_against_20_percent_baseline(
    result, hours_later, negative, total, is_spike
):
    hour_start = START + hours_later * HOUR
    baseline_posts = [post("bad"), *[post("good")] * 4]
    hour_posts = [post("bad" if i < negative else "", hour_start) for i in range(total)]
    expected = [(hour_start, total, negative, 5, 1)] if is_spike else []
    assert (
        result(reports.negative_spike_hours, *baseline_posts, *hour_posts) == expected
    )


def test_posts_count_once_per_rule_and_share_uses_daily_total(result):
    posts = map(post, ["good app map", "bad APP", "apps", ""])
    rules = [(1, "app,map"), (2, "map")]
    assert result(reports.rule_daily_sentiment, *posts, track_rules=rules) == [
        (1, START.date(), 2, 1, 0, 1, 0.0, 0.5),
        (2, START.date(), 1, 1, 0, 0, 0.6, 0.25),
    ]


def test_author_sentiment_is_case_sensitive_and_allows_null_timestamps(result):
    posts = (
        post("good", None, "ann"),
        post("meh", START, "ann"),
        post("bad", None, "Ann"),
    )
    assert result(reports.author_sentiment, *posts, post("x")) == [
        ("Ann", 1, 0, 0, 1, -0.6, 0.5, None, None),
        ("ann", 2, 1, 1, 0, 0.25, 0.35, START, START),
    ]


def test_hashtags_count_once_per_post_and_match_inside_words_but_not_urls(result):
    posts = map(post, ["good #Été #été", "bad x#ÉTÉ#b_2", "https://a.example/#link"])
    assert result(reports.hashtag_sentiment, *posts) == [
        ("b_2", 1, 0, 0, 1, -0.6),
        ("été", 2, 1, 0, 1, 0.0),
    ]


def test_mention_sentiment_matches_inside_emails_and_counts_distinct_authors(result):
    posts = (
        post("good @Bo @bo", user="a"),
        post("quick x@bo.example", user="a"),
        post("@BO"),
    )
    actual = result(reports.mention_sentiment, *posts, post("www.a.example/@cy"))
    assert actual == [("bo", 3, 2, 1, 0, 0.2833, 1)]


def test_engagement_treats_negative_or_missing_counts_as_null_not_zero(result):
    posts = (
        post("good", likes=3, retweets=-1),
        post("quick", likes=1, retweets=5),
        post("good"),
    )
    assert result(reports.engagement_by_label, *posts, post("bad", likes=0)) == [
        ("negative", 1, 0, 0, 0.0, None, None),
        ("positive", 3, 4, 5, 2.0, 5.0, 0.5125),
    ]


def test_top_five_posts_by_likes_break_ties_by_id(result):
    posts = [post("good", likes=likes) for likes in (1, 9, 1, None, 1, 1, 1)]
    actual = result(reports.top_posts_per_day, *posts, post("good", None, likes=99))
    assert [row[2:4] for row in actual] == [(1, 1), (2, 0), (3, 2), (4, 4), (5, 5)]


def test_top_words_require_ten_posts_and_rank_by_share(result):
    texts = [*["good tea tea cake"] * 9, "good tea", "bad cake", "bad rare"]
    assert result(reports.top_words_per_label, *map(post, texts)) == [
        ("negative", 1, "cake", 10, 1, 0.1),
        ("positive", 1, "tea", 10, 10, 1.0),
        ("positive", 2, "cake", 10, 9, 0.9),
    ]


def test_posts_with_offsetting_matches_are_not_lexicon_gaps(result):
    posts = map(post, ["good bad tea cake", "not very tea tea 7"])
    assert result(scoring.lexicon_gaps, *posts) == [
        ("7", 1, 1, 1.0),
        ("tea", 2, 1, 0.5),
    ]


def test_candidate_polarity_moves_halfway_to_seed_in_each_of_ten_iterations(result):
    texts = [
        *["not good tea"] * 5,
        *["bad rare"] * 4,
        *["bad frequent"] * 6,
        *[""] * 235,
    ]
    [(word, post_count, polarity)] = result(scoring.expand_lexicon, *map(post, texts))
    assert (word, post_count, polarity) == ("tea", 5, pytest.approx(0.6 * (1 - 2**-10)))


def test_lexicon_swap_counts_label_transitions_and_correct_predictions(result):
    posts = labelled(
        ("good", "positive"), ("good", "neutral"), ("good", None), (None, "neutral")
    )
    assert result(scoring.lexicon_swap_shift, labelled_posts=posts) == [
        ("neutral", "neutral", 1, 1, 1),
        ("positive", "neutral", 3, 1, 1),
    ]


def test_repeated_post_ids_distinguishes_exact_duplicates_from_conflicts(result):
    raw_posts = [
        (1, None),
        (1, None),
        (2, "a", "ann"),
        (2, "a", "bo"),
        (3, "a"),
        (None, "a"),
    ]
    actual = result(intake.repeated_post_ids, raw_posts=[*raw_posts, (None, "a")])
    assert actual == [(1, 2, 1, 0, False), (2, 2, 2, 1, True)]


def test_arrival_delay_buckets_include_upper_bound(result):
    minute = timedelta(minutes=1)
    delays = [-TICK, timedelta(0), minute, minute + TICK, HOUR, HOUR + TICK]
    payloads = [
        payload(id=1, text="", timestamp=(START - delay).isoformat())
        for delay in delays
    ]
    messages = [
        (0, i, START, p)
        for i, p in enumerate([*payloads, payload(id=1, text=""), None])
    ]
    actual = result(intake.arrival_delay_report, post_messages=messages)
    assert actual == [(START.date(), 7, 1, 1, 2, 2, 1, 3_600_000_001)]


def test_confusion_matrix_and_class_metrics_include_zero_count_rows(result):
    posts = labelled(
        ("good", "positive"),
        ("bad", "positive"),
        ("bad", "negative"),
        ("good", "Positive"),
    )
    matrix = result(evaluation.confusion_matrix, labelled_posts=posts)
    assert [row[2:] for row in matrix] == [
        *[(1, 1.0), (0, 0.0), (0, 0.0)],
        *[(0, None)] * 3,
        *[(0, 0.0), (0, 0.0), (1, 1.0)],
        *[(1, 0.5), (0, 0.0), (1, 0.5)],
    ]
    assert result(evaluation.class_metrics, labelled_posts=posts) == [
        ("negative", 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("neutral", 0, 0, 0, 0.0, 0.0, 0.0),
        ("positive", 2, 1, 1, 1.0, 0.5, 2 / 3),
    ]


def test_polarity_equal_to_threshold_is_neutral(result):
    posts = labelled(("quick", "neutral"), ("meh", "neutral"), ("good", "positive"))
    sweep = {
        row[:2]: row[3:]
        for row in result(evaluation.threshold_sweep, labelled_posts=posts)
    }
    assert len(sweep) == 121 and sweep[-10, 25] == (3, 1.0, True)
    assert sweep[-5, 25] == sweep[-10, 20] == (2, 2 / 3, False)
    assert sweep[-15, 25] == sweep[-10, 30] == (3, 1.0, False)
