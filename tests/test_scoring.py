from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.frames import create_small_df
from moodwire.operators.propagation import expand_lexicon
from moodwire.operators.python_scorers import make_python_scorer
from moodwire.operators.scoring import LexiconScorer, enrich, with_tokens
from moodwire.operators.sql_surface import register_functions
from moodwire.operators.tracking import TrackRules, filter_by_keywords
from moodwire.plans import intake_sql, scoring, scoring_sql, streams, streams_sql
from moodwire.plans.shared import archive_texts
from moodwire.schemas import SCORE_COLUMNS, TRACK_RULE_SCHEMA
from moodwire.sources.inputs import Inputs
from moodwire.streaming.runner import DRAIN, StreamJob
from tests import plain
from tests.helpers import (
    assert_same_table,
    collect_in_id_order,
    rows,
    run_sql,
    make_texts_df,
    write_tables,
)
from tests.samples import LEXICON_ROWS, RULE_ROWS, make_edge_case_tables

SCORING_CASES = {
    None: (0.0, 0.0, "neutral"),
    "The parcel arrives on Tuesday.": (0.0, 0.0, "neutral"),
    "Delivery was quick and the packaging is lovely!": (0.475, 0.6, "positive"),
    "Really good battery life.": (0.72, 0.6, "positive"),
    "Not bad at all.": (0.3, 0.5, "positive"),
    "not not bad": (0.3, 0.5, "positive"),
    "very not bad": (0.3, 0.5, "positive"),
    "not very very good": (0.75, 0.625, "positive"),
    "not the good": (0.6, 0.5, "positive"),
    "not rather good": (-0.3, 0.5, "negative"),
    "not extremely excellent": (-0.5, 1.0, "negative"),
    "Good screen, bad keyboard.": (0.0, 0.5, "neutral"),
    "It's an okay-looking chair.": (0.1, 0.2, "neutral"),
    "meh": (-0.1, 0.2, "neutral"),
    "Extremely awful sound; the speaker is broken.": (-0.75, 0.6, "negative"),
    "blank good LOUD": (0.3, 0.25, "positive"),
    "barely faint blank": (0.0013, 0.0013, "neutral"),
    "not barely faint": (-0.0013, 0.0025, "neutral"),
    "@good https://a.example/bad": (0.0, 0.0, "neutral"),
}
words = st.sampled_from([row[0] for row in LEXICON_ROWS] + ["chair"])


def collect_scores(df):
    return [row[1:] for row in rows(df, "id", *SCORE_COLUMNS)]


def test_scores_known_phrases(spark, scorer):
    assert collect_scores(enrich(make_texts_df(spark, SCORING_CASES), scorer)) == list(
        SCORING_CASES.values()
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(words, max_size=15).map(" ".join), min_size=50))
def test_scores_match_exact_reference_implementation(spark, scorer, texts):
    actual = [
        row[:2] for row in collect_scores(enrich(make_texts_df(spark, texts), scorer))
    ]
    assert actual == [plain.scores(text, LEXICON_ROWS) for text in texts]


def test_label_thresholds_are_configurable(spark, lexicon):
    custom_scorer = LexiconScorer(lexicon, lower=-0.05, upper=0.6)
    scored = enrich(make_texts_df(spark, ["meh", "good", "lovely"]), custom_scorer)
    assert collect_in_id_order(scored, "label") == ["negative", "neutral", "positive"]


def test_extra_columns_pass_through_without_name_collisions(spark, scorer):
    extra_columns = ["entries", "entry", "hits", "sums", "token", "total", "i"]
    posts = make_texts_df(spark, ["not good"]).selectExpr(
        "text", *(f"7 AS {name}" for name in extra_columns)
    )
    assert rows(enrich(posts, scorer), "polarity", *extra_columns) == [
        (-0.3, *[7] * len(extra_columns))
    ]


def test_duplicate_lexicon_word_is_rejected(lexicon):
    with pytest.raises(ValueError, match="only once.*good"):
        LexiconScorer(lexicon.union(lexicon.filter("word = 'good'")))


@pytest.mark.parametrize("limit", [0, 2**20])
def test_lexicon_over_inline_limit_falls_back_to_join(
    spark, odd_dir, lexicon, monkeypatch, limit
):
    monkeypatch.setattr("moodwire.operators.lookup.MAX_BROADCAST_BYTES", limit)
    join_scorer = LexiconScorer(lexicon, max_inline_words=3)
    scored = enrich(Inputs(spark, odd_dir).table("raw_posts"), join_scorer)
    expected = run_sql(odd_dir, scoring_sql.POST_SCORES)
    assert_same_table(scored.select("id", "text", *SCORE_COLUMNS), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (scoring.sql_score_tweets, scoring_sql.TWEET_SCORES),
        (scoring.custom_scorer_enrich, scoring_sql.TERM_BALANCE_SCORES),
        (streams.stream_arrival_summary, streams_sql.ARRIVAL_SUMMARY),
    ],
    ids=["sql", "python", "stream"],
)
def test_large_lexicon_works_in_sql_python_and_streaming(spark, tmp_path, query, sql):
    tables = make_edge_case_tables()
    filler = [
        (f"filler{n}", "term", Decimal("0.5"), Decimal("0.5"), None)
        for n in range(60_000)
    ]
    data_dir = write_tables(
        tmp_path, tables | {"lexicon": [*filler, *tables["lexicon"]]}
    )
    assert_same_table(query(spark.newSession(), data_dir), run_sql(data_dir, sql))


def test_rules_over_inline_limit_fall_back_to_join(spark, odd_dir):
    rules = TrackRules(
        create_small_df(spark, RULE_ROWS, TRACK_RULE_SCHEMA), max_inline_words=1
    )
    matches = rules.matched_keywords(
        with_tokens(Inputs(spark, odd_dir).table("tweets"))
    )
    assert_same_table(matches, run_sql(odd_dir, intake_sql.RULE_MATCHES))


def test_candidates_over_broadcast_limit_fall_back_to_shuffle_join(
    spark, odd_dir, scorer
):
    posts = with_tokens(archive_texts(Inputs(spark, odd_dir)))
    proposed_terms = expand_lexicon(posts, scorer, max_broadcast_bytes=0)
    assert_same_table(
        proposed_terms, run_sql(odd_dir, scoring_sql.PROPAGATED_POLARITIES)
    )


def test_keywords_match_whole_tokens(spark):
    texts = [
        "#Python",
        "big-data",
        "database",
        "data's",
        "@kafka www.data.example",
        None,
    ]
    assert (
        collect_in_id_order(filter_by_keywords(make_texts_df(spark, texts)), "text")
        == texts[:2]
    )
    assert filter_by_keywords(make_texts_df(spark, texts), " ,").isEmpty()


def test_sql_functions_match_scorer_in_batch_and_streaming(spark, scorer, tmp_path):
    register_functions(spark, scorer)
    statement = """
        SELECT id, clean_text(text) AS clean_text, tokenize(text) AS tokens,
               sentiment(text).polarity, sentiment(text).subjectivity,
               sentiment_label(sentiment(text).polarity)
        FROM {posts}
        WHERE sentiment(text).subjectivity >= 0
    """
    posts = make_texts_df(spark, SCORING_CASES)
    expected = rows(enrich(posts, scorer), "id", "clean_text", "tokens", *SCORE_COLUMNS)
    assert rows(spark.sql(statement, posts=posts)) == expected

    posts.write.parquet(str(tmp_path / "posts"))
    stream = spark.readStream.schema(posts.schema).parquet(str(tmp_path / "posts"))
    batches = []
    scored = spark.sql(statement, posts=stream)
    checkpoint = str(tmp_path / "checkpoint")
    StreamJob(
        scored, lambda batch, _: batches.append(rows(batch)), checkpoint, DRAIN
    ).wait()
    assert batches == [expected]


def test_python_scorer_rounds_scores_and_captures_errors_per_row(spark):
    stub_scores = {
        "half": (-3 / 160, 1 / 32),
        "edge": (0.10004, 1),
        "wild": (2, 0),
        "odd": (None, 0),
    }
    scored = enrich(
        make_texts_df(spark, ["Half!", "edge", "wild", "odd", "unknown", "!", None]),
        make_python_scorer(lambda text: stub_scores[text]),
    )
    assert collect_scores(scored)[:2] == [
        (-0.0188, 0.0313, "neutral"),
        (0.1, 1.0, "neutral"),
    ]
    assert collect_scores(scored)[2:] == [(0.0, 0.0, "neutral")] * 5
    assert collect_in_id_order(scored, "scorer_failed") == [
        False,
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert collect_in_id_order(scored, "scorer_error")[4] == "KeyError('unknown')"
