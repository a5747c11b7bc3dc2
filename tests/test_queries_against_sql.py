"""Every query whose result SQL can state, against DuckDB."""

from functools import partial

import pytest

from moodwire.frames import run_concurrently
from moodwire.plans import (
    evaluation,
    evaluation_sql,
    intake,
    intake_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_table, run_sql

QUERIES = [
    (reports.post_summary, reports_sql.LABEL_SUMMARY),
    (reports.adhoc_sql_report, reports_sql.TABLE_AND_VIEW_TOTALS),
    (reports.preview_posts, reports_sql.PREVIEW),
    (reports.hourly_summary, reports_sql.HOURLY_SUMMARY),
    (reports.daily_trend, reports_sql.DAILY_TREND),
    (reports.negative_spike_hours, reports_sql.NEGATIVE_SPIKES),
    (reports.rule_daily_sentiment, reports_sql.RULE_DAILY_SENTIMENT),
    (reports.author_sentiment, reports_sql.AUTHOR_PROFILES),
    (reports.hashtag_sentiment, reports_sql.HASHTAG_SENTIMENT),
    (reports.mention_sentiment, reports_sql.MENTION_SENTIMENT),
    (reports.engagement_by_label, reports_sql.ENGAGEMENT),
    (reports.top_posts_per_day, reports_sql.MOST_LIKED_POSTS),
    (reports.top_words_per_label, reports_sql.TYPICAL_WORDS),
    (scoring.clean_post_text, scoring_sql.CLEANED_TEXTS),
    (scoring.tokenize_posts, scoring_sql.TOKENS),
    (scoring.score_sentiment, scoring_sql.POST_SCORES),
    (scoring.sql_score_tweets, scoring_sql.TWEET_SCORES),
    (scoring.custom_scorer_enrich, scoring_sql.TERM_BALANCE_SCORES),
    (scoring.term_contributions, scoring_sql.TERM_CONTRIBUTIONS),
    (scoring.lexicon_gaps, scoring_sql.LEXICON_GAPS),
    (scoring.expand_lexicon, scoring_sql.PROPAGATED_POLARITIES),
    (scoring.lexicon_swap_shift, scoring_sql.LEXICON_SHIFT),
    (intake.parse_messages, intake_sql.PARSED_MESSAGES),
    (intake.parse_post_times, intake_sql.POST_TIMES),
    (intake.quarantine_messages, intake_sql.QUARANTINED_MESSAGES),
    (intake.reject_invalid_posts, intake_sql.REJECTED_POSTS),
    (intake.normalize_tweets, intake_sql.NORMALIZED_TWEETS),
    (intake.match_track_rules, intake_sql.RULE_MATCHES),
    (intake.repeated_post_ids, intake_sql.DUPLICATE_IDS),
    (intake.topic_offset_audit, intake_sql.OFFSET_GAPS),
    (intake.arrival_delay_report, intake_sql.ARRIVAL_DELAYS),
    (evaluation.validate_accuracy, evaluation_sql.ACCURACY),
    (evaluation.sample_accuracy, evaluation_sql.SAMPLE_ACCURACY),
    (evaluation.misclassified_posts, evaluation_sql.MISCLASSIFIED),
    (evaluation.first_misclassifications, evaluation_sql.FIRST_MISCLASSIFIED),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.class_metrics, evaluation_sql.CLASS_METRICS),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_ACCURACIES),
    (evaluation.labelled_jsonl_roundtrip, evaluation_sql.LABELLED_POSTS),
    (streams.stream_ingest_posts, streams_sql.INGESTED_POSTS),
    (streams.stream_ingest_restart, streams_sql.POSTS_BY_RUN),
    (streams.stream_database_ingest, streams_sql.INGESTED_WITH_TOKENS),
    (streams.recover_quarantined_posts, streams_sql.RECOVERY_RECONCILIATION),
    (streams.stream_load_counters, streams_sql.DAILY_LEDGER),
    (streams.stream_running_summary, streams_sql.RUNNING_SUMMARY),
    (streams.stream_hourly_summary, streams_sql.HOURLY_SUMMARY),
    (streams.stream_negative_alerts, streams_sql.NEGATIVE_ALERTS),
    (streams.compact_posts_table, streams_sql.INGESTED_POSTS),
    (streams.stream_capture_tweets, streams_sql.CAPTURED_POSTS),
    (streams.stream_capped_capture, streams_sql.FIRST_CAPTURED_POSTS),
    (streams.live_feed_to_summary, streams_sql.LIVE_SUMMARY),
    (streams.stream_sliding_rule_sentiment, streams_sql.SLIDING_RULE_WINDOWS),
    (streams.stream_closed_windows, streams_sql.CLOSED_WINDOWS),
    (streams.stream_arrival_summary, streams_sql.ARRIVAL_SUMMARY),
]


@pytest.fixture(scope="module")
def sessions(spark, small_dir, odd_dir, empty_dir):
    """A session for each data folder, so that their temporary views stay apart."""
    return {
        data_dir: spark.newSession() for data_dir in (small_dir, odd_dir, empty_dir)
    }


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_supplied_odd_and_empty_tables(spark, sessions, odd_dir, query, sql):
    def compare(data_dir):
        expected = run_sql(data_dir, sql)
        assert (
            expected.num_rows or data_dir != odd_dir
        ), "the odd rows must exercise every query"
        try:
            assert_same_table(query(sessions[data_dir], data_dir), expected)
        except Exception as error:
            error.add_note(f"with the tables in {data_dir}")
            raise

    run_concurrently(spark, [partial(compare, data_dir) for data_dir in sessions])


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_capped_capture,
        evaluation.sample_accuracy,
        reports.negative_spike_hours,
    ],
    ids=lambda query: query.__name__,
)
def test_tables_large_enough_to_reach_the_limits(spark, medium_dir, query):
    assert_same_table(
        query(spark, medium_dir), run_sql(medium_dir, dict(QUERIES)[query])
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_streams_end_the_same_however_they_are_cut(spark, odd_dir, batches):
    def compare(query):
        expected = run_sql(odd_dir, dict(QUERIES)[query])
        assert_same_table(query(spark, odd_dir, batches=batches), expected)

    stateful = [
        streams.stream_negative_alerts,
        streams.stream_hourly_summary,
        streams.live_feed_to_summary,
        streams.stream_capped_capture,
        streams.stream_closed_windows,
        streams.stream_sliding_rule_sentiment,
        streams.stream_arrival_summary,
    ]
    run_concurrently(spark, [partial(compare, query) for query in stateful])
