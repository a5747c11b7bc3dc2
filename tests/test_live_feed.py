"""Test tweet capture and the feed monitors across crashes and restarts."""

import json
import logging
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from moodwire.frames import create_small_df
from moodwire.operators.intake import parse_payloads
from moodwire.operators.tracking import TrackRules
from moodwire.plans import streams
from moodwire.schemas import TRACK_RULE_SCHEMA, TWEET_SCHEMA
from moodwire.sources.batch_tables import StateStore
from moodwire.sources.replay import Replay
from moodwire.sources.topics import FolderTopic, with_sequence_number
from moodwire.streaming.capture import run_live, start_capture, tweet_feed
from moodwire.streaming.closed_windows import ClosedWindows
from moodwire.streaming.hashtags import FrequentHashtags
from moodwire.streaming.runner import DRAIN, StreamJob
from moodwire.streaming.summaries import ArrivalSummary, SlidingRuleSummary
from tests.helpers import rows, utc

FAST_TRIGGER = timedelta(milliseconds=100)


def at(time_of_day):
    return time_of_day and utc(f"2024-03-01 {time_of_day}")


class FakeFeed(Replay):
    def __init__(self, spark):
        super().__init__(spark, TWEET_SCHEMA, ["received_at"])
        self.spark = spark

    def deliver(self, *tweets):
        """Add one micro-batch of (id, text, event time, arrival time) tuples."""
        batch = [
            (n, text, "7", at(event_time), at(arrival_time))
            for n, text, event_time, arrival_time in tweets
        ]
        self.add(create_small_df(self.spark, batch, TWEET_SCHEMA), batches=1)


@pytest.fixture
def feed(spark):
    return FakeFeed(spark)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that fails a job after it processes a batch, before the checkpoint commit."""
    original_on_batch = StreamJob._on_batch

    def process_then_fail(job, batch, batch_id):
        original_on_batch(job, batch, batch_id)
        raise OSError("made to fail")

    def run(start_job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made"
        ):
            patch.setattr(StreamJob, "_on_batch", process_then_fail)
            start_job().wait()

    return run


def read_published(topic):
    return rows(with_sequence_number(parse_payloads(topic.read())), "place", "id")


def test_capture_cap_is_enforced_across_crashes_and_stops_job(
    feed, topic, checkpoint, monkeypatch
):
    def start_job():
        return start_capture(
            feed.stream(), topic, checkpoint, "data", cap=3, trigger=FAST_TRIGGER
        )

    feed.deliver(
        (2, "data", None, "10:01"), (1, "no", None, "10:00"), (9, "data", None, "10:00")
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(StateStore, "save")
        start_job().wait()
    feed.deliver((2, "data", None, "10:02"), (3, "data", None, "10:02"))
    start_job().wait()
    assert read_published(topic) == [(1, 9), (2, 2), (3, 2)]
    feed.deliver((4, "data", None, "10:03"))
    start_job().wait()
    assert read_published(topic) == [(1, 9), (2, 2), (3, 2)]


def test_large_capture_cap_is_applied_across_multiple_tasks(
    spark, feed, topic, checkpoint, monkeypatch
):
    monkeypatch.setattr("moodwire.frames.ONE_TASK_ROWS", 100)
    feed.deliver(*((n // 2, "data", None, "10:00") for n in reversed(range(6000))))
    start_capture(
        feed.stream(), topic, checkpoint, "data", cap=5001, trigger=DRAIN
    ).wait()
    assert read_published(topic) == [(n + 1, n // 2) for n in range(5001)]
    assert topic.read().select("partition_id").distinct().count() > 1


def test_arrival_summary_counts_out_of_order_records(
    spark, feed, tmp_path, checkpoint, scorer
):
    summary = ArrivalSummary(spark, str(tmp_path / "out"))
    for tweet_id, arrival_time in enumerate(["10:00", "15:00", "16:00", "10:30"]):
        feed.deliver((tweet_id, "good", None, arrival_time))
    summary.start(feed.stream(), checkpoint, scorer, DRAIN).wait()
    totals = rows(summary.read(), "window_start", "total")
    assert totals == [(at("10:00"), 2), (at("15:00"), 1), (at("16:00"), 1)]


def test_live_mode_stores_all_captured_tweets(
    spark, tmp_path, topic, warehouse, scorer
):
    (tmp_path / "feed").mkdir()
    tweets = [
        {"id": n, "text": "good #Python", "received_at": f"2024-03-01T10:00:0{n}Z"}
        for n in range(3)
    ]
    (tmp_path / "feed" / "tweets.json").write_text("\n".join(map(json.dumps, tweets)))
    stream = tweet_feed(spark, str(tmp_path / "feed"), "json")
    run_live(
        stream,
        topic,
        warehouse,
        str(tmp_path / "checkpoints"),
        scorer,
        cap=2,
        trigger=FAST_TRIGGER,
    )
    stored = rows(warehouse.posts.read(), "id", "username", "posted_at", "label")
    assert stored == [(n, "unknown", at(f"10:00:0{n}"), "positive") for n in range(2)]
    assert spark.streams.active == []


def test_stop_waits_while_first_batch_is_being_planned(checkpoint):
    stream = Mock()
    status = {"isTriggerActive": True}
    interrupted = []
    query = Mock(isActive=True, lastProgress=None, status=status)
    query.awaitTermination = lambda _: status.update(isTriggerActive=False)
    query.stop = lambda: interrupted.append(status["isTriggerActive"])
    stream.writeStream.foreachBatch().start.return_value = query
    StreamJob(stream, Mock(), checkpoint).stop()
    assert interrupted == [False]


def test_recorded_feed_is_ingested_in_multiple_batches(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "moodwire"):
        streams.live_feed_to_summary(spark, odd_dir, batches=3)
    assert caplog.text.count("posts added") == 3


def test_windows_close_by_arrival_time_and_exclude_late_records(
    spark, feed, tmp_path, checkpoint, scorer, crash_after_writing
):
    windows = ClosedWindows(spark, str(tmp_path / "out"))

    def start_job():
        return windows.start(feed.stream(), checkpoint, scorer, DRAIN)

    feed.deliver((1, "good", "10:30", "10:31"), (2, "bad", "18:00", "10:32"))
    crash_after_writing(start_job)
    assert rows(windows.read()) == []
    feed.deliver((3, "quick", "10:59", "11:09:59.999"), (4, "lovely", "10:59", "11:10"))
    start_job().wait()
    feed.deliver((5, "lovely", "10:00", "11:00"))
    crash_after_writing(start_job)
    start_job().wait()
    assert rows(windows.read()) == [(at("10:00"), "positive", 2, 0.425)]
    assert rows(windows.late.read(), "id") == [(4,), (5,)]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (ArrivalSummary, [(at("10:00"), "positive", 2, 0.425)]),
        (FrequentHashtags, [("positive", "app", 2, 2)]),
        (
            SlidingRuleSummary,
            [(1, at("08:30"), 1, 0, 0.6)]
            + [(1, at(start), 2, 0, 0.425) for start in ("08:45", "09:00", "09:15")]
            + [(1, at("09:30"), 1, 0, 0.25)],
        ),
    ],
)
def test_monitor_is_idempotent_on_batch_replay(
    spark, feed, tmp_path, checkpoint, scorer, crash_after_writing, kind, expected
):
    rules = [TrackRules(create_small_df(spark, [(1, "app")], TRACK_RULE_SCHEMA))]
    monitor = kind(
        spark, str(tmp_path / "out"), *(rules if kind is SlidingRuleSummary else [])
    )

    def start_job():
        return monitor.start(feed.stream(), checkpoint, scorer, DRAIN)

    feed.deliver((1, "good #app", "09:15", "10:00"))
    crash_after_writing(start_job)
    feed.deliver((2, "quick #app", "09:44:59", "10:30"))
    start_job().wait()
    assert rows(monitor.read()) == expected
