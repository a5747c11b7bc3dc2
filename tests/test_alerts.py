"""Tests for alerts in low- and high-volume hours. All posts are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from moodwire.frames import create_small_df
from moodwire.jobs.messages import StoredBatch, store_messages
from moodwire.operators.intake import validate_messages
from moodwire.operators.scoring import enrich
from moodwire.operators.tracking import TrackRules
from moodwire.schemas import MESSAGE_SCHEMA, TRACK_RULE_SCHEMA
from moodwire.sources.batch_tables import AppendTable, KeyedTable
from moodwire.streaming.alerts import NegativeAlerts
from tests.helpers import payload, rows, utc

NOON = utc("2024-03-01 12:00")
ONE = utc("2024-03-01 13:00")


@pytest.fixture(
    params=[100, 4, 0], ids=["no hour busy", "some hours busy", "all hours busy"]
)
def alerts(request, spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "moodwire.streaming.alerts.ONE_TASK_ROWS", request.param, raising=False
    )
    rules_df = create_small_df(
        spark, [(1, "app"), (2, "map"), (3, None)], TRACK_RULE_SCHEMA
    )
    return NegativeAlerts(spark, str(tmp_path), TrackRules(rules_df))


def at(offset_seconds):
    return None if offset_seconds is None else NOON + timedelta(seconds=offset_seconds)


def make_stored_batch(spark, scorer, name, events):
    post_rows = [(at(second), text) for second, text in events]
    posts_df = enrich(
        create_small_df(spark, post_rows, "received_at timestamp, text string"), scorer
    )
    max_received_at = max(
        (received_at for received_at, _ in post_rows if received_at), default=NOON
    )
    return StoredBatch(name, posts_df, int(max_received_at.timestamp() * 10**6))


def test_running_counts_read_each_post_once(spark, scorer, alerts):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_read(label):
        rows_read.add(1)
        return label

    def spy_scorer(posts_df):
        return scorer(posts_df).withColumn("label", count_read("label"))

    events = [(second, "bad app") for second in (0, 1, 2, 3, 4, 3600, 3601)]
    for name in ("a", "b"):
        alerts(make_stored_batch(spark, spy_scorer, name, events))
    assert rows_read.value == 2 * len(events)


def test_ledger_and_alerts_share_one_count_aggregation(
    spark, scorer, warehouse, monkeypatch
):
    rules = TrackRules(create_small_df(spark, [(1, "app")], TRACK_RULE_SCHEMA))
    alerts = NegativeAlerts(spark, f"{warehouse.path}/alerting", rules)
    count_calls = []
    original_count = GroupedData.count
    monkeypatch.setattr(
        GroupedData,
        "count",
        lambda grouped: count_calls.append(grouped) or original_count(grouped),
    )
    messages = [(0, n, at(n), payload(id=n, text="bad app")) for n in range(4)]
    validated_df = validate_messages(create_small_df(spark, messages, MESSAGE_SCHEMA))
    warehouse.posts.create()
    store_messages(validated_df, warehouse, scorer, "a", [alerts])
    assert len(count_calls) == 1
    assert rows(warehouse.ledger.read(), "received_date", "written") == [
        (NOON.date(), 4)
    ]
    assert rows(alerts.read()) == [(1, NOON, at(2), 3, 3)]


def test_saved_hourly_state_is_read_once_and_only_when_alert_fires(
    spark, scorer, alerts, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_last_changes = KeyedTable.last_changes

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_last_changes(table):
        changes_df = original_last_changes(table)
        return changes_df.mapInArrow(count_rows, changes_df.schema)

    monkeypatch.setattr(KeyedTable, "last_changes", spy_last_changes)
    alerts(make_stored_batch(spark, scorer, "calm", [(0, "good app")]))
    assert rows_read.value == 0
    alerts(
        make_stored_batch(
            spark, scorer, "angry", [(second, "bad app") for second in range(1, 5)]
        )
    )
    assert rows_read.value == 1
    assert rows(alerts.read()) == [(1, NOON, at(3), 4, 3)]


def test_replay_emits_alert_once_after_crash_following_state_commit(
    spark, scorer, alerts, monkeypatch
):
    def fail_append(*_):
        raise OSError("made to fail")

    batch = make_stored_batch(
        spark, scorer, "a", [(second, "bad app") for second in range(4)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(AppendTable, "append", fail_append)
        alerts(batch)
    for _ in range(2):
        alerts(batch)
        assert rows(alerts.read()) == [(1, NOON, at(2), 3, 3)]


def test_handles_ties_late_posts_and_nulls_regardless_of_hourly_volume(
    spark, scorer, alerts
):
    batches = {
        "ties": [*[(0, "bad app map")] * 3, *[(0, "good map")] * 3, (3600, "bad app")],
        "nulls": [*[(None, "bad app")] * 5, (0.25, None), (0.25, ""), (0.5, "bad map")],
        "empty": [],
        "late": [*[(0, "bad app")] * 5, (3600.25, "bad app"), (3600.5, "bad app")],
    }
    for name, events in batches.items():
        alerts(make_stored_batch(spark, scorer, name, events))
    noon_alerts = [(1, NOON, NOON, 3, 3), (2, NOON, at(0.5), 7, 4)]
    assert rows(alerts.read()) == noon_alerts
    alerts.finish()
    assert rows(alerts.read()) == sorted([*noon_alerts, (1, ONE, at(3600.5), 3, 3)])
