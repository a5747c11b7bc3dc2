"""Tests for the relational posts table, using an embedded Derby database."""

from dataclasses import replace

import pytest
from moodwire.jobs.messages import reconcile, store_backlog
from moodwire.plans import streams_sql
from moodwire.plans.shared import with_token_count
from moodwire.plans.streams import ingest_topic
from moodwire.schemas import MESSAGE_SCHEMA
from moodwire.sources.inputs import Inputs
from tests.helpers import assert_same_table, rows, run_sql, utc


def test_ingest_stream_writes_to_database(spark, odd_dir, warehouse):
    inputs = Inputs(spark, odd_dir)
    ingest_topic(inputs, warehouse, batches=2)
    expected = run_sql(odd_dir, streams_sql.INGESTED_POSTS)
    assert_same_table(with_token_count(warehouse.posts.read()), expected)
    assert reconcile(inputs.table("post_messages"), warehouse).first().balanced
