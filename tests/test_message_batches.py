"""Test read counts and stored output for message batches. All messages are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from moodwire.frames import create_small_df
from moodwire.jobs.messages import store_backlog
from moodwire.operators.intake import MESSAGE_ORDER, validate_messages
from moodwire.schemas import MESSAGE_SCHEMA
from moodwire.sources.warehouse import LEDGER_COUNTS
from tests.helpers import payload, rows, utc

NOON = utc("2024-03-01 12:00")
NEXT_DAY = utc("2024-03-02")
EDGE_CASE_MESSAGES = [
    (0, 0, NOON, payload(id=1, text="stored before")),
    *[(0, 1, NOON, payload(id=2, text="good", timestamp="2024-02-01T08:00:00Z"))] * 2,
    (0, 2, NEXT_DAY, payload(id=2, text="later")),
    (0, 3, NEXT_DAY, payload(id=3, text="")),
    (0, 4, NEXT_DAY, payload(id=None, text="no id")),
    (0, 5, NEXT_DAY, payload(id=4, text=None)),
    (1, 0, None, payload(id=5, text="bad")),
    (1, 1, None, None),
    (1, 2, utc("0900-01-01"), payload(id=6, text="early")),
]
EDGE_CASE_LEDGER = [
    (date(900, 1, 1), 1, 1, 0, 0),
    (NOON.date(), 3, 1, 2, 0),
    (NEXT_DAY.date(), 4, 1, 1, 2),
    (None, 2, 1, 0, 1),
]


def ledger(warehouse):
    return rows(warehouse.ledger.read(), "received_date", *LEDGER_COUNTS)


def crash(*_):
    raise OSError("made to fail")


def test_backlog_is_read_once_and_batch_name_is_derived_from_offsets(
    spark, warehouse, scorer
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_read(offset):
        rows_read.add(1)
        return offset

    backlog = create_small_df(spark, EDGE_CASE_MESSAGES, MESSAGE_SCHEMA)
    store_backlog(
        backlog.withColumn("msg_offset", count_read("msg_offset")), warehouse, scorer
    )
    assert rows_read.value == len(EDGE_CASE_MESSAGES)
    [digest] = backlog.select(F.hex(F.bit_xor(F.xxhash64(*MESSAGE_ORDER)))).first()
    assert set(rows(warehouse.ledger.read(), "batch")) == {(f"backlog-10-{digest}",)}
