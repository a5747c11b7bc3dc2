"""Test the Kafka topic using a file-backed fake of Spark's Kafka connector."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from moodwire.jobs.messages import reconcile
from moodwire.jobs.publishing import publish
from moodwire.sources.topics import open_topic
from tests.helpers import rows, utc

NOON = utc("2024-03-01 12:00")


def make_fake_connector(storage_dir: Path) -> type[DataSource]:
    def read_records(start_offset=0):
        values = (storage_dir / "values").read_bytes().splitlines()
        return [(None, value, 0, offset, NOON) for offset, value in enumerate(values)][
            start_offset:
        ]

    class Writer(DataSourceWriter):
        def write(self, iterator):
            (storage_dir / "values").write_bytes(
                b"\n".join(row.value for row in iterator)
            )
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def read(self, partition):
            return iter(read_records())

    class StreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(read_records(start["next"])), {"next": len(read_records())}

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            (storage_dir / "writer").write_text(
                json.dumps({**self.options, "columns": schema.names})
            )
            return Writer()

        def reader(self, schema):
            return Reader()

        def simpleStreamReader(self, schema):
            (storage_dir / "reader").write_text(json.dumps(dict(self.options)))
            return StreamReader()

    return Connector


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    spark.dataSource.register(make_fake_connector(tmp_path))
    monkeypatch.setattr("moodwire.sources.topics.KAFKA_FORMAT", "stand_in")
    return open_topic(
        spark, "kafka://a:9092,b:9092/posts", {"maxOffsetsPerTrigger": "10"}
    )


def test_kafka_uri_requires_topic_name(spark):
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic(spark, "kafka://a:9092")
