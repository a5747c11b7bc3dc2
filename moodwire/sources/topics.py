"""The post topic, backed by either a Kafka broker or a directory that emulates one."""

import time
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.frames import conform_to_schema
from moodwire.schemas import MESSAGE_SCHEMA
from moodwire.sources.batch_tables import AppendTable

KAFKA_SCHEME = "kafka://"
KAFKA_FORMAT = "kafka"

# Require acks from all replicas, retry up to five times, and allow only one in-flight request so
# that retries cannot reorder messages.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
}
# Start from the earliest offset, and skip offsets that the broker no longer retains.
KAFKA_CONSUMER_OPTIONS = {"startingOffsets": "earliest", "failOnDataLoss": "false"}

_KAFKA_DEFAULT_REQUEST_BYTES = 2**20
_KAFKA_RECORD_OVERHEAD_BYTES = 128
# monotonically_increasing_id stores the per-partition row number in this many low bits.
_ROW_BITS = 33
_TASK_BITS = 31


class Topic(Protocol):
    """Keyless messages, read as ``partition_id``, ``msg_offset``, ``received_at``, ``payload``."""

    max_payload_bytes: int | None

    def holds(self, batch: str) -> bool:
        """Return whether the batch is known to have been sent."""

    def send(self, records_df: DataFrame, batch: str) -> None:
        """Publish rows of ``payload`` and ``received_at``, preserving order within each task."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of messages, starting from the earliest offset."""

    def read(self) -> DataFrame:
        """Return a batch DataFrame of all messages published so far."""


class FolderTopic:
    """A ``Topic`` backed by the Parquet message files under a directory.

    Each batch is published atomically and exactly once. Each write task produces one partition, and
    partitions are numbered in send order. File modification times follow the same order, so
    readers using ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` preserve it.
    """

    max_payload_bytes = None

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._table = AppendTable(spark, path, MESSAGE_SCHEMA)
        self._options = {"recursiveFileLookup": "true", **(options or {})}
        self._batches_sent: int | None = None
        self._next_millis = 0

    def holds(self, batch: str) -> bool:
        return self._table.holds(batch)

    def send(self, records_df: DataFrame, batch: str) -> None:
        if self.holds(batch):
            return
        if self._batches_sent is None:
            self._batches_sent = len(self._table.folder.names())
        position_cols = {
            "partition_id": F.spark_partition_id() + (self._batches_sent << _TASK_BITS),
            "msg_offset": F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1),
        }
        with self._table.folder.publishing(f"batch={batch}") as staging_dir:
            conform_to_schema(
                records_df.withColumns(position_cols), MESSAGE_SCHEMA
            ).write.mode("append").parquet(staging_dir.path)
            start_millis = max(self._next_millis, time.time_ns() // 10**6)
            num_files, mtimes_updated = staging_dir.date_in_task_order(
                start_millis, step_millis=1
            )
            if not mtimes_updated and any(
                name.endswith("PerTrigger") for name in self._options
            ):
                raise OSError(
                    "batches of a limited size need a file system that can date files"
                )
        self._next_millis = start_millis + num_files
        self._batches_sent += 1

    def stream(self) -> DataFrame:
        # The directory may not exist yet if the consumer starts before the first send.
        self._table.folder.create()
        return self._load(self._spark.readStream)

    def read(self) -> DataFrame:
        return self._load(self._spark.read)

    def _load(self, reader) -> DataFrame:
        return (
            reader.schema(MESSAGE_SCHEMA)
            .options(**self._options)
            .parquet(self._table.folder.path)
        )


class KafkaTopic:
    """A ``Topic`` backed by Kafka. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Delivery is at-least-once; the ingest job deduplicates. ``options`` are passed to the connector,
    for example ``maxOffsetsPerTrigger``, ``minPartitions`` or security settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        common_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        # Increase read parallelism, since a topic has far fewer partitions than a cluster has cores.
        parallelism = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
        self._read_options = {
            "subscribe": name,
            **KAFKA_CONSUMER_OPTIONS,
            **parallelism,
            **common_options,
        }
        self._write_options = {
            "topic": name,
            **KAFKA_PRODUCER_OPTIONS,
            **common_options,
        }
        max_request_bytes = int(
            common_options.get("kafka.max.request.size", _KAFKA_DEFAULT_REQUEST_BYTES)
        )
        self.max_payload_bytes = max_request_bytes - _KAFKA_RECORD_OVERHEAD_BYTES

    def holds(self, batch: str) -> bool:
        return False

    def send(self, records_df: DataFrame, batch: str) -> None:
        values_df = records_df.select(F.col("payload").alias("value"))
        values_df.write.format(KAFKA_FORMAT).options(**self._write_options).mode(
            "append"
        ).save()

    def stream(self) -> DataFrame:
        return self._load(self._spark.readStream)

    def read(self) -> DataFrame:
        return self._load(self._spark.read)

    def _load(self, reader) -> DataFrame:
        records_df = reader.format(KAFKA_FORMAT).options(**self._read_options).load()
        return records_df.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("received_at"),
            F.col("value").alias("payload"),
        )


def with_sequence_number(messages_df: DataFrame) -> DataFrame:
    """Add ``place``, a 1-based sequence number in send order, to ``FolderTopic`` messages.

    Only the per-partition counts are sorted, which avoids a global sort of the messages.
    """
    counts_df = messages_df.groupBy("partition_id").count()
    preceding_count = F.sum("count").over(Window.orderBy("partition_id")) - F.col(
        "count"
    )
    start_offsets_df = counts_df.select(
        "partition_id", preceding_count.alias("sent_before")
    )
    sequence_number = (F.col("sent_before") + F.col("msg_offset") + 1).cast("int")
    return (
        messages_df.join(start_offsets_df, "partition_id")
        .withColumn("place", sequence_number)
        .drop("sent_before")
    )


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, else a ``FolderTopic``."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address, options)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/name, not {address}")
    return KafkaTopic(spark, servers, name, options)
