"""Publishing posts to the topic."""

import logging
import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import (
    force_evaluation,
    observe_row_count,
    with_column_evaluated_once,
)
from moodwire.functions.wire import encode_post
from moodwire.schemas import POST_SCHEMA
from moodwire.sources.batch_tables import AppendTable
from moodwire.sources.topics import Topic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Publish metrics. ``failed`` counts messages skipped for exceeding the broker's size limit."""

    sent: int
    failed: int
    seconds: float

    @property
    def messages_per_second(self) -> float:
        return self.sent / self.seconds if self.seconds else 0.0

    def __str__(self) -> str:
        return f"{self.sent} sent, {self.failed} failed, {self.messages_per_second:.0f} per second"


def unsent_posts(spark: SparkSession, path: str | None = None) -> AppendTable:
    """Return the table of posts too large to send, by default in Spark's warehouse directory."""
    path = path or f"{spark.conf.get('spark.sql.warehouse.dir')}/moodwire_unsent_posts"
    return AppendTable(spark, path, f"{POST_SCHEMA}, payload_bytes int")


def publish(
    posts_df: DataFrame,
    topic: Topic,
    batch: str | None = None,
    unsent_path: str | None = None,
) -> PublishReport:
    """Publish each row as a JSON message with no key. Rows are not validated.

    A message counts as sent once the write succeeds; any broker error fails the job.
    A folder-backed topic preserves ``received_at`` if present, and is idempotent per batch name.
    Posts that exceed the topic's size limit are saved in full to ``unsent_posts``.
    """
    start_time = time.monotonic()
    batch = batch or f"table-{uuid4().hex}"
    if "received_at" not in posts_df.columns:
        posts_df = posts_df.withColumn("received_at", F.current_timestamp())
    encoded_df = with_column_evaluated_once(
        posts_df, "payload", encode_post().cast("binary")
    )
    records_df, get_total = observe_row_count(
        encoded_df.select("received_at", "payload")
    )
    if topic.max_payload_bytes is not None:
        records_df = records_df.filter(
            F.octet_length("payload") <= topic.max_payload_bytes
        )
    records_df, get_sent = observe_row_count(records_df)
    if topic.holds(batch):
        force_evaluation(records_df)
    else:
        topic.send(records_df, batch)
    report = PublishReport(
        get_sent(), get_total() - get_sent(), time.monotonic() - start_time
    )
    logger.info("Batch %s: %s", batch, report)
    if report.failed:
        unsent = unsent_posts(posts_df.sparkSession, unsent_path)
        sized_df = encoded_df.withColumn("payload_bytes", F.octet_length("payload"))
        unsent.append(
            batch, sized_df.filter(F.col("payload_bytes") > topic.max_payload_bytes)
        )
        logger.error(
            "%d posts were too large; they are in %s", report.failed, unsent.folder.path
        )
    return report
