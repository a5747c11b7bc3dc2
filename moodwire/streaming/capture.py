"""Live capture from the tweet feed to the post topic."""

import logging
import threading
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from moodwire.frames import (
    cached,
    order_and_limit,
    repartition_by_salted_range,
    compute_num_tasks,
)
from moodwire.jobs.publishing import publish
from moodwire.operators.intake import DELIVERY_ORDER, normalize_tweets
from moodwire.operators.scoring import Scorer
from moodwire.operators.tracking import DEFAULT_KEYWORDS, filter_by_keywords
from moodwire.schemas import TWEET_SCHEMA
from moodwire.sources.batch_tables import StateStore
from moodwire.sources.topics import Topic
from moodwire.sources.warehouse import Warehouse
from moodwire.streaming.ingest import start_ingest
from moodwire.streaming.runner import DEFAULT_TRIGGER, DRAIN, StreamJob

logger = logging.getLogger(__name__)

DEFAULT_CAP = 1000
NO_CAP = 0


def tweet_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream Parquet or JSON tweet records from a feed client's landing directory."""
    return spark.readStream.schema(TWEET_SCHEMA).format(file_format).load(path)


def start_capture(
    tweets: DataFrame,
    topic: Topic,
    checkpoint: str,
    keywords: str = DEFAULT_KEYWORDS,
    cap: int = DEFAULT_CAP,
    trigger: timedelta | None = DEFAULT_TRIGGER,
    stop_request: threading.Event | None = None,
) -> StreamJob:
    """Publish each delivered tweet that matches a keyword as a post, in arrival order.

    The job stops once ``cap`` posts are sent; 0 means no cap. Totals are stored with the
    checkpoint, so the cap applies across batches and restarts. The ``unsent_posts`` table is
    stored there too.
    """
    if cap < 0:
        raise ValueError(f"the cap cannot be negative: {cap}")
    totals = StateStore(tweets.sparkSession, f"{checkpoint}/totals")
    stop_request = stop_request or threading.Event()

    def stop_if_cap_reached() -> bool:
        cap_reached = cap != NO_CAP and totals.facts().get("sent", 0) >= cap
        if cap_reached:
            stop_request.set()
        return cap_reached

    def publish_batch(batch_df: DataFrame, batch: str) -> None:
        if stop_if_cap_reached() or totals.last_batch() == batch:
            return
        prev_totals = {"sent": 0, "failed": 0} | totals.facts()
        with cached(batch_df):
            remaining = None if cap == NO_CAP else cap - prev_totals["sent"]
            limited_df = _limit_by_arrival(batch_df, remaining)
            report = publish(limited_df, topic, batch, f"{checkpoint}/unsent_posts")
        sent = prev_totals["sent"] + report.sent
        failed = prev_totals["failed"] + report.failed
        totals.save(batch, sent=sent, failed=failed)
        logger.info("Captured so far: %d tweets sent, %d failed", sent, failed)
        stop_if_cap_reached()

    stop_if_cap_reached()
    matched_posts = normalize_tweets(filter_by_keywords(tweets, keywords))
    return StreamJob(
        matched_posts,
        publish_batch,
        f"{checkpoint}/stream",
        trigger,
        stop_request=stop_request,
    )


def run_live(
    tweets: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    checkpoint: str,
    scorer: Scorer,
    keywords: str = DEFAULT_KEYWORDS,
    cap: int = NO_CAP,
    trigger: timedelta | None = DEFAULT_TRIGGER,
    stop_request: threading.Event | None = None,
) -> None:
    """Run the capture and ingest jobs with separate checkpoints, connected by the topic.

    Blocks until capture is drained, capped or stopped and everything it sent has been stored.
    """

    def start_ingest_job(interval: timedelta | None) -> StreamJob:
        return start_ingest(
            topic.stream(), warehouse, f"{checkpoint}/ingest", scorer, interval
        )

    capture_job = start_capture(
        tweets, topic, f"{checkpoint}/capture", keywords, cap, trigger, stop_request
    )
    capture_job.wait(alongside=None if trigger is DRAIN else start_ingest_job(trigger))
    start_ingest_job(DRAIN).wait()


def _limit_by_arrival(posts: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` posts (all if None), globally sorted by arrival."""
    count = posts.count()
    if limit is not None and count > limit:
        posts = order_and_limit(posts, DELIVERY_ORDER, limit)
        count = limit
    num_tasks = compute_num_tasks(posts.sparkSession, count)
    return repartition_by_salted_range(
        posts, DELIVERY_ORDER, num_tasks
    ).sortWithinPartitions(*DELIVERY_ORDER)
