"""Queries that replay a recorded topic or feed through a streaming job until it is drained."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.folders import create_temp_folder
from moodwire.jobs.archive import compact
from moodwire.jobs.messages import BatchHandler, StoredBatch, daily_ledger
from moodwire.jobs.recovery import recover_posts
from moodwire.operators.generators import Pools
from moodwire.operators.intake import parse_payloads
from moodwire.operators.scoring import Scorer
from moodwire.operators.summaries import label_summary
from moodwire.operators.tracking import TrackRules
from moodwire.plans.shared import (
    REPLAY_BATCHES,
    create_database_warehouse,
    lexicon_scorer,
    create_replay,
    create_warehouse,
    replay_as_stream,
    with_token_count,
)
from moodwire.schemas import ENRICHED_COLUMNS, POST_COLUMNS
from moodwire.sources.inputs import Inputs
from moodwire.sources.topics import FolderTopic, with_sequence_number
from moodwire.sources.warehouse import Warehouse
from moodwire.streaming.alerts import NegativeAlerts
from moodwire.streaming.capture import DEFAULT_CAP, NO_CAP, run_live, start_capture
from moodwire.streaming.closed_windows import ClosedWindows
from moodwire.streaming.hashtags import FrequentHashtags
from moodwire.streaming.ingest import start_ingest
from moodwire.streaming.rehearsal import reconcile_summary, run_load_test
from moodwire.streaming.runner import DRAIN, StreamJob, failed_with
from moodwire.streaming.summaries import (
    ArrivalSummary,
    RunningSummary,
    SlidingRuleSummary,
    WindowSummary,
)
from moodwire.streaming.throughput import throughput_report


class DrillCrash(Exception):
    """Raised deliberately to test crash recovery."""


def ingest_topic(
    inputs: Inputs,
    warehouse: Warehouse,
    batches: int,
    scorer: Scorer | None = None,
    followers: Sequence[BatchHandler] = (),
) -> StreamJob:
    """Run the ingest job over the entire recorded topic, using the lexicon scorer by default."""
    messages = replay_as_stream(inputs, "post_messages", batches)
    checkpoint = f"{warehouse.path}/checkpoint"
    scorer = scorer or lexicon_scorer(inputs)
    job = start_ingest(messages, warehouse, checkpoint, scorer, DRAIN, followers)
    job.wait()
    return job


def stream_ingest_posts(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Ingest the topic and return the posts table, keeping the first valid message per id."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    ingest_topic(inputs, warehouse, batches)
    return with_token_count(warehouse.posts.read())


def stream_database_ingest(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Ingest into a pre-created database table and return its posts with comma-separated tokens."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_database_warehouse(inputs)
    warehouse.posts.create()
    ingest_topic(inputs, warehouse, batches)
    stored_posts = warehouse.posts.read().select(*ENRICHED_COLUMNS)
    return stored_posts.withColumn("tokens", F.array_join("tokens", ","))


def recover_quarantined_posts(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Ingest the topic, repair quarantined messages and report the outcome of each."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    scorer = lexicon_scorer(inputs)
    ingest_topic(inputs, warehouse, batches, scorer)
    return recover_posts(warehouse.quarantine.read(), warehouse.posts, scorer)


def load_test_to_summary(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    base_time: datetime = datetime(2024, 3, 11, tzinfo=timezone.utc),
) -> DataFrame:
    """Publish and ingest as many posts as ``labelled_posts`` has, then reconcile the summary."""
    inputs = Inputs(spark, data_dir)
    labelled = inputs.table("labelled_posts")
    warehouse = create_warehouse(inputs)
    topic = _rate_limited_topic(spark, warehouse, spark.sparkContext.defaultParallelism)
    checkpoint = f"{warehouse.path}/checkpoint"
    scorer = lexicon_scorer(inputs)
    pools = Pools.from_labelled(labelled)
    run_load_test(
        spark,
        topic,
        warehouse,
        checkpoint,
        scorer,
        labelled.count(),
        seed,
        pools,
        base_time,
    )
    return reconcile_summary(topic, warehouse)


def compact_posts_table(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Ingest the topic, compact the small per-batch files and return the posts table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    ingest_topic(inputs, warehouse, batches)
    compact(warehouse.posts)
    return with_token_count(warehouse.posts.read())


def stream_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 2, 26, tzinfo=timezone.utc),
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Test recovery by crashing the ingest job between a write and its checkpoint, then resuming.

    The first run reads the messages received before ``cutoff`` and fails after writing its last
    batch. The second reprocesses that batch and continues with the rest. The third has no new data.
    ``run_number`` is derived from each row's ingestion time, which exposes duplicate writes.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    scorer = lexicon_scorer(inputs)
    min_batches = max(1, inputs.cacheable_parts("post_messages"))
    batches = max(batches, min_batches)
    messages = inputs.table("post_messages")
    replay = create_replay(inputs, "post_messages", batches)

    def run_ingest(*followers: BatchHandler) -> datetime:
        started_at = datetime.now(timezone.utc)
        checkpoint = f"{warehouse.path}/checkpoint"
        start_ingest(
            replay.stream(), warehouse, checkpoint, scorer, DRAIN, followers
        ).wait()
        return started_at

    first_run_batches = replay.add(
        messages.filter(F.col("received_at") < cutoff), batches
    )
    batch_counter = count(1)

    def fail_after_last_batch(batch: StoredBatch) -> None:
        if next(batch_counter) == first_run_batches:
            raise DrillCrash(f"crashing on purpose after writing batch {batch.name}")

    try:
        run_ingest(fail_after_last_batch)
    except StreamingQueryException as error:
        if not failed_with(error, DrillCrash):
            raise
    replay.add(messages.filter(F.col("received_at") >= cutoff), min_batches)
    restart_times = [run_ingest(), run_ingest()]
    run_number = 1 + sum(
        (F.col("ingested_at") >= ts).cast("int") for ts in restart_times
    )
    return warehouse.posts.read().select(
        "id",
        "partition_id",
        "msg_offset",
        "polarity",
        "label",
        run_number.alias("run_number"),
    )


def stream_load_counters(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return daily ingest counts of messages read, posts written, duplicates and rejects."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    ingest_topic(inputs, warehouse, batches)
    return daily_ledger(warehouse)


def stream_throughput_report(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Report each ingest batch's duration, rate and backlog against the five-second trigger."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    job = ingest_topic(inputs, warehouse, batches)
    return throughput_report(job, warehouse, inputs.table("post_messages"))


def stream_running_summary(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return the per-label summary that the ingest job updates with each micro-batch."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    summary = RunningSummary(spark, f"{warehouse.path}/summary")
    ingest_topic(inputs, warehouse, batches, followers=[summary])
    return summary.read()


def stream_hourly_summary(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Aggregate hourly sentiment during ingest, updating past windows with late-arriving posts."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    summary = WindowSummary(spark, f"{warehouse.path}/hourly")
    ingest_topic(inputs, warehouse, batches, followers=[summary])
    return summary.read()


def stream_negative_alerts(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return alerts raised when a tracking rule's posts become mostly negative within an hour."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    rules = TrackRules(inputs.table("track_rules"))
    alerts = NegativeAlerts(spark, f"{warehouse.path}/alerting", rules)
    ingest_topic(inputs, warehouse, batches, followers=[alerts])
    return alerts.read()


def stream_capture_tweets(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Run the capture job on the feed and return the published posts, decoded from the topic."""
    return _run_capture(Inputs(spark, data_dir), NO_CAP, batches).select(*POST_COLUMNS)


def stream_capped_capture(
    spark: SparkSession,
    data_dir: str,
    cap: int = DEFAULT_CAP,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Capture up to ``cap`` posts and return each with its topic sequence number as ``place``."""
    published_posts = _run_capture(Inputs(spark, data_dir), cap, batches)
    return with_sequence_number(published_posts).select("place", *POST_COLUMNS)


def live_feed_to_summary(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Run live mode end to end: capture, publish, ingest, and summarise the posts table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    tweets = replay_as_stream(inputs, "tweets", batches)
    files_per_batch = inputs.tasks(
        "tweets", max(batches, inputs.cacheable_parts("tweets"))
    )
    topic = _rate_limited_topic(spark, warehouse, files_per_batch)
    checkpoint = f"{warehouse.path}/checkpoint"
    run_live(
        tweets, topic, warehouse, checkpoint, lexicon_scorer(inputs), trigger=DRAIN
    )
    return label_summary(warehouse.posts.read())


def stream_sliding_rule_sentiment(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Aggregate feed sentiment per tracking rule over one-hour windows sliding every 15 minutes."""
    inputs = Inputs(spark, data_dir)
    summary_factory = partial(
        SlidingRuleSummary, rules=TrackRules(inputs.table("track_rules"))
    )
    return _monitor_feed(inputs, summary_factory, batches)


def stream_closed_windows(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return hourly feed sentiment, finalised ten minutes after each window ends."""
    return _monitor_feed(Inputs(spark, data_dir), ClosedWindows, batches)


def stream_arrival_summary(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Aggregate feed sentiment by arrival hour, updating it with each micro-batch."""
    return _monitor_feed(Inputs(spark, data_dir), ArrivalSummary, batches)


def stream_frequent_hashtags(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Find feed hashtags that make up about 1% or more of a sentiment label's hashtag uses."""
    return _monitor_feed(Inputs(spark, data_dir), FrequentHashtags, batches)


def _rate_limited_topic(
    spark: SparkSession, warehouse: Warehouse, files_per_batch: int
) -> FolderTopic:
    read_options = {"maxFilesPerTrigger": str(files_per_batch)}
    return FolderTopic(spark, f"{warehouse.path}/topic", read_options)


def _run_capture(inputs: Inputs, cap: int, batches: int) -> DataFrame:
    folder = create_temp_folder(inputs.spark, "capture")
    topic = FolderTopic(inputs.spark, f"{folder}/topic")
    tweets = replay_as_stream(inputs, "tweets", batches)
    start_capture(tweets, topic, f"{folder}/checkpoint", cap=cap, trigger=DRAIN).wait()
    return parse_payloads(topic.read())


def _monitor_feed(inputs: Inputs, monitor_factory: Callable, batches: int) -> DataFrame:
    folder = create_temp_folder(inputs.spark, "monitor")
    monitor = monitor_factory(inputs.spark, f"{folder}/table")
    tweets = replay_as_stream(inputs, "tweets", batches)
    monitor.start(tweets, f"{folder}/checkpoint", lexicon_scorer(inputs), DRAIN).wait()
    return monitor.read()
