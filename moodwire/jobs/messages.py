"""Ingestion of a batch of topic messages, used by the ingest stream for every micro-batch."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import (
    MAX_COUNTED_DAYS,
    cached,
    observe_daily_counts,
    run_concurrently,
    create_small_df,
)
from moodwire.functions.times import utc_date, window_start
from moodwire.jobs.storing import (
    ARCHIVE_BATCH_PREFIX,
    RECOVERY_BATCH,
    LoadCounts,
    Offer,
    deduplicate_against_store,
    repartition_for_write,
)
from moodwire.operators.intake import (
    MESSAGE_ORDER,
    filter_valid,
    validate_messages,
    rejected,
)
from moodwire.operators.scoring import Scorer, enrich
from moodwire.operators.summaries import sum_aggregates
from moodwire.sources.posts_table import PostsTable
from moodwire.sources.warehouse import LEDGER_SCHEMA, LEDGER_COUNTS, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredBatch:
    """The enriched posts written by a batch, with their message offsets and arrival times."""

    name: str
    posts: DataFrame
    last_arrival_micros: int

    @cached_property
    def posts_by_hour(self) -> dict[int | None, int]:
        """Post counts per arrival hour, keyed by the start of the hour in epoch microseconds."""
        hour = F.unix_micros(window_start("received_at"))
        return dict(self.posts.groupBy(hour).count().collect())


BatchHandler = Callable[[StoredBatch], None]
"""Callback that syncs a downstream table with the posts. Replayed batches are redelivered as is.

Its optional ``finish`` method is called whenever the topic has been drained.
"""


def store_messages(
    checked: DataFrame,
    warehouse: Warehouse,
    scorer: Scorer,
    batch: str,
    handlers: Sequence[BatchHandler] = (),
    cacheable: bool = True,
) -> LoadCounts:
    """Store the first valid message per new id, quarantine invalid messages, and return counts.

    ``checked`` is the output of ``validate_messages``. It is read several times, so materialize it
    first if it is too large to be ``cacheable``. Only new posts are scored, and only once.
    An empty batch writes nothing. The call is idempotent: retrying a batch completes any unfinished
    writes without creating duplicates.
    """
    spark = checked.sparkSession
    store = warehouse.posts
    maybe_cache = cached if cacheable else nullcontext

    def store_posts() -> tuple[int, Counter]:
        valid_df = filter_valid(checked).drop("payload")
        deduped_df = deduplicate_against_store(
            valid_df, MESSAGE_ORDER, stats, store, batch
        )
        has_single_consumer = isinstance(store, PostsTable) and not handlers
        if has_single_consumer and 0 < len(stats.valid_by_day) <= MAX_COUNTED_DAYS:
            return score_while_writing(deduped_df)
        return score_and_persist(deduped_df)

    def score_while_writing(df: DataFrame) -> tuple[int, Counter]:
        # Cache before range partitioning, whose sampling would otherwise rerun the deduplication.
        with maybe_cache(df):
            scored_df = enrich(repartition_for_write(df, stats), scorer)
            days = list(stats.valid_by_day)
            posts_df, get_counts = observe_daily_counts(
                scored_df, utc_date("received_at"), days
            )
            ids_df = df.filter("is_new") if cacheable else None
            return store.append(posts_df.filter("is_new"), batch, ids_df), get_counts()

    def score_and_persist(df: DataFrame) -> tuple[int, Counter]:
        scored_df = enrich(repartition_for_write(df, stats), scorer)
        with maybe_cache(
            scored_df if cacheable else materialize(scored_df)
        ) as posts_df:
            stored_batch = StoredBatch(batch, posts_df, stats.last_arrival_micros)
            written_by_day = _rollup_by_day(stored_batch.posts_by_hour)
            new_df = posts_df.filter("is_new")
            added = store.append(new_df, batch, ids=new_df) if written_by_day else 0
            run_concurrently(
                spark, [partial(handler, stored_batch) for handler in handlers]
            )
        return added, written_by_day

    with maybe_cache(checked) as checked:
        stats = Offer.of(checked, arrival=F.col("received_at"))
        if not stats.valid and not stats.rejected:
            return stats.counts(added=0)
        quarantine_jobs = (
            [partial(quarantine, checked, warehouse, batch)] if stats.rejected else []
        )
        added, written_by_day = run_concurrently(
            spark, [store_posts, *quarantine_jobs]
        )[0]
    ledger_df = create_small_df(
        spark, _build_ledger_rows(stats, written_by_day), LEDGER_SCHEMA
    )
    warehouse.ledger.append(batch, ledger_df.coalesce(1))
    counts = stats.counts(added)
    logger.info("Batch %s: %s", batch, counts)
    return counts


def store_backlog(
    messages_df: DataFrame, warehouse: Warehouse, scorer: Scorer
) -> LoadCounts:
    """Store a table of messages as one batch, creating the posts table if needed.

    The batch name is derived from the message offsets, so rerunning the same input is a no-op.
    A table that has grown is a new batch: its old messages are counted again, but not stored again.
    """
    observation = Observation()
    digest = F.hex(F.bit_xor(F.xxhash64(*MESSAGE_ORDER))).alias("digest")
    df = validate_messages(messages_df).observe(
        observation, F.count("*").alias("count"), digest
    )
    # A topic can be arbitrarily large, so use shared storage rather than the executor cache.
    checked_df = materialize(df)
    metrics = observation.get
    batch = f"backlog-{metrics.get('count', 0)}-{metrics.get('digest')}"
    warehouse.posts.create()
    return store_messages(checked_df, warehouse, scorer, batch, cacheable=False)


def quarantine(checked: DataFrame, warehouse: Warehouse, batch: str) -> None:
    """Append rejected messages to the quarantine table, rebalancing to avoid small files."""
    rejected_df = rejected(checked).select(*MESSAGE_ORDER, "payload", "reason")
    warehouse.quarantine.append(batch, rejected_df.hint("rebalance"))


def daily_ledger(warehouse: Warehouse) -> DataFrame:
    """Aggregate the ledger by arrival date and add a running total of posts written."""
    df = (
        warehouse.ledger.read()
        .groupBy("received_date")
        .agg(*sum_aggregates(*LEDGER_COUNTS))
    )
    return df.withColumn(
        "written_so_far", F.sum("written").over(Window.orderBy("received_date"))
    )


def reconcile(messages_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return one row reconciling messages sent with the stored, duplicate and rejected counts.

    Posts loaded from an archive are excluded, and recovered posts count as rejected.
    """
    batch = F.col("batch")
    is_from_topic = ~batch.startswith(ARCHIVE_BATCH_PREFIX) & (batch != RECOVERY_BATCH)
    topic_posts_df = warehouse.posts.origins().filter(is_from_topic)
    sent, stored, invalid = (
        df.select(F.count("*")).scalar()
        for df in (messages_df, topic_posts_df, warehouse.quarantine.read())
    )
    dups_df = warehouse.ledger.read().select(
        F.zeroifnull(F.sum("duplicates")).alias("duplicates")
    )
    counts_df = dups_df.select(
        sent.alias("sent"),
        invalid.alias("rejected"),
        "duplicates",
        stored.alias("stored_posts"),
    )
    processed = F.col("stored_posts") + F.col("duplicates") + F.col("rejected")
    return counts_df.withColumn("balanced", F.col("sent") == processed)


def _rollup_by_day(by_hour: dict[int | None, int]) -> Counter:
    by_day = Counter()
    for start, count in by_hour.items():
        by_day[
            None if start is None else date(1970, 1, 1) + timedelta(microseconds=start)
        ] += count
    return by_day


def _build_ledger_rows(stats: Offer, written_by_day: Counter) -> list[tuple]:
    valid = stats.valid_by_day
    invalid = stats.rejected_by_day
    return [
        (
            day,
            message_count,
            written_by_day[day],
            valid[day] - written_by_day[day],
            invalid[day],
        )
        for day, message_count in (valid + invalid).items()
    ]
