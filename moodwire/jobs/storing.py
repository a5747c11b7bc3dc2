"""Deduplication against stored posts, so each id is written once and never overwritten."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import sortable_row_struct, compute_num_tasks
from moodwire.functions.times import utc_date
from moodwire.sources.id_blocks import IdRange, coalesce_ranges, id_block
from moodwire.sources.posts_table import PostStore, cluster_by_time

ARCHIVE_BATCH_PREFIX = "archive-"
RECOVERY_BATCH = "recovery"
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class LoadCounts:
    """Counts of rows added, skipped and rejected by a load into the posts table."""

    added: int
    skipped: int
    rejected: int

    def __str__(self) -> str:
        return f"{self.added} posts added, {self.skipped} repeats skipped, {self.rejected} rejected"


@dataclass(frozen=True)
class Offer:
    """Statistics for an incoming batch, collected in a single pass after validation."""

    valid_by_day: Counter[date | None]
    rejected_by_day: Counter[date | None]
    id_spans: list[IdRange]
    last_arrival_micros: int | None

    @classmethod
    def of(cls, checked_df: DataFrame, arrival: Column | None = None) -> "Offer":
        """Compute batch statistics. Id ranges are per block, so one old id cannot widen others."""
        arrival = F.lit(None).cast("timestamp") if arrival is None else arrival
        block = F.when(F.isnull("reason"), id_block()).alias("block")
        stats_df = checked_df.groupBy(block, utc_date(arrival)).agg(
            F.count("*"), F.min("id"), F.max("id"), F.unix_micros(F.max(arrival))
        )
        valid = Counter()
        rejected = Counter()
        id_ranges = {}
        arrivals = set()
        for block, day, row_count, min_id, max_id, last_arrival in stats_df.collect():
            arrivals.add(last_arrival)
            if block is None:
                rejected[day] += row_count
            else:
                valid[day] += row_count
                bounds = *id_ranges.get(block, ()), min_id, max_id
                id_ranges[block] = min(bounds), max(bounds)
        last_arrival = max(arrivals - {None}, default=None)
        return cls(valid, rejected, coalesce_ranges(id_ranges.values()), last_arrival)

    @property
    def valid(self) -> int:
        return self.valid_by_day.total()

    @property
    def rejected(self) -> int:
        return self.rejected_by_day.total()

    def counts(self, added: int) -> LoadCounts:
        return LoadCounts(added, self.valid - added, self.rejected)


def deduplicate_against_store(
    df: DataFrame,
    order_by: Sequence[str],
    stats: Offer,
    store: PostStore,
    batch: str,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Given valid rows, keep the first per id by ``order_by`` and drop ids other batches stored.

    ``is_new`` is false for rows stored by an earlier attempt of this batch. They must not be
    written again, but are still included in this batch's counts.

    Incoming rows and stored ids are unioned and deduplicated in one aggregation. The scan of stored
    ids is pruned to the batch's id ranges. If the batch is small enough, a broadcast semi join
    ensures that only matching stored ids are shuffled.
    """
    stored_ids_df = store.stored_ids(stats.id_spans, batch)
    if stats.valid <= max_broadcast_ids:
        stored_ids_df = stored_ids_df.join(
            F.broadcast(df.select("id")), "id", "left_semi"
        )
    value_cols = [name for name in df.columns if name != "id"]
    incoming_df = df.select(
        "id", sortable_row_struct(value_cols, order_by).alias("post")
    )
    combined_df = incoming_df.unionByName(stored_ids_df, allowMissingColumns=True)
    if (
        compute_num_tasks(df.sparkSession, stats.valid) == 1
        and stats.valid <= max_broadcast_ids
    ):
        # The batch fits in one task, so use a single partition to avoid further shuffles.
        combined_df = combined_df.repartition(1)
    return (
        combined_df.groupBy("id")
        .agg(F.min("post").alias("post"), F.bool_or("is_ours").alias("is_ours"))
        .filter("post IS NOT NULL AND is_ours IS NOT FALSE")
        .selectExpr(
            "id", *(f"post.{name}" for name in value_cols), "is_ours IS NULL AS is_new"
        )
    )


def repartition_for_write(deduped_df: DataFrame, stats: Offer) -> DataFrame:
    """Repartition deduplicated posts for scoring and writing, based on the batch size."""
    num_tasks = compute_num_tasks(deduped_df.sparkSession, stats.valid)
    # Set the count explicitly: AQE does not optimize the final shuffle of a cached DataFrame.
    return cluster_by_time(deduped_df, num_tasks) if num_tasks > 1 else deduped_df
