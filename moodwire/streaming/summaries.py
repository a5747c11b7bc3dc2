"""Summary tables that are incrementally updated from a stream.

The tables store counts and polarity point sums rather than means, so merging a batch is exact and
the result is independent of batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import cached
from moodwire.functions.times import (
    HOUR,
    to_interval_string,
    shift_timestamp,
    window_start,
)
from moodwire.jobs.messages import StoredBatch
from moodwire.operators.intake import normalize_tweets
from moodwire.operators.scoring import Scorer, enrich
from moodwire.operators.summaries import label_count, polarity_sums, with_mean_polarity
from moodwire.operators.tracking import TrackRules
from moodwire.sources.batch_tables import KeyedTable
from moodwire.streaming.runner import DEFAULT_TRIGGER, StreamJob

_SUMS_SCHEMA = "total bigint, polarity_points bigint"
_WINDOW_SUMS_SCHEMA = f"window_start timestamp, label string, {_SUMS_SCHEMA}"


class RunningSummary:
    """Consumes ingest batches to maintain the post count and mean polarity per label."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, f"label string, {_SUMS_SCHEMA}", ["label"]
        )

    def __call__(self, batch: StoredBatch) -> None:
        self._table.add(batch.name, batch.posts.groupBy("label").agg(*polarity_sums()))

    def read(self) -> DataFrame:
        return with_mean_polarity(self._table.read())


class WindowSummary:
    """Consumes ingest batches to maintain count and mean polarity per label and window.

    Windows are based on ``posted_at``. Allowed lateness is unbounded: a late post updates its
    event-time window. Past windows stay in the table and are read only when a batch's time range
    extends back to them.
    """

    def __init__(
        self, spark: SparkSession, path: str, window_duration: timedelta = HOUR
    ):
        self._table = KeyedTable(
            spark, path, _WINDOW_SUMS_SCHEMA, ["window_start", "label"]
        )
        self._width = window_duration

    def __call__(self, batch: StoredBatch) -> None:
        window_col = window_start("posted_at", self._width).alias("window_start")
        timestamped_df = batch.posts.filter(F.isnotnull("posted_at"))
        sums = timestamped_df.groupBy(window_col, "label").agg(*polarity_sums())
        self._table.add(
            batch.name, sums, _ends_after_earliest_post(timestamped_df, self._width)
        )

    def read(self) -> DataFrame:
        return with_mean_polarity(self._table.read())


class SlidingRuleSummary:
    """Aggregates live-feed sentiment per tracking rule over sliding windows.

    Every delivered tweet is counted in its event-time windows, however late it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: TrackRules | None = None,
        window_duration: timedelta = HOUR,
        slide_duration: timedelta = timedelta(minutes=15),
    ):
        """``rules`` is required to start the job, but not to read its table."""
        schema = f"rule_id bigint, window_start timestamp, {_SUMS_SCHEMA}, negative_posts bigint"
        self._table = KeyedTable(spark, path, schema, ["window_start", "rule_id"])
        self._window = F.window(
            "posted_at",
            to_interval_string(window_duration),
            to_interval_string(slide_duration),
        )
        self._rules = rules
        self._width = window_duration

    def start(
        self,
        tweets: DataFrame,
        checkpoint: str,
        scorer: Scorer,
        trigger: timedelta | None = DEFAULT_TRIGGER,
    ) -> StreamJob:
        def process_batch(posts: DataFrame, batch: str) -> None:
            with cached(posts):
                sums = (
                    self._rules.route(enrich(posts, scorer))
                    .groupBy("rule_id", self._window.start.alias("window_start"))
                    .agg(*polarity_sums(), label_count("negative"))
                )
                self._table.add(
                    batch, sums, _ends_after_earliest_post(posts, self._width)
                )

        return StreamJob(normalize_tweets(tweets), process_batch, checkpoint, trigger)

    def read(self) -> DataFrame:
        return with_mean_polarity(self._table.read()).select(
            "rule_id", "window_start", "total", "negative_posts", "avg_polarity"
        )


class ArrivalSummary:
    """Aggregates live-feed sentiment by arrival time, for a real-time dashboard.

    Every delivered tweet is counted, including those read out of order.
    """

    def __init__(
        self, spark: SparkSession, path: str, window_duration: timedelta = HOUR
    ):
        self._table = KeyedTable(
            spark, path, _WINDOW_SUMS_SCHEMA, ["window_start", "label"]
        )
        self._width = window_duration

    def start(
        self,
        tweets: DataFrame,
        checkpoint: str,
        scorer: Scorer,
        trigger: timedelta | None = DEFAULT_TRIGGER,
    ) -> StreamJob:
        def process_batch(posts: DataFrame, batch: str) -> None:
            window_col = window_start("received_at", self._width).alias("window_start")
            sums = (
                enrich(posts, scorer).groupBy(window_col, "label").agg(*polarity_sums())
            )
            with cached(sums):
                is_in_range = (
                    F.col("window_start") >= sums.select(F.min("window_start")).scalar()
                )
                self._table.add(batch, sums, is_in_range | F.isnull("window_start"))

        return StreamJob(
            tweets.select("text", "received_at"), process_batch, checkpoint, trigger
        )

    def read(self) -> DataFrame:
        return with_mean_polarity(self._table.read())


def _ends_after_earliest_post(posts: DataFrame, window_duration: timedelta) -> Column:
    """Return a predicate matching windows that end after the earliest ``posted_at``."""
    return (
        F.col("window_start")
        > posts.select(shift_timestamp(F.min("posted_at"), -window_duration)).scalar()
    )
