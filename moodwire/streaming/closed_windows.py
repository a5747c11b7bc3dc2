"""Append-only windowed sentiment for the live feed. Each window is emitted once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import cached
from moodwire.functions.times import MIN_TIMESTAMP_MICROS, HOUR, to_micros, window_start
from moodwire.operators.intake import tweet_time
from moodwire.operators.scoring import Scorer, enrich
from moodwire.operators.summaries import (
    SUM_COLUMNS,
    sum_aggregates,
    polarity_contributions,
    with_mean_polarity,
)
from moodwire.schemas import TWEET_SCHEMA
from moodwire.sources.batch_tables import AppendTable, StateStore
from moodwire.streaming.runner import DEFAULT_TRIGGER, StreamJob

_WINDOW_SCHEMA = "window_start timestamp, label string, total bigint"


class ClosedWindows:
    """Appends each window to ``windows`` when it closes, and late-arriving tweets to ``late``.

    Tweets are assigned to windows by event time, but windows close by arrival time: as soon as any
    tweet is received at least ``grace`` after the window ends. A Spark watermark would tie both to
    one column, let a future-dated tweet close windows early, and determine lateness from the
    previous batch. Instead, the open-window aggregates and the arrival clock are stored with the
    checkpoint, which makes the result independent of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_duration: timedelta = HOUR,
        grace: timedelta = timedelta(minutes=10),
    ):
        self.windows = AppendTable(
            spark, f"{path}/windows", f"{_WINDOW_SCHEMA}, avg_polarity double"
        )
        self.late = AppendTable(
            spark, f"{path}/late", f"{TWEET_SCHEMA}, window_start timestamp"
        )
        self._spark = spark
        self._start = window_start(tweet_time(), window_duration)
        self._closing = F.unix_micros("window_start") + to_micros(
            window_duration + grace
        )

    def start(
        self,
        tweets: DataFrame,
        checkpoint: str,
        scorer: Scorer,
        trigger: timedelta | None = DEFAULT_TRIGGER,
    ) -> StreamJob:
        state = StateStore(
            self._spark,
            f"{checkpoint}/sums",
            f"{_WINDOW_SCHEMA}, polarity_points bigint",
        )

        def process_batch(batch_df: DataFrame, batch: str) -> None:
            if state.last_batch() != batch:
                with cached(batch_df):
                    self._count(batch_df, batch, state, scorer)
            closed_windows = state.read().filter(
                self._closing <= state.facts()["clock"]
            )
            self.windows.append_any(batch, with_mean_polarity(closed_windows))

        windowed_tweets = tweets.withColumn("window_start", self._start)
        return StreamJob(
            windowed_tweets, process_batch, f"{checkpoint}/stream", trigger
        )

    def read(self) -> DataFrame:
        return self.windows.read().drop("batch")

    def _count(
        self, tweets: DataFrame, batch: str, state: StateStore, scorer: Scorer
    ) -> None:
        """Write late tweets to ``late``, add the rest to open windows, and advance the clock."""
        prev_clock = state.facts().get("clock", MIN_TIMESTAMP_MICROS)
        # The clock is monotonic, so an out-of-order delivery cannot reopen a window.
        arrival_micros = F.greatest(F.unix_micros("received_at"), F.lit(prev_clock))
        is_late = arrival_micros >= self._closing
        clock, late_count = tweets.agg(
            F.coalesce(F.max(arrival_micros), F.lit(prev_clock)), F.count_if(is_late)
        ).first()
        if late_count:
            self.late.append(batch, tweets.filter(is_late).hint("rebalance"))
        window_sums = (
            enrich(tweets.filter(~is_late), scorer)
            .select("window_start", "label", *polarity_contributions())
            .unionByName(state.read().filter(self._closing > prev_clock))
            .groupBy("window_start", "label")
            .agg(*sum_aggregates(*SUM_COLUMNS))
        )
        state.save(batch, window_sums, clock=clock)
