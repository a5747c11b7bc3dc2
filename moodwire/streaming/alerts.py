"""Alerts for tracking rules whose posts turn mostly negative."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.frames import ONE_TASK_ROWS
from moodwire.functions.times import MIN_TIMESTAMP_MICROS, HOUR, to_micros, window_start
from moodwire.jobs.messages import StoredBatch
from moodwire.operators.summaries import sum_aggregates
from moodwire.operators.tracking import TrackRules
from moodwire.sources.batch_tables import AppendTable, KeyedTable, StateStore

_HOUR_KEY_SCHEMA = "rule_id bigint, window_start timestamp"
_COUNTS_SCHEMA = "total bigint, negative_posts bigint"
_ALERT_SCHEMA = f"alert_at timestamp, {_COUNTS_SCHEMA}"
_COUNT_COLUMNS = ("total", "negative_posts")


class NegativeAlerts:
    """Consumes ingest batches and emits at most one alert per rule and arrival hour.

    An alert fires at the first timestamp where the hour has at least ``min_negative`` negative
    posts and they make up more than half of its posts. Posts with the same arrival timestamp are
    counted together and may span batches, so a timestamp is evaluated only once a later message is
    seen, or by ``finish`` when the topic has ended.

    Hourly counts are retained indefinitely because partition lag is unbounded. Each batch reads
    state only for the hours it has posts in, plus the hour that is not yet fully evaluated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: TrackRules | None = None,
        min_negative: int = 3,
    ):
        """``rules`` is required to process batches, but not to read the alerts."""
        self._alerts = AppendTable(
            spark, f"{path}/alerts", f"{_HOUR_KEY_SCHEMA}, {_ALERT_SCHEMA}"
        )
        self._hours = KeyedTable(
            spark,
            f"{path}/hours",
            f"{_HOUR_KEY_SCHEMA}, received_at timestamp, {_COUNTS_SCHEMA}, alerted boolean, raised struct<{_ALERT_SCHEMA}>",
            key=["window_start", "rule_id"],
        )
        self._progress = StateStore(spark, f"{path}/progress")
        self._rules = rules
        self._min_negative = min_negative

    def __call__(self, batch: StoredBatch) -> None:
        matches = self._rules.route(batch.posts).select(
            "rule_id",
            window_start("received_at").alias("window_start"),
            "received_at",
            F.lit(1).alias("total"),
            (F.col("label") == "negative").cast("int").alias("negative_posts"),
            F.lit(False).alias("alerted"),
        )
        posts_by_hour = batch.posts_by_hour
        skewed_hours = [
            hour for hour, count in posts_by_hour.items() if count > ONE_TASK_ROWS
        ]
        clock = max(batch.last_arrival_micros, self._clock())
        self._judge(
            batch.name,
            matches.unionByName(self._stored(posts_by_hour)),
            clock,
            skewed_hours,
        )

    def finish(self) -> None:
        """Evaluate the final timestamp. Call this once no more messages can arrive with it."""
        if last_batch := self._progress.last_batch():
            self._judge(
                f"{last_batch.removesuffix('-end')}-end",
                self._stored([]),
                self._clock() + 1,
            )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("batch")

    def _clock(self) -> int:
        return self._progress.facts().get("clock", MIN_TIMESTAMP_MICROS)

    def _stored(self, hours_micros: Iterable[int]) -> DataFrame:
        """Read the stored counts for the given hours and the arrival clock's current hour."""
        hours_to_read = {
            *hours_micros,
            self._clock() // to_micros(HOUR) * to_micros(HOUR),
        }
        return self._hours.read(_in_hours(hours_to_read)).drop("raised")

    def _judge(
        self,
        batch: str,
        counts: DataFrame,
        clock: int,
        skewed_hours: Sequence[int] = (),
    ) -> None:
        """Upsert the hourly counts with any new alerts, then append those to the alerts table."""
        if self._progress.last_batch() == batch:
            return
        hourly_df = self._hours_at(_running_counts(counts, skewed_hours), clock)
        observation = Observation()
        is_replay = self._hours.last_batch() == batch
        self._hours.upsert(
            batch, hourly_df.observe(observation, F.count("raised").alias("alerts"))
        )
        # The upsert is a no-op on replay, so the first attempt's alerts have to be looked up.
        alert_count = None if is_replay else observation.get.get("alerts", 0)
        alerts = self._hours.last_changes().filter(F.isnotnull("raised"))
        self._alerts.append_any(
            batch, alerts.select("rule_id", "window_start", "raised.*"), alert_count
        )
        self._progress.save(batch, clock=clock)

    def _hours_at(self, running_counts: DataFrame, clock: int) -> DataFrame:
        negative_count = F.col("negative_posts")
        should_alert = (
            (F.unix_micros("received_at") < clock)
            & (negative_count >= self._min_negative)
            & (2 * negative_count > F.col("total"))
        )
        alert = F.struct(F.col("received_at").alias("alert_at"), *_COUNT_COLUMNS)
        by_rule_and_hour = running_counts.groupBy("rule_id", "window_start")
        return by_rule_and_hour.agg(
            *(F.max(name).alias(name) for name in ("received_at", *_COUNT_COLUMNS)),
            F.bool_or(F.col("alerted") | should_alert).alias("alerted"),
            F.when(~F.bool_or("alerted"), F.min(F.when(should_alert, alert))).alias(
                "raised"
            ),
        )


def _in_hours(hours_micros: Iterable[int | None]) -> Column:
    """Return a predicate matching rows whose ``window_start`` is one of the given hours."""
    hours_sql = ", ".join(
        f"timestamp_micros({hour}L)" for hour in hours_micros if hour is not None
    )
    return F.expr(f"window_start IN ({hours_sql})") if hours_sql else F.lit(False)


def _running_counts(counts: DataFrame, skewed_hours: Sequence[int]) -> DataFrame:
    """Compute cumulative counts per rule and hour, ordered by arrival timestamp.

    Rows that share a timestamp get the same counts. Rows with a null ``received_at`` are dropped.
    Each (rule, hour) partition is sorted in a single task unless the hour is in ``skewed_hours``.
    """
    timestamped_df = counts.filter(F.isnotnull("received_at"))
    is_skewed = _in_hours(skewed_hours)
    hour_window = Window.partitionBy("rule_id", "window_start").orderBy("received_at")
    running_sums = {name: F.sum(name).over(hour_window) for name in _COUNT_COLUMNS}
    unskewed_df = timestamped_df.filter(~is_skewed).withColumns(running_sums)
    if not skewed_hours:
        return unskewed_df
    return unskewed_df.unionByName(
        _running_counts_by_second(timestamped_df.filter(is_skewed)).select(
            unskewed_df.columns
        )
    )


def _running_counts_by_second(counts: DataFrame) -> DataFrame:
    """Compute ``_running_counts`` for skewed hours that are too large to sort in one task.

    Uses a two-level prefix sum: a running sum within each second, offset by the totals of the
    preceding seconds in the hour.
    """
    second_keys = ["rule_id", "window_start", "second"]
    timestamp_keys = [*second_keys, "received_at", "alerted"]
    bucketed_df = counts.withColumn("second", F.unix_seconds("received_at"))
    # Besides its per-timestamp rows, each second gets a subtotal row with a null received_at.
    sums = bucketed_df.groupingSets([timestamp_keys, second_keys], *timestamp_keys).agg(
        *sum_aggregates(*_COUNT_COLUMNS)
    )
    is_detail_row = F.isnotnull("received_at")
    # An hour's subtotal rows form their own partition; each becomes the sum of the earlier seconds.
    hour_window = Window.partitionBy("rule_id", "window_start", "received_at").orderBy(
        "second"
    )
    offset_columns = {
        name: F.when(is_detail_row, F.col(name)).otherwise(
            F.sum(name).over(hour_window) - F.col(name)
        )
        for name in _COUNT_COLUMNS
    }
    second_window = Window.partitionBy(*second_keys).orderBy(
        F.asc_nulls_first("received_at")
    )
    running_sums = {name: F.sum(name).over(second_window) for name in _COUNT_COLUMNS}
    return (
        sums.withColumns(offset_columns).withColumns(running_sums).filter(is_detail_row)
    )
