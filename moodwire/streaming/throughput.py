"""Throughput metrics that show whether the ingest job keeps up with its trigger interval."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.operators.summaries import sum_aggregates
from moodwire.sources.warehouse import Warehouse
from moodwire.streaming.runner import DEFAULT_TRIGGER, StreamJob


def throughput_report(
    job: StreamJob,
    warehouse: Warehouse,
    topic: DataFrame,
    trigger: timedelta = DEFAULT_TRIGGER,
) -> DataFrame:
    """Report size, duration, rate and backlog per batch since the ingest checkpoint was created.

    ``backlog`` is the number of messages currently in ``topic`` that were still unread after the
    batch. ``keeps_up`` is true if the batch finished within the trigger interval.
    """
    batch_id = F.substring_index("batch", "-", -1).try_cast("bigint")
    timings = warehouse.timings.read().withColumn("batch_id", batch_id)
    ledger = warehouse.ledger.read().filter(F.col("batch").startswith(job.query.id))
    batches = (
        ledger.groupBy("batch")
        .agg(*sum_aggregates("messages", "written"))
        .join(timings, "batch")
    )
    current_backlog = (
        topic.select(F.count("*")).scalar() - ledger.select(F.sum("messages")).scalar()
    )
    following_window = Window.orderBy("batch_id").rowsBetween(
        1, Window.unboundedFollowing
    )
    return batches.withColumn(
        "read_later", F.zeroifnull(F.sum("messages").over(following_window))
    ).select(
        "batch_id",
        "messages",
        "written",
        "duration_seconds",
        F.try_divide("messages", "duration_seconds").alias("rows_per_second"),
        (current_backlog + F.col("read_later")).alias("backlog"),
        (F.col("duration_seconds") <= trigger.total_seconds()).alias("keeps_up"),
    )
