"""Data quality checks for the archive and the topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.times import HOUR, to_micros, utc_date
from moodwire.operators.intake import filter_valid, validate_messages
from moodwire.operators.summaries import sum_aggregates
from moodwire.schemas import POST_COLUMNS

# Offsets are first aggregated into 64-bit masks. Each later stage merges at most 2**20 adjacent
# ranges, until one range remains per topic partition.
_MASK_BITS = 6
_OFFSET_RANGE_BITS = (26, 46)


def find_duplicate_ids(archive: DataFrame) -> DataFrame:
    """Return the duplicate ids and flag those with conflicting rows.

    Aggregates by the full row, then by id and text, then by id. Each stage uses map-side partial
    aggregation, so an id with many copies or many versions does not cause skew.
    """
    posts = archive.filter(F.isnotnull("id"))
    by_version = posts.groupBy(*POST_COLUMNS).agg(F.count("*").alias("copies"))
    by_text = by_version.groupBy("id", "text").agg(
        *sum_aggregates("copies"), F.count("*").alias("versions")
    )
    by_id = by_text.groupBy("id").agg(
        *sum_aggregates("copies", "versions"), F.count("text").alias("texts")
    )
    return by_id.filter(F.col("copies") > 1).withColumn(
        "conflicting", F.col("versions") > 1
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Summarize the missing offsets between the first and last message of each topic partition.

    A topic has few partitions, so instead of sorting each one in full, this aggregates small
    offset ranges independently and then merges adjacent ranges.
    """
    offset_ranges = _summarize_offset_bitmasks(messages)
    for bits in _OFFSET_RANGE_BITS:
        blocks = offset_ranges.withColumn("block", F.shiftright("first_offset", bits))
        offset_ranges = _merge_adjacent_ranges(blocks, "partition_id", "block")
    offset_span = F.col("last_offset") - F.col("first_offset")
    return _merge_adjacent_ranges(offset_ranges, "partition_id").select(
        "partition_id",
        "messages",
        "first_offset",
        "last_offset",
        (offset_span - F.col("messages") + 1).alias("missing"),
        "gaps",
        "longest_gap",
    )


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Summarize the delay from event time to arrival for valid messages, by arrival date."""
    delay = F.col("delay")
    minute_micros = to_micros(HOUR / 60)
    hour_micros = to_micros(HOUR)
    delays = filter_valid(validate_messages(messages)).select(
        utc_date("received_at").alias("received_date"),
        (F.unix_micros("received_at") - F.unix_micros("posted_at")).alias("delay"),
    )
    return delays.groupBy("received_date").agg(
        F.count("*").alias("messages"),
        F.count_if(delay.isNull()).alias("untimed"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay.between(0, minute_micros)).alias("within_minute"),
        F.count_if(delay.between(minute_micros + 1, hour_micros)).alias("within_hour"),
        F.count_if(delay > hour_micros).alias("over_hour"),
        F.max(delay).alias("max_delay_micros"),
    )


def _summarize_offset_bitmasks(messages: DataFrame) -> DataFrame:
    offset_bit = F.expr(f"shiftleft(1L, CAST(msg_offset & {2**_MASK_BITS - 1} AS INT))")
    masks = messages.groupBy(
        "partition_id", F.shiftright("msg_offset", _MASK_BITS)
    ).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.bit_or(offset_bit).alias("mask"),
    )
    zero_runs = F.regexp_extract_all(F.rtrim(F.bin("mask"), F.lit("0")), F.lit("0+"), 0)
    return masks.select(
        "partition_id",
        "first_offset",
        "last_offset",
        F.bit_count("mask").alias("messages"),
        F.size(zero_runs).alias("gaps"),
        F.zeroifnull(F.length(F.array_max(zero_runs))).alias("longest_gap"),
    )


def _merge_adjacent_ranges(offset_ranges: DataFrame, *group_cols: str) -> DataFrame:
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*group_cols).orderBy("first_offset")
    )
    gap = F.col("gap_before")
    return (
        offset_ranges.withColumn("gap_before", F.col("first_offset") - previous_end - 1)
        .groupBy(*group_cols)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("messages").alias("messages"),
            (F.sum("gaps") + F.count_if(gap > 0)).alias("gaps"),
            F.max(F.greatest("longest_gap", gap)).alias("longest_gap"),
        )
    )
