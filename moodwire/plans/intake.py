"""Queries that parse, validate, route and audit incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.folders import create_temp_folder
from moodwire.jobs.archive import split_archive
from moodwire.jobs.messages import quarantine
from moodwire.operators import audits, intake
from moodwire.operators.scoring import with_tokens
from moodwire.operators.tracking import TrackRules
from moodwire.plans.shared import create_warehouse
from moodwire.schemas import POST_COLUMNS
from moodwire.sources.inputs import Inputs


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's partition, offset and post fields; fields are null if ``corrupt``."""
    parsed = intake.parse_payloads(Inputs(spark, data_dir).spread("post_messages"))
    return parsed.select("partition_id", "msg_offset", "corrupt", *POST_COLUMNS)


def parse_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-corrupt message's raw timestamp and its parsed value (null if invalid)."""
    parsed = intake.parse_payloads(Inputs(spark, data_dir).spread("post_messages"))
    well_formed = parsed.filter(~F.col("corrupt"))
    return well_formed.select("partition_id", "msg_offset", "time_text", "posted_at")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are invalid for the posts table and return them with reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    quarantine(
        intake.validate_messages(inputs.spread("post_messages")), warehouse, "backlog"
    )
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return warehouse.quarantine.read().select(
        "partition_id", "msg_offset", "reason", payload_bytes
    )


def reject_invalid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid and rejected tables and return the rejected rows."""
    output_dir = create_temp_folder(spark, "checked")
    archive = Inputs(spark, data_dir).table("raw_posts")
    _, rejected = split_archive(
        archive, f"{output_dir}/valid", f"{output_dir}/rejected"
    )
    return rejected


def normalize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each live feed record to a post, filling in missing authors and timestamps."""
    return intake.normalize_tweets(Inputs(spark, data_dir).table("tweets")).select(
        *POST_COLUMNS
    )


def match_track_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tweet and matching tracking rule, with the matched keywords."""
    inputs = Inputs(spark, data_dir)
    rules = TrackRules(inputs.table("track_rules"))
    return rules.matched_keywords(with_tokens(inputs.spread("tweets")))


def repeated_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the archive, distinguishing exact duplicates from conflicting rows."""
    return audits.find_duplicate_ids(Inputs(spark, data_dir).table("raw_posts"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets per topic partition, which the ingest job does not detect."""
    return audits.offset_gaps(Inputs(spark, data_dir).table("post_messages"))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily topic arrival delays, which show how long windows must wait for late data."""
    return audits.arrival_delays(Inputs(spark, data_dir).spread("post_messages"))
