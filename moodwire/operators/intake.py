"""Parse, validate and normalize messages, tweets and archive rows for the posts table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import first_per_key, with_column_evaluated_once
from moodwire.functions.times import parse_timestamp
from moodwire.functions.wire import decode_post_lenient, decode_post, payload_text
from moodwire.schemas import MAX_USERNAME_LENGTH, POST_COLUMNS

MESSAGE_ORDER = ("received_at", "partition_id", "msg_offset")
DELIVERY_ORDER = ("received_at", "id", "text", "username", "posted_at")
ARCHIVE_ORDER = ("posted_at", "text", "username", "like_count", "retweet_count")


def parse_payloads(messages: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Decode ``payload`` and add the post columns, plus ``corrupt`` and ``time_text``.

    A corrupt payload yields null in every post column. An unparseable timestamp only makes
    ``posted_at`` null.
    """
    with_json = messages.withColumn("_json", payload_text(F.col("payload")))
    decoded = with_column_evaluated_once(
        with_json, "_post", decode_post(F.col("_json"), extra_keys)
    )
    return decoded.select(
        *messages.columns,
        F.isnull("_post").alias("corrupt"),
        "_post.id",
        "_post.text",
        F.col("_post.user").alias("username"),
        F.col("_post.timestamp").alias("time_text"),
        parse_timestamp(F.col("_post.timestamp")).alias("posted_at"),
        "_post.like_count",
        "_post.retweet_count",
        *(f"_post.{key}" for key in extra_keys),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return each message's metadata, post columns and rejection ``reason`` (null if valid).

    ``payload`` is retained only for rejected messages.
    """
    reason = F.when(F.col("corrupt"), "corrupt").otherwise(_constraint_violation())
    payload = F.when(F.isnotnull("reason"), F.col("payload")).alias("payload")
    validated = parse_payloads(messages).withColumn("reason", reason)
    return validated.select(*MESSAGE_ORDER, *POST_COLUMNS, "reason", payload)


def repair_messages(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with leniently parsed post columns and a ``reason`` if still invalid.

    An id given as a string of digits is cast to a number. Counts that are not 64-bit integers and
    usernames that exceed the length limit are set to null.
    """
    with_json = messages.withColumn("_json", payload_text(F.col("payload")))
    username = F.col("_post.user")
    posts = with_column_evaluated_once(
        with_json, "_post", decode_post_lenient(F.col("_json"))
    ).withColumns(
        {
            name: F.col("_post")[name]
            for name in ("id", "text", "like_count", "retweet_count")
        }
        | {
            "username": F.when(F.length(username) <= MAX_USERNAME_LENGTH, username),
            "posted_at": parse_timestamp(F.col("_post.timestamp")),
        }
    )
    reason = F.when(F.isnull("_post"), "corrupt").otherwise(_constraint_violation())
    return posts.withColumn("reason", reason).drop("payload", "_json", "_post")


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid posts."""
    return posts.withColumn("reason", _constraint_violation())


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the posts or messages that passed validation."""
    # The first predicate implies the other two, but only those can be pushed down to the scan.
    return validated.filter(
        "reason IS NULL AND id IS NOT NULL AND text IS NOT NULL"
    ).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the posts or messages that failed validation, with their rejection reasons."""
    return validated.filter(F.isnotnull("reason"))


def deduplicate_archive_posts(archive: DataFrame) -> DataFrame:
    """Return the earliest valid row for each id, using the other columns as tiebreakers."""
    return first_per_key(filter_valid(validate_posts(archive)), "id", ARCHIVE_ORDER)


def deduplicate_archive_texts(archive: DataFrame) -> DataFrame:
    """Return the ``id``, ``posted_at`` and ``text`` columns of ``deduplicate_archive_posts``.

    The other columns only break ties between rows that match on these three, so they are pruned
    first to reduce the shuffle.
    """
    texts = filter_valid(validate_posts(archive)).select("id", "posted_at", "text")
    return first_per_key(texts, "id", ARCHIVE_ORDER[:2])


def normalize_tweets(tweets: DataFrame) -> DataFrame:
    """Map live-feed records to the post schema, keeping ``received_at``.

    A missing author defaults to ``unknown`` and a missing timestamp to ``received_at``. The feed
    has no engagement data, so the like and retweet counts are null.
    """
    null_bigint = F.lit(None).cast("bigint")
    return tweets.select(
        "id",
        "text",
        _normalized_author().alias("username"),
        tweet_time().alias("posted_at"),
        null_bigint.alias("like_count"),
        null_bigint.alias("retweet_count"),
        "received_at",
    )


def tweet_time() -> Column:
    """Return a tweet's creation time, falling back to the time it was received."""
    return F.coalesce("created_at", "received_at")


def delivery_order() -> list[Column | str]:
    """Return the sort keys equivalent to ``DELIVERY_ORDER`` for raw tweets."""
    return ["received_at", "id", "text", _normalized_author(), tweet_time()]


def _normalized_author() -> Column:
    author = F.col("author_id")
    return F.when(~author.isin("", "0"), author).otherwise("unknown")


def _constraint_violation() -> Column:
    return (
        F.when(F.isnull("id"), "missing_id")
        .when(F.isnull("text"), "missing_text")
        .when(F.length("username") > MAX_USERNAME_LENGTH, "username_too_long")
    )
