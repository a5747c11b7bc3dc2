"""Sentiment aggregations of enriched posts by label, author, hashtag, account and engagement.

Every summary is built from counts and sums that Spark partially aggregates before the shuffle, so
a skewed author or hashtag key contributes at most one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import top_n_per_group
from moodwire.functions.scores import mean_score, score_to_points
from moodwire.functions.text import hashtags, mentions
from moodwire.functions.times import utc_date

SUM_COLUMNS = ("total", "polarity_points")
LABEL_COUNT_COLUMNS = ("positive_posts", "neutral_posts", "negative_posts")


def polarity_sums() -> list[Column]:
    """Return additive aggregates that still give the exact mean polarity after a rollup."""
    return [
        F.count("*").alias("total"),
        F.sum(score_to_points("polarity")).alias("polarity_points"),
    ]


def polarity_contributions() -> list[Column]:
    """Return the columns for a single post's contribution to ``polarity_sums``."""
    return [
        F.lit(1).alias("total"),
        score_to_points("polarity").alias("polarity_points"),
    ]


def label_count(label: str) -> Column:
    """Return an aggregate that counts posts with the given label, aliased ``<label>_posts``."""
    return F.count_if(F.col("label") == label).alias(f"{label}_posts")


def sentiment_sums() -> list[Column]:
    """Return the ``polarity_sums`` aggregates plus a post count for each label."""
    return [
        *polarity_sums(),
        *(label_count(name.removesuffix("_posts")) for name in LABEL_COUNT_COLUMNS),
    ]


def sum_aggregates(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def with_mean_polarity(sums: DataFrame) -> DataFrame:
    """Append ``avg_polarity``, computed from ``polarity_sums``, and drop ``polarity_points``."""
    return sums.withColumn("avg_polarity", mean_score()).drop("polarity_points")


def label_summary(posts: DataFrame) -> DataFrame:
    """Compute the post count and mean polarity for each label present in the input."""
    return with_mean_polarity(posts.groupBy("label").agg(*polarity_sums()))


def author_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate post counts, sentiment and first and last post times per non-null username."""
    sums = (
        posts.filter(F.isnotnull("username"))
        .groupBy("username")
        .agg(
            *sentiment_sums(),
            F.sum(score_to_points("subjectivity")).alias("subjectivity_points"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    return with_mean_polarity(sums).select(
        "username",
        "total",
        *LABEL_COUNT_COLUMNS,
        "avg_polarity",
        mean_score("subjectivity_points").alias("avg_subjectivity"),
        "first_posted_at",
        "last_posted_at",
    )


def hashtag_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and sentiment by hashtag, counting each post once per hashtag."""
    exploded = posts.select(
        F.explode(hashtags("text")).alias("hashtag"), "polarity", "label"
    )
    return with_mean_polarity(exploded.groupBy("hashtag").agg(*sentiment_sums()))


def mention_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate post counts, sentiment and distinct author counts by mentioned account."""
    exploded = posts.select(
        F.explode(mentions("text")).alias("account"), "username", "polarity", "label"
    )
    sums = exploded.groupBy("account").agg(
        *sentiment_sums(), F.count_distinct("username").alias("authors")
    )
    return with_mean_polarity(sums).select(
        "account", "total", *LABEL_COUNT_COLUMNS, "avg_polarity", "authors"
    )


def engagement_by_label(posts: DataFrame) -> DataFrame:
    """Aggregate likes and retweets by label, treating null or negative counts as missing."""

    def null_if_negative(name: str) -> Column:
        return F.when(F.col(name) >= 0, F.col(name)).cast("decimal(28,0)")

    likes = null_if_negative("like_count")
    retweets = null_if_negative("retweet_count")
    sums = posts.groupBy("label").agg(
        F.count("*").alias("total"),
        F.sum(likes).alias("like_sum"),
        F.count(likes).alias("liked_posts"),
        F.sum(retweets).alias("retweet_sum"),
        F.count(retweets).alias("retweeted_posts"),
        F.sum(likes * score_to_points("polarity")).alias("liked_points"),
    )
    return sums.select(
        "label",
        "total",
        F.zeroifnull("like_sum").cast("bigint").alias("likes"),
        F.zeroifnull("retweet_sum").cast("bigint").alias("retweets"),
        F.try_divide(F.col("like_sum").cast("double"), "liked_posts").alias(
            "avg_likes"
        ),
        F.try_divide(F.col("retweet_sum").cast("double"), "retweeted_posts").alias(
            "avg_retweets"
        ),
        mean_score("liked_points", "like_sum").alias("liked_polarity"),
    )


def top_posts_per_day(posts: DataFrame, size: int = 5) -> DataFrame:
    """Return the most liked posts per UTC date and label, breaking ties by lowest id."""
    dated_posts = posts.dropna(subset=["posted_at", "like_count"]).withColumn(
        "post_date", utc_date("posted_at")
    )
    top_posts = top_n_per_group(
        dated_posts, ["post_date", "label"], [F.desc("like_count"), "id"], size
    )
    return top_posts.select(
        "post_date", "label", "place", "id", "text", "like_count", "polarity"
    )
