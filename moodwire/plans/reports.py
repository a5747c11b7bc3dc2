"""Report queries over stored posts: valid archive rows, deduplicated by id and enriched."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import order_and_limit
from moodwire.functions.times import HOUR
from moodwire.operators import summaries, trends, vocabulary
from moodwire.operators.scoring import enrich
from moodwire.operators.sql_surface import MEAN_POLARITY_SQL
from moodwire.operators.tracking import TrackRules
from moodwire.plans.shared import (
    archive_texts,
    lexicon_scorer,
    create_loaded_warehouse,
    scored_texts,
    stored_posts,
)
from moodwire.sources.inputs import Inputs

TABLE_VIEW_COMPARISON_SQL = f"""
    SELECT label, counted.total, counted.avg_polarity,
           post_summary.total AS view_total, post_summary.avg_polarity AS view_avg_polarity,
           (SELECT count(*) FROM posts) AS all_posts
    FROM (
        SELECT label, count(*) AS total, {MEAN_POLARITY_SQL} AS avg_polarity
        FROM posts
        GROUP BY label
    ) AS counted
    FULL JOIN post_summary USING (label)
"""


def post_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of post count and mean polarity per label.

    Loads the archive into a posts table. Each read of the view reflects the table's current state.
    """
    create_loaded_warehouse(Inputs(spark, data_dir)).posts.register_views()
    return spark.table("post_summary")


def adhoc_sql_report(
    spark: SparkSession, data_dir: str, statement: str = TABLE_VIEW_COMPARISON_SQL
) -> DataFrame:
    """Run ad hoc SQL over ``posts`` and ``post_summary``; the default query reconciles the two.

    The table is materialized first, so posts are scored once even if the SQL scans them repeatedly.
    """
    create_loaded_warehouse(Inputs(spark, data_dir)).posts.register_views()
    return spark.sql(statement)


def preview_posts(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the cleaned text, tokens and label of the stored posts with the lowest ids."""
    inputs = Inputs(spark, data_dir)
    posts = enrich(
        order_and_limit(archive_texts(inputs), ["id"], size), lexicon_scorer(inputs)
    )
    return posts.select(
        "id", "clean_text", F.array_join("tokens", ",").alias("tokens"), "label"
    )


def hourly_summary(
    spark: SparkSession, data_dir: str, width: timedelta = HOUR
) -> DataFrame:
    """Compute the post count and mean polarity per time window and label."""
    return trends.windowed_summary(scored_texts(Inputs(spark, data_dir)), width)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment with its seven-day rolling mean and day-over-day change."""
    return trends.daily_trend(scored_texts(Inputs(spark, data_dir)))


def negative_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours whose share of negative posts is over twice that of the previous 24 hours."""
    return trends.negative_spike_hours(scored_texts(Inputs(spark, data_dir)))


def rule_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracking rule's daily sentiment and its share of all posts that day."""
    inputs = Inputs(spark, data_dir)
    rules = TrackRules(inputs.table("track_rules"))
    return trends.rule_daily_sentiment(scored_texts(inputs), rules)


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts, sentiment and first and last post times by author."""
    return summaries.author_sentiment(stored_posts(Inputs(spark, data_dir)))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts and sentiment by hashtag."""
    return summaries.hashtag_sentiment(scored_texts(Inputs(spark, data_dir)))


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts, sentiment and distinct author counts by mentioned account."""
    return summaries.mention_sentiment(stored_posts(Inputs(spark, data_dir)))


def engagement_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate likes and retweets for positive, neutral and negative posts."""
    return summaries.engagement_by_label(stored_posts(Inputs(spark, data_dir)))


def top_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most liked posts per day and label."""
    return summaries.top_posts_per_day(stored_posts(Inputs(spark, data_dir)))


def top_words_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 words most associated with each label, excluding lexicon words."""
    inputs = Inputs(spark, data_dir)
    lexicon = lexicon_scorer(inputs)
    return vocabulary.top_words_per_label(
        enrich(archive_texts(inputs), lexicon), lexicon
    )


def approx_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day rolling distinct author counts per label."""
    return trends.author_reach(stored_posts(Inputs(spark, data_dir)))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily polarity and subjectivity quantiles to show variation the mean omits."""
    return trends.score_quantiles(scored_texts(Inputs(spark, data_dir)))
