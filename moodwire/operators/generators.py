"""Generate synthetic post datasets of any size for load tests and the accuracy check."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import top_n_per_group
from moodwire.functions.draws import SeededSampler
from moodwire.functions.times import to_whole_seconds
from moodwire.schemas import LABELS

# Class probabilities for load-test traffic, and upper bounds for the engagement counts.
LOAD_TEST_WEIGHTS = {"positive": 0.4, "neutral": 0.4, "negative": 0.2}
MAX_LIKES = 5000
MAX_RETWEETS = 1000

# Default time range of a labelled corpus.
CORPUS_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
CORPUS_SPAN = timedelta(days=365)


@dataclass(frozen=True)
class Pools:
    """Sampling pools for synthetic posts: phrases per class, and usernames."""

    phrases: Mapping[str, Sequence[str]]
    users: Sequence[str]

    @classmethod
    def from_labelled(
        cls, labelled: DataFrame, n_phrases: int = 5, n_users: int = 8
    ) -> "Pools":
        """Build pools from the lowest-id texts per class and the first usernames in sort order."""
        valid_posts = labelled.filter(
            F.col("expected_label").isin(*LABELS) & F.isnotnull("text")
        )
        top_posts = top_n_per_group(valid_posts, ["expected_label"], ["id"], n_phrases)
        rows = sorted(top_posts.select("id", "expected_label", "text").collect())
        user_rows = (
            labelled.select("username")
            .dropna()
            .distinct()
            .orderBy("username")
            .take(n_users)
        )
        return cls(
            {
                label: [row.text for row in rows if row.expected_label == label]
                for label in LABELS
            },
            [row.username for row in user_rows],
        )


def generate_load_test_posts(
    spark: SparkSession,
    n_posts: int,
    pools: Pools,
    weights: Mapping[str, float] = LOAD_TEST_WEIGHTS,
    seed: int = 0,
    clock: datetime | None = None,
) -> DataFrame:
    """Generate posts with ids from 0 and a ``phrase_class``, posted at ``clock`` (default: now)."""
    posted_at = F.lit(clock or datetime.now(timezone.utc))
    return _generate_posts(
        spark, n_posts, pools, weights, SeededSampler("id", seed), posted_at
    )


def generate_labelled_corpus(
    spark: SparkSession,
    n_posts: int,
    pools: Pools,
    seed: int = 0,
    start: datetime = CORPUS_START,
    span: timedelta = CORPUS_SPAN,
) -> DataFrame:
    """Generate posts with ids from 0, uniformly sampled labels and timestamps across ``span``."""
    sampler = SeededSampler("id", seed)
    epoch_secs = F.unix_seconds(F.lit(start)) + sampler.integer(
        "time", 0, to_whole_seconds(span)
    )
    weights = dict.fromkeys(LABELS, 1.0)
    posts = _generate_posts(
        spark, n_posts, pools, weights, sampler, F.timestamp_seconds(epoch_secs)
    )
    return posts.withColumnRenamed("phrase_class", "expected_label")


def _generate_posts(
    spark: SparkSession,
    n_posts: int,
    pools: Pools,
    weights: Mapping[str, float],
    sampler: SeededSampler,
    posted_at: Column,
) -> DataFrame:
    phrase_exprs = [
        F.when(
            F.col("phrase_class") == label,
            sampler.choice("text", pools.phrases.get(label, ())),
        )
        for label in weights
    ]
    labelled_ids = spark.range(n_posts).withColumn(
        "phrase_class", sampler.weighted_choice("class", weights)
    )
    return labelled_ids.select(
        "id",
        F.coalesce(*phrase_exprs).alias("text"),
        sampler.choice("user", pools.users).alias("username"),
        posted_at.alias("posted_at"),
        sampler.integer("likes", 0, MAX_LIKES).alias("like_count"),
        sampler.integer("retweets", 0, MAX_RETWEETS).alias("retweet_count"),
        "phrase_class",
    )
