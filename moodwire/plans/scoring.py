"""Queries for text cleaning, sentiment scoring and lexicon maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.text import clean_text, tokenize
from moodwire.operators import propagation, vocabulary
from moodwire.operators.evaluation import scorer_shift
from moodwire.operators.python_scorers import make_python_scorer, make_term_balance_fn
from moodwire.operators.scoring import enrich, with_tokens
from moodwire.operators.sql_surface import register_functions
from moodwire.plans.shared import archive_texts, lexicon_scorer
from moodwire.schemas import SCORE_COLUMNS
from moodwire.sources.inputs import Inputs


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive row's raw text and the cleaned text used for scoring."""
    posts = Inputs(spark, data_dir).spread("raw_posts")
    return posts.select("id", "text", clean_text("text").alias("clean_text"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each archive row into one row per token, with its zero-based index."""
    posts = Inputs(spark, data_dir).spread("raw_posts")
    return posts.select(
        "id", F.posexplode(tokenize("text")).alias("token_index", "token")
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archive row's polarity, subjectivity and label using the lexicon."""
    inputs = Inputs(spark, data_dir)
    scored_posts = enrich(inputs.spread("raw_posts"), lexicon_scorer(inputs))
    return scored_posts.select("id", "text", *SCORE_COLUMNS)


def sql_score_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live feed in Spark SQL using the library's public SQL functions."""
    inputs = Inputs(spark, data_dir)
    register_functions(spark, lexicon_scorer(inputs))
    return spark.sql(
        """
        WITH cleaned AS (
            SELECT id, received_at, clean_text(text) AS clean_text, tokenize(text) AS tokens
            FROM {tweets}
        ),
        scored AS (SELECT *, token_sentiment(tokens) AS scores FROM cleaned)
        SELECT id, received_at, clean_text, size(tokens) AS token_count,
               scores.polarity, scores.subjectivity, sentiment_label(scores.polarity) AS label
        FROM scored
        """,
        tweets=inputs.spread("tweets"),
    )


def custom_scorer_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich archive posts with a custom Python scorer and flag rows where it failed."""
    inputs = Inputs(spark, data_dir)
    scorer = make_python_scorer(make_term_balance_fn(inputs.table("lexicon")))
    return enrich(archive_texts(inputs), scorer).select(
        "id", *SCORE_COLUMNS, "scorer_failed"
    )


def term_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon term's contribution to the scores of the stored posts."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.term_contributions(
        with_tokens(archive_texts(inputs)), lexicon_scorer(inputs)
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary words in stored posts as candidates for new lexicon entries."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.lexicon_gaps(
        with_tokens(archive_texts(inputs)), lexicon_scorer(inputs)
    )


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate polarities for out-of-vocabulary words from word co-occurrence in posts."""
    inputs = Inputs(spark, data_dir)
    return propagation.expand_lexicon(
        with_tokens(archive_texts(inputs)), lexicon_scorer(inputs)
    )


def lexicon_swap_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label changes under the revised lexicon and check them against the expected labels."""
    inputs = Inputs(spark, data_dir)
    old_scorer = lexicon_scorer(inputs)
    new_scorer = lexicon_scorer(inputs, "revised_lexicon")
    return scorer_shift(inputs.spread("labelled_posts"), old_scorer, new_scorer)
