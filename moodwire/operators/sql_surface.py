"""Temporary SQL functions and views (``posts``, ``post_summary``) exposed to user queries."""

import re

from pyspark.sql import DataFrame, SparkSession

from moodwire.functions.scores import POINTS_PER_UNIT, mean_score_sql
from moodwire.functions.text import MENTION_PATTERN, SPECIAL_CHARS_PATTERN, URL_PATTERN
from moodwire.operators.lookup import sql_string
from moodwire.operators.scoring import SUMS_SQL, LexiconScorer, hit_mean_sql, hits_sql

MEAN_POLARITY_SQL = mean_score_sql(
    f"sum(CAST(rint(polarity * {POINTS_PER_UNIT}) AS BIGINT))", "count(*)"
)
"""Aggregate expression for the exact mean of ``polarity``, rounded to four decimal places."""

SAMPLE_CHECKS = {
    "row count": "SELECT count(*) FROM posts",
    "labels": (
        "SELECT label, count(*), round(avg(polarity::numeric(5, 4)), 4) FROM posts GROUP BY label"
    ),
    "preview": "SELECT clean_text, tokens, label FROM posts LIMIT 10",
    "summary view": "SELECT * FROM post_summary",
}
"""Sanity-check queries for verifying an ingestion run."""


def dialect_warning(statement: str) -> str | None:
    """Return a warning for bare numeric casts, whose results differ in Spark and PostgreSQL."""
    if re.search(r"(?i)(?:::|\bAS\s)\s*(?:numeric|decimal)\b(?!\s*\()", statement):
        return "A bare numeric has no decimal places in Spark; write numeric(38, 18) to keep them."
    return None


def register_functions(spark: SparkSession, scorer: LexiconScorer) -> None:
    """Register the cleaner, tokenizer, scorer and labeller as temporary SQL functions.

    The functions are ``clean_text(text)``, ``tokenize(text)``, ``sentiment_label(polarity)`` and
    ``sentiment(text)``, which returns a struct of ``polarity`` and ``subjectivity``. For tokenized
    input, ``token_sentiment(tokens)`` skips the cleaning step. All are SQL UDFs, so Spark inlines
    them into the query plan for both batch and streaming queries.
    """
    cleaned_sql = "coalesce(text, '')"
    for pattern in (URL_PATTERN, MENTION_PATTERN, SPECIAL_CHARS_PATTERN):
        cleaned_sql = f"regexp_replace({cleaned_sql}, {sql_string(pattern)}, ' ')"
    means = ", ".join(
        f"'{name}', {hit_mean_sql(name)}" for name in ("polarity", "subjectivity")
    )
    scores_sql = _chain_sql_steps(
        f"named_struct({means})",
        _entries=scorer.lookup.inline_sql("tokens"),
        _hits=hits_sql(),
        _sums=SUMS_SQL,
    )
    lower, upper = scorer.thresholds
    definitions = {
        "tokenize(text STRING)": f"array_remove(split(lower({cleaned_sql}), ' '), '')",
        "clean_text(text STRING)": "array_join(tokenize(text), ' ')",
        "token_sentiment(tokens ARRAY<STRING>)": scores_sql,
        "sentiment(text STRING)": "token_sentiment(tokenize(text))",
        "sentiment_label(polarity DOUBLE)": (
            f"CASE WHEN polarity > {upper}D THEN 'positive' "
            f"WHEN polarity < {lower}D THEN 'negative' ELSE 'neutral' END"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_views(posts: DataFrame) -> None:
    """Register the ``posts`` and ``post_summary`` temporary views over enriched posts."""
    posts.createOrReplaceTempView("posts")
    register_summary_view(posts.sparkSession)


def register_summary_view(spark: SparkSession) -> None:
    """Register ``post_summary``, a non-materialized view recomputed from ``posts`` on each read."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW post_summary AS
        SELECT label, count(*) AS total, {MEAN_POLARITY_SQL} AS avg_polarity
        FROM posts
        GROUP BY label
        """)


def _chain_sql_steps(result: str, **steps: str) -> str:
    """Bind each step to a lambda parameter so it runs once, as SQL UDFs have no local variables."""
    for name, step_sql in reversed(steps.items()):
        result = f"transform(array({step_sql}), {name} -> {result})[0]"
    return result
