"""Word statistics for explaining scores and keeping the lexicon up to date.

The input has one row per post, with a ``tokens`` column. Words are deduplicated within each row,
so only per-word totals are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.frames import explode_without_recompute, top_n_per_group
from moodwire.operators.scoring import (
    HIT_UNITS,
    IS_MODIFIED_SQL,
    IS_NEGATED_SQL,
    LexiconScorer,
    hits_sql,
)
from moodwire.schemas import LABELS


def term_contributions(posts: DataFrame, lexicon: LexiconScorer) -> DataFrame:
    """Count how often each term is matched, modified and negated, and sum its polarity."""
    hits_expr = hits_sql(
        word="tokens[i]", modified=IS_MODIFIED_SQL, negated=IS_NEGATED_SQL
    )
    hits = lexicon.with_entries(posts).selectExpr(f"{hits_expr} AS hit")
    # To count posts per term, append an entry with a null hit for each distinct term in a post.
    words = F.concat("hit.word", F.array_distinct("hit.word")).alias("word")
    return (
        hits.select(F.inline(F.arrays_zip(words, "hit")))
        .groupBy("word")
        .agg(
            F.count("hit").alias("hits"),
            F.count_if(F.isnull("hit")).alias("posts"),
            F.count_if("hit.modified").alias("modified"),
            F.count_if("hit.negated").alias("negated"),
            (F.sum("hit.polarity") / HIT_UNITS).alias("polarity_sum"),
        )
    )


def with_unknown_words(posts: DataFrame, lexicon: LexiconScorer) -> DataFrame:
    """Replace ``tokens`` with ``unknown``, the distinct tokens missing from the lexicon.

    ``terms`` counts the post's distinct lexicon terms and ``term_polarity`` sums their polarities.
    """
    with_entries = lexicon.with_entries(
        posts.withColumn("tokens", F.array_distinct("tokens"))
    )
    polarities = F.array_compact("_entries.polarity")
    polarity_hundredths = F.aggregate(
        polarities, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    unknown = F.zip_with(
        "tokens", "_entries", lambda token, entry: F.when(entry.isNull(), token)
    )
    columns = {
        "unknown": F.array_compact(unknown),
        "terms": F.size(polarities),
        "term_polarity": polarity_hundredths / 100,
    }
    return with_entries.withColumns(columns).drop("tokens", "_entries")


def lexicon_gaps(posts: DataFrame, lexicon: LexiconScorer) -> DataFrame:
    """Return unknown words from posts with no lexicon terms, with each word's unscored share."""
    return (
        explode_without_recompute(
            with_unknown_words(posts, lexicon), "unknown", "token"
        )
        .groupBy("token")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("terms") == 0).alias("unscored_posts"),
        )
        .filter(F.col("unscored_posts") > 0)
        .withColumn("unscored_share", F.col("unscored_posts") / F.col("posts"))
    )


def top_words_per_label(
    posts: DataFrame, lexicon: LexiconScorer, size: int = 25, min_posts: int = 10
) -> DataFrame:
    """Return the top non-lexicon words per label, by the share of their posts with that label."""
    word_counts = (
        explode_without_recompute(
            with_unknown_words(posts, lexicon), "unknown", "token"
        )
        .groupBy("token")
        .agg(
            F.count("*").alias("posts"),
            *(F.count_if(F.col("label") == label).alias(label) for label in LABELS),
        )
        .filter(F.col("posts") >= min_posts)
    )
    shares = (
        word_counts.unpivot(["token", "posts"], list(LABELS), "label", "label_posts")
        .filter(F.col("label_posts") > 0)
        .withColumn("label_share", F.col("label_posts") / F.col("posts"))
    )
    order_by = [F.desc("label_share"), F.desc("label_posts"), "token"]
    return top_n_per_group(shares, ["label"], order_by, size).select(
        "label", "place", "token", "posts", "label_posts", "label_share"
    )
