"""Estimate polarities for unknown words by label propagation on the bipartite post-word graph.

Follows Zhu and Ghahramani, "Learning from Labeled and Unlabeled Data with Label Propagation"
(2002), with the lexicon terms as the clamped nodes. Values propagate along the edges between a
post and its words, so word pairs are never generated.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import cached, explode_without_recompute, compute_num_tasks
from moodwire.operators.lookup import salted_join
from moodwire.operators.scoring import LexiconScorer
from moodwire.operators.vocabulary import with_unknown_words

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_WORD = 64
_ITERATIONS_PER_WRITE = 5
_MIN_EDGES_PER_TASK = 25_000
_MAX_EDGES_PER_TASK = 5_000_000


def expand_lexicon(
    posts: DataFrame,
    lexicon: LexiconScorer,
    n_iterations: int = 10,
    min_posts: int = 5,
    max_post_fraction: Fraction = Fraction(2, 100),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each candidate ``word`` with its estimated ``polarity`` and its ``posts`` count.

    The input needs a unique ``id`` and a ``tokens`` column. Candidates are out-of-lexicon words
    that occur in at least ``min_posts`` posts and at most ``max_post_fraction`` of all posts. Their
    polarity is initialized to 0. Each iteration sets every post to the mean polarity of its
    distinct terms and candidates, then sets every candidate to the mean polarity of its posts.
    """
    post_words = materialize(with_unknown_words(posts.select("id", "tokens"), lexicon))
    occurrences = explode_without_recompute(post_words, "unknown", "word")
    is_candidate = F.col("posts").between(
        min_posts, int(post_words.count() * max_post_fraction)
    )
    post_counts = occurrences.groupBy("word").agg(F.count("*").alias("posts"))
    candidates = materialize(post_counts.filter(is_candidate))
    estimated_bytes, n_edges = candidates.agg(
        F.zeroifnull(F.sum(F.octet_length("word") + _BYTES_PER_WORD)),
        F.zeroifnull(F.sum("posts")),
    ).first()

    def join_words(df: DataFrame, words: DataFrame) -> DataFrame:
        if estimated_bytes <= max_broadcast_bytes:
            return df.join(F.broadcast(words), "word")
        return salted_join(df, words, "word", spread_by="id")

    # Partition and sort edges by post id so that broadcast iterations only shuffle partial sums.
    n_tasks = compute_num_tasks(
        posts.sparkSession, n_edges, _MIN_EDGES_PER_TASK, _MAX_EDGES_PER_TASK
    )
    candidate_edges = join_words(occurrences, candidates.select("word"))
    with cached(
        candidate_edges.repartition(n_tasks, "id").sortWithinPartitions("id")
    ) as edges:
        polarities = candidates.withColumn("polarity", F.lit(0.0))
        for iteration in range(1, n_iterations + 1):
            polarities = _propagate_once(
                join_words(edges, polarities.select("word", "polarity"))
            )
            if iteration % _ITERATIONS_PER_WRITE == 0 or iteration == n_iterations:
                polarities = materialize(polarities)
    return polarities


def _propagate_once(scored_edges: DataFrame) -> DataFrame:
    post_window = Window.partitionBy("id")
    polarity_sum = F.col("term_polarity") + F.sum("polarity").over(post_window)
    n_words = F.col("terms") + F.count("*").over(post_window)
    return (
        scored_edges.select("word", (polarity_sum / n_words).alias("post_value"))
        .groupBy("word")
        .agg(F.count("*").alias("posts"), F.avg("post_value").alias("polarity"))
    )
