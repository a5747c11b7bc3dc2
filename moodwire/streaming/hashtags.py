"""Heavy-hitter hashtags per sentiment label over an unbounded stream, in bounded memory.

This is the mergeable form of the Misra-Gries summary, from Agarwal et al., "Mergeable Summaries"
(2012).
"""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.frames import top_n_per_group
from moodwire.functions.text import hashtags
from moodwire.operators.scoring import Scorer, enrich
from moodwire.sources.batch_tables import StateStore
from moodwire.streaming.runner import DEFAULT_TRIGGER, StreamJob


class FrequentHashtags:
    """Reports all hashtags with at least ``share`` of a label's uses, and none below half that.

    Each batch is counted exactly and merged into the stored counters. A label's ``k``-th largest
    count is then subtracted from all of its counters, leaving fewer than ``k``. Counts are thus
    underestimated by at most 1/``k`` of the label's uses, and ``k`` is chosen to bound that error
    at a quarter of ``share``. An extra row per label, with a null hashtag, holds the exact total.
    """

    def __init__(
        self, spark: SparkSession, path: str, share: Fraction = Fraction(1, 100)
    ):
        self.counters = StateStore(
            spark, path, "label string, hashtag string, uses bigint"
        )
        self._reported_share = share / 2
        self._k = math.ceil(4 / share)

    def start(
        self,
        tweets: DataFrame,
        checkpoint: str,
        scorer: Scorer,
        trigger: timedelta | None = DEFAULT_TRIGGER,
    ) -> StreamJob:
        def process_batch(batch_df: DataFrame, batch: str) -> None:
            if self.counters.last_batch() != batch:
                self.counters.save(batch, self._merged(enrich(batch_df, scorer)))

        return StreamJob(
            tweets.filter(F.col("text").contains("#")),
            process_batch,
            checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return ``label``, ``hashtag``, the estimated ``uses`` and the exact ``label_uses``."""
        label_total = F.max("uses").over(Window.partitionBy("label"))
        numerator, denominator = self._reported_share.as_integer_ratio()
        is_frequent = F.col("uses") * denominator >= F.col("label_uses") * numerator
        counters = self.counters.read().withColumn("label_uses", label_total)
        return counters.filter(F.isnotnull("hashtag") & is_frequent)

    def _merged(self, posts: DataFrame) -> DataFrame:
        occurrences = posts.select(
            "label", F.explode(hashtags("text")).alias("hashtag")
        ).select(
            "label",
            F.explode(F.array("hashtag", F.lit(None))).alias("hashtag"),
            F.lit(1).alias("uses"),
        )
        counts = (
            occurrences.unionByName(self.counters.read())
            .groupBy("label", "hashtag")
            .agg(F.sum("uses").alias("uses"))
        )
        # The label's total row ranks first, so the k-th hashtag has rank k + 1.
        cutoff_rank = self._k + 1
        top_counts = top_n_per_group(
            counts, ["label"], [F.desc("uses"), "hashtag"], cutoff_rank
        )
        cutoff_count = F.when(F.col("place") == cutoff_rank, F.col("uses")).otherwise(0)
        decrement = F.when(
            F.isnotnull("hashtag"),
            F.max(cutoff_count).over(Window.partitionBy("label")),
        )
        return top_counts.withColumn(
            "uses", F.col("uses") - decrement.otherwise(0)
        ).filter(F.col("uses") > 0)
