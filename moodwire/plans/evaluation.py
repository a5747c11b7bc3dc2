"""Queries that build labelled datasets and evaluate the lexicon scorer on them."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from moodwire.folders import create_temp_folder
from moodwire.jobs.accuracy import check_accuracy
from moodwire.operators import evaluation
from moodwire.operators.evaluation import DEFAULT_SAMPLE_SIZE
from moodwire.operators.generators import (
    Pools,
    generate_labelled_corpus,
    generate_load_test_posts,
)
from moodwire.operators.scoring import enrich
from moodwire.plans.shared import lexicon_scorer
from moodwire.sources.inputs import Inputs
from moodwire.sources.jsonl import read_labelled, write_labelled


def validate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled posts as JSON Lines and evaluate the scorer on the full export."""
    inputs = Inputs(spark, data_dir)
    path = create_temp_folder(spark, "labelled")
    write_labelled(inputs.spread("labelled_posts"), path)
    return check_accuracy(spark, path, lexicon_scorer(inputs), sample_size=0).drop(
        "last_id"
    )


def sample_accuracy(
    spark: SparkSession, data_dir: str, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Compute accuracy on the first ``sample_size`` labelled posts; 0 selects all posts."""
    return evaluation.accuracy(_score_labelled_posts(spark, data_dir, sample_size))


def misclassified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled posts that the scorer misclassifies."""
    return evaluation.misclassified(_score_labelled_posts(spark, data_dir))


def first_misclassifications(
    spark: SparkSession, data_dir: str, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Return the first ten misclassified posts in the sample used by ``sample_accuracy``."""
    return evaluation.first_misclassified(
        _score_labelled_posts(spark, data_dir, sample_size)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts for each pair of true class and predicted label."""
    return evaluation.confusion_matrix(_score_labelled_posts(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorer's precision, recall and F1 for each class."""
    return evaluation.class_metrics(_score_labelled_posts(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for 121 pairs of polarity thresholds and flag the best pair."""
    return evaluation.threshold_sweep(_score_labelled_posts(spark, data_dir))


def labelled_jsonl_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the labelled posts through JSON Lines; all values must be preserved."""
    path = create_temp_folder(spark, "labelled")
    write_labelled(Inputs(spark, data_dir).spread("labelled_posts"), path)
    return read_labelled(spark, path)


def build_load_test_posts(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    clock: datetime = datetime(2024, 3, 11, tzinfo=timezone.utc),
) -> DataFrame:
    """Generate load-test posts using the labelled dataset's row count, phrases and users."""
    labelled = Inputs(spark, data_dir).table("labelled_posts")
    pools = Pools.from_labelled(labelled)
    return generate_load_test_posts(
        spark, labelled.count(), pools, seed=seed, clock=clock
    )


def build_labelled_corpus(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate a corpus of the same size from the labelled posts and write it as JSON Lines."""
    labelled = Inputs(spark, data_dir).table("labelled_posts")
    pools = Pools.from_labelled(labelled)
    path = create_temp_folder(spark, "corpus")
    write_labelled(generate_labelled_corpus(spark, labelled.count(), pools, seed), path)
    return read_labelled(spark, path)


def _score_labelled_posts(
    spark: SparkSession, data_dir: str, sample_size: int = 0
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    read_table = inputs.table if sample_size else inputs.spread
    sample = evaluation.first_posts(read_table("labelled_posts"), sample_size)
    return enrich(sample, lexicon_scorer(inputs))
