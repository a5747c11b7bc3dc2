"""Document quality filtering with two fixed rules and an isolation forest on text statistics.

The forest is trained on good documents only, so it also rejects kinds of low-quality text that are
absent from the labels. Both good and bad labels are then used to tune the anomaly score threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import BROADCAST_ROWS, sample_by_hash
from moodwire.llm.batches import (
    batch_udf,
    to_struct_array,
    sanitized_text,
    with_struct_fields,
)
from moodwire.llm.isolation_forest import IsolationForest
from moodwire.llm.text_statistics import COUNT_COLUMNS, compute_rule_statistics
from moodwire.llm.words import to_list_array

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000
_SCORE_BINS = 10_000
_COUNT_FIELDS = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)


@dataclass(frozen=True)
class QualityModel:
    """Scores at or above ``threshold`` are anomalous. Without a forest, all documents score 0."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def assess(self, texts: pa.Array) -> pa.StructArray:
        counts, ratios = compute_rule_statistics(texts)
        scores = self.forest.score(ratios) if self.forest else np.zeros(len(texts))
        return to_struct_array(**counts, anomaly_score=scores)

    def score_shares(self, shares: pa.ListArray) -> pa.Array:
        return pa.array(
            self.forest.score(shares.flatten().to_numpy().reshape(len(shares), -1))
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, fit_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> QualityModel:
    """Fit a model from ``labels``, which map ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad).

    The forest is trained on at most ``fit_rows`` good documents, sampled by hash. The threshold
    minimizes classification errors over all labelled documents that pass the fixed rules. Null
    labels are ignored, a document with conflicting labels is treated as bad, and duplicate rows
    count once. If no good document passes the fixed rules, the model rejects nothing.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("is_good"))
    )
    texts = docs.select("doc_id", "text")
    if doc_labels.count() <= BROADCAST_ROWS:
        texts = texts.join(F.broadcast(doc_labels), "doc_id", "left_semi")
    metrics_udf = batch_udf(
        docs.sparkSession,
        _compute_text_metrics,
        f"{_COUNT_FIELDS}, shares array<double>",
    )
    metrics = with_struct_fields(texts, metrics_udf(sanitized_text())).filter(
        ~fails_fixed_rules()
    )
    labelled = materialize(
        metrics.select("doc_id", "shares").distinct().join(doc_labels, "doc_id")
    )

    sampled = sample_by_hash(
        labelled.filter("is_good"), ["doc_id", "shares"], fit_rows, seed
    )
    training_features = sorted(row.shares for row in sampled.collect())
    if not training_features:
        return QualityModel()
    forest = IsolationForest.fit(np.array(training_features), seed=seed)
    return QualityModel(forest, _find_best_threshold(labelled, forest))


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the rule counts, ``anomaly_score``, and the ``base_failed`` and ``kept`` flags.

    Words are delimited by ASCII whitespace. Over the whole text, ``n_words`` counts words,
    ``word_chars`` their code points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in word
    trigrams that occur at least twice.

    Null or empty text has no words and fails. Rows are scored independently, so duplicates and null
    ids are assessed like any other row. Existing columns with the output names are overwritten.
    """
    assess_udf = batch_udf(
        docs.sparkSession, model.assess, f"{_COUNT_FIELDS}, anomaly_score double"
    )
    passes_quality = ~fails_fixed_rules() & (F.col("anomaly_score") < model.threshold)
    flag_columns = {"base_failed": fails_fixed_rules(), "kept": passes_quality}
    return with_struct_fields(docs, assess_udf(sanitized_text())).withColumns(
        flag_columns
    )


def fails_fixed_rules() -> Column:
    """Return a predicate on the rule counts that flags too short or too repetitive documents."""
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | too_repetitive


def _find_best_threshold(labelled: DataFrame, forest: IsolationForest) -> float:
    """Return the median of the thresholds that minimize errors, using a histogram of all scores."""
    score_udf = batch_udf(
        labelled.sparkSession, QualityModel(forest).score_shares, "double"
    )
    binned = labelled.select(
        "is_good", F.floor(score_udf(F.col("shares")) * _SCORE_BINS).alias("step")
    )
    # Raising the threshold past a bin accepts its documents: bad ones add errors, good ones remove them.
    error_deltas = np.zeros(_SCORE_BINS + 2, np.int64)
    for is_good, bin_index, count in (
        binned.groupBy("is_good", "step").count().collect()
    ):
        error_deltas[bin_index + 1] += -count if is_good else count
    errors = np.cumsum(error_deltas)
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_BINS


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    counts, ratios = compute_rule_statistics(texts)
    feature_vectors = to_list_array(
        ratios.ravel(), np.arange(len(ratios) + 1) * ratios.shape[1]
    )
    return to_struct_array(**counts, shares=feature_vectors)
