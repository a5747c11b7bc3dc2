"""Score posts with a user-defined Python function instead of the lexicon."""

import logging
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.frames import with_column_evaluated_once
from moodwire.functions.scores import sentiment_label
from moodwire.operators.scoring import Scorer

logger = logging.getLogger(__name__)

ScoreFunction = Callable[[str], tuple[float, float]]
"""A function that maps cleaned text to ``(polarity, subjectivity)``."""


def make_python_scorer(score_fn: ScoreFunction) -> Scorer:
    """Build a scorer from a function that maps cleaned text to polarity and subjectivity.

    Empty text scores (0, 0) without calling ``score_fn``. If the function raises or returns
    out-of-range scores, the post also scores (0, 0), ``scorer_failed`` is set, ``scorer_error``
    holds the error and the executor logs a warning. Texts are sent to Python in Arrow batches,
    and duplicates within a batch are scored once.
    """

    # Nested functions are pickled by value, so workers don't need this package installed.
    def safe_score(text: str) -> tuple[float, float, str | None]:
        if not text:
            return 0.0, 0.0, None
        try:
            polarity, subjectivity = map(float, score_fn(text))
        except Exception as error:
            return 0.0, 0.0, repr(error)
        if not (-1 <= polarity <= 1 and 0 <= subjectivity <= 1):
            return 0.0, 0.0, f"scores out of range: {polarity}, {subjectivity}"
        return polarity, subjectivity, None

    @F.pandas_udf("polarity double, subjectivity double, error string")
    def score_batch(texts: pd.Series) -> pd.DataFrame:
        results_by_text = {text: safe_score(text) for text in set(texts)}
        rows = [results_by_text[text] for text in texts]
        errors = [error for _, _, error in rows if error]
        if errors:
            logger.warning(
                "The scorer failed on %d texts, first with %s", len(errors), errors[0]
            )
        return pd.DataFrame(rows, columns=["polarity", "subjectivity", "error"])

    def score_posts(posts: DataFrame) -> DataFrame:
        polarity = F.round("_scores.polarity", 4)
        columns = {
            "polarity": polarity,
            "subjectivity": F.round("_scores.subjectivity", 4),
            "label": sentiment_label(polarity),
            "scorer_failed": F.col("_scores.error").isNotNull(),
            "scorer_error": F.col("_scores.error"),
        }
        scored = with_column_evaluated_once(posts, "_scores", score_batch("clean_text"))
        return scored.withColumns(columns).drop("_scores")

    return score_posts


def make_term_balance_fn(lexicon: DataFrame) -> ScoreFunction:
    """Build a function for ``make_python_scorer`` that counts positive and negative terms.

    Polarity is ``(positive - negative) / (positive + negative)``, and subjectivity is the fraction
    of tokens that are such terms. Modifiers and negators are ignored. The function raises
    ``ValueError`` for text with no positive or negative terms. The terms are broadcast, so they
    are sent once per worker rather than with every task.
    """
    polarity = F.col("polarity")
    terms = lexicon.where((F.col("kind") == "term") & (polarity != 0))
    is_positive_by_word = dict(terms.select("word", polarity > 0).toLocalIterator())
    broadcast_terms = lexicon.sparkSession.sparkContext.broadcast(is_positive_by_word)

    def score_text(text: str) -> tuple[float, float]:
        tokens = text.split(" ")
        is_positive = broadcast_terms.value
        matches = [is_positive[token] for token in tokens if token in is_positive]
        if not matches:
            raise ValueError("no term with a polarity")
        return (2 * sum(matches) - len(matches)) / len(matches), len(matches) / len(
            tokens
        )

    return score_text
