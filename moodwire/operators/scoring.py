"""Enrich posts with cleaned text, tokens, polarity, subjectivity and a sentiment label."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.frames import with_column_evaluated_once
from moodwire.functions.scores import (
    LOWER_THRESHOLD,
    POINTS_PER_UNIT,
    UPPER_THRESHOLD,
    mean_score_sql,
    sentiment_label,
)
from moodwire.functions.text import tokenize
from moodwire.operators.lookup import MAX_INLINE_WORDS, TokenLookup

Scorer = Callable[[DataFrame], DataFrame]
"""Adds both scores and ``label`` to posts that have ``text``, ``clean_text`` and ``tokens``."""

# Fixed-point scale for hit scores. A hit multiplies a lexicon value and an intensity (both in
# hundredths) by a factor in tenths (10, or -5 if negated), so it is an integer at this scale.
HIT_UNITS = 100_000

_INTENSITY = "get(_entries, i - 1).intensity"
IS_MODIFIED_SQL = f"{_INTENSITY} IS NOT NULL"
IS_NEGATED_SQL = f"get(_entries, i - if({IS_MODIFIED_SQL}, 2, 1)).negates IS NOT NULL"

SUMS_SQL = """named_struct(
    'hits', size(_hits),
    'polarity', aggregate(_hits.polarity, 0L, (total, one) -> total + one),
    'subjectivity', aggregate(_hits.subjectivity, 0L, (total, one) -> total + one)
)"""
"""SQL expression that counts a post's ``_hits`` and sums their scores."""


def hits_sql(**extra_fields: str) -> str:
    """Return SQL for the hits in a post's ``_entries``. Extra fields may use token index ``i``."""
    intensity_sql = f"coalesce({_INTENSITY}, 100)"
    fields = {
        "polarity": (
            f"greatest(-10000, least(10000, entry.polarity * {intensity_sql}))"
            f" * if({IS_NEGATED_SQL}, -5, 10)"
        ),
        "subjectivity": f"greatest(0, least(10000, entry.subjectivity * {intensity_sql})) * 10",
        **extra_fields,
    }
    hit_sql = (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )
    token_hits_sql = f"transform(_entries, (entry, i) -> if(entry.polarity IS NULL, null, {hit_sql}))"
    return f"array_compact({token_hits_sql})"


def hit_mean_sql(score_field: str) -> str:
    """Return SQL for a post's mean polarity or subjectivity from ``_sums`` (0 if no hits)."""
    divisor = f"{HIT_UNITS // POINTS_PER_UNIT}L * greatest(_sums.hits, 1)"
    return mean_score_sql(f"_sums.{score_field}", divisor)


def enrich(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``clean_text``, ``tokens`` and the scorer's columns to any DataFrame with ``text``."""
    return scorer(
        with_tokens(posts).withColumn("clean_text", F.array_join("tokens", " "))
    )


def with_tokens(posts: DataFrame) -> DataFrame:
    """Tokenize ``text`` into a ``tokens`` column."""
    return posts.withColumn("tokens", tokenize("text"))


class LexiconScorer:
    """Scores tokens against a lexicon of terms, modifiers and negators.

    Each token that matches a *term* is a hit with that term's polarity and subjectivity. A
    *modifier* immediately before it scales both scores, clamped to their valid ranges. A *negator*
    immediately before the term or its modifier multiplies the polarity by -0.5. A post's scores
    are the means over its hits, rounded to four decimal places, or 0 if there are no hits. Lexicon
    values are rounded to two decimal places.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        lower: float = LOWER_THRESHOLD,
        upper: float = UPPER_THRESHOLD,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        self.thresholds = (lower, upper)
        self.lookup = TokenLookup(_lexicon_entries(lexicon), max_inline_words)
        self._hits = F.expr(hits_sql())
        self._scores = {
            name: F.expr(hit_mean_sql(name)) for name in ("polarity", "subjectivity")
        }
        self._scores["label"] = sentiment_label(self._scores["polarity"], lower, upper)

    def __call__(self, posts: DataFrame) -> DataFrame:
        with_hits = self.with_entries(posts).withColumn("_hits", self._hits)
        with_sums = with_column_evaluated_once(with_hits, "_sums", F.expr(SUMS_SQL))
        return with_sums.withColumns(self._scores).drop("_entries", "_hits", "_sums")

    def with_entries(self, posts: DataFrame) -> DataFrame:
        """Add ``_entries`` with each token's lexicon entry, or null if it is not in the lexicon."""
        return self.lookup.attach(posts, "tokens", "_entries")


def _lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """Build the lookup table, with values in hundredths. Fields unused by a word's kind are null."""

    def scaled_field_sql(name: str, kind: str, default: int) -> str:
        value_sql = f"CAST(round(coalesce({name}, {default}) * 100) AS INT)"
        return f"if(kind = '{kind}', {value_sql}, null) AS {name}"

    fields = [
        scaled_field_sql("polarity", "term", 0),
        scaled_field_sql("subjectivity", "term", 0),
        scaled_field_sql("intensity", "modifier", 1),
        "if(kind = 'negator', true, null) AS negates",
    ]
    return lexicon.selectExpr("word", f"struct({', '.join(fields)}) AS value")
