"""Fixed-point score arithmetic and sentiment labels.

Scores have four decimal places and are summed as integer *points* of 0.0001. Unlike floating-point
sums, the results do not depend on partitioning or batch boundaries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS_PER_UNIT = 10_000

# Polarities between these thresholds (inclusive) are neutral.
LOWER_THRESHOLD = -0.1
UPPER_THRESHOLD = 0.1


def score_to_points(score: Column | str) -> Column:
    """Convert a score with four decimal places to integer points."""
    score = F.col(score) if isinstance(score, str) else score
    return F.rint(score * POINTS_PER_UNIT).cast("bigint")


def mean_score_sql(point_sum: str, count: str) -> str:
    """Build SQL for the mean score to four decimal places, or null if the count is 0.

    Ties round away from zero: the magnitude grows by half the divisor before ``div`` truncates.
    """
    numerator = f"2 * ({point_sum}) + if(({point_sum}) < 0, -1, 1) * ({count})"
    return f"(({numerator}) div if(({count}) = 0, null, 2 * ({count}))) / {POINTS_PER_UNIT}D"


def mean_score(point_sum: str = "polarity_points", count: str = "total") -> Column:
    """Compute the mean score to four decimal places from point sum and count columns."""
    return F.expr(mean_score_sql(point_sum, count))


def sentiment_label(
    polarity: Column,
    lower: Column | float = LOWER_THRESHOLD,
    upper: Column | float = UPPER_THRESHOLD,
) -> Column:
    """Return ``positive`` above ``upper``, ``negative`` below ``lower``, otherwise ``neutral``."""
    return (
        F.when(polarity > upper, "positive")
        .when(polarity < lower, "negative")
        .otherwise("neutral")
    )


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
