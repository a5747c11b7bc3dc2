"""Cleaning steps that filter or rewrite documents based on the operators' results.

Each step returns its input columns. Columns other than ``text`` pass through unchanged regardless
of their names, except for ``n_chars``, which, if present, is recomputed when the text changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.decontamination import find_leaks
from moodwire.llm.personal_data import PersonalDataModel, find_personal_data
from moodwire.llm.quality import QualityModel, assess_quality


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Drop documents that fail ``assess_quality``, including those with null or empty text."""
    return _filter_and_rewrite_text(
        docs, lambda texts: assess_quality(texts, model).filter("kept"), "text"
    )


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, max_hit_ratio: float = 0.5
) -> DataFrame:
    """Remove the passages detected by ``find_leaks``. Null and empty texts are kept.

    A document is dropped entirely if its fraction of leaked words exceeds ``max_hit_ratio``, since
    the remaining text is then likely to be about the benchmark as well.
    """
    is_within_threshold = F.col("n_hit") <= max_hit_ratio * F.col("n_words")
    return _filter_and_rewrite_text(
        docs,
        lambda texts: find_leaks(texts, benchmark).filter(is_within_threshold),
        "clean_text",
    )


def mask_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace PII detected by ``find_personal_data`` with ``[KIND]``. No rows are dropped."""
    return _filter_and_rewrite_text(
        docs, lambda texts: find_personal_data(texts, model), "masked_text"
    )


def _filter_and_rewrite_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], new_text_col: str
) -> DataFrame:
    """Apply ``transform``, which may filter rows, and replace ``text`` with ``new_text_col``.

    The original columns are packed into a struct during the transform to avoid name collisions.
    """
    transformed = transform(docs.select("text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col(new_text_col))
    if "n_chars" in docs.columns:
        length = F.length(new_text_col).cast(docs.schema["n_chars"].dataType)
        is_changed = F.col(new_text_col) != F.col("text")
        row = row.withField(
            "n_chars", F.when(is_changed, length).otherwise(F.col("row.n_chars"))
        )
    return transformed.select(row.alias("row")).select("row.*")
