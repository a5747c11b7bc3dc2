"""Read and write labelled posts as JSON Lines: the wire format plus an ``expected_label`` key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.folders import VersionedOutput
from moodwire.functions.wire import encode_post
from moodwire.operators.intake import parse_payloads
from moodwire.schemas import POST_COLUMNS

_EXTRA_KEYS = ("expected_label",)


def write_labelled(labelled_df: DataFrame, path: str) -> str:
    """Export labelled posts as a new version that supersedes earlier ones; return its path."""
    lines_df = labelled_df.select(encode_post(_EXTRA_KEYS))
    with VersionedOutput(labelled_df.sparkSession, path).publishing() as version_dir:
        lines_df.write.mode("append").text(version_dir.path)
    return version_dir.path


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export at ``path``, or any other JSON Lines file or directory.

    The job fails on any line that is not exactly one object matching the schema, or that has an
    unparseable timestamp. Spark's ``FAILFAST`` mode would accept trailing text, arrays and
    malformed values in pruned columns.
    """
    exports = VersionedOutput(spark, path)
    lines_df = spark.read.text(
        exports.folder().path if exports.latest_number() else path
    )
    posts_df = parse_payloads(
        lines_df.withColumnRenamed("value", "payload"), _EXTRA_KEYS
    )
    is_valid = ~F.col("corrupt") & (F.isnull("time_text") | F.isnotnull("posted_at"))
    error_message = F.concat(F.lit(f"Malformed line in {path}: "), "payload")
    return posts_df.filter(F.assert_true(is_valid, error_message).isNull()).select(
        *POST_COLUMNS, *_EXTRA_KEYS
    )
