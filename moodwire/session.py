"""Spark session configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default type, this one has Parquet statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a call site for every column doubles plan construction time on every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, these two settings let later micro-batches reuse the code compiled for the first.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "moodwire") -> SparkSession.Builder:
    """Return a builder with ``SETTINGS``, leaving master and resources to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
