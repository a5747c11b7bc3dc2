"""The output tables of the load and ingest jobs."""

from pyspark.sql import SparkSession

from moodwire.schemas import MESSAGE_SCHEMA, POST_SCHEMA
from moodwire.sources.batch_tables import AppendTable, BatchMetadataTable
from moodwire.sources.posts_table import PostsTable, PostStore

LEDGER_COUNTS = ("messages", "written", "duplicates", "rejected")
LEDGER_SCHEMA = "received_date date, " + ", ".join(
    f"{name} bigint" for name in LEDGER_COUNTS
)


class Warehouse:
    """A directory containing the posts table and its audit tables.

    ``quarantine`` stores rejected messages byte for byte, ``rejected_posts`` stores rejected
    archive rows, ``ledger`` counts message outcomes per batch and arrival date, and ``timings``
    records the duration of each micro-batch. ``posts`` defaults to a Parquet table in the same
    directory unless another store is provided.
    """

    def __init__(self, spark: SparkSession, path: str, posts: PostStore | None = None):
        self.path = path
        self.posts = posts or PostsTable(spark, f"{path}/posts")
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", f"{MESSAGE_SCHEMA}, reason string"
        )
        self.rejected_posts = AppendTable(
            spark, f"{path}/rejected_posts", f"{POST_SCHEMA}, reason string"
        )
        self.ledger = AppendTable(spark, f"{path}/ledger", LEDGER_SCHEMA)
        self.timings = BatchMetadataTable(
            spark, f"{path}/timings", "duration_seconds double"
        )
