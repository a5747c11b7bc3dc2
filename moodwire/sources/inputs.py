"""Read input tables from a data directory using their declared schemas."""

import math

from pyspark.sql import DataFrame, SparkSession

from moodwire import schemas
from moodwire.folders import Folder
from moodwire.frames import compute_num_tasks

SCHEMAS = {
    "raw_posts": schemas.POST_SCHEMA,
    "post_messages": schemas.MESSAGE_SCHEMA,
    "tweets": schemas.TWEET_SCHEMA,
    "labelled_posts": schemas.LABELLED_POST_SCHEMA,
    "lexicon": schemas.LEXICON_SCHEMA,
    "revised_lexicon": schemas.LEXICON_SCHEMA,
    "track_rules": schemas.TRACK_RULE_SCHEMA,
}

# Text processing is expensive enough to justify a task per 256 KiB of Parquet, but Spark's minimum
# file split size is 4 MiB.
_MIN_BYTES_PER_TASK = 256 * 2**10
_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20
_MAX_CACHE_BYTES_PER_CORE = 2**30


class Inputs:
    """A data directory where each table is a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir
        self._sizes: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table for heavy per-row work; repartition only if too small to use all cores."""
        num_tasks = self.tasks(name)
        if math.ceil(self._size(name) / _MIN_SPLIT_BYTES) * 2 > num_tasks:
            return self.table(name)
        return self.table(name).repartition(num_tasks)

    def tasks(self, name: str, num_chunks: int = 1) -> int:
        """Return the task count for text processing on a table, or on one of its equal chunks."""
        return compute_num_tasks(
            self.spark,
            self._size(name) // num_chunks,
            _MIN_BYTES_PER_TASK,
            _MAX_SPLIT_BYTES,
        )

    def cacheable_parts(self, name: str) -> int:
        """Return how many chunks to split a table into so that each fits in the executor cache."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return math.ceil(self._size(name) / (num_cores * _MAX_CACHE_BYTES_PER_CORE))

    def _size(self, name: str) -> int:
        if name not in self._sizes:
            self._sizes[name] = Folder(self.spark, self._path(name)).size()
        return self._sizes[name]

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
