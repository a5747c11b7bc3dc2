"""Replay a recorded table as a stream, in its original arrival order."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from moodwire.folders import Folder, create_temp_folder
from moodwire.frames import repartition_by_salted_range


class Replay:
    """A file stream over rows that are range-partitioned by arrival order.

    Spark's file source orders files by modification time, so consecutive ranges get increasing
    modification times. Each micro-batch reads the next ``files_per_batch`` files in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        order_by: Sequence[Column | str],
        files_per_batch: int = 1,
    ):
        self._folder = Folder(spark, create_temp_folder(spark, "replay"))
        self._schema = schema
        self._order = order_by
        self._files_per_batch = files_per_batch
        self._next_time = int(time.time())

    def add(self, df: DataFrame, batches: int) -> int:
        """Enqueue rows as up to ``batches`` more micro-batches; return the number added."""
        partitioned_df = repartition_by_salted_range(
            df, self._order, batches * self._files_per_batch
        )
        with self._folder.publishing(f"from-{self._next_time}") as staging_dir:
            partitioned_df.write.mode("append").parquet(staging_dir.path)
            num_files, mtimes_updated = staging_dir.date_in_task_order(
                self._next_time * 1000, step_millis=1000
            )
            if not mtimes_updated:
                raise OSError(
                    f"the file system of {staging_dir.path} cannot set modification times"
                )
        self._next_time += num_files
        return math.ceil(num_files / self._files_per_batch)

    def stream(self) -> DataFrame:
        return (
            self._folder.spark.readStream.schema(self._schema)
            .options(recursiveFileLookup=True, maxFilesPerTrigger=self._files_per_batch)
            .parquet(self._folder.path)
        )
