"""Idempotent Parquet sinks that write each named batch exactly once.

After a failure, Spark replays a stream's last micro-batch. Each batch is committed atomically to a
directory named after it, so a replay is detected and skipped.
Each table supports a single writer at a time.
"""

import json
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.folders import Folder, OwnFolder
from moodwire.frames import conform_to_schema, parse_schema, create_small_df

PARTS_PER_MERGE = 32
SUPERSEDED_PARTS_KEPT = 100
_METADATA_FILE = "_facts.json"


class AppendTable:
    """An append-only Parquet table, partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.folder = Folder(spark, path)
        self._schema = schema

    def holds(self, batch: str) -> bool:
        return (self.folder / f"batch={batch}").exists()

    def append(self, batch: str, df: DataFrame) -> None:
        """Append a batch, skipping it if it has already been committed."""
        if not self.holds(batch):
            with self.folder.publishing(f"batch={batch}") as staging_dir:
                _write(df, self._schema, staging_dir)

    def append_any(self, batch: str, df: DataFrame, count: int | None = None) -> None:
        """Append a batch only if it is non-empty, so empty batches create no partition.

        Intended for input that is cheap to evaluate and usually empty. Pass the row ``count``, if
        known, to avoid evaluating ``df`` for the emptiness check.
        """
        is_empty = df.isEmpty() if count is None else count == 0
        if not is_empty:
            self.append(batch, df)

    def read(self) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self._schema}, batch string"
        if not self.folder.exists():
            return create_small_df(spark, [], schema)
        return spark.read.schema(schema).parquet(self.folder.path)

    def read_batch(self, batch: str) -> DataFrame:
        """Read one committed batch without listing the other partitions."""
        reader = self.folder.spark.read.schema(self._schema)
        return reader.parquet(f"{self.folder.path}/batch={batch}")


class BatchMetadataTable:
    """A table with one small JSON record per batch, written without launching a Spark job."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, batch string"

    def record(self, batch: str, **metadata) -> None:
        """Write the batch's metadata record if it does not already exist."""
        if not (self._folder / f"batch={batch}").exists():
            with self._folder.publishing(f"batch={batch}") as staging_dir:
                staging_dir.write_text("facts.json", json.dumps(metadata))

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return create_small_df(self._folder.spark, [], self._schema)
        return self._folder.spark.read.schema(self._schema).json(self._folder.path)


class _Part(NamedTuple):
    """A directory covering writes ``first`` to ``last``; ``batch`` is the last write's batch."""

    first: int
    last: int
    batch: str

    @property
    def name(self) -> str:
        return f"{self.first:09d}_{self.last:09d}_{self.batch}"

    @classmethod
    def named(cls, name: str) -> "_Part":
        first, last, batch = name.split("_", 2)
        return cls(int(first), int(last), batch)


class _MultipartOutput:
    """Output stored as numbered parts, where a later part may supersede earlier ones.

    Superseded parts written by this run are deleted after a delay, so active readers can finish.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._own_parts: dict[_Part, OwnFolder] = {}
        self._superseded: deque[OwnFolder] = deque()

    def write_count(self) -> int:
        """Return the number of batches written."""
        parts = self._parts()
        return parts[-1].last + 1 if parts else 0

    def last_batch(self) -> str | None:
        """Return the last committed batch, which is the only one Spark may replay."""
        parts = self._parts()
        return parts[-1].batch if parts else None

    def read(self) -> DataFrame:
        return self._read(self._parts())

    def _parts(self) -> list[_Part]:
        """List the active (not superseded) parts, oldest first."""
        active_parts: list[_Part] = []
        all_parts = map(_Part.named, self._folder.names())
        for part in sorted(all_parts, key=lambda part: (part.first, -part.last)):
            if not active_parts or part.first > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_small_df(self._folder.spark, [], self._schema)
        paths = [f"{self._folder.path}/{part.name}" for part in parts]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    @contextmanager
    def _publishing(self, part: _Part) -> Iterator[OwnFolder]:
        with self._folder.publishing(part.name) as folder:
            yield folder
        for superseded_part in [p for p in self._own_parts if p.first >= part.first]:
            self._superseded.append(self._own_parts.pop(superseded_part))
        self._own_parts[part] = folder
        while len(self._superseded) > SUPERSEDED_PARTS_KEPT:
            self._superseded.popleft().remove()


class StateStore(_MultipartOutput):
    """Streaming state persisted between batches: JSON metadata and an optional DataFrame."""

    def save(self, batch: str, df: DataFrame | None = None, **metadata) -> None:
        """Overwrite the stored state with the state after this batch."""
        with self._publishing(_Part(0, self.write_count(), batch)) as folder:
            if df is not None:
                _write(df, self._schema, folder)
            folder.write_text(_METADATA_FILE, json.dumps(metadata))

    def facts(self) -> dict:
        """Return the most recently saved metadata."""
        parts = self._parts()
        return (
            json.loads((self._folder / parts[-1].name).read_text(_METADATA_FILE))
            if parts
            else {}
        )


class CompactingTable(_MultipartOutput):
    """A growing table that compacts its small files, because it is re-read on every batch.

    Once ``parts_per_merge`` trailing parts cover a similar number of writes, ``merge`` compacts
    them into one, so the part count grows logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        parts_per_merge: int = PARTS_PER_MERGE,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._parts_per_merge = parts_per_merge

    def append(self, batch: str, df: DataFrame) -> None:
        """Append a batch as a new part, then compact if needed."""
        write_index = self.write_count()
        with self._publishing(_Part(write_index, write_index, batch)) as folder:
            _write(df, self._schema, folder)
        while tail := self._mergeable_tail():
            with self._publishing(_Part(tail[0].first, write_index, batch)) as folder:
                _write(self._merge(self._read(tail)), self._schema, folder)

    def _mergeable_tail(self) -> list[_Part]:
        parts = self._parts()
        span = parts[-1].last - parts[-1].first
        tail = list(
            takewhile(lambda part: part.last - part.first <= 2 * span, reversed(parts))
        )
        return tail[::-1] if len(tail) >= self._parts_per_merge else []


class KeyedTable:
    """A merge-on-read table: batches write only changed rows; reads return the latest per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        parts_per_merge: int = PARTS_PER_MERGE,
    ):
        self._key = list(key)
        self._values = [name for name in parse_schema(schema).names if name not in key]
        self._changes = CompactingTable(
            spark, path, f"{schema}, revision bigint", self._merged, parts_per_merge
        )

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to keys matching ``key_filter``."""
        changes_df = self._changes.read()
        return self._newest(
            changes_df if key_filter is None else changes_df.filter(key_filter)
        ).drop("revision")

    def last_changes(self) -> DataFrame:
        """Return the rows written by the most recent batch."""
        is_latest_revision = F.col("revision") == self._changes.write_count() - 1
        return self._changes.read().filter(is_latest_revision).drop("revision")

    def last_batch(self) -> str | None:
        return self._changes.last_batch()

    def upsert(self, batch: str, df: DataFrame) -> None:
        """Upsert rows by key, skipping the batch if it is a replay."""
        if self.last_batch() != batch:
            revision = F.lit(self._changes.write_count())
            self._changes.append(batch, df.withColumn("revision", revision))

    def add(
        self, batch: str, increments_df: DataFrame, key_filter: Column | None = None
    ) -> None:
        """Add increments (one row per key) to the stored counts and sums, and upsert the totals.

        ``key_filter`` is a predicate on the key that every increment must satisfy. Only matching
        stored rows are read, so the cost of a batch need not grow with the table's history.
        """
        existing_df = self._changes.read()
        if key_filter is not None:
            existing_df = existing_df.filter(key_filter)
        combined_df = existing_df.unionByName(increments_df, allowMissingColumns=True)

        def build_total_expr(name: str) -> Column:
            increment = F.sum(F.when(F.isnull("revision"), F.col(name)))
            return (F.zeroifnull(F.max_by(name, "revision")) + increment).alias(name)

        totals_df = combined_df.groupBy(*self._key).agg(
            *map(build_total_expr, self._values)
        )
        self.upsert(batch, totals_df.dropna(subset=self._values))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(name, "revision").alias(name) for name in self._values
        )
        return changes_df.groupBy(*self._key).agg(
            *latest_values, F.max("revision").alias("revision")
        )

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        return self._newest(changes_df).sortWithinPartitions(*self._key)


def _write(df: DataFrame, schema: str, folder: OwnFolder) -> None:
    conform_to_schema(df, schema).write.mode("append").parquet(folder.path)
