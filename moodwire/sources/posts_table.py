"""The posts table: Parquet, partitioned by UTC date and label, sorted by time within each file."""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime, timedelta, timezone
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.folders import EmptyOutputError, Folder, VersionedOutput
from moodwire.frames import (
    conform_to_schema,
    observe_row_count,
    create_small_df,
    compute_num_tasks,
)
from moodwire.functions.times import utc_date
from moodwire.operators.lookup import sql_string
from moodwire.operators.sql_surface import register_summary_view
from moodwire.schemas import ENRICHED_COLUMNS, ENRICHED_POST_SCHEMA, PROBABILITY_COLUMNS
from moodwire.sources.id_blocks import IdRange, append_to_blocks, block_paths

# Probabilities are set only by a trained scorer; partition and offset only for posts from a topic.
_OPTIONAL_COLUMNS = (*PROBABILITY_COLUMNS, "partition_id", "msg_offset")
SCHEMA = (
    f"{ENRICHED_POST_SCHEMA}, p_negative double, p_neutral double, p_positive double, "
    "partition_id bigint, msg_offset bigint, batch string, ingested_at timestamp, post_date date"
)
# Files written by a rescore also contain the previous scores.
_RESCORED_SCHEMA = (
    f"{SCHEMA}, previous struct<polarity: double, subjectivity: double, label: string>"
)
_PARTITION_COLUMNS = ("post_date", "label")
# An empty table has a zero-row file in this placeholder partition so readers can infer the schema.
_NO_DATE = "post_date=1970-01-01"
_NO_LABEL = "label=none"
_PARTITION_KEY_SQL = "concat_ws('/', CAST(post_date AS STRING), label)"
_IDS_SCHEMA = "id bigint, batch string"
# Metadata paths inside a version directory, hidden from Parquet readers.
_ID_LIST = "_ids/list"
_NOTE_FOLDER = "_replaces"
_NOTE = "note.json"

# Ids from this many appends are added to the block index together, to limit small files.
MAX_UNINDEXED_APPENDS = 32


class ConcurrentWriteError(RuntimeError):
    """The write was aborted because another job committed a conflicting change. Retry it."""


class PostStore(Protocol):
    """The storage backend of the ingest jobs: a ``PostsTable`` or a ``PostsDatabase``."""

    def create(self, reset: bool = False) -> None:
        """Create an empty table if none exists, or if ``reset`` is set."""

    def stored_ids(self, id_ranges: Sequence[IdRange], batch: str) -> DataFrame:
        """Return each stored ``id`` in the ranges; ``is_ours`` flags those written by ``batch``."""

    def origins(self) -> DataFrame:
        """Return the ``id`` and ``batch`` of every post written by this library."""

    def append(
        self, posts_df: DataFrame, batch: str, ids: DataFrame | None = None
    ) -> int:
        """Append enriched posts and return the row count. Their ids must be unique and new.

        ``PostsTable`` evaluates ``posts_df`` once; other stores do so repeatedly, so the caller
        should cache it. ``ids`` is an optional DataFrame of the same ids that is cheap to evaluate.
        """

    def read(self) -> DataFrame:
        """Return all stored posts."""


class PostsTable:
    """A ``PostStore`` backed by versioned Parquet files.

    Each write atomically commits a new, immutable ``version=N`` directory. A reset or rewrite
    includes a manifest stating that it supersedes all versions ``through`` the latest one it read,
    either entirely or only for the date and label partitions in ``folders``. Posts appended during
    a rewrite are therefore preserved, and readers always see a complete snapshot. If two appends or
    two rewrites run concurrently, the second to commit fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clock: Callable[[], datetime] | None = None,
    ):
        """``clock`` supplies each write's ingestion timestamp; it defaults to the current time."""
        self.spark = spark
        self._clock = clock or partial(datetime.now, timezone.utc)
        self._versions = VersionedOutput(spark, path)
        self._known_notes: list[dict] = []
        self._newest = self._notes_read_through = 0
        self._ids_read_through: int | None = None

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist."""
        latest_version = self._newest or self._versions.latest_number()
        while Folder(self.spark, self._path(latest_version + 1)).exists():
            latest_version += 1
        self._newest = latest_version
        return latest_version

    def create(self, reset: bool = False) -> None:
        if reset or not self.version():
            self._publish_replacement(None, self.version(), is_reset=True)

    def read(self) -> DataFrame:
        return self.read_with_previous().drop("previous")

    def read_with_previous(self) -> DataFrame:
        """Return posts with a ``previous`` column: their scores before the last rescore, or null."""
        return self._read(self.version())

    def origins(self) -> DataFrame:
        return self.read().select("id", "batch")

    def stored_ids(self, id_ranges: Sequence[IdRange], batch: str) -> DataFrame:
        """Look up ids, scanning only matching index blocks and the id lists of unindexed appends."""
        self._ids_read_through = self.version()
        index_dir, unindexed_paths = self.file_ids()
        paths = block_paths(index_dir, id_ranges) + unindexed_paths
        reader = self.spark.read.schema(_IDS_SCHEMA)
        ids_df = (
            reader.parquet(*paths)
            if paths
            else create_small_df(self.spark, [], _IDS_SCHEMA)
        )
        range_filter = " OR ".join(
            f"id BETWEEN {low}L AND {high}L" for low, high in id_ranges
        )
        return ids_df.filter(range_filter or "false").select(
            "id", (F.col("batch") == batch).alias("is_ours")
        )

    def append(
        self, posts_df: DataFrame, batch: str, ids: DataFrame | None = None
    ) -> int:
        """Commit non-empty input as a new version. ``ids`` defaults to those in the new files."""
        output_df = _with_write_metadata(posts_df, batch, self._clock())
        read_version, self._ids_read_through = (
            self._ids_read_through or self.version(),
            None,
        )

        def resolve_commit_name() -> str:
            latest_version = self.version()
            rewrite_versions = {
                m["version"] for m in self._notes(latest_version) if not m["is_reset"]
            }
            if not rewrite_versions.issuperset(
                range(read_version + 1, latest_version + 1)
            ):
                raise ConcurrentWriteError(
                    f"the ids in {self._versions.root.path} have changed"
                )
            return f"version={latest_version + 1}"

        with suppress(EmptyOutputError), self._versions.root.publishing(
            resolve_commit_name
        ) as staging_dir:
            if not (row_count := _write(output_df, staging_dir)):
                raise EmptyOutputError
            if ids is None:
                ids = _read_written_ids(staging_dir).coalesce(
                    compute_num_tasks(self.spark, row_count)
                )
            ids.select("id", F.lit(batch).alias("batch")).write.parquet(
                f"{staging_dir.path}/{_ID_LIST}"
            )
        return row_count

    def replace(self, posts_df: DataFrame, batch: str) -> int:
        """Overwrite the table with enriched posts that have unique ids; return the row count."""
        output_df = _with_write_metadata(posts_df, batch, self._clock())
        return self._publish_replacement(output_df, self.version(), is_reset=True)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        folders: Sequence[str] | None = None,
    ) -> int:
        """Rewrite the table, or only the partitions in ``folders``, by applying ``transform``.

        ``folders`` takes the partition keys reported by ``files``. The transform must preserve ids
        and, when only some partitions are rewritten, also the date and label.
        """
        read_version = self.version()
        posts_df = self._read(read_version)
        if folders is not None:
            posts_df = posts_df.filter(F.expr(_PARTITION_KEY_SQL).isin(list(folders)))
        return self._publish_replacement(
            transform(posts_df), read_version, folders=folders
        )

    def files(self) -> DataFrame:
        """List each data file's ``path``, ``length``, partition (``folder``) and ``is_live`` flag.

        No files are opened. The table owner is responsible for deleting files that are not live.
        """
        files_df = self.spark.read.format("binaryFile").load(self._versions.root.path)
        is_live = f"{_not_superseded_sql(self._notes(self.version()))} AS is_live"
        return files_df.selectExpr(
            "path", "length", f"{_PARTITION_KEY_SQL} AS folder", is_live
        )

    def register_views(self) -> None:
        """Register the ``posts`` and ``post_summary`` views; both reflect new writes by any job."""
        root = self._versions.root.path.replace("`", "``")
        self.spark.sql(f"""
            CREATE OR REPLACE TEMPORARY VIEW posts AS
            WITH replaced AS (
                SELECT coalesce(folder, '*') AS folder, max(through) AS through
                FROM text.`{root}/version=*/{_NOTE_FOLDER}/{_NOTE}`
                LATERAL VIEW inline(array(from_json(value, 'through INT, folders ARRAY<STRING>')))
                    note
                LATERAL VIEW OUTER explode(folders) AS folder
                GROUP BY 1
            ),
            limits AS (SELECT map_from_entries(collect_list(struct(folder, through))) FROM replaced)
            SELECT {", ".join(ENRICHED_COLUMNS)}, ingested_at, post_date
            FROM parquet.`{root}`
            WHERE version > greatest((TABLE limits)['*'], (TABLE limits)[{_PARTITION_KEY_SQL}])
            """)
        register_summary_view(self.spark)

    def file_ids(self) -> tuple[Folder, list[str]]:
        """Update the id block index after a full load or once enough appends have accumulated.

        Return the index directory and the id list paths of unindexed appends. A retry after a crash
        may index some ids twice, which is harmless. Rewrites do not change ids and are skipped.
        """
        latest_version = self.version()
        manifests = {m["version"]: m for m in self._notes(latest_version)}
        reset_version = max(v for v, m in manifests.items() if m["is_reset"])
        index_dir = self._versions.root / f"_ids/since={reset_version}"
        markers_dir = index_dir / "_filed"
        indexed_version = max(map(int, markers_dir.names()), default=reset_version - 1)
        pending_versions = range(indexed_version + 1, latest_version + 1)
        versions_to_index = [
            v
            for v in pending_versions
            if v not in manifests or manifests[v]["adds_ids"]
        ]
        unindexed_paths = [f"{self._path(v)}/{_ID_LIST}" for v in versions_to_index]
        if reset_version in versions_to_index:
            append_to_blocks(
                self._read(latest_version).select("id", "batch"), index_dir
            )
        elif len(unindexed_paths) >= MAX_UNINDEXED_APPENDS:
            append_to_blocks(
                self.spark.read.schema(_IDS_SCHEMA).parquet(*unindexed_paths), index_dir
            )
        else:
            return index_dir, unindexed_paths
        (markers_dir / str(latest_version)).create()
        return index_dir, []

    def _read(self, version: int) -> DataFrame:
        manifests = self._notes(version)
        first_version = max(m["through"] for m in manifests if m["folders"] is None) + 1
        paths = [self._path(v) for v in range(first_version, version + 1)]
        reader = self.spark.read.schema(f"{_RESCORED_SCHEMA}, version int")
        posts_df = reader.option("basePath", self._versions.root.path).parquet(*paths)
        return posts_df.filter(_not_superseded_sql(manifests)).drop("version")

    def _path(self, version: int) -> str:
        return f"{self._versions.root.path}/version={version}"

    def _notes(self, max_version: int) -> list[dict]:
        """Return the manifests up to ``max_version``. They are immutable, so each is read once."""
        if not max_version:
            raise FileNotFoundError(
                f"nothing has been written to {self._versions.root.path} yet"
            )
        unread = range(self._notes_read_through + 1, max_version + 1)
        pattern = (
            "*"
            if len(unread) > MAX_UNINDEXED_APPENDS
            else "{" + ",".join(map(str, unread)) + "}"
        )
        manifest_dirs = (
            self._versions.root.glob(f"version={pattern}/{_NOTE_FOLDER}")
            if unread
            else []
        )
        for folder in manifest_dirs:
            if (
                version := int(folder.path.split("/")[-2].removeprefix("version="))
            ) in unread:
                self._known_notes.append(
                    json.loads(folder.read_text(_NOTE)) | {"version": version}
                )
        self._notes_read_through = max(max_version, self._notes_read_through)
        return [m for m in self._known_notes if m["version"] <= max_version]

    def _publish_replacement(
        self,
        df: DataFrame | None,
        read_version: int,
        folders: Sequence[str] | None = None,
        is_reset: bool = False,
    ) -> int:
        def resolve_commit_name() -> str:
            latest_version = self.version()
            if latest_version > read_version and (
                is_reset or self._notes(latest_version) != self._notes(read_version)
            ):
                raise ConcurrentWriteError(f"{self._versions.root.path} has changed")
            return f"version={latest_version + 1}"

        with self._versions.root.publishing(resolve_commit_name) as staging_dir:
            row_count = 0 if df is None else _write(df, staging_dir)
            if not row_count:
                empty_df = create_small_df(self.spark, [], SCHEMA).drop(
                    *_PARTITION_COLUMNS
                )
                empty_df.write.parquet(f"{staging_dir.path}/{_NO_DATE}/{_NO_LABEL}")
            manifest = {
                "through": read_version,
                "folders": folders,
                "is_reset": is_reset,
            }
            manifest["adds_ids"] = is_reset and row_count > 0
            (staging_dir / _NOTE_FOLDER).write_text(_NOTE, json.dumps(manifest))
        return row_count


def slice_posts(
    posts_df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    label: str | None = None,
) -> DataFrame:
    """Filter posts by the time range ``[start, end)`` and by ``label``; each filter is optional.

    The time bounds are also applied to ``post_date``, if present, to enable partition pruning.
    """
    posted_at = F.col("posted_at")
    post_date = (
        F.col("post_date") if "post_date" in posts_df.columns else utc_date(posted_at)
    )
    if start is not None:
        posts_df = posts_df.filter(
            (posted_at >= start) & (post_date >= utc_date(F.lit(start)))
        )
    if end is not None:
        posts_df = posts_df.filter(
            (posted_at < end)
            & (post_date <= utc_date(F.lit(end - timedelta.resolution)))
        )
    if label is not None:
        posts_df = posts_df.filter(F.col("label") == label)
    return posts_df


def cluster_by_time(posts_df: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Range-partition posts by time, so tasks are balanced and each writes few files.

    Including the id in the range key avoids skew when many posts share a timestamp. Call this
    before enrichment, while rows are a third of their enriched size.
    """
    range_cols = ("posted_at", "id")
    return (
        posts_df.repartitionByRange(num_tasks, *range_cols)
        if num_tasks
        else posts_df.repartitionByRange(*range_cols)
    )


def cluster_by_partition(posts_df: DataFrame) -> DataFrame:
    """Rebalance stored posts by the partition columns, sizing the task count to the data."""
    return posts_df.hint("rebalance", *_PARTITION_COLUMNS)


def _not_superseded_sql(manifests: list[dict]) -> str:
    """Build a SQL predicate that prunes superseded versions and partitions before the file scan."""

    def build_predicate(manifest: dict) -> str:
        if manifest["folders"] is None:
            return f"version > {manifest['through']}"
        partition_keys = ", ".join(map(sql_string, manifest["folders"]))
        return f"(version > {manifest['through']} OR {_PARTITION_KEY_SQL} NOT IN ({partition_keys}))"

    return " AND ".join(map(build_predicate, manifests))


def _with_write_metadata(
    posts_df: DataFrame, batch: str, ingested_at: datetime
) -> DataFrame:
    missing_cols = {
        name: F.lit(None) for name in _OPTIONAL_COLUMNS if name not in posts_df.columns
    }
    metadata_cols = {
        "batch": F.lit(batch),
        "ingested_at": F.lit(ingested_at),
        "post_date": utc_date("posted_at"),
    }
    return posts_df.withColumns(missing_cols | metadata_cols).drop("previous")


def _read_written_ids(folder: Folder) -> DataFrame:
    reader = folder.spark.read.schema("id bigint").option("recursiveFileLookup", True)
    return reader.parquet(f"{folder.path}/post_date=*")


def _write(df: DataFrame, folder: Folder) -> int:
    observed_df, get_row_count = observe_row_count(
        conform_to_schema(df, _RESCORED_SCHEMA if "previous" in df.columns else SCHEMA)
    )
    (
        observed_df.sortWithinPartitions(*_PARTITION_COLUMNS, "posted_at")
        .write.mode("append")
        .partitionBy(*_PARTITION_COLUMNS)
        .parquet(folder.path)
    )
    return get_row_count()
