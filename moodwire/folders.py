"""Directory utilities for any file system configured in Spark: local, HDFS or cloud storage.

Output is committed by renaming a staging directory, so the file system must support atomic
directory renames. This module never overwrites or deletes data from earlier runs or other programs.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class EmptyOutputError(Exception):
    """Raised inside ``Folder.publishing`` to abort the commit if the staged output has no rows."""


class Folder:
    """A thin wrapper around a Hadoop path and its file system operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def create(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding the hidden entries that Spark also ignores."""
        if not self.exists():
            return []
        paths = self._paths_of(self._system.listStatus(self._hadoop_path))
        names = (path.rpartition("/")[2] for path in paths)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def glob(self, pattern: str) -> list["Folder"]:
        """Return paths under this directory that match a glob pattern, including hidden ones."""
        statuses = self._system.globStatus((self / pattern)._hadoop_path)
        return [Folder(self.spark, path) for path in self._paths_of(statuses)]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently on every node."""
        return self._system.makeQualified(self._hadoop_path).toUri().toString()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to this directory, failing if it already exists."""
        stream = self._system.create((self / name)._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def publishing(self, name: str | Callable[[], str]) -> Iterator["OwnFolder"]:
        """Yield a hidden staging directory and rename it to ``name`` if the block succeeds.

        If ``name`` is callable, it is not evaluated until commit time.
        """
        staging_dir = OwnFolder(self, f"_draft-{uuid4().hex}")
        try:
            yield staging_dir
            staging_dir.rename(self / (name() if callable(name) else name))
        except Exception:
            staging_dir.remove()
            raise

    def _paths_of(self, statuses) -> list[str]:
        """Return the paths in a Java ``FileStatus`` array, fetched in bulk in one Py4J call."""
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(jvm, "scala.runtime.ScalaRunTime").genericWrapArray(paths)
        joined_paths = path_seq and path_seq.mkString("\n\n")
        return joined_paths.split("\n\n") if joined_paths else []


class OwnFolder(Folder):
    """A directory created by the current run. Only these can be renamed or deleted."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def rename(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(
                f"{target.path} exists; is another job writing to it?"
            )
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        # If a concurrent writer created the target after the check, Hadoop moved this inside it.
        if (target / self.name).exists():
            raise FileExistsError(f"another job has just written {target.path}")
        self.path, self._hadoop_path = target.path, target._hadoop_path

    def date_in_task_order(
        self, start_millis: int, step_millis: int
    ) -> tuple[int, bool]:
        """Set increasing modification times so a file stream reads part files in task order.

        Return the file count and whether the file system preserved the timestamps.
        """
        names = sorted(self.names(), key=lambda name: int(name.split("-")[1]))
        preserved = True
        for index, name in enumerate(names):
            path = (self / name)._hadoop_path
            mtime = start_millis + index * step_millis
            self._system.setTimes(path, mtime, -1)
            preserved = (
                preserved
                and self._system.getFileStatus(path).getModificationTime() == mtime
            )
        return len(names), preserved

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._hadoop_path)


class VersionedOutput:
    """Output stored as full snapshots in ``version=1``, ``version=2`` and so on.

    Readers use the latest version. A failed write leaves the previous version current, and a
    successful one does not affect active readers. The caller must clean up old versions.
    """

    _PREFIX = "version="

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if none has been written."""
        names = (name for name in self.root.names() if name.startswith(self._PREFIX))
        return max((int(name.removeprefix(self._PREFIX)) for name in names), default=0)

    def folder(self, version: int | None = None) -> Folder:
        """Return the directory for a version, defaulting to the latest."""
        version = version or self.latest_number()
        if not version:
            raise FileNotFoundError(f"nothing has been written to {self.root.path} yet")
        return self.root / f"{self._PREFIX}{version}"

    def publishing(self):
        """Return a context manager that stages the next version; see ``Folder.publishing``."""
        return self.root.publishing(f"{self._PREFIX}{self.latest_number() + 1}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as the next version of a Parquet table and read it back."""
    with VersionedOutput(df.sparkSession, path).publishing() as version_dir:
        df.write.mode("append").parquet(version_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir.path)


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory shared by all executors and deleted on application exit."""
    temp_dir = OwnFolder(
        Folder(spark, _get_shared_folder(spark)), f"moodwire-{purpose}-{uuid4().hex}"
    )
    temp_dir.remove_at_exit()
    return temp_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing to shared storage, which survives executor loss."""
    path = create_temp_folder(df.sparkSession, "step")
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodwire-"))
    return sc.getCheckpointDir()
