"""Utilities for running Python UDFs on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.folders import Folder, create_temp_folder
from moodwire.frames import unique_column_name, with_column_evaluated_once

# A slice's intermediate arrays take about 20 times as much memory as its text.
SLICE_BYTES = 2 * 2**20
# Each task holds several off-heap copies of a batch, so stay below Spark's 64 MB default.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``slice_bytes``.

    ``func`` is broadcast, so each worker loads it once and reuses its caches across tasks.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in compute_slice_bounds(_row_bytes(batch), slice_bytes):
                yield broadcast_func.value(batch[start:end])
            pa.default_memory_pool().release_unused()

    return apply_in_slices


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields, replacing columns of the same name."""
    temp_col = unique_column_name(df, "result")
    struct_df = with_column_evaluated_once(df, temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def compute_slice_bounds(
    row_sizes: np.ndarray, target_size: int
) -> list[tuple[int, int]]:
    """Return consecutive slice bounds. A slice exceeds ``target_size`` by less than its last row."""
    slice_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return list(pairwise([*starts.tolist(), len(row_sizes)]))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors, and limit the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark.sparkContext)


@cache
def _ship_library(sc: SparkContext) -> None:
    """Make this library importable on executors that do not have it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Loaded from an archive that ``--py-files`` has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, create_temp_folder(spark, "code"))
    folder.write_bytes("moodwire.zip", buffer.getvalue())
    sc.addPyFile((folder / "moodwire.zip").uri())


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_struct(column.type):
        return sum(_row_bytes(field) for field in column.flatten())
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64) * 4
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
