"""Read and write a tokenized corpus as binary files sorted by ``doc_id``.

The output directory contains ``token_format`` files and a Parquet ``manifest`` with one row per
file: ``file``, ``n_documents``, ``n_ids`` and ``start`` (the file's global token offset). Each task
attempt uses unique file names, and Spark only commits manifest rows from successful attempts, so
orphaned files from a lost executor are never read. Executors open the files with PyArrow, which
supports shared mounts, HDFS and the common object stores.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.folders import Folder
from moodwire.frames import repartition_by_salted_range
from moodwire.llm.batches import prepare_workers, compute_slice_bounds, sanitized_text
from moodwire.llm.text_encoder import ENCODER_SLICE_BYTES, TextEncoder
from moodwire.llm.token_format import TokenReader, TokenWriter
from moodwire.llm.vocabulary import read_tokenizer
from moodwire.llm.words import to_list_array

MANIFEST = "manifest"
_FILE_FIELDS = "file string, n_documents bigint, n_ids bigint"
_IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    ids_per_file: int = 2**27,
) -> None:
    """Tokenize each text without truncation, append ``eos_id`` and write the ids under ``path``.

    The shuffle runs before tokenization because texts are smaller than their token ids. A null or
    empty text encodes to just ``eos_id``. Null ``doc_id`` values sort first, rows with the same
    ``doc_id`` are ordered deterministically, and duplicates are kept. Empty input produces an empty
    manifest. Extra columns are ignored. Fails if the directory already contains a manifest.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(
        TextEncoder(read_tokenizer(tokenizer_path), eos_id)
    )
    folder = Folder(spark, path)
    folder.create()
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = repartition_by_salted_range(texts, sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write_partition = partial(_write_files, folder.uri(), encoder, ids_per_file)
    start = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
    manifest = sorted_texts.mapInArrow(write_partition, _FILE_FIELDS).withColumn(
        "start", start
    )
    manifest.write.parquet((folder / MANIFEST).path)


def read_token_files(
    spark: SparkSession, path: str, as_bytes: str | None = None
) -> DataFrame:
    """Read the documents under ``path`` as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is an array by default. Set
    ``as_bytes`` to a NumPy dtype such as ``"<u4"`` to get a binary buffer that a trainer can load.
    """
    prepare_workers(spark)
    folder = Folder(spark, path)
    manifest = spark.read.schema(f"{_FILE_FIELDS}, start bigint").parquet(
        (folder / MANIFEST).path
    )
    ids_type = "binary" if as_bytes else "array<bigint>"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        partial(_read_files, folder.uri(), as_bytes),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _write_files(
    folder: str,
    encoder: Broadcast,
    ids_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition and yield a manifest row per file. File names sort in document order."""
    filesystem, path = _resolve_filesystem(folder)
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in compute_slice_bounds(
            pc.binary_length(batch["text"]).to_numpy(),
            min(ENCODER_SLICE_BYTES, ids_per_file),
        )
    )
    for file_index, first_chunk in enumerate(chunks):
        file_name = f"ids-{TaskContext.get().partitionId():08}-{file_index:08}-{uuid4().hex}.s8b"
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            writer = TokenWriter(file)
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"], encoder.value.encode(chunk["text"]))
                if writer.n_ids >= ids_per_file:
                    break
            writer.finish()
        row = {
            "file": file_name,
            "n_documents": writer.n_documents,
            "n_ids": writer.n_ids,
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_files(
    folder: str, as_bytes: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
            for doc_ids, positions, ids in TokenReader(file).documents(_IDS_PER_BATCH):
                offsets = positions - positions[0]
                ids_column = (
                    _ids_to_binary_array(ids, offsets, as_bytes)
                    if as_bytes
                    else to_list_array(ids, offsets)
                )
                columns = [
                    doc_ids,
                    entry["start"] + positions[:-1],
                    np.diff(positions),
                    ids_column,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )


def _ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray, dtype: str) -> pa.Array:
    cast_ids = ids.astype(dtype)
    if not np.array_equal(cast_ids, ids):
        raise OverflowError(f"an id does not fit the type {dtype}")
    byte_offsets = pa.array(offsets * cast_ids.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(cast_ids)]
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop-style URI."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
