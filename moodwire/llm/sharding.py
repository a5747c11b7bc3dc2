"""Balanced, stable assignment of documents to shards using Maglev consistent hashing.

Each shard derives a permutation of the slots in a prime-sized lookup table from its name alone.
Shards claim their next free slot round-robin, so slot counts differ by at most one, and adding or
removing a shard moves few keys between the other shards. See Eisenbud et al.,
"Maglev: A Fast and Reliable Software Network Load Balancer" (NSDI 2016).
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import create_small_df

TABLE_SIZE = 65_537
# The lookup table is broadcast. Its size is configured and does not grow with the data.
MAX_TABLE_SIZE = 2**22


def shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Existing names stay the same as the count grows."""
    return [f"s{index:05}" for index in range(count)]


def build_lookup_table(shards: Iterable[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard table. With 100 slots per shard, imbalance stays within 1%."""
    names = sorted(set(shards))
    if size < 2 or any(size % factor == 0 for factor in range(2, math.isqrt(size) + 1)):
        raise ValueError(f"the size of the table must be prime, and {size} is not")
    if not 1 <= len(names) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"it takes a shard, a slot for each, and at most {MAX_TABLE_SIZE} slots"
        )
    table = [None] * size
    round_robin = cycle([(name, _slot_permutation(name, size)) for name in names])
    for name, permutation in islice(round_robin, size):
        table[next(slot for slot in permutation if table[slot] is None)] = name
    return table


def assign_shards(
    docs: DataFrame,
    shards: Iterable[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing ``key``, without a shuffle.

    Rows with equal keys, including null, go to the same shard. The text is not read, so it may be
    null, empty or of any length. Existing ``slot`` and ``shard`` columns are overwritten.
    """
    lookup_rows = list(enumerate(build_lookup_table(shards, table_size)))
    lookup_df = create_small_df(
        docs.sparkSession, lookup_rows, "slot bigint, shard string"
    )
    hashed_df = docs.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(table_size))
    ).drop("shard")
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet table partitioned by ``shard``.

    The rebalance hint splits large shards across tasks, so neither a hot key nor a low shard count
    limits parallelism.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read ``write_shards`` output with ``like``'s schema. ``shard`` filters prune partitions."""
    return spark.read.schema(like.schema).parquet(path)


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    """Generate slots from a hashed offset and stride. ``size`` is prime, so each appears once."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))
