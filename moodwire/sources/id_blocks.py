"""A post id index partitioned into blocks, so lookups scan only the relevant id ranges."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.folders import Folder

IdRange = tuple[int, int]
"""An inclusive ``(low, high)`` range of ids."""
ALL_IDS: IdRange = (-(2**63), 2**63 - 1)
MAX_ID_RANGES = 64

# Publisher ids come from a counter and are small and dense, so a block covers four million of them.
# Feed ids encode a timestamp in their high bits, so a block covers about five hours.
_COUNTER_LIMIT = 2**40
_COUNTER_BITS = 22
_FEED_BITS = 46


def id_block() -> Column:
    """Return the block number for a row's ``id``. It is monotonically non-decreasing in ``id``."""
    clamped_id = F.greatest(F.lit(0), F.least("id", F.lit(_COUNTER_LIMIT)))
    return F.shiftright(clamped_id, _COUNTER_BITS) + F.shiftright("id", _FEED_BITS)


def coalesce_ranges(
    id_ranges: Iterable[IdRange], max_ranges: int = MAX_ID_RANGES
) -> list[IdRange]:
    """Merge disjoint ranges into at most ``max_ranges`` ranges, preserving the largest gaps."""
    id_ranges = sorted(id_ranges)
    indices_by_gap = sorted(
        range(1, len(id_ranges)), key=lambda i: id_ranges[i - 1][1] - id_ranges[i][0]
    )
    boundaries = sorted({0, *indices_by_gap[: max_ranges - 1], len(id_ranges)})
    return [
        (id_ranges[start][0], id_ranges[end - 1][1])
        for start, end in pairwise(boundaries)
    ]


def append_to_blocks(ids_df: DataFrame, folder: Folder) -> None:
    """Append rows with an ``id`` column to a table partitioned by id block."""
    rebalanced_df = ids_df.withColumn("block", id_block()).hint("rebalance", "block")
    sorted_df = rebalanced_df.sortWithinPartitions("block", "id")
    sorted_df.write.mode("append").partitionBy("block").parquet(folder.path)


def block_paths(folder: Folder, id_ranges: Sequence[IdRange]) -> list[str]:
    """Return the paths of the block partitions that may contain ids in ``id_ranges``."""
    block_ranges = [(_block_of(low), _block_of(high)) for low, high in id_ranges]
    return [
        f"{folder.path}/{name}"
        for name in folder.names()
        if any(
            first <= int(name.removeprefix("block=")) <= last
            for first, last in block_ranges
        )
    ]


def _block_of(post_id: int) -> int:
    return (max(0, min(post_id, _COUNTER_LIMIT)) >> _COUNTER_BITS) + (
        post_id >> _FEED_BITS
    )
