"""Find which members of a group are connected by matches, without enumerating all matching pairs.

Each task processes a tile of at most two blocks from one group. It traverses the match graph, skips
comparisons between members that are already connected, and emits one edge per member reached.
Nearly all groups fit in a single tile. Larger groups take two passes:

1. Compare every block with the first block. For a group of duplicates this connects almost
   everything, at a cost linear in the group size.
2. Compare members outside the group's largest component with every block. This covers all remaining
   pairs, and only members that do not match the largest component add cost. If there are many, as
   with pages built from one template, those that provably have no match are pruned first.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import broadcast_if_small
from moodwire.llm.batches import prepare_workers
from moodwire.llm.components import connected_components
from moodwire.llm.words import lengths_to_offsets

# Takes a member's index in a tile and an array of candidate indices; returns a boolean match mask.
Matcher = Callable[[int, np.ndarray], np.ndarray]
MEMBER_KEY = ["doc_id", "version"]


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: Callable[[pa.Array], Matcher],
    prune_members: Callable[[DataFrame], DataFrame],
    block_weight: int,
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect the same ids as all within-group matches do.

    ``members`` has ``group``, ``weight`` and the ``MEMBER_KEY`` columns, where ``version``
    distinguishes rows with the same id. ``payloads`` has the same key and the ``payload`` column
    passed to ``matcher_factory``. ``block_weight`` is the target total weight of a block.
    ``prune_members`` may drop members that need no edge.
    """
    prepare_workers(members.sparkSession)
    num_blocks = F.least(F.ceil(F.sum("weight") / block_weight), F.count("*")).alias(
        "blocks"
    )
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"), num_blocks)
    multi_member_groups = materialize(
        group_sizes.filter("size > 1").select("group", "blocks")
    )
    candidates = materialize(
        members.join(broadcast_if_small(multi_member_groups), "group")
    )
    self_labelled = candidates.withColumn("label", F.col("doc_id"))
    edges = _link_tiles(
        self_labelled, _tiles_with_first_block(), payloads, matcher_factory
    )

    multi_tile = candidates.filter("blocks > 2")
    if multi_tile.isEmpty():
        return edges
    joined = multi_tile.join(
        broadcast_if_small(connected_components(edges)), "doc_id", "left"
    )
    labelled = joined.withColumn("label", F.coalesce("component_id", "doc_id"))
    unresolved = _annotate_unresolved_groups(labelled, block_weight)
    needs_pruning = F.col("rest_blocks") > 2
    if not unresolved.filter(needs_pruning).isEmpty():
        pruned = prune_members(unresolved.filter(needs_pruning))
        labelled = materialize(pruned.unionByName(unresolved.filter(~needs_pruning)))
        unresolved = _annotate_unresolved_groups(labelled, block_weight)
    if unresolved.isEmpty():
        return edges
    return edges.union(
        _link_tiles(unresolved, _remaining_tiles(), payloads, matcher_factory)
    )


def spanning_forest(labels: np.ndarray, matcher: Matcher) -> Iterator[tuple[int, int]]:
    """Yield edges between labels connected by matches. Members that share a label need no edge."""
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root = labels[unvisited[0]]
        reached = labels[unvisited] == root
        stack = unvisited[reached].tolist()
        unvisited = unvisited[~reached]
        while stack and len(unvisited):
            reached = matcher(stack.pop(), unvisited)
            matched_labels = set(labels[unvisited[reached]].tolist())
            yield from ((root, label) for label in matched_labels)
            if matched_labels and not reached.all():
                reached = np.isin(labels[unvisited], list(matched_labels))
            stack.extend(unvisited[reached].tolist())
            unvisited = unvisited[~reached]


def _annotate_unresolved_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return the members of groups that still have multiple components, identified by ``label``.

    Adds ``bulk``, the label of the group's largest component by weight, and ``bulk_blocks`` and
    ``rest_blocks``, the block counts for that component and for all the others.
    """
    labelled = members.select("group", *MEMBER_KEY, "weight", "label")
    component_weights = labelled.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "label"))["label"].alias("bulk"),
        F.ceil(F.max("weight") / block_weight).alias("bulk_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("rest_blocks"),
    )
    unresolved_groups = materialize(group_stats.filter("rest_blocks > 0"))
    return materialize(labelled.join(broadcast_if_small(unresolved_groups), "group"))


def _tiles_with_first_block() -> Column:
    """Return each member's first-pass tile ids. Tile ``n`` pairs block ``n`` with block 0."""
    block = _assign_block(F.col("blocks"))
    last = F.col("blocks") - 1
    return F.when(block > 0, F.array(block)).otherwise(
        F.sequence(F.least(last, F.lit(1)), last)
    )


def _remaining_tiles() -> Column:
    """Return each member's second-pass tile ids.

    Blocks outside the largest component are numbered first and paired with every other block.
    Blocks of the largest component are not paired with each other.
    """
    n_rest = F.col("rest_blocks")
    n_bulk = F.col("bulk_blocks")
    in_bulk = F.col("label") == F.col("bulk")
    block = F.when(in_bulk, n_rest + _assign_block(n_bulk)).otherwise(
        _assign_block(n_rest)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_bulk, n_rest).otherwise(n_rest + n_bulk) - 1
    )
    return F.transform(
        F.array_remove(paired_blocks, block),
        lambda other: F.least(block, other) * (n_rest + n_bulk)
        + F.greatest(block, other),
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", *MEMBER_KEY), num_blocks)


def _link_tiles(
    members: DataFrame,
    tiles: Column,
    payloads: DataFrame,
    matcher_factory: Callable[[pa.Array], Matcher],
) -> DataFrame:
    with_payloads = payloads.join(broadcast_if_small(members), MEMBER_KEY)
    by_tile = with_payloads.withColumn("tile", F.explode(tiles)).groupBy(
        "group", "tile"
    )
    tile_df = by_tile.agg(F.collect_set(F.struct("label", "payload")).alias("members"))
    find_edges = partial(_find_edges_in_batches, matcher_factory)
    return materialize(
        tile_df.select("members").mapInArrow(find_edges, "one bigint, other bigint")
    )


def _find_edges_in_batches(
    matcher_factory: Callable[[pa.Array], Matcher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, payloads = batch["members"].flatten().flatten()
        labels, edges = labels.to_numpy(), set()
        for start, end in pairwise(
            lengths_to_offsets(pc.list_value_length(batch["members"])).tolist()
        ):
            edges.update(
                spanning_forest(labels[start:end], matcher_factory(payloads[start:end]))
            )
        src, dst = np.array(list(edges), np.int64).reshape(-1, 2).T
        yield pa.record_batch([src, dst], names=["one", "other"])
