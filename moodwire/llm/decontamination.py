"""Detect and remove benchmark contamination in training documents."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import broadcast_if_small, unique_column_name, with_running_total
from moodwire.llm.batches import (
    SLICE_BYTES,
    batch_udf,
    compute_slice_bounds,
    sanitized_text,
    with_struct_fields,
)
from moodwire.llm.leak_scanner import HIT_FIELDS, LeakScanner
from moodwire.llm.leak_screen import find_candidate_pairs

WINDOW_WORDS = 10
# An automaton uses about 100x the size of its items in memory, in every Python worker.
AUTOMATON_BYTES = 2 * 2**20
BROADCAST_HIT_BYTES = 64 * 2**20
# Text bytes per tile as a multiple of the automaton size, to amortize building the automaton.
_TILE_FACTOR = 8
_HITS_SCHEMA = f"array<struct<{HIT_FIELDS}>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Match the full text of each document against a benchmark of ``item_id`` and ``text`` rows.

    A word sequence is a leak if it also occurs in a benchmark item and spans at least ``window``
    words or a ``coverage`` fraction of that item. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. These columns are added, or replaced if they exist:

    - ``n_words`` and ``n_hit``: the total word count and the number of leaked words;
    - ``hits``: each hit's ``item``, ``start`` and ``end`` word offsets, and ``longest`` match;
    - ``items``: the ids of the leaked items, sorted as strings;
    - ``clean_text``: the text with each leak replaced by ``[…]``, otherwise unchanged.

    Null or empty text has no words, in either input. Items that share an id count as one item, and
    a null item id becomes the empty string. Documents are processed independently, so duplicate
    rows and null ids are kept.

    If the benchmark fits in one automaton of ``automaton_bytes``, the documents are read once with
    no shuffle. A larger benchmark is split into partitions that stay on the executors. The
    documents are then read three times, regardless of the partition count: to prefilter them, to
    scan the candidates against the matching partitions, and to remove the hits.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "the window needs a word, and the coverage must be above 0 and at most 1"
        )

    def build_scanner(items: pa.Table) -> LeakScanner:
        texts = items["text"].combine_chunks()
        return LeakScanner(items["item"].to_pylist(), texts, window, coverage)

    def scan(items: DataFrame, prior_hits: Column) -> Column:
        scanner = build_scanner(items.toArrow())
        result_schema = (
            f"n_words bigint, n_hit bigint, hits {_HITS_SCHEMA}, clean_text string"
        )
        hits = F.coalesce(prior_hits, F.array()).cast(_HITS_SCHEMA)
        return batch_udf(docs.sparkSession, scanner.scan, result_schema)(
            F.struct(sanitized_text(), hits)
        )

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item"), sanitized_text().alias("text"))
    if (items.agg(F.sum(_item_bytes())).first()[0] or 0) <= automaton_bytes:
        scanned = with_struct_fields(docs, scan(items, F.lit(None)))
    else:
        partitioned_items = _partition_items(items, automaton_bytes)
        texts = docs.select(_text_hash().alias("key"), sanitized_text().alias("text"))
        candidates = texts.join(
            broadcast_if_small(
                find_candidate_pairs(texts, partitioned_items, window, coverage)
            ),
            "key",
        )
        hits = _find_hits_by_tile(
            candidates, partitioned_items, build_scanner, _TILE_FACTOR * automaton_bytes
        )
        key_col = unique_column_name(docs, "text_key")
        hits_col = unique_column_name(docs, "earlier_hits")
        joined = docs.join(
            hits.toDF(key_col, hits_col), _text_hash() == F.col(key_col), "left"
        )
        scanned = with_struct_fields(
            joined, scan(items.limit(0), F.col(hits_col))
        ).drop(key_col, hits_col)
    return scanned.withColumns(
        {
            "hits": F.sort_array("hits"),
            "items": F.sort_array(F.array_distinct(F.col("hits.item"))),
            "clean_text": F.coalesce("clean_text", "text"),
        }
    )


def _partition_items(items: DataFrame, partition_bytes: int) -> DataFrame:
    """Deduplicate the items and assign each a partition number, ``part``.

    A partition may exceed ``partition_bytes``, but only by less than one item.
    """
    distinct_items = materialize(items.distinct())
    with_offsets = with_running_total(
        distinct_items, "offset", _item_bytes(), ["item", "text"]
    )
    return materialize(
        with_offsets.selectExpr("item", "text", f"offset div {partition_bytes} AS part")
    )


def _find_hits_by_tile(
    candidates: DataFrame,
    partitioned_items: DataFrame,
    build_scanner: Callable[[pa.Table], LeakScanner],
    tile_bytes: int,
) -> DataFrame:
    """Return the ``hits`` for each candidate ``key`` across its matching benchmark partitions.

    Duplicate texts are scanned once. To avoid skew, each partition's candidates are hash-bucketed
    into tiles that each build their own copy of the automaton, so a passage quoted by much of the
    corpus is spread over many tasks.
    """

    def scan_tile(items: pa.Table, tile: pa.Table) -> pa.Table:
        scanner = build_scanner(items)
        texts = tile["text"].combine_chunks()
        slices = compute_slice_bounds(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        tile_hits = pa.concat_arrays(
            [scanner.hits_in(texts[start:end]) for start, end in slices]
        )
        return pa.table({"key": tile["key"], "hits": tile_hits})

    deduplicated = materialize(candidates.distinct())
    num_tiles = F.ceil(F.sum(F.octet_length("text")) / tile_bytes).alias("tiles")
    tile_counts = broadcast_if_small(
        materialize(deduplicated.groupBy("part").agg(num_tiles))
    )
    tile_id = F.pmod(F.xxhash64("key"), "tiles").alias("tile")
    tiled_texts = deduplicated.join(tile_counts, "part").select(
        "part", tile_id, "key", "text"
    )
    tiles = broadcast_if_small(
        materialize(tiled_texts.select("part", "tile").distinct())
    )
    cogrouped = (
        partitioned_items.join(tiles, "part")
        .groupBy("part", "tile")
        .cogroup(tiled_texts.groupBy("part", "tile"))
    )
    scanned = cogrouped.applyInArrow(scan_tile, f"key binary, hits {_HITS_SCHEMA}")
    hits = materialize(
        scanned.groupBy("key").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    )
    estimated_bytes = (
        hits.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(hits) if estimated_bytes <= BROADCAST_HIT_BYTES else hits


def _item_bytes() -> Column:
    return F.octet_length("text").cast("bigint") + F.octet_length("item") + 1


def _text_hash() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256))
