"""Cluster exact and near duplicates using b-bit MinHash with exact verification.

1. Sketch every document in a single scan. Documents with identical shingle sets are linked by
   fingerprint, and only one representative goes on to the next step.
2. Treat documents that share an LSH band as candidates. Estimate their similarity from the packed
   signatures and connect likely matches into candidate clusters.
3. Verify matches within each cluster on the full shingle sets. Clusters that form long chains are
   compared band by band.

Steps 2 and 3 keep one edge per document instead of all pairs, and split large groups into tiles;
see ``linking``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import broadcast_if_small, unique_column_name
from moodwire.llm.batches import batch_udf, sanitized_text, with_struct_fields
from moodwire.llm.components import connected_components
from moodwire.llm.linking import MEMBER_KEY, find_spanning_edges
from moodwire.llm.minhash import SKETCH_FIELDS, MinHash

BLOCK_BYTES = 2 * 2**20
# Fixed weight added to each member's text size, which bounds the number of pairs in a tile.
_MEMBER_BYTES = 1024
# A cluster of up to this many blocks costs at most this multiple of its size, whatever its shape.
_SMALL_CLUSTER_BLOCKS = 8


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each document is represented by its distinct five-word shingles, after splitting on ASCII
    whitespace and lowercasing A to Z. A shorter text is a single shingle. ``component_id`` is the
    minimum id in the connected component of near duplicates, and the document with that id is kept.

    Null, empty and blank texts have no shingles and never match. Rows that share an id are treated
    as one document, which can match through any of their texts. Rows with a null id cannot be
    referenced, so they have no component and are kept. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("payload")
    )
    texts = texts.withColumn("version", F.xxhash64("payload"))
    sketch_udf = batch_udf(docs.sparkSession, minhash.sketch, SKETCH_FIELDS)
    weighted = texts.withColumn(
        "weight", F.octet_length("payload").cast("bigint") + _MEMBER_BYTES
    )
    sketches = materialize(
        with_struct_fields(weighted, sketch_udf(F.col("payload"))).drop("payload")
    )

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    deduped, duplicate_edges = _deduplicate_sketches(valid_sketches)
    prune = partial(
        _prune_unmatchable_members, texts=texts, sketches=deduped, minhash=minhash
    )
    bands = deduped.select(F.explode("bands").alias("group"), *MEMBER_KEY)
    candidate_edges = find_spanning_edges(
        bands.withColumn("weight", F.lit(_MEMBER_BYTES)),
        deduped.select(*MEMBER_KEY, F.col("signature").alias("payload")),
        minhash.may_be_alike,
        prune,
        block_bytes,
    )
    clusters = deduped.join(
        broadcast_if_small(connected_components(candidate_edges)), "doc_id"
    )
    members = _build_candidate_groups(
        clusters.withColumnRenamed("component_id", "group"), block_bytes
    )
    verified_edges = find_spanning_edges(
        members, texts, minhash.are_alike, prune, block_bytes
    )

    components = connected_components(verified_edges.union(duplicate_edges))
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(broadcast_if_small(components), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns unchanged.

    Rows that share a kept id are deduplicated to a single row whose text sorts first.
    """
    groups = near_duplicate_groups(docs, minhash).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    unaffected_docs = _filter_by_ids(docs, affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    row_col = unique_column_name(docs, "row")
    min_text_row = F.min_by(F.struct("*"), F.struct("text")).alias(row_col)
    deduped = (
        _filter_by_ids(docs, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(min_text_row)
    )
    return unaffected_docs.union(deduped.select(f"{row_col}.*"))


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name(docs, "listed_id")
    ids = broadcast_if_small(ids.select(F.col("doc_id").alias(join_key)))
    return docs.join(ids, F.col("doc_id") == F.col(join_key), how)


def _build_candidate_groups(clusters: DataFrame, block_bytes: int) -> DataFrame:
    """Group members for exact comparison by cluster, or by cluster and band if that is cheaper.

    In a dense cluster of duplicates, each band contains much of the cluster. In a chain, such as
    the revisions of a page, a band contains only neighbours, whereas comparing the whole cluster
    would be quadratic in its length.
    """

    def estimate_max_cost(weight_col: str) -> Column:
        return F.col(weight_col) * F.greatest(F.col(weight_col) / block_bytes, F.lit(1))

    members = materialize(clusters.select("group", *MEMBER_KEY, "weight"))
    weights = members.groupBy("group").agg(F.sum("weight").alias("whole"))
    oversized = materialize(
        weights.filter(F.col("whole") > _SMALL_CLUSTER_BLOCKS * block_bytes)
    )
    if oversized.isEmpty():
        return members
    banded = clusters.join(broadcast_if_small(oversized), "group").withColumn(
        "band", F.explode("bands")
    )
    band_stats = banded.groupBy("group", "whole", "band").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    shared_bands = band_stats.filter("size > 1").groupBy("group", "whole")
    costs = shared_bands.agg(F.sum(estimate_max_cost("weight")).alias("by_bands"))
    chains = materialize(
        costs.filter(F.col("by_bands") < estimate_max_cost("whole")).select("group")
    )
    if chains.isEmpty():
        return members
    chains = broadcast_if_small(chains)
    band_group = F.xxhash64("group", "band").alias("group")
    by_band = banded.join(chains, "group").select(band_group, *MEMBER_KEY, "weight")
    return materialize(members.join(chains, "group", "left_anti").union(by_band))


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members with too many unique shingles to reach the Jaccard threshold in their group.

    A shingle that no other member has is in every union and in no intersection. Counting these
    takes one aggregation, in which common shingles are combined map-side before the shuffle.
    """
    keys = broadcast_if_small(materialize(members.select(*MEMBER_KEY).distinct()))
    hashes = batch_udf(texts.sparkSession, minhash.hashed_sets, "array<bigint>")(
        F.col("payload")
    )
    shingles = texts.join(keys, MEMBER_KEY).withColumn(
        "shingle", F.explode_outer(hashes)
    )
    doc_freq = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), *(F.min(name).alias(name) for name in MEMBER_KEY)
    )
    unique_counts = (
        doc_freq.filter("holders = 1")
        .groupBy(*MEMBER_KEY)
        .agg(F.count("*").alias("own"))
    )
    sizes = sketches.join(keys, MEMBER_KEY).select(*MEMBER_KEY, "n_shingles")
    stats = materialize(
        members.join(sizes.join(unique_counts, MEMBER_KEY, "left"), MEMBER_KEY)
    )
    min_sizes = materialize(
        stats.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    )

    max_overlap = F.col("n_shingles") - F.zeroifnull("own")
    min_union = F.greatest("smallest", max_overlap) + F.zeroifnull("own")
    joined = stats.join(broadcast_if_small(min_sizes), "group")
    return joined.filter(100 * max_overlap >= minhash.percent * min_union).select(
        members.columns
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and edges linking it to its duplicates."""
    first = F.min(F.struct(*MEMBER_KEY, "weight", "n_shingles", "bands", "signature"))
    grouped = sketches.groupBy("fingerprint").agg(
        first.alias("first"), F.count("*").alias("copies")
    )
    deduped = materialize(grouped.select("fingerprint", "copies", "first.*"))
    canonical = deduped.filter("copies > 1").select(
        "fingerprint", F.col("doc_id").alias("one")
    )
    duplicates = sketches.join(broadcast_if_small(canonical), "fingerprint").filter(
        "doc_id != one"
    )
    return deduped, materialize(
        duplicates.select("one", F.col("doc_id").alias("other"))
    )
