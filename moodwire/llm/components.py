"""Compute the connected components of a graph of document ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.llm.batches import prepare_workers

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``doc_id`` with ``component_id``, the minimum id in its connected component.

    ``edges`` has the endpoint columns ``one`` and ``other``. The graph is contracted across the
    cluster until at most ``edges_per_task`` edges remain, which are processed in a single task.
    Each contraction merges every node into its lowest-ranked neighbour under a random ordering, so
    the graph shrinks by a constant factor regardless of its topology (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). The result is materialized.
    """
    prepare_workers(edges.sparkSession)
    return _compute_components(edges.filter("one != other"), edges_per_task, level=0)


def _compute_components(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    if edges.count() <= edges_per_task:
        schema = "doc_id bigint, component_id bigint"
        return materialize(
            edges.repartition(1).mapInArrow(_compute_local_components, schema)
        )

    def rank_node(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(col_name, F.lit(level)).alias("rank"),
            F.col(col_name).alias("id"),
        )

    min_endpoint = F.least(rank_node("one"), rank_node("other")).alias("first")
    endpoints = edges.select(
        F.explode(F.array("one", "other")).alias("doc_id"), min_endpoint
    )
    leaders = materialize(
        endpoints.groupBy("doc_id").agg(F.min("first")["id"].alias("leader"))
    )
    for endpoint_col in "one", "other":
        with_leader = edges.join(
            leaders.withColumnRenamed("doc_id", endpoint_col), endpoint_col
        )
        edges = with_leader.withColumn(endpoint_col, F.col("leader")).drop("leader")
    canonical_edges = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    contracted_edges = materialize(canonical_edges.filter("one != other").distinct())

    components = _compute_components(
        contracted_edges, edges_per_task, level + 1
    ).withColumnRenamed("doc_id", "leader")
    joined = leaders.join(components, "leader", "left")
    labelled = materialize(
        joined.selectExpr("doc_id", "coalesce(component_id, leader) AS label")
    )
    min_ids = materialize(
        labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    return materialize(labelled.join(min_ids, "label").drop("label"))


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute connected components in memory with a vectorized union-find.

    Attach each tree to its smallest neighbouring root and compress paths, until no edge connects
    two different trees.
    """
    edge_arrays = [np.stack([batch["one"], batch["other"]]) for batch in batches]
    if not edge_arrays:
        return
    ids, (src, dst) = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    yield pa.record_batch([ids, ids[roots]], names=["doc_id", "component_id"])
