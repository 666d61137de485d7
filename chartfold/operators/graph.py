"""Iterative graph algorithms on edge tables, checkpointed to the shared directory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from chartfold.operators.keys import null_safe_join, union_all
from chartfold.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Number of edges a task buffers in memory at once.
_EDGES_PER_CHUNK = 2_000_000
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)``, labeling each component by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash, which shrinks the graph by a constant factor per iteration
    regardless of topology. Each task treats all nodes connected by its local edges as neighbours,
    which eliminates most iterations. Edges are never grouped by node, so high-degree nodes do not
    cause skew. Self-loops are ignored.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, seed=len(mappings)))
        for endpoint in ("a", "b"):
            joined = null_safe_join(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.withColumn(endpoint, col("component")).drop("component")
        edges = materialize(_normalize_edges(edges))
        mappings.append(mapping)

    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = null_safe_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").cast("long").alias("a"), greatest("a", "b").cast(
        "long"
    ).alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hash_cols = {
        f"hash_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")
    }
    candidates = edges.withColumns(hash_cols).mapInArrow(
        _propose_representatives, "node BIGINT, component BIGINT, hash BIGINT"
    )
    return candidates.groupBy("node").agg(
        min_by("component", "hash").alias("component")
    )


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node of its connected component within each edge chunk."""
    for chunk in _iter_edge_chunks(batches):
        a, b, hash_a, hash_b = (
            chunk[name].to_numpy() for name in ("a", "b", "hash_a", "hash_b")
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hashes = np.r_[hash_a, hash_b][first_indices]
        hash_order = np.argsort(hashes)
        endpoints = np.argsort(hash_order)[endpoints]
        roots = hash_order[
            _compute_component_labels(
                endpoints[: len(a)], endpoints[len(a) :], len(nodes)
            )
        ]
        columns = {
            "node": nodes[hash_order],
            "component": nodes[roots],
            "hash": hashes[roots],
        }
        yield pa.record_batch(columns)


def _iter_edge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _EDGES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _compute_component_labels(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the lowest node in their connected component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run PageRank on ``(source, target, weight)`` edges and return ``(node, score, in_weight)``.

    Any score that a node does not pass along its edges (all of it, for a dangling node) teleports
    uniformly to all nodes. A virtual node with a null ID holds the per-node teleport score for the
    next iteration and links to every node. Each iteration is then a single join and aggregation,
    with no separate global sum.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, in)"
    )
    weight_sums = F.sum("out").alias("out_weight"), F.sum("in").alias("in_weight")
    nodes = materialize(endpoints.groupBy("node").agg(*weight_sums))
    num_nodes = nodes.count()
    teleport_prob = when(col("out_weight") > 0, 1 - damping).otherwise(1.0)
    nodes = nodes.withColumn("spill", teleport_prob / num_nodes)

    def add_teleport_rows(
        contributions: DataFrame, value_col: str, *group_cols: str
    ) -> DataFrame:
        """Append the virtual node's contributions, derived from those to the real nodes."""
        grouped = null_safe_join(contributions, nodes, ["node"]).groupBy(*group_cols)
        return union_all(
            [
                contributions,
                grouped.agg(F.sum(col(value_col) * col("spill")).alias(value_col)),
            ]
        )

    edge_links = null_safe_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).select(
        "source",
        col("target").alias("node"),
        (damping * col("weight") / col("out_weight")).alias("share"),
    )
    teleport_links = nodes.select("node", lit(1.0).alias("share"))
    links = materialize(
        add_teleport_rows(union_all([edge_links, teleport_links]), "share", "source")
    )

    scores = add_teleport_rows(
        nodes.select("node", (lit(1.0) / max(num_nodes, 1)).alias("score")), "score"
    )
    for iteration in range(iterations):
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        contributions = null_safe_join(
            links, scores.toDF("source", "score"), ["source"]
        )
        scores = contributions.groupBy("node").agg(expr("sum(score * share) AS score"))
    return null_safe_join(nodes, scores, ["node"]).select("node", "score", "in_weight")
