"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from sensorlake.sources.workspace import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected by edges ``(a, b)`` with its ``component``, identified by a member node.

    Each iteration merges every node into the node with the smallest hash among itself and its neighbours. The graph
    shrinks by a constant factor each time, so even a long chain needs only O(log n) iterations. Edges of high-degree
    nodes are partially aggregated before the shuffle, and adaptive query execution handles their join skew.
    """
    parent_mappings = []
    remaining_edges, edge_count = materialize_with_count(_normalize_edges(edges))
    while edge_count:
        parents = materialize(
            remaining_edges.withColumn("node", explode(array("a", "b")))
            .withColumn("candidate", explode(array("a", "b")))
            .groupBy("node")
            .agg(
                min_by(
                    "candidate", xxhash64("candidate", lit(len(parent_mappings)))
                ).alias("component")
            )
        )
        parent_mappings.append(parents)
        contracted_edges = (
            remaining_edges.join(parents.toDF("a", "merged_a"), "a")
            .join(parents.toDF("b", "merged_b"), "b")
            .select(col("merged_a").alias("a"), col("merged_b").alias("b"))
        )
        remaining_edges, edge_count = materialize_with_count(
            _normalize_edges(contracted_edges)
        )

    labels = (
        parent_mappings.pop()
        if parent_mappings
        else remaining_edges.toDF("node", "component")
    )
    for parents in reversed(parent_mappings):
        labels = (
            parents.toDF("node", "parent")
            .join(labels.toDF("parent", "component"), "parent", "left")
            .select("node", coalesce("component", "parent").alias("component"))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
