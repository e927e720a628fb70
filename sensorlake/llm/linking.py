"""Find connected components of similar sets that share an LSH bucket, without enumerating all pairs in a bucket.

Each member is first compared with its bucket's pivot, which resolves nearly all buckets in linear time. If the other
members still span several components, those that cannot match are pruned and the rest are compared in block pairs of
bounded size, emitting only edges that merge components. Every similar pair in a bucket ends up in the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sensorlake.llm.arrays import (
    sizes_to_offsets,
    distinct,
    ranges,
    run_sums,
    unpack_binary,
)
from sensorlake.llm.frames import stage, stage_with_aggregate
from sensorlake.operators.components import connected_components

# Below this many edges, components are computed in a single task to avoid the distributed algorithm's iterations.
TASK_LINKS = 200_000
_ROW_ELEMENTS = 128
_ROUNDING = 1e-9


def find_shared_buckets(node_bands: DataFrame, folder: str) -> DataFrame:
    """Explode ``(node, bands)`` into ``(bucket, node, count)`` rows, keeping buckets with more than one member."""
    members = node_bands.select("node", explode("bands").alias("bucket"))
    # With both sides materialized, adaptive query execution can split join partitions skewed by a hot bucket.
    buckets = stage(members.groupBy("bucket").count().filter(col("count") > 1), folder)
    return stage(members.join(buckets, "bucket"), folder)


def find_similarity_components(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    block_elements: int,
    folder: str,
) -> DataFrame:
    """Map each linked ``node`` to its ``component``, given ``find_shared_buckets`` output and ``(node, bands, elements)``."""
    non_pivots = _get_non_pivot_members(members, folder)
    edges, num_edges = stage_with_aggregate(
        _find_pivot_edges(non_pivots, sets, threshold), F.count("*"), folder
    )
    components = _connected_components(edges, num_edges, folder)
    candidates, num_candidates = stage_with_aggregate(
        _get_unresolved_candidates(non_pivots, components, folder), F.count("*"), folder
    )
    if not num_candidates:
        return components
    viable_candidates = stage(
        _prune_candidates(candidates, sets, threshold, folder), folder
    )
    new_edges, num_new_edges = stage_with_aggregate(
        _find_block_pair_edges(viable_candidates, threshold, block_elements, folder),
        F.count("*"),
        folder,
    )
    return (
        _connected_components(edges.union(new_edges), num_edges + num_new_edges, folder)
        if num_new_edges
        else components
    )


def _meets_jaccard_threshold(
    overlap: np.ndarray | Column, total_size: np.ndarray | Column, threshold: float
) -> np.ndarray | Column:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return overlap >= threshold * (total_size - overlap) - _ROUNDING


def _get_non_pivot_members(members: DataFrame, folder: str) -> DataFrame:
    """Return each bucket's members except its ``pivot``, the node with most collisions and so the most representative."""
    collision_count = F.sum("count").over(Window.partitionBy("node")).alias("met")
    pivots = (
        members.select("*", collision_count)
        .groupBy("bucket")
        .agg(max_by("node", struct("met", "node")).alias("pivot"))
    )
    return (
        members.drop("count")
        .join(stage(pivots, folder), "bucket")
        .filter(col("node") != col("pivot"))
    )


def _find_pivot_edges(
    non_pivots: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements, offsets = unpack_binary(batch["both"], np.uint64)
            merged_pairs = (
                np.sort(elements[start:stop])
                for start, stop in pairwise(offsets.tolist())
            )
            overlaps = np.array(
                [np.count_nonzero(merged[1:] == merged[:-1]) for merged in merged_pairs]
            )
            yield batch.select(["a", "b"]).filter(
                _meets_jaccard_threshold(overlaps, np.diff(offsets), threshold)
            )

    elements = sets.select("node", "elements")
    return (
        non_pivots.select(col("node").alias("a"), col("pivot").alias("b"))
        .distinct()
        .join(elements.toDF("a", "first"), "a")
        .join(elements.toDF("b", "second"), "b")
        .select("a", "b", concat("first", "second").alias("both"))
        .mapInArrow(verify_pairs, "a BIGINT, b BIGINT")
    )


def _get_unresolved_candidates(
    non_pivots: DataFrame, components: DataFrame, folder: str
) -> DataFrame:
    """Return non-pivot members of buckets spanning several components. ``group`` is the bucket's largest component."""
    labelled_members = non_pivots.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled_members = stage(labelled_members, folder)
    unresolved_buckets = (
        labelled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(max_by("component", "count").alias("group"), F.count("*").alias("classes"))
        .filter(col("classes") > 1)
    )
    return (
        labelled_members.join(stage(unresolved_buckets, folder), "bucket")
        .select("group", "node", "component")
        .distinct()
    )


def _prune_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float, folder: str
) -> DataFrame:
    """Join candidates to their sets, dropping those whose overlap with all others combined is too small for a match.

    This eliminates boilerplate-only matches and heavily edited copies in linear time.
    """
    candidate_sets = sets.join(candidates, "node", "left_semi")

    def unpack_elements(packed_sets: pa.Array) -> pa.Array:
        elements, offsets = unpack_binary(packed_sets, np.int64)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), elements)

    singleton_counts = (
        candidate_sets.select(
            "node",
            explode(arrow_udf(unpack_elements, "array<bigint>")("elements")).alias(
                "element"
            ),
        )
        .groupBy("element")
        .agg(F.min("node").alias("node"), F.count("*").alias("sets"))
        .filter(col("sets") == 1)
        .groupBy("node")
        .count()
    )
    size = length("elements") / 8
    sizes = sets.select("node", size.alias("size"))
    sets_with_overlap = (
        candidate_sets.join(singleton_counts, "node", "left")
        .withColumn("shared", size - coalesce("count", lit(0)))
        .drop("count")
    )
    min_sizes = stage(
        candidates.join(sizes, "node")
        .groupBy("group")
        .agg(F.min("size").alias("smallest")),
        folder,
    )
    can_match = _meets_jaccard_threshold(
        col("shared"), size + greatest("shared", "smallest"), threshold
    )
    return (
        candidates.join(min_sizes, "group")
        .join(sets_with_overlap, "node")
        .filter(can_match)
    )


def _find_block_pair_edges(
    candidates: DataFrame, threshold: float, block_elements: int, folder: str
) -> DataFrame:
    """Find edges by comparing each group's blocks pairwise, skipping pairs entirely within its largest component."""
    is_outer = col("component") != col("group")
    row_cost = length("elements") / 8 + _ROW_ELEMENTS
    block_counts = candidates.groupBy("group").agg(
        *(
            ceil(F.sum(when(condition, row_cost).otherwise(0)) / block_elements).alias(
                name
            )
            for name, condition in (("outer", is_outer), ("inner", ~is_outer))
        )
    )
    node_hash = xxhash64("node")
    num_blocks = col("outer") + col("inner")
    return (
        candidates.join(stage(block_counts.filter(col("outer") > 0), folder), "group")
        .withColumn(
            "block",
            when(is_outer, pmod(node_hash, "outer")).otherwise(
                col("outer") + pmod(node_hash, "inner")
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(lit(0), when(is_outer, num_blocks).otherwise(col("outer")) - 1)
            ),
        )
        .filter((col("block") != col("partner")) | (num_blocks == 1))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda block_pair: _compare_block_pair(block_pair, threshold),
            "a BIGINT, b BIGINT",
        )
    )


def _compare_block_pair(block_pair: pa.Table, threshold: float) -> pa.Table:
    nodes = block_pair["node"].to_numpy()
    components = block_pair["component"].to_numpy().copy()
    bands = (
        block_pair["bands"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(block_pair), -1)
    )
    elements, offsets = unpack_binary(block_pair["elements"], np.uint64)
    _, elements = distinct(elements)
    sizes = np.diff(offsets)
    in_current_set = np.zeros(len(elements), bool)
    is_unvisited = np.ones(len(block_pair), bool)
    max_overlaps = run_sums(np.bincount(elements)[elements] > 1, offsets)
    edges = []
    for i in np.flatnonzero(components != block_pair["group"].to_numpy()):
        is_unvisited[i] = False
        can_match = _meets_jaccard_threshold(
            np.minimum(max_overlaps, max_overlaps[i]), sizes + sizes[i], threshold
        )
        candidates = np.flatnonzero(
            is_unvisited & can_match & (components != components[i])
        )
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        current_set = elements[offsets[i] : offsets[i + 1]]
        in_current_set[current_set] = True
        overlaps = run_sums(
            in_current_set[elements[ranges(offsets[candidates], sizes[candidates])]],
            sizes_to_offsets(sizes[candidates]),
        )
        in_current_set[current_set] = False
        matches = candidates[
            _meets_jaccard_threshold(overlaps, sizes[candidates] + sizes[i], threshold)
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(nodes[i], node) for node in nodes[matches[first_indices]]]
        components[np.isin(components, matched_components)] = components[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _connected_components(edges: DataFrame, count: int, folder: str) -> DataFrame:
    if count >= TASK_LINKS:
        return stage(connected_components(edges), folder)
    return stage(
        edges.repartition(1).mapInArrow(_union_find, "node BIGINT, component BIGINT"),
        folder,
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
