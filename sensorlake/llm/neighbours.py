"""Approximate nearest neighbours by Euclidean distance.

A forest is built on a bounded sample, and every row is assigned to a leaf in each tree. A query selects leaves from
all trees through one priority queue and is shuffled to the blocks that hold them, where exact distances are computed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from sensorlake.llm.arrays import (
    sizes_to_offsets,
    group_batches_by_key,
    offsets_to_run_ids,
    ranges,
    run_offsets,
    run_sums,
)
from sensorlake.llm.forest import (
    Forest,
    euclidean_distances,
    build_forest,
    estimate_leaf_visits,
)
from sensorlake.llm.frames import bounded_sample, stage


@dataclass(frozen=True)
class ForestIndex:
    """``rows`` holds each ``id`` with its ``vector`` and ``leaves``. A search visits at least ``visits`` leaves."""

    forest: Forest
    dimension: int
    visits: int
    leaf_sizes: np.ndarray
    rows: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours.

        The columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and the distance as ``score``. A query never
        matches its own id. Ties go to the smaller id, a duplicate id appears once with its minimum distance, and all
        rows are returned if there are fewer than ``k``. Queries are filtered as in ``build_forest_index``. A task
        holds about ``block_rows`` rows: small leaves share a block, and an oversized leaf is split across several.
        """
        spark = queries.sparkSession
        first_blocks, block_counts = _assign_leaf_blocks(self.leaf_sizes, block_rows)
        index_broadcast = spark.sparkContext.broadcast(
            (tuple(self.forest), self.leaf_sizes, first_blocks, block_counts)
        )
        min_visits = self.visits

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            forest_fields, leaf_sizes, leaf_first_blocks, leaf_block_counts = (
                index_broadcast.value
            )
            for batch in batches:
                for row_index, query in enumerate(_to_matrix(batch["vector"])):
                    leaves = _select_leaves(
                        Forest(*forest_fields), leaf_sizes, query, min_visits, k + 1
                    )
                    offsets = run_offsets(leaf_first_blocks[leaves])
                    first_leaves = leaves[offsets[:-1]]
                    query_rows = batch.take(np.full(len(offsets) - 1, row_index))
                    leaf_lists = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), leaves
                    )
                    columns = [
                        *query_rows.columns,
                        leaf_lists,
                        pa.array(leaf_first_blocks[first_leaves]),
                        pa.array(leaf_block_counts[first_leaves]),
                    ]
                    yield pa.record_batch(
                        columns, ["id", "vector", "leaves", "first", "parts"]
                    )

        block_layout = pa.table(
            {
                "leaf": np.arange(len(block_counts)),
                "first": first_blocks,
                "parts": block_counts,
            }
        )
        candidates = (
            self.rows.withColumn("leaf", explode("leaves"))
            .join(broadcast(spark.createDataFrame(block_layout)), "leaf")
            .select(
                "id",
                "vector",
                "leaf",
                (col("first") + pmod(xxhash64("id"), "parts")).alias("block"),
            )
        )
        valid_queries = _filter_valid_vectors(queries, id_column, vector_column).filter(
            size("vector") == self.dimension
        )
        vector_type = valid_queries.schema["vector"].dataType.simpleString()
        probes = (
            valid_queries.mapInArrow(
                build_probes,
                f"id BIGINT, vector {vector_type}, leaves ARRAY<LONG>, first LONG, parts LONG",
            )
            .withColumn(
                "block", explode(sequence("first", col("first") + col("parts") - 1))
            )
            .drop("first", "parts")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            candidates.unionByName(probes, allowMissingColumns=True)
            .repartition("block")
            .sortWithinPartitions("block", col("leaf").asc_nulls_last())
            .mapInArrow(
                lambda batches: _rerank(batches, k),
                "query_id BIGINT, vec_id BIGINT, score DOUBLE",
            )
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
        )


def build_forest_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    num_trees: int = 8,
    leaf_rows: int = 16,
    sample_values: int = 1 << 21,
    target_recall: float = 0.98,
    k: int = 10,
    seed: int = 0,
) -> ForestIndex:
    """Index every row in a forest built on a sample of at most ``sample_values`` vector components in total.

    Leaves hold up to ``leaf_rows`` sample rows. The number of leaves a search visits is tuned to reach
    ``target_recall`` at ``k`` against brute force on the sample: few for clustered vectors, many for diffuse ones.
    Null ids are excluded, as are vectors that are null, zero, not of the most common length, or contain a null or
    non-finite component. Duplicate rows are indexed once. An empty index returns no results.
    """
    valid_vectors = _filter_valid_vectors(df, id_column, vector_column)
    length_counts = (
        valid_vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dimension, num_rows = length_counts.first() or (1, 0)
    valid_vectors = valid_vectors.filter(size("vector") == dimension)
    sample = _to_matrix(
        bounded_sample(
            valid_vectors, "id", max(1, sample_values // dimension), num_rows
        ).toArrow()["vector"]
    )
    forest = build_forest(sample, num_trees, leaf_rows, seed)
    forest_broadcast = df.sparkSession.sparkContext.broadcast(tuple(forest))

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        leaves = Forest(*forest_broadcast.value).leaves(_to_matrix(vectors))
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * num_trees, leaves.ravel()
        )

    indexed = stage(
        valid_vectors.distinct().withColumn(
            "leaves", arrow_udf(assign_leaves, "array<bigint>")("vector")
        )
    )
    leaf_sizes = np.zeros(len(forest.tree_of_leaf), np.int64)
    leaf_counts = (
        indexed.select(explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return ForestIndex(
        forest,
        dimension,
        estimate_leaf_visits(forest, sample, k, target_recall),
        leaf_sizes,
        indexed,
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < math.inf)

    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    return vectors.dropna().filter(
        forall("vector", is_finite) & exists("vector", lambda component: component != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )


def _assign_leaf_blocks(
    leaf_sizes: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first block and the number of blocks its rows are distributed across."""
    oversized_ids = np.where(leaf_sizes > block_rows, np.arange(len(leaf_sizes)), -1)
    group_offsets = run_offsets(
        sizes_to_offsets(leaf_sizes)[:-1] // block_rows, oversized_ids
    )
    block_counts = np.maximum(
        1, run_sums(leaf_sizes, group_offsets, np.int64) // block_rows
    )
    return (
        sizes_to_offsets(block_counts)[offsets_to_run_ids(group_offsets)],
        block_counts[offsets_to_run_ids(group_offsets)],
    )


def _select_leaves(
    forest: Forest,
    leaf_sizes: np.ndarray,
    query: np.ndarray,
    min_visits: int,
    min_rows: int,
) -> np.ndarray:
    """Return the sorted leaves to probe: the first ``min_visits``, and more until one tree yields ``min_rows`` rows."""
    leaves, rows_per_tree = [], Counter()
    for leaf in forest.search(query):
        leaves.append(leaf)
        rows_per_tree[forest.tree_of_leaf[leaf]] += leaf_sizes[leaf]
        if len(leaves) >= min_visits and max(rows_per_tree.values()) >= min_rows:
            break
    return np.sort(leaves)


def _rerank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Buffer each block's candidates, then stream its queries and yield the top ``k`` for each.

    Within a block, the candidates must precede the queries and be sorted by leaf.
    """
    for _, block_batches in group_batches_by_key(batches, "block"):
        candidate_batches, vectors = [], None
        for batch in block_batches:
            num_candidates = len(batch) - batch["leaf"].null_count
            candidate_batches += [batch[:num_candidates]] if num_candidates else []
            if num_candidates == len(batch) or not candidate_batches:
                continue
            if vectors is None:
                block = pa.concat_batches(candidate_batches)
                ids, leaves, vectors = (
                    block["id"].to_numpy(),
                    block["leaf"].to_numpy(),
                    _to_matrix(block["vector"]),
                )
            probes = batch[num_candidates:]
            results = [
                _find_top_k(
                    ids,
                    leaves,
                    vectors,
                    query_id,
                    query_leaves.values.to_numpy(),
                    query,
                    k,
                )
                for query_id, query_leaves, query in zip(
                    probes["id"].to_pylist(),
                    probes["leaves"],
                    _to_matrix(probes["vector"]),
                )
            ]
            yield pa.record_batch(
                [np.concatenate(values) for values in zip(*results)],
                ["query_id", "vec_id", "score"],
            )


def _find_top_k(
    ids: np.ndarray,
    leaves: np.ndarray,
    vectors: np.ndarray,
    query_id: int,
    query_leaves: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.searchsorted(leaves, query_leaves)
    indices = ranges(starts, np.searchsorted(leaves, query_leaves, "right") - starts)
    indices = indices[ids[indices] != query_id]
    scores = euclidean_distances(vectors[indices], query)
    order = np.lexsort((ids[indices], scores))
    top_k = order[np.sort(np.unique(ids[indices[order]], return_index=True)[1])[:k]]
    return np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k]
