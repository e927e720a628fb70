import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sensorlake.llm import queries
from sensorlake.llm.forest import build_forest
from sensorlake.llm.neighbours import build_forest_index
from tests.llm.support import sample_rows
from tests.support import INF, NAN, make_df, group_by_key, collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def recall_at_10(result_df, vectors, query_ids):
    """Validate the distances and ranking, then return recall@10 against the exact nearest neighbours."""
    neighbours_by_query = group_by_key(
        (query_id, rest) for query_id, *rest in collect_sorted_tuples(result_df)
    )
    hits = 0
    assert sorted(neighbours_by_query) == list(query_ids)
    for query_id, rows in neighbours_by_query.items():
        exact_distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        exact_distances[query_id] = math.inf
        ranks, ids, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and scores == pytest.approx(
            exact_distances[list(ids)], rel=1e-12
        )
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        hits += len(set(ids) & set(np.argsort(exact_distances, kind="stable")[:10]))
    return hits / (10 * len(neighbours_by_query))


def test_reaches_high_recall_with_few_leaf_visits_on_clustered_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=4500)] + 0.1 * rng.normal(
        size=(4500, 16)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    index = build_forest_index(embeddings_df, sample_values=16 * 2000)
    assert (
        index.leaf_sizes.sum() == 8 * 4500 and index.visits < len(index.leaf_sizes) / 20
    )
    assert (
        recall_at_10(
            index.search(embeddings_df.filter("vec_id % 20 = 0"), block_rows=400),
            vectors,
            range(0, 4500, 20),
        )
        >= 0.95
    )


def test_one_hot_vectors_give_balanced_trees():
    forest = build_forest(np.eye(1536), trees=1, leaf_rows=12, seed=0)
    assert np.bincount(forest.leaves(np.eye(1536)).ravel()).tolist() == [12] * 128


def test_handles_invalid_vectors_ties_and_fewer_than_k_neighbours(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (3, [9.0, 9.0]),
        (4, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [NAN, 1.0],
        [1.0, -INF],
        [None, 1.0],
        [1.0],
    ]
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
    )
    embeddings_df = embeddings_df.withColumns(
        {"id": lit("x"), "score": lit(0), "leaves": lit(1)}
    )
    index = build_forest_index(embeddings_df, leaf_rows=1)
    neighbours = collect_sorted_tuples(
        index.search(embeddings_df.filter("vec_id = 1 OR vec_id >= 10"))
    )
    assert neighbours == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 5.0)]
    assert index.search(embeddings_df.limit(0)).count() == 0
    assert build_forest_index(embeddings_df.limit(0)).search(embeddings_df).count() == 0
    assert (
        build_forest_index(embeddings_df.filter("vec_id = 1"))
        .search(embeddings_df.filter("vec_id = 1"))
        .count()
        == 0
    )


def test_query_meets_recall_target_on_diffuse_vectors(spark, large_folder):
    rows = sample_rows(large_folder, "embeddings", "vec_id")
    vectors = np.array([rows[vec_id]["embedding"] for vec_id in range(len(rows))])
    assert (
        recall_at_10(
            queries.nearest_embeddings(spark, large_folder),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )
