import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sensorlake.llm import linking, queries
from sensorlake.llm.darts import WeightedSets, dart_signatures
from sensorlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.support import documents, prose, sample_rows
from tests.support import collect_sorted_tuples


def count_shingles(text):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def brute_force_clusters(texts):
    shingle_counts, cluster_ids = [count_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        intersection = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        if 5 * intersection >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - intersection
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(2)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 1, 1], [1, 1, 1, 0]),
        ([9, 1], [1, 1]),
        ([0.2, 2.5], [0.7, 1.25]),
        ([1] * 30_000, [2, 1, 0] * 10_000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    weights = np.array([first, second], float)
    elements = np.nonzero(weights)[1].astype(np.uint64)
    offsets = np.cumsum([0, *(weights > 0).sum(1)])
    weighted_sets = WeightedSets(elements, weights[weights > 0], offsets)
    signature_a, signature_b = dart_signatures(weighted_sets, 4000)
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.03
    )


@pytest.mark.parametrize(
    ("block_elements", "task_links"), [(500_000, 200_000), (4000, 10)]
)
def test_clusters_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, block_elements, task_links
):
    monkeypatch.setattr(linking, "TASK_LINKS", task_links)
    base_text = prose(1, 100)
    boilerplate = prose(2, 80)
    chain_words = prose(3, 300).split()
    texts = [apply_random_edits(base_text, seed, 1 + seed % 3) for seed in range(90)]
    texts += [f"{boilerplate} {prose(100 + seed, 4 + seed)}" for seed in range(50)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [prose(200 + seed, 40) for seed in range(20)]
    random.Random(0).shuffle(texts)
    marked_df = mark_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_elements=block_elements)
    )
    assert collect_sorted_tuples(
        marked_df, "doc_id", "class_id", "kept"
    ) == brute_force_clusters(texts)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = prose(1, 14).split()
    long_text = prose(2, 150_000)
    texts = [
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo",
        "one three",
        *map(" ".join, (words, words[:12], words[3:])),
    ]
    texts += [
        "la " * 100,
        "la " * 90,
        "la " * 20,
        long_text,
        apply_random_edits(long_text, 0, 300),
        "É",
        "é",
    ]
    marked_rows = collect_sorted_tuples(
        mark_near_duplicates(documents(spark, texts)), "doc_id", "class_id", "kept"
    )
    assert marked_rows == brute_force_clusters(texts)
    assert [cluster_id for _, cluster_id, _ in marked_rows] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        6,
        8,
        9,
        9,
        11,
        12,
        12,
        14,
        15,
    ]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    text, other_text = prose(1, 90), prose(2, 90)
    docs_df = documents(
        spark,
        [
            (5, text),
            (5, text),
            (5, text + " more"),
            (None, text),
            (None, other_text),
            (5, "alone"),
        ],
    )
    docs_df = docs_df.withColumns({"key": lit(1), "_key": lit(2), "kept": lit("no")})
    assert collect_sorted_tuples(mark_near_duplicates(docs_df), "doc_id", "class_id")[
        :3
    ] == [(None, None), (None, 5), (5, 5)]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "key", "_key", "kept") == [
        (None, 1, 2, "no"),
        (5, 1, 2, "no"),
        (5, 1, 2, "no"),
    ]
    assert mark_near_duplicates(docs_df.limit(0)).count() == 0


def test_query_matches_brute_force(spark, small_folder):
    texts = [row["text"] for _, row in sorted(sample_rows(small_folder).items())]
    assert collect_sorted_tuples(
        queries.near_copies(spark, small_folder)
    ) == brute_force_clusters(texts)
