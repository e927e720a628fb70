import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from sensorlake.llm import queries
from sensorlake.llm.quality import (
    FollowTheRegularisedLeader,
    TrainingConfig,
    train_quality_model,
)
from tests.llm.support import index_by_id, documents, prose, sample_rows
from tests.support import make_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def spam(seed, words):
    # Synthetic low-quality text.
    return prose(seed, words).replace(" ", " click here ")


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = documents(
        spark,
        [(prose if doc_id % 2 else spam)(doc_id, 40) for doc_id in range(60)]
        + [None, (1, "x")],
    )
    return docs_df, make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, doc_id % 2) for doc_id in range(61)] + [(3, 1), (5, None), (None, 0)],
    )


def test_ftrl_updates_match_hand_computed_weights():
    learner = FollowTheRegularisedLeader(
        TrainingConfig(alpha=1, beta=1, l1=0.1, l2=0), features=2
    )
    learner.update(np.array([0, 1]), np.array([1.0, 0.1]), 1)
    assert learner.weights() == pytest.approx([0.4 / 1.5, 0])
    learner.update(np.array([0]), np.array([1.0]), 1)
    gradient = 1 / (1 + math.exp(-0.4 / 1.5)) - 1
    gradient_norm = math.hypot(0.5, gradient)
    assert learner.weights()[0] == pytest.approx(
        (0.5 - gradient + (gradient_norm - 0.5) * 0.4 / 1.5 - 0.1) / (1 + gradient_norm)
    )


def test_scores_unseen_texts_without_truncation(spark, examples):
    texts = [
        prose(100, 50),
        spam(101, 50),
        f"{prose(102, 5000)} {spam(103, 100_000)}",
        None,
        "",
        " \n",
    ]
    docs_df = documents(spark, texts).withColumns(
        {"score": lit("high"), "label": lit(1)}
    )
    scored_df = train_quality_model(*examples).score(docs_df)
    clean_score, spam_score, clean_prefix_spam_score, *blank_scores = (
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    )
    assert clean_score > 0.8 and max(spam_score, clean_prefix_spam_score) < 0.3
    assert len(set(blank_scores)) == 1 and 0 < blank_scores[0] < 1
    assert scored_df.columns == docs_df.columns


def test_training_sample_is_bounded_and_partition_invariant(examples):
    docs_df, labels_df = examples
    model_weights = [
        train_quality_model(
            docs_df.repartition(n), labels_df, training=TrainingConfig(sample_rows=6)
        ).weights
        for n in (1, 7)
    ]
    assert (
        np.array_equal(*model_weights)
        and 0 < np.count_nonzero(model_weights[0]) < 6 * 130
    )


def test_scores_default_to_one_half_without_training_data(examples):
    docs_df, labels_df = examples
    for model in (
        train_quality_model(docs_df, labels_df.limit(0)),
        train_quality_model(docs_df.limit(0), labels_df),
    ):
        assert set(collect_sorted_tuples(model.score(docs_df), "score")) == {(0.5,)}
        assert model.score(docs_df.limit(0)).count() == 0


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_folder, tmp_path
):
    scores = index_by_id(queries.quality_scores(spark, sample_folder))
    labels = sample_rows(sample_folder, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    for quality in (0, 1):
        class_rows = [
            scores[doc_id]
            for doc_id, row in labels.items()
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_rows if row["held_out"]]
            )
            >= 0.9
        )

    flipped_quality = when(queries.held_out(0), 1 - col("quality")).otherwise(
        col("quality")
    )
    flipped_labels_df = queries.read_table(spark, sample_folder, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    assert index_by_id(queries.quality_scores(spark, str(tmp_path))) == scores
