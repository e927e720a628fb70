"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, explode, lit, sequence, xxhash64

from sensorlake.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    offsets_to_run_ids,
    run_offsets,
    run_sums,
    iter_slices,
)
from sensorlake.llm.frames import bounded_sample, map_texts
from sensorlake.llm.words import Words, split_words

FEATURE_BITS = 20
_BIAS_INDEX = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the quality classifier.

    Training samples at most ``sample_rows`` labelled rows and runs enough passes for about ``updates`` updates.
    ``alpha`` and ``beta`` set the per-feature learning rate; ``l1`` and ``l2`` are the regularisation strengths.
    """

    sample_rows: int = 20_000
    updates: int = 40_000
    max_passes: int = 20
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.5
    l2: float = 0.01


class FollowTheRegularisedLeader:
    """Online logistic regression with weights computed in closed form from two accumulators per feature."""

    def __init__(
        self, training: TrainingConfig, features: int = 1 << FEATURE_BITS
    ) -> None:
        self.training = training
        self.pull = np.zeros(features)
        self.squares = np.zeros(features)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        training, z = self.training, self.pull[features]
        denominator = (
            training.beta + np.sqrt(self.squares[features])
        ) / training.alpha + training.l2
        return (np.clip(z, -training.l1, training.l1) - z) / denominator

    def update(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(features)
        old_squares = self.squares[features]
        gradient = (_sigmoid(np.sum(weights * values)) - label) * values
        new_squares = old_squares + gradient * gradient
        self.pull[features] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(old_squares))
            / self.training.alpha
            * weights
        )
        self.squares[features] = new_squares


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size logistic regression model with one weight per hashed feature."""

    weights: np.ndarray

    def score(
        self, docs: DataFrame, text_column: str = "text", output_column: str = "score"
    ) -> DataFrame:
        """Add or replace ``output_column`` with the predicted probability of label 1.

        Each row is scored independently on its full text. Null texts and texts with no words use only the bias term.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> pa.Array:
            features, values, offsets = extract_sparse_features(texts)
            return pa.array(
                _sigmoid(run_sums(broadcast_weights.value[features] * values, offsets))
            )

        return docs.withColumn(
            output_column, map_texts(text_column, predict_proba, "double")
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on a bounded sample of documents with 0/1 labels, streamed through one task in a deterministic order.

    Rows with a null label or id are ignored. Duplicate ids are merged using the mean label and the minimum text.
    With no training examples, the model scores every document 0.5.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    ).dropna()
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    num_labels = valid_labels.count()
    if not num_labels:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32))
    num_passes = int(
        np.clip(
            training.updates // min(num_labels, training.sample_rows),
            1,
            training.max_passes,
        )
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = FollowTheRegularisedLeader(training)
        for examples in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            features, values, offsets = extract_sparse_features(examples["text"])
            for (start, stop), label in zip(
                pairwise(offsets), examples["label"].to_pylist()
            ):
                learner.update(features[start:stop], values[start:stop], label)
        yield pa.record_batch(
            {"weights": [learner.weights().astype(np.float32).tobytes()]}
        )

    (model_row,) = (
        texts.join(
            broadcast(
                bounded_sample(valid_labels, "id", training.sample_rows, num_labels)
            ),
            "id",
        )
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(1)
        .withColumn("pass", explode(sequence(lit(1), lit(num_passes))))
        .sortWithinPartitions("pass", xxhash64("id", "pass"))
        .mapInArrow(fit_partition, "weights BINARY")
        .collect()
    )
    return QualityModel(np.frombuffer(model_row.weights, np.float32))


def extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature indices, feature values and per-text offsets in CSR layout.

    Features are unigrams and bigrams of words and word shapes; shapes help the model generalise to unseen words.
    Each value is ``sqrt(feature count / word count)``, which normalises for text length.
    """
    words = split_words(texts)
    word_hashes = words.hashes()
    text_ids = offsets_to_run_ids(words.bounds)
    is_bigram = text_ids[1:] == text_ids[:-1]
    prefix = text_ids.view(np.uint64) << FEATURE_BITS
    packed_keys = [
        (np.arange(len(texts), dtype=np.uint64) << FEATURE_BITS) | _BIAS_INDEX
    ]
    for hashes in (
        word_hashes,
        _hash_word_shapes(words, is_bigram & (word_hashes[1:] == word_hashes[:-1])),
    ):
        packed_keys += [
            prefix | _feature_indices(hashes),
            (prefix[1:] | _feature_indices(combine_hashes(hashes[:-1], hashes[1:])))[
                is_bigram
            ],
        ]
    packed_keys = np.sort(np.concatenate(packed_keys)).view(np.int64)
    runs = run_offsets(packed_keys)
    rows, features = np.divmod(packed_keys[runs[:-1]], 1 << FEATURE_BITS)
    frequencies = np.diff(runs) / np.maximum(np.diff(words.bounds), 1)[rows]
    return (
        features,
        np.where(features == _BIAS_INDEX, 1.0, np.sqrt(frequencies)),
        sizes_to_offsets(np.bincount(rows)),
    )


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> (64 - FEATURE_BITS), _BIAS_INDEX + 1)


def _hash_word_shapes(words: Words, repeats_previous: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first and last two bytes, and whether it repeats the previous word."""
    char_classes = np.zeros(256, np.uint64)
    for class_id, characters in enumerate(
        (string.punctuation, ".", ",", string.ascii_uppercase, string.digits), 1
    ):
        char_classes[list(characters.encode())] = class_id
    first, last = words.starts, words.ends - 1
    shapes = np.zeros(len(first), np.uint64)
    shapes[1:] = repeats_previous
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = (shapes << 3) | char_classes[words.data[positions]]
    return combine_hashes(shapes, 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
