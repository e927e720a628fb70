"""Near-duplicate detection: find candidates with DartMinHash LSH, then verify them by exact weighted similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from sensorlake.llm.arrays import pack_binary
from sensorlake.llm.darts import lsh_band_keys, dart_signatures, weighted_shingles
from sensorlake.llm.frames import (
    enrich_from_lookup,
    map_texts,
    unique_column_name,
    stage,
)
from sensorlake.llm.linking import find_shared_buckets, find_similarity_components
from sensorlake.session import temporary_settings
from sensorlake.sources.workspace import temporary_folder

# Keep batches of texts or shingles small: both the executor and its Python worker hold them off-heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the weighted Jaccard similarity of their word shingle counts is at least ``threshold``.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** band_size) ** bands``: by default one in
    20,000 at 0.8, and one in two million at 0.85. ``block_elements`` limits the number of shingles a task compares.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_elements: int = 500_000

    def band_lists(self, texts: pa.Array) -> pa.Array:
        signatures = dart_signatures(
            weighted_shingles(texts, self.shingle_words), self.bands * self.band_size
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.bands
        return pa.ListArray.from_arrays(
            offsets, lsh_band_keys(signatures, self.bands).ravel()
        )

    def element_sets(self, texts: pa.Array) -> pa.Array:
        strips = weighted_shingles(texts, self.shingle_words).strips()
        return pack_binary(strips.elements, strips.bounds)


def mark_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id`` and ``kept`` to every row, replacing any existing columns with those names.

    A cluster is a connected component of matching texts. Its ``class_id`` is its smallest id, with nulls last, and
    that row is marked as kept. Whole texts are compared, ignoring ASCII case and differences in whitespace. A text
    shorter than a shingle matches only the same words, so null, empty and blank texts form one cluster. Duplicate
    rows get the same labels. Empty input produces empty output.
    """

    def build_label_columns(_: Column, match: Column) -> dict[str, Column]:
        return {
            "class_id": match["class_id"],
            "kept": match["leads"] & col(id_column).eqNullSafe(match["class_id"]),
        }

    return enrich_from_lookup(
        docs,
        _text_digest(text_column),
        _cluster_texts(docs, config, id_column, text_column),
        build_label_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per ``mark_near_duplicates`` cluster, even if that row has exact duplicates."""
    join_key = unique_column_name(docs, "key")
    representatives = _cluster_texts(docs, config, id_column, text_column).filter(
        "leads"
    )
    return (
        docs.withColumn(
            join_key,
            struct(
                _text_digest(text_column).alias("key"), col(id_column).alias("class_id")
            ),
        )
        .join(
            representatives.select(struct("key", "class_id").alias(join_key)),
            join_key,
            "left_semi",
        )
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _text_digest(text_column: str) -> Column:
    return unhex(sha2(coalesce(text_column, lit("")), 256))


def _cluster_texts(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each distinct text's digest (``key``), ``class_id``, and whether it represents its cluster (``leads``)."""
    texts = docs.select(_text_digest(text_column), id_column, text_column).toDF(
        "key", "id", "text"
    )
    with temporary_folder(docs.sparkSession) as staging_dir, temporary_settings(
        docs.sparkSession, _SMALL_BATCH_CONF
    ):
        # Collapse exact duplicates into one node before the shuffle so that they do not inflate the LSH buckets.
        nodes = stage(
            texts.withColumn(
                "bands", map_texts("text", config.band_lists, "array<bigint>")
            )
            .groupBy("key", "bands")
            .agg(F.min("id").alias("id"))
            .withColumn("node", monotonically_increasing_id()),
            staging_dir,
        )
        bucket_members = find_shared_buckets(nodes, staging_dir)
        shingle_sets = stage(
            texts.drop("id")
            .join(nodes.join(bucket_members, "node", "left_semi"), "key")
            .dropDuplicates(["node"])
            .select(
                "node",
                "bands",
                map_texts("text", config.element_sets, "binary").alias("elements"),
            ),
            staging_dir,
        )
        components = find_similarity_components(
            bucket_members,
            shingle_sets,
            config.threshold,
            config.block_elements,
            staging_dir,
        )
        labelled = nodes.join(components, "node", "left").withColumn(
            "class", coalesce("component", "node")
        )
        sort_key = struct(col("id").isNull().alias("unnamed"), "id", "key")
        representatives = stage(
            labelled.groupBy("class").agg(F.min(sort_key).alias("leader")), staging_dir
        )
        joined = labelled.join(representatives, "class")
        is_representative = col("key") == col("leader.key")
        return stage(
            joined.select(
                "key",
                col("leader.id").alias("class_id"),
                is_representative.alias("leads"),
            )
        )
