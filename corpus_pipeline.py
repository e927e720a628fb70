"""Build packed training sequences from raw documents: quality filtering, deduplication, source mixing and packing.

Every stage except packing selects input rows without modifying them. Null text is treated as empty, a null source
forms its own group, extra columns pass through, and empty input yields empty output. See each operator for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.llm.exact_duplicates import fold_ascii_case, mark_exact_duplicates
from sensorlake.llm.frames import stage
from sensorlake.llm.mixing import damped_weights, mix_sources, count_rows_by_source
from sensorlake.llm.near_duplicates import drop_near_duplicates
from sensorlake.llm.packing import pack_documents, with_stored_position
from sensorlake.llm.queries import (
    END_OF_DOCUMENT_ID,
    QUALITY_THRESHOLD,
    get_quality_model,
    read_table,
    tokenizer_path,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    scored_df = get_quality_model(spark, sf_dir).score(
        _alias_passthrough_columns(docs, "text")
    )
    return _restore_passthrough_columns(
        scored_df.filter(col("score") >= QUALITY_THRESHOLD), docs, "text"
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the smallest ID."""
    marked_df = mark_exact_duplicates(
        _alias_passthrough_columns(docs, "doc_id", "text"), fold_ascii_case(col("text"))
    )
    return _restore_passthrough_columns(
        marked_df.filter("kept"), docs, "doc_id", "text"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample overrepresented sources to their damped weights and return the rows in mixture order."""
    input_cols = ("doc_id", "text", "source")
    mixed_df = mix_sources(
        _alias_passthrough_columns(docs, *input_cols),
        damped_weights(count_rows_by_source(docs)),
    )
    return _restore_passthrough_columns(mixed_df.orderBy("position"), docs, *input_cols)


def pack_in_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack consecutive rows in storage order, so that the sequences preserve the mixture order."""
    ordered_df = with_stored_position(docs.select("doc_id", "text"), "position")
    return pack_documents(
        ordered_df, tokenizer_path(), END_OF_DOCUMENT_ID, position_column="position"
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_target_weights),
    ("packing", pack_in_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    df = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        df = stage(transform(spark, df, sf_dir))
    return df


def _alias_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Alias the columns an operator does not use, to avoid name collisions with its output columns."""
    return docs.toDF(
        *(
            name if name in input_cols else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_passthrough_columns(
    df: DataFrame, docs: DataFrame, *input_cols: str
) -> DataFrame:
    return df.select(*_alias_passthrough_columns(docs, *input_cols).columns).toDF(
        *docs.columns
    )
