"""Named queries that run each corpus operator with its production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from sensorlake.llm.exact_duplicates import fold_ascii_case, mark_exact_duplicates
from sensorlake.llm.extraction import extract_main_text
from sensorlake.llm.language_id import train_language_filters
from sensorlake.llm.language_model import train_katz_model
from sensorlake.llm.mixing import damped_weights, mix_sources, count_rows_by_source
from sensorlake.llm.near_duplicates import mark_near_duplicates
from sensorlake.llm.neighbours import build_forest_index
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.quality import QualityModel, train_quality_model
from sensorlake.llm.repeats import remove_repeats

NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(fold: int) -> Column:
    """Return a predicate matching documents in the given holdout fold. A null id matches no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out fold 0."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(0))
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return build_forest_index(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0)
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the document training order, downweighting oversized sources and interleaving all sources evenly."""
    docs = read_table(spark, sf_dir, "documents")
    mixture = mix_sources(docs, damped_weights(count_rows_by_source(docs)))
    return mixture.select(
        "doc_id", "source", "position", "block", "release", "deadline", "slot"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes of each document covered by duplicate 400-byte substrings, and hash the remaining bytes."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and flag those that meet ``QUALITY_THRESHOLD``."""
    scored = get_quality_model(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out(0).alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", char_length("text").cast("bigint").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram backoff model trained with fold 1 held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_katz_model(docs.filter(~held_out(1)), order=3)
    train_tokens = lit(model.discounts.tokens).cast("bigint").alias("train_tokens")
    columns = [
        "doc_id",
        held_out(1).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(docs).select(*columns)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, label each cluster with its smallest id, and flag the document to keep."""
    return mark_near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents outside fold 0."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = train_language_filters(docs.filter(~held_out(0))).identify(docs)
    return predictions.select(
        "doc_id", held_out(0).alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the largest id among its exact duplicates, ignoring ASCII case."""
    case_folded = read_table(spark, sf_dir, "documents").select(
        "doc_id", fold_ascii_case(col("text")).alias("text")
    )
    marked = mark_exact_duplicates(case_folded, keep="largest")
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2("text", 256).alias("text_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack tokenised documents into training sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
