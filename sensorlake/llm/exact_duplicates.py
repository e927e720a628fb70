"""Exact deduplication by 128-bit hash with byte-for-byte verification, using only built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    lower,
    md5,
    octet_length,
    row_number,
    struct,
    translate,
    when,
)

from sensorlake.llm.frames import enrich_from_lookup, salt_column, unique_column_name

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters only. Nulls become empty strings."""
    text = coalesce(text, lit(""))
    is_ascii = octet_length(text) == char_length(text)
    folded = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # On ASCII text, lower() is equivalent to translate() and many times faster.
    return when(is_ascii, lower(text)).otherwise(folded)


def mark_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    id_column: str = "doc_id",
    keep: Literal["smallest", "largest"] = "smallest",
    digest: Callable[[Column], Column] = md5,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, replacing existing columns with those names.

    Rows with equal ``content`` form a duplicate group, in which the row with the smallest or largest id is kept.
    Rows are grouped by ``digest`` first, and only those that share one are compared byte for byte, so hash
    collisions never merge groups. Groups are salted and pre-aggregated, so combining a group takes at most one
    row per salt value.

    Null content is treated as empty. A null id is kept only if its group has no other ids. Repeated rows all count
    towards the group size, and exactly one row per group is kept. Empty input produces empty output.
    """
    keep_agg = _KEEP_AGGREGATES[keep]
    doc_id = col(id_column)
    content = coalesce(content, lit(""))
    salted_key = struct(
        digest(content).alias("digest"), salt_column(docs, doc_id).alias("lane")
    )

    key_counts_df = docs.select(salted_key.alias("key")).groupBy("key").count()
    candidates_df = key_counts_df.withColumn(
        "rows", F.sum("count").over(Window.partitionBy("key.digest"))
    ).filter(col("rows") > 1)
    content_window = Window.partitionBy("key.digest", "content")
    group = struct(
        "content",
        keep_agg("id").over(content_window).alias("keep_id"),
        F.sum("rows").over(content_window).alias("size"),
    )
    # Both joins start from the same keyed rows so that Spark can reuse a single shuffle of the texts.
    key_column = unique_column_name(docs, "key")
    groups_df = (
        docs.withColumn(key_column, salted_key)
        .join(
            candidates_df.select(col("key").alias(key_column)).hint("merge"), key_column
        )
        .select(
            doc_id.alias("id"), content.alias("content"), col(key_column).alias("key")
        )
        .groupBy("key", "content")
        .agg(keep_agg("id").alias("id"), count("*").alias("rows"))
        .select("key", group.alias("group"))
        .groupBy("key")
        .agg(collect_list("group").alias("groups"))
    )

    def build_dedup_columns(join_key: Column, match: Column) -> dict[str, Column]:
        group_position = array_position(match["groups"]["content"], content)
        matched_group = get(match["groups"], (group_position - 1).cast("int"))
        keep_id = when(matched_group.isNull(), doc_id).otherwise(
            matched_group["keep_id"]
        )
        is_first_for_id = (
            row_number().over(
                Window.partitionBy(join_key, group_position, doc_id).orderBy(doc_id)
            )
            == 1
        )
        is_kept = doc_id.eqNullSafe(keep_id) & is_first_for_id
        return {
            "keep_id": keep_id,
            "group_size": coalesce(matched_group["size"], lit(1)),
            "kept": is_kept,
        }

    return enrich_from_lookup(
        docs, salted_key, groups_df.hint("merge"), build_dedup_columns
    )
