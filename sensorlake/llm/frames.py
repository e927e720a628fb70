"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from sensorlake.llm.arrays import release_memory, iter_slices
from sensorlake.session import temporary_settings
from sensorlake.sources.folders import Folder
from sensorlake.sources.workspace import get_shared_folder

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Staged rows can be megabytes each, so use small row groups and have the writer check their size often.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows to the shared folder as Parquet and read them back, to truncate lineage and survive executor loss.

    Upstream shuffle files are cleaned up immediately, so a job's disk usage is that of its largest step.
    The staged data lives as long as the application, or as long as ``folder`` if one is given.
    """
    spark = rows.sparkSession
    folder = folder or Folder(spark, get_shared_folder(spark)).new_scratch_folder(
        "corpus"
    )
    path = f"{folder}/{uuid.uuid4().hex}"
    with temporary_settings(spark, _DROP_SHUFFLE_FILES):
        rows.write.options(**WIDE_ROW_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_aggregate(
    rows: DataFrame, aggregate: Column, folder: str | None = None
) -> tuple[DataFrame, Any]:
    """Like ``stage``, but also return the value of a small aggregate observed during the write."""
    observation = Observation()
    return (
        stage(rows.observe(observation, aggregate.alias("value")), folder),
        observation.get["value"],
    )


class StagedPartitions:
    """Like ``stage``, but partitioned by the integer column ``part``. Each partition can be deleted after use."""

    def __init__(self, rows: DataFrame, folder: str | None = None) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        folder = folder or Folder(
            self._spark, get_shared_folder(self._spark)
        ).new_scratch_folder("corpus")
        self._folder = Folder(self._spark, folder)
        self._name = self._folder.new_name("parts-")
        with temporary_settings(self._spark, _DROP_SHUFFLE_FILES):
            rows.write.options(**WIDE_ROW_OPTIONS).parquet(
                f"{folder}/{self._name}", partitionBy="part"
            )

    def read(self, partition_ids: Sequence[int]) -> DataFrame:
        rows = self._spark.read.schema(self._schema).parquet(
            f"{self._folder.path}/{self._name}"
        )
        return rows.filter(col("part").isin(*partition_ids)).drop("part")

    def free(self, partition_ids: Sequence[int]) -> None:
        for partition_id in partition_ids:
            self._folder.remove_own(f"{self._name}/part={partition_id}")


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one size-bounded slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )
        release_memory()
        return results

    return arrow_udf(apply, return_type)(text)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def enrich_from_lookup(
    rows: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Left join a lookup table on its unique ``key`` column and add columns derived from each row's match.

    ``build_columns`` receives the join key and a struct of the other lookup columns, which is null for unmatched
    rows. The columns it returns replace those with the same name, and all other columns are left unchanged.
    Null fields in a struct key compare as equal.
    """
    key_column = unique_column_name(rows, "key")
    match_column = unique_column_name(rows, "match")
    value_columns = [name for name in lookup_df.columns if name != "key"]
    matches_df = lookup_df.select(
        col("key").alias(key_column), struct(*value_columns).alias(match_column)
    )
    joined_df = rows.withColumn(key_column, join_key).join(
        matches_df, key_column, "left"
    )
    return joined_df.withColumns(
        build_columns(col(key_column), col(match_column))
    ).drop(key_column, match_column)


def with_row_number(
    rows: DataFrame,
    output_column: str,
    group: Column,
    partition: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``partition`` and then ``order_by``.

    Partitions are sorted separately and offset by a running total of their sizes, to avoid sorting a whole group
    in one task.
    """
    key = struct(group.alias("group"), partition.alias("part"))
    counts_df = rows.select(key.alias("key")).groupBy("key").count()
    running_total = F.sum("count").over(
        Window.partitionBy("key.group").orderBy("key.part")
    )
    offsets_df = counts_df.select("key", (running_total - col("count")).alias("offset"))

    def build_row_number(join_key: Column, match: Column) -> dict[str, Column]:
        return {
            output_column: match["offset"]
            + row_number().over(Window.partitionBy(join_key).orderBy(*order_by))
            - 1
        }

    return enrich_from_lookup(rows, key, offsets_df, build_row_number)


def salt_column(rows: DataFrame, value: Column | str) -> Column:
    """Return a salt that spreads the rows of a hot key across all shuffle partitions."""
    return pmod(
        xxhash64(value),
        lit(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def bounded_sample(
    rows: DataFrame, id_column: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Deterministically sample at most ``sample_size`` of ``total_rows`` rows by hashing their ids."""
    id_hash = pmod(xxhash64(id_column), lit(1 << 48))
    # Pre-filter the rows so that each task does not contribute a full-size sample of its own.
    candidates_df = rows.filter(
        id_hash < (1.2 * sample_size + 100) / max(total_rows, 1) * (1 << 48)
    )
    return candidates_df.orderBy(id_hash, *rows.columns).limit(sample_size)
