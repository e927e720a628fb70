"""Detect runs of consecutive equal values in ordered series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, struct, when


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    min_length: int,
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive equal values per key and column, ignoring nulls.

    All ``columns`` must have the same type. ``keys`` and ``order_by`` must be non-null and together identify a row.
    Each output row contains the keys, ``column_name``, ``value`` and ``length``, plus the ``order_by`` values of the
    run's first and last rows in the ``opening`` and ``closing`` structs.

    Rows are range-partitioned and sorted, so even a single key and timestamp can be spread over many tasks. A window
    function would need a second shuffle and one sort per column. Instead, runs are detected per Arrow batch, and
    only the segments at batch boundaries are compared across batches.
    """
    sorted_df = (
        df.select(*keys, *order_by, *columns)
        .repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
    )
    segments = _pieces(
        sorted_df.select(*keys, struct(*order_by).alias("place"), *columns),
        keys,
        columns,
        min_length,
    )

    # Segments in the interior of a batch are already complete runs, so each gets its own window partition.
    partition_columns = [*keys, "column_name", "lane"]
    window = Window.partitionBy(*partition_columns).orderBy("opening")
    continues_run = col("opens_batch") & lag("value").over(window).eqNullSafe(
        col("value")
    )
    return (
        segments.withColumn(
            "lane", when(~col("opens_batch") & ~col("closes_batch"), col("opening"))
        )
        .withColumn("opens_run", ~continues_run)
        .withColumn("run_no", count_if("opens_run").over(window))
        .groupBy(*partition_columns, "run_no", "value")
        .agg(
            F.min("opening").alias("opening"),
            F.max("closing").alias("closing"),
            F.sum("length").alias("length"),
        )
        .filter(col("length") >= min_length)
        .drop("lane", "run_no")
    )


def _pieces(
    sorted_df: DataFrame, keys: Sequence[str], columns: Sequence[str], min_length: int
) -> DataFrame:
    """Return the run segments in each Arrow batch that reach ``min_length`` or may continue in an adjacent batch."""

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column in columns:
                non_null = batch.select([*keys, "place", column]).filter(
                    pc.is_valid(batch[column])
                )
                if not non_null.num_rows:
                    continue
                changes = [
                    np.asarray(pc.not_equal(non_null[name][1:], non_null[name][:-1]))
                    for name in (*keys, column)
                ]
                boundaries = np.flatnonzero(np.r_[True, np.any(changes, axis=0), True])
                keep_mask = np.diff(boundaries) >= min_length
                keep_mask[[0, -1]] = True
                starts, stops = boundaries[:-1][keep_mask], boundaries[1:][keep_mask]
                segment_columns = {
                    "column_name": pa.repeat(column, len(starts)),
                    "value": non_null[column].take(starts),
                    "opening": non_null["place"].take(starts),
                    "closing": non_null["place"].take(stops - 1),
                    "length": stops - starts,
                    "opens_batch": starts == 0,
                    "closes_batch": stops == non_null.num_rows,
                }
                yield pa.record_batch(
                    {key: non_null[key].take(starts) for key in keys} | segment_columns
                )

    value_type, position_type = (
        sorted_df.schema[name].dataType for name in (columns[0], "place")
    )
    schema = (
        sorted_df.select(*keys)
        .schema.add("column_name", "string")
        .add("value", value_type)
        .add("opening", position_type)
        .add("closing", position_type)
        .add("length", "long")
        .add("opens_batch", "boolean")
        .add("closes_batch", "boolean")
    )
    return sorted_df.mapInArrow(find_segments, schema)
