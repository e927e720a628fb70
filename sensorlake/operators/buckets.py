"""Window operations on time series that may be too large for one task.

A plain window sorts all rows for a key in one task. These functions partition each series into time buckets, sort
each bucket independently, and exchange only one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    isnotnull,
    lag,
    least,
    max_by,
    min_by,
    sequence,
    struct,
)

from sensorlake.functions.expressions import ColumnOrName
from sensorlake.functions.times import HOUR_SECONDS, period_number, plus_seconds


def with_overlapping_buckets(
    df: DataFrame,
    time_col: str,
    bucket_seconds: Column | int,
    before: Column | int = 0,
    after: Column | int = 0,
) -> DataFrame:
    """Replicate each row into every ``bucket`` overlapping ``[time - before, time + after]``, in seconds.

    Few rows are duplicated as long as buckets are much longer than that interval.
    """
    first_bucket = period_number(plus_seconds(time_col, -before), bucket_seconds)
    last_bucket = period_number(plus_seconds(time_col, after), bucket_seconds)
    return df.withColumn("bucket", explode(sequence(first_bucket, last_bucket)))


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Return each row's keys, timestamp and ``columns``, with the preceding row's values in the ``previous`` struct.

    Rows must be unique by key and timestamp. Gaps between consecutive rows may be arbitrarily long.
    """
    fields = [time_col, *columns]
    bucketed_df = df.withColumn("bucket", period_number(time_col, bucket_seconds))
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(time_col)
    within_bucket_df = bucketed_df.select(
        *keys, *fields, lag(struct(*fields)).over(bucket_window).alias("previous")
    )
    last_row = struct(*(max_by(name, time_col).alias(name) for name in fields))
    cross_bucket_df = (
        bucketed_df.groupBy(*keys, "bucket")
        .agg(
            last_row.alias("closing"),
            *(min_by(name, time_col).alias(name) for name in fields),
        )
        .select(
            *keys,
            *fields,
            lag("closing")
            .over(Window.partitionBy(*keys).orderBy("bucket"))
            .alias("previous"),
        )
    )
    return within_bucket_df.filter(isnotnull("previous")).unionByName(cross_bucket_df)


def with_suffix_min(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: ColumnOrName,
    output_col: str,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Add ``output_col`` with the minimum value for the key at or after each row's timestamp."""
    bucketed_df = df.withColumn("bucket", period_number(time_col, bucket_seconds))
    later_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("bucket"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_bucket_mins = (
        bucketed_df.groupBy(*keys, "bucket")
        .agg(F.min(value).alias("least"))
        .select(
            *keys, "bucket", F.min("least").over(later_buckets_window).alias("carried")
        )
    )
    suffix_window = Window.partitionBy(*keys, "bucket").orderBy(desc(time_col))
    return (
        bucketed_df.join(later_bucket_mins, [*keys, "bucket"])
        .withColumn(output_col, least(F.min(value).over(suffix_window), "carried"))
        .drop("bucket", "carried")
    )
