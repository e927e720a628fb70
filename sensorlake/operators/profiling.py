"""Data profiling for any DataFrame. Null and NaN values count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    rint,
    row_number,
    sequence,
    try_divide,
    when,
)

from sensorlake.functions.values import is_finite, is_present
from sensorlake.operators.reshaping import unpivot_groups
from sensorlake.sources.workspace import materialize


def non_missing_conditions(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, Column]:
    """Map each column (all by default) to a condition that is true when its value is not missing."""
    float_cols = {
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    }
    return {
        name: (is_present if name in float_cols else isnotnull)(_quoted_col(name))
        for name in columns or df.columns
    }


def count_non_missing(
    df: DataFrame, keys: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Count non-missing values (``filled_rows``) and ``total_rows`` per group and ``column_name`` in one pass."""
    conditions = non_missing_conditions(df, columns)
    non_missing_counts = map_from_arrays(
        lit(list(conditions)), array(*map(count_if, conditions.values()))
    )
    counts = df.groupBy(*keys).agg(
        non_missing_counts.alias("filled"), count("*").alias("total_rows")
    )
    return counts.select(
        *keys, explode("filled").alias("column_name", "filled_rows"), "total_rows"
    )


def rank_missing_columns(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rank ``count_non_missing`` output by missing percentage, rounded half to even. Groups have one row per column."""
    missing_count = col("total_rows") - col("filled_rows")
    missing_pct = rint(try_divide(missing_count * 10_000.0, "total_rows")) / 100
    profile = counts.select(
        *keys,
        "column_name",
        "total_rows",
        missing_count.alias("missing_count"),
        missing_pct.alias("missing_pct"),
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("missing_pct"), "column_name")
    return profile.withColumn("missing_rank", row_number().over(rank_window))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the row count and missing-value statistics per column, ranked by descending missing percentage."""
    return rank_missing_columns(count_non_missing(df, columns=columns))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, including null, with their row counts."""
    string_cols = {name: [_quoted_col(name).cast("string")] for name in columns}
    unpivoted_df = unpivot_groups(df, [], string_cols, "column_name", ["column_value"])
    return unpivoted_df.groupBy("column_name", "column_value").agg(
        count("*").alias("row_count")
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns in which every value is missing."""
    conditions = non_missing_conditions(df)
    has_value_flags = df.agg(*map(bool_or, conditions.values())).first()
    return df.select(
        *(
            _quoted_col(name)
            for name, has_value in zip(conditions, has_value_flags)
            if has_value
        )
    )


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int = 30) -> DataFrame:
    """Count each column's finite values in equal-width bins between its minimum and maximum.

    Empty bins are included, the last bin includes its upper edge, and a constant column is padded by 0.5 on each side.
    The input is materialized once. Bounds are computed first so that values are binned before the shuffle.
    """
    quoted_cols = [_quoted_col(name) for name in columns]
    unpivoted_df = (
        materialize(df.select(*quoted_cols))
        .unpivot([], quoted_cols, "measure", "value")
        .filter(is_finite("value"))
    )
    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    bounds = unpivoted_df.groupBy("measure").agg(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )

    lower_bound = col("low")
    range_width = col("high") - col("low")
    bin_no = col("bin_no")
    bin_index = least(
        floor(try_divide(num_bins * (col("value") - lower_bound), range_width)),
        lit(num_bins - 1),
    ).cast("int")
    # The bounds have one row per column, so they are safe to broadcast.
    binned_df = unpivoted_df.join(broadcast(bounds), "measure").withColumns(
        {"bin_no": bin_index, "count": lit(1)}
    )
    empty_bins = bounds.withColumn("count", lit(0)).withColumn(
        "bin_no", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    return (
        binned_df.drop("value")
        .unionByName(empty_bins)
        .groupBy("measure", "low", "high", "bin_no")
        .agg(F.sum("count").alias("value_count"))
        .select(
            "measure",
            "bin_no",
            (lower_bound + range_width * bin_no / num_bins).alias("bin_low"),
            (lower_bound + range_width * (bin_no + 1) / num_bins).alias("bin_high"),
            "value_count",
        )
    )


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference so that dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")
