"""Exact medians for groups of any size.

Spark's ``median`` holds every distinct value of a group in one task, so group sizes are checked first. For a skewed
group, a quantile sketch finds lower and upper bounds on the median, and all values are clamped to them. This
preserves the median while leaving only about sqrt(n) distinct values. It is the two-pass selection algorithm of
Munro and Paterson (1980).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, median, percentile_approx, when

from sensorlake.functions.expressions import ColumnOrName
from sensorlake.functions.values import clamp
from sensorlake.operators.groups import MAX_GROUP_ROWS, split_skewed_groups
from sensorlake.sources.workspace import materialize

# Maps each output column name to the column whose median is computed.
Medians = Mapping[str, ColumnOrName]


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Medians,
    *aggregates: Column,
    limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group with the named medians and any additional ``aggregates``."""
    regular_df, skewed_df, max_group_size = split_skewed_groups(df, keys, limit)
    result = regular_df.groupBy(*keys).agg(
        *aggregates, *(median(value).alias(name) for name, value in medians.items())
    )
    if skewed_df is None:
        return result
    return result.unionByName(
        _clamped_medians(skewed_df, keys, medians, aggregates, max_group_size)
    )


def with_group_medians(
    df: DataFrame, keys: Sequence[str], *stages: Medians, limit: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Add the named group medians to each row, with their non-null value counts as ``<name>_count``.

    A stage may reference medians from earlier stages. For non-skewed groups, all stages share one shuffle.
    """
    regular_df, skewed_df, max_group_size = split_skewed_groups(df, keys, limit)
    group_window = Window.partitionBy(*keys)
    for medians in stages:
        counts = {f"{name}_count": F.count(value) for name, value in medians.items()}
        aggregates = counts | {name: median(value) for name, value in medians.items()}
        regular_df = regular_df.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )
        if skewed_df is not None:
            summary = _clamped_medians(
                skewed_df,
                keys,
                medians,
                [count.alias(name) for name, count in counts.items()],
                max_group_size,
            )
            skewed_df = skewed_df.join(materialize(summary), list(keys))
    return regular_df if skewed_df is None else regular_df.unionByName(skewed_df)


def middle_values(
    df: DataFrame, keys: Sequence[str], value_col: str, max_group_size: int
) -> DataFrame:
    """Return ``size`` and the three ``middle`` values around rank size // 2, for groups up to ``max_group_size`` rows."""
    group_window = Window.partitionBy(*keys)
    size = col("size")
    bounds = col("ends")
    order_statistics = (
        F.min(when(col("reached") > floor(size / 2) + offset, col(value_col)))
        for offset in (-1, 0, 1)
    )
    return (
        df.join(
            materialize(
                df.groupBy(*keys).agg(
                    _approx_median_bounds(value_col, max_group_size).alias("ends")
                )
            ),
            list(keys),
        )
        .groupBy(*keys, clamp(value_col, bounds[0], bounds[1]).alias(value_col))
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(group_window),
                "reached": F.sum("count").over(group_window.orderBy(value_col)),
            }
        )
        .groupBy(*keys, "size")
        .agg(array(*order_statistics).alias("middle"))
    )


def _approx_median_bounds(value: ColumnOrName, max_group_size: int) -> Column:
    """Return lower and upper bounds that enclose the three middle values."""
    accuracy = max(math.isqrt(max_group_size), 12)
    margin = 5 / accuracy
    # With at most ``accuracy`` values, the margin spans too few ranks to be safe and clamping is unnecessary.
    return when(
        F.count(value) > accuracy,
        percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy),
    )


def _clamped_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Medians,
    aggregates: Sequence[Column],
    max_group_size: int,
) -> DataFrame:
    bound_aggs, median_aggs = [], []
    for name, value in medians.items():
        bound_aggs.append(
            _approx_median_bounds(value, max_group_size).alias(f"{name}_ends")
        )
        bounds = col(f"{name}_ends")
        median_aggs.append(median(clamp(value, bounds[0], bounds[1])).alias(name))
    with_bounds_df = df.join(
        materialize(df.groupBy(*keys).agg(*bound_aggs)), list(keys)
    )
    return with_bounds_df.groupBy(*keys).agg(*aggregates, *median_aggs)
