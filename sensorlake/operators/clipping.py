"""Iterative sigma clipping of grouped values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, sqrt, when

from sensorlake.operators.groups import MAX_GROUP_ROWS, split_skewed_groups
from sensorlake.sources.workspace import materialize, materialize_with_aggregate

# Rounding tolerance that retains values exactly on the threshold, such as one outlier among nine equal values.
_MARGIN = 1 + 1e-12


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float = 3,
    limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Remove values over ``sigmas`` population standard deviations from their group mean until convergence.

    Returns ``value_count``, ``kept_count``, ``kept_mean`` and ``kept_sd``. Values are pre-aggregated into counts.
    Groups with at most ``limit`` distinct values iterate within one task; larger groups need one distributed pass
    per iteration.
    """
    value_counts = df.groupBy(*keys, col(value_col).alias("value")).agg(
        count("*").alias("weight")
    )
    regular_df, skewed_df, _ = split_skewed_groups(
        materialize(value_counts), keys, limit
    )
    clipped_df = _clip_with_arrow(regular_df, keys, sigmas * _MARGIN)
    return (
        clipped_df
        if skewed_df is None
        else clipped_df.unionByName(
            _clip_iteratively(skewed_df, keys, sigmas * _MARGIN)
        )
    )


def _clip_with_arrow(
    value_counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        values = group["value"].to_numpy()
        weights = group["weight"].to_numpy()
        total_count = weights.sum()
        while True:
            kept_count = weights.sum()
            mean = values[0] + (values - values[0]) @ weights / kept_count
            stddev = np.sqrt((values - mean) ** 2 @ weights / kept_count)
            is_inlier = np.abs(values - mean) <= sigmas * stddev
            if is_inlier.all():
                summary = {
                    "value_count": [total_count],
                    "kept_count": [kept_count],
                    "kept_mean": [mean],
                    "kept_sd": [stddev],
                }
                return pa.table({key: group[key].slice(0, 1) for key in keys} | summary)
            values = values[is_inlier]
            weights = weights[is_inlier]

    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in value_counts.select(*keys).dtypes
    )
    schema = f"{key_schema}, value_count BIGINT, kept_count BIGINT, kept_mean DOUBLE, kept_sd DOUBLE"
    return value_counts.groupBy(*keys).applyInArrow(clip_group, schema)


def _clip_iteratively(
    value_counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Clip in distributed passes. Inliers form an interval, so each pass only narrows a group's ``low`` and ``high``."""
    value = col("value")
    weight = col("weight")
    total_weight = F.sum("weight")
    min_value = F.min("value")
    max_value = F.max("value")
    # Compute moments around the previous mean to avoid catastrophic cancellation in the variance.
    deviation = value - col("centre")
    mean_shift = F.sum(deviation * weight) / total_weight
    variance = greatest(
        F.sum(deviation * deviation * weight) / total_weight - mean_shift * mean_shift,
        lit(0.0),
    )
    mean = when(min_value == max_value, min_value).otherwise(
        F.min("centre") + mean_shift
    )
    stddev = when(min_value == max_value, 0.0).otherwise(sqrt(variance))
    lower_bound = greatest(min_value, mean - sigmas * stddev)
    upper_bound = least(max_value, mean + sigmas * stddev)

    value_counts = materialize(value_counts)
    initial_state = value_counts.groupBy(*keys).agg(
        total_weight.alias("value_count"),
        (F.sum(value * weight) / total_weight).alias("kept_mean"),
        min_value.alias("low"),
        max_value.alias("high"),
    )
    state = materialize(initial_state)
    bounds_narrowed = True
    while bounds_narrowed:
        bounds = state.select(
            *keys, "value_count", "low", "high", col("kept_mean").alias("centre")
        )
        summaries = (
            value_counts.join(bounds, list(keys))
            .filter(value.between(col("low"), col("high")))
            .groupBy(*keys, "value_count")
            .agg(
                total_weight.alias("kept_count"),
                mean.alias("kept_mean"),
                stddev.alias("kept_sd"),
                lower_bound.alias("low"),
                upper_bound.alias("high"),
                ((lower_bound > min_value) | (upper_bound < max_value)).alias(
                    "narrowed"
                ),
            )
        )
        state, bounds_narrowed = materialize_with_aggregate(
            summaries, bool_or("narrowed")
        )
    return state.select(*keys, "value_count", "kept_count", "kept_mean", "kept_sd")
