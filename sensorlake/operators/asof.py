"""As-of joins on the nearest timestamp.

Rows are first aggregated to one per key and timestamp, which reduces hot timestamps before the shuffle. Matching
runs within time buckets, which spreads a long series across tasks without enumerating row pairs. The matches are
then joined back on key and timestamp, a plain equi-join whose skew is handled by adaptive query execution.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from sensorlake.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
)
from sensorlake.operators.buckets import with_overlapping_buckets


class MatchSpec(NamedTuple):
    """The output column name, candidate row filter and columns to return for one as-of match."""

    name: str
    condition: Column
    columns: Sequence[str]


def match_nearest(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
    is_anchor: Column,
    match_specs: Sequence[MatchSpec],
    tolerance_seconds: int,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Return the rows satisfying ``is_anchor``, with a struct per match spec for the nearest row with the same keys.

    The struct holds ``time_col``, ``order_by`` and the spec's columns from a single row, or is null if no row is
    within the inclusive tolerance. Distance ties go to the earlier timestamp. Timestamp ties go to the last row in
    ``order_by``, or the first if after the anchor. A single ``order_by`` column must have no ties or nulls.
    """
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(time_col)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidate_aggs, neighbour_cols = [], {}
    for name, condition, columns in match_specs:
        first, last = _first_and_last_aggregates(condition, time_col, order_by, columns)
        candidate_aggs += [first.alias(f"{name}_first"), last.alias(f"{name}_last")]
        neighbour_cols[f"{name}_before"] = F.last(
            f"{name}_last", ignorenulls=True
        ).over(running_window)
        # Unlike an unbounded following frame, lead() scans each row only once.
        neighbour_cols[f"{name}_after"] = expr(f"lead({name}_first) IGNORE NULLS").over(
            bucket_window
        )

    per_timestamp_df = (
        df.filter(isnotnull(time_col))
        .groupBy(*keys, time_col)
        .agg(bool_or(is_anchor).alias("wanted"), *candidate_aggs)
    )
    matches = (
        with_overlapping_buckets(
            per_timestamp_df,
            time_col,
            bucket_seconds,
            tolerance_seconds,
            tolerance_seconds,
        )
        .withColumns(neighbour_cols)
        .filter(
            col("wanted") & (col("bucket") == period_number(time_col, bucket_seconds))
        )
        .select(
            *keys,
            time_col,
            *(
                _pick_nearest(name, time_col, tolerance_seconds).alias(name)
                for name, _, _ in match_specs
            ),
        )
    )
    return df.filter(is_anchor).join(matches, [*keys, time_col], "left")


def asof_join_nearest(
    left: DataFrame,
    right: DataFrame,
    time_col: str,
    tolerance_seconds: int,
    keys: Sequence[str] = (),
    order_by: Sequence[str] = (),
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Return every left row with a ``nearest`` struct holding the right row selected by ``match_nearest``.

    Both sides must have ``keys`` and ``time_col``; ``order_by`` names tie-breaking columns on the right side.
    """
    value_cols = [
        column for column in right.columns if column not in (*keys, time_col, *order_by)
    ]
    combined_df = left.select(
        *keys, time_col, struct("*").alias("left_row")
    ).unionByName(right, allowMissingColumns=True)
    is_left = isnotnull("left_row")
    match_specs = [MatchSpec("nearest", ~is_left, value_cols)]
    matched_df = match_nearest(
        combined_df,
        keys,
        time_col,
        order_by,
        is_left,
        match_specs,
        tolerance_seconds,
        bucket_seconds,
    )
    return matched_df.select("left_row.*", "nearest")


def _first_and_last_aggregates(
    condition: Column, time_col: str, order_by: Sequence[str], columns: Sequence[str]
) -> list[Column]:
    """Build aggregates that select the first and last row satisfying ``condition`` at each timestamp."""
    if len(order_by) != 1:
        row = when(condition, struct(time_col, *order_by, *columns))
        return [F.min(row), F.max(row)]
    # Selecting scalar columns by a scalar key allows hash aggregation; structs would force sort aggregation.
    sort_key = when(condition, col(order_by[0]))
    field_aggs = (
        [agg_func(name, sort_key).alias(name) for name in (*order_by, *columns)]
        for agg_func in (min_by, max_by)
    )
    return [
        when(bool_or(condition), struct(time_col, *fields)) for fields in field_aggs
    ]


def _pick_nearest(name: str, time_col: str, tolerance_seconds: int) -> Column:
    before = col(f"{name}_before")
    after = col(f"{name}_after")
    gap_before = micros_between(before[time_col], time_col)
    gap_after = micros_between(time_col, after[time_col])
    tolerance = lit(tolerance_seconds * MICROS_PER_SECOND)
    return when(gap_before <= least(gap_after, tolerance), before).when(
        gap_after <= tolerance, after
    )
