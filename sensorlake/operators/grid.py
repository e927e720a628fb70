"""Resample irregular time series onto a regular, epoch-aligned grid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from sensorlake.functions.times import MICROS_PER_SECOND, as_utc, epoch_micros
from sensorlake.operators.buckets import with_overlapping_buckets
from sensorlake.rules import REPORTING_SECONDS, STALE_SECONDS


@dataclass(frozen=True)
class Grid:
    """A time grid with optional, inclusive ``start`` and ``end`` bounds. Methods work in epoch microseconds.

    Series are sorted within time buckets of ``bucket_lookbacks`` times the lookback. Shorter buckets spread a
    high-volume series across more tasks, but replicate more rows into the next bucket.
    """

    step_seconds: int = REPORTING_SECONDS
    start: datetime | None = None
    end: datetime | None = None
    bucket_lookbacks: int = 10

    @property
    def step_micros(self) -> int:
        return self.step_seconds * MICROS_PER_SECOND

    def reaches(self, time_col: str, lookback_seconds: int) -> Column:
        """Build a filter for rows that can affect a step. It compares the raw column to allow file skipping."""
        condition = isnotnull(time_col)
        if self.start:
            condition &= col(time_col) >= as_utc(self.start) - timedelta(
                seconds=lookback_seconds
            )
        if self.end:
            condition &= col(time_col) <= as_utc(self.end)
        return condition

    def first_step_from(self, micros: Column) -> Column:
        return micros + pmod(-micros, self.step_micros)

    def with_buckets(
        self, df: DataFrame, time_col: str, lookback_seconds: Column | int
    ) -> DataFrame:
        """Replicate each row into every ``bucket`` containing a step whose lookback includes the row."""
        effective_lookback = greatest(lit(lookback_seconds), lit(self.step_seconds))
        bucket_seconds = effective_lookback.cast("bigint") * self.bucket_lookbacks
        bucketed_df = with_overlapping_buckets(
            df, time_col, bucket_seconds, after=lookback_seconds
        )
        return bucketed_df.withColumn(
            "bucket_micros", bucket_seconds * MICROS_PER_SECOND
        )

    def with_steps(
        self, bucketed_df: DataFrame, since: Column, until: Column
    ) -> DataFrame:
        """Explode each row into one per ``step_micros`` in its bucket, from ``since`` to ``until`` inclusive."""
        bucket_start = col("bucket") * col("bucket_micros")
        bucket_end = bucket_start + col("bucket_micros") - 1
        start, end = (
            lit(bound and epoch_micros(bound)) for bound in (self.start, self.end)
        )
        first = self.first_step_from(greatest(since, bucket_start, start))
        last = least(until, bucket_end, end)
        steps = when(first <= last, sequence(first, last, lit(self.step_micros)))
        return bucketed_df.withColumn("step_micros", explode(steps))


UNBOUNDED_GRID = Grid()


def sample_on_grid(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    grid: Grid = UNBOUNDED_GRID,
    lookback_seconds: int = STALE_SECONDS,
) -> DataFrame:
    """Return the latest row per key at or before each ``step``, at most ``lookback_seconds`` old.

    Timestamp ties go to the greatest values of ``columns``, compared in order. Only the latest row between two
    steps can be selected, so the others are dropped before the shuffle.
    """
    candidates = (
        df.filter(grid.reaches(time_col, lookback_seconds))
        .groupBy(grid.first_step_from(unix_micros(time_col)).alias("first_step"), *keys)
        .agg(F.max(struct(time_col, *columns)).alias("latest"))
        .select(*keys, "first_step", "latest.*")
    )
    superseded_at = lead("first_step").over(
        Window.partitionBy(*keys, "bucket").orderBy("first_step")
    )
    bucketed_df = grid.with_buckets(candidates, time_col, lookback_seconds).withColumn(
        "shown_until",
        least(
            superseded_at - 1,
            unix_micros(time_col) + lookback_seconds * MICROS_PER_SECOND,
        ),
    )
    resampled_df = grid.with_steps(bucketed_df, col("first_step"), col("shown_until"))
    return resampled_df.select(
        *keys, timestamp_micros("step_micros").alias("step"), time_col, *columns
    )


def counter_increase(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    range_seconds: Column | int,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Compute the counter increase over ``(step - range, step]`` for each key and ``step``.

    Samples must be unique by key and timestamp, and a step needs at least two. A decrease is a counter reset. The
    increase from first to last sample is extrapolated to the range boundaries, unless the series appears to start or
    end within the range, and never below zero. The range may vary by key. The window and aggregation share a shuffle.
    """
    micros = unix_micros(time_col)
    value = col(value_col)
    range_micros = lit(range_seconds).cast("bigint") * MICROS_PER_SECOND
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(time_col)
    previous_value = lag(value).over(bucket_window)
    increments = grid.with_buckets(samples, time_col, range_seconds).withColumns(
        {
            "previous_micros": lag(micros).over(bucket_window),
            "rise": when(value < previous_value, value).otherwise(
                value - previous_value
            ),
        }
    )

    range_end = col("step_micros")
    range_start = range_end - range_micros
    range_stats = (
        grid.with_steps(increments, micros, micros + range_micros - 1)
        .groupBy(*keys, "bucket", "step_micros")
        .agg(
            (count("*") - 1).alias("intervals"),
            (F.max(micros) - F.min(micros)).alias("span"),
            (F.min(micros) - range_start).alias("start_gap"),
            (range_end - F.max(micros)).alias("end_gap"),
            min_by(value, micros).alias("first_level"),
            F.sum(when(col("previous_micros") > range_start, col("rise"))).alias(
                "delta"
            ),
        )
        .filter(col("intervals") > 0)
    )

    span = col("span")
    delta = col("delta")
    first_value = col("first_level")
    duration_to_zero = when(
        (delta > 0) & (first_value >= 0), span * first_value / delta
    )
    extrapolated_span = (
        span
        + least(_extrapolate_gap(col("start_gap")), duration_to_zero)
        + _extrapolate_gap(col("end_gap"))
    )
    increase = delta * (extrapolated_span / span)
    return range_stats.select(
        *keys, timestamp_micros("step_micros").alias("step"), increase.alias("increase")
    )


def counter_rate(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    range_seconds: Column | int,
    grid: Grid = UNBOUNDED_GRID,
) -> DataFrame:
    """Compute the per-second rate as ``counter_increase`` divided by ``range_seconds``."""
    increases = counter_increase(
        samples, keys, time_col, value_col, range_seconds, grid
    )
    return increases.select(
        *keys, "step", (col("increase") / range_seconds).alias("rate_per_second")
    )


def _extrapolate_gap(gap: Column) -> Column:
    """Shorten a gap of at least 1.1 mean sample intervals to half an interval. The comparison uses integers."""
    span = col("span")
    intervals = col("intervals")
    return when(10 * gap * intervals >= 11 * span, span / intervals / 2).otherwise(gap)
