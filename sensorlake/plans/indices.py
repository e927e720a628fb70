"""Windowed means and AQI values with completeness thresholds, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    try_divide,
    when,
    window,
)

from sensorlake.functions.aqi import (
    truncate_to_band_units,
    interpolate_aqi,
    corrected_aqi,
    health_category,
    snap_to_breakpoints,
)
from sensorlake.functions.values import is_valid, valid_value
from sensorlake.plans.archive import get_copy_count
from sensorlake.rules import (
    FIVE_MINUTES,
    INDEX_COLUMNS,
    MEASURE_COLUMNS,
    POLLUTANTS,
    WEATHER_MEANS,
    Period,
    Pollutant,
    Rules,
)

STATION_KEYS = ("station_id",)
POLLUTANT_COLUMNS = tuple(
    name for pollutant in POLLUTANTS for name in (pollutant.mean, pollutant.count)
)
MEAN_COLUMNS = (*POLLUTANT_COLUMNS, *WEATHER_MEANS.values())
WINDOW_COLUMNS = ("window_start", "window_end", *MEAN_COLUMNS, *INDEX_COLUMNS)
MISSING_REASONS = (
    "few_readings",
    "few_valid",
    "scored",
    "above_bands",
    "between_bands",
)

_TOTAL_COLUMNS = (
    "reading_count",
    *(f"{column}_{suffix}" for column in MEASURE_COLUMNS for suffix in ("sum", "n")),
)


def window_totals(
    readings: DataFrame,
    rules: Rules,
    period: Period = FIVE_MINUTES,
    keys: Sequence[str] = STATION_KEYS,
    others: Sequence[Column] = (),
) -> DataFrame:
    """Compute the reading count and each measure's sum and count of valid values, per key and event-time ``window``.

    Totals are partially aggregated before the shuffle, so high-volume stations cause no skew, and they can be
    re-aggregated into longer windows or larger areas. Rows of a compacted archive are weighted by ``copy_count``.
    Pass additional aggregate expressions in ``others``.
    """
    copy_count = get_copy_count(readings)
    aggs = [F.sum(copy_count).alias("reading_count")]
    for measure in rules.measures:
        valid_count = when(is_valid(measure), copy_count).otherwise(0)
        aggs += [
            F.sum(valid_value(measure) * copy_count).alias(f"{measure.column}_sum"),
            F.sum(valid_count).alias(f"{measure.column}_n"),
        ]
    return readings.groupBy(*keys, window("event_time", period.duration)).agg(
        *aggs, *others
    )


def sum_totals_aggs() -> list[Column]:
    """Return the expressions that re-aggregate the output of ``window_totals``."""
    return [F.sum(column).alias(column) for column in _TOTAL_COLUMNS]


def window_means(totals: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Compute ``MEAN_COLUMNS`` from totals. No minimum count applies; a mean with no valid values is null."""

    def mean(column: str) -> Column:
        return try_divide(f"{column}_sum", f"{column}_n")

    means = []
    for p in POLLUTANTS:
        means += [
            (mean(p.measure) / p.mean_divisor).alias(p.mean),
            col(f"{p.measure}_n").alias(p.count),
        ]
    means += [mean(column).alias(name) for column, name in WEATHER_MEANS.items()]
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return totals.select(*keys, *bounds, "reading_count", *means)


def with_indices(means: DataFrame, rules: Rules, min_count: int) -> DataFrame:
    """Add the five sub-indices and their maximum, ``aqi_max``. A sub-index requires ``min_count`` valid values.

    Means are matched to bands at nine decimal places, and indices are not rounded. As a result, a mean between two
    bands or above the top band has no index, and the index for NO2, whose bands are in ppb, never exceeds 1.
    ``with_corrected_indices`` fixes all three issues.
    """
    levels = {
        p: snap_to_breakpoints(_complete_mean(p, min_count), rules.bands[p.name])
        for p in POLLUTANTS
    }
    return _with_index_columns(
        means, levels, lambda mean, p: interpolate_aqi(mean, rules.bands[p.name])
    )


def with_corrected_indices(
    means: DataFrame, rules: Rules, min_count: int | None = None
) -> DataFrame:
    """Add whole-number indices for finite, non-negative means, requiring ``min_count`` valid values if set."""
    levels = {
        p: truncate_to_band_units(_complete_mean(p, min_count), p) for p in POLLUTANTS
    }
    return _with_index_columns(
        means, levels, lambda units, p: corrected_aqi(units, p, rules.bands[p.name])
    )


def window_indices(
    readings: DataFrame,
    rules: Rules,
    period: Period = FIVE_MINUTES,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Compute means, counts and indices for every non-empty window, in one scan and one shuffle."""
    return with_indices(
        window_means(window_totals(readings, rules, period, keys), keys),
        rules,
        period.min_count,
    )


def corrected_window_indices(
    readings: DataFrame,
    rules: Rules,
    period: Period = FIVE_MINUTES,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Like ``window_indices``, but with corrected indices and the health ``category``."""
    means = window_means(window_totals(readings, rules, period, keys), keys)
    scored = with_corrected_indices(means, rules, period.min_count)
    return scored.withColumn("category", health_category(col("aqi_max")))


def network_indices(
    readings: DataFrame, rules: Rules, period: Period = FIVE_MINUTES
) -> DataFrame:
    """Compute network-wide indices and the number of reporting stations per window."""
    per_station = window_totals(readings, rules, period)
    totals = per_station.groupBy("window").agg(
        count("*").alias("station_count"), *sum_totals_aggs()
    )
    return with_indices(
        window_means(totals, ["station_count"]), rules, period.min_count
    )


def missing_index_reasons(
    readings: DataFrame, rules: Rules, period: Period = FIVE_MINUTES
) -> DataFrame:
    """Count scored windows, and unscored windows by reason, per station and pollutant."""
    reasons = (
        when(isnotnull(p.index), "scored")
        .when(col("reading_count") < period.min_count, "few_readings")
        .when(col(p.count) < period.min_count, "few_valid")
        .when(
            col(p.mean) > max(band.c_high for band in rules.bands[p.name]),
            "above_bands",
        )
        .otherwise("between_bands")
        .alias(p.name)
        for p in POLLUTANTS
    )
    counts = (
        count_if(col("reason") == reason).alias(reason) for reason in MISSING_REASONS
    )
    return (
        window_indices(readings, rules, period)
        .select("station_id", *reasons)
        .unpivot("station_id", None, "pollutant", "reason")
        .groupBy("station_id", "pollutant")
        .agg(count("*").alias("window_count"), *counts)
    )


def _complete_mean(pollutant: Pollutant, min_count: int | None) -> Column:
    mean = col(pollutant.mean)
    return when(col(pollutant.count) >= min_count, mean) if min_count else mean


def _with_index_columns(
    df: DataFrame,
    levels: Mapping[Pollutant, Column],
    sub_index_fn: Callable[[Column, Pollutant], Column],
) -> DataFrame:
    """Add the index columns. Levels go in temporary columns because each index references its level many times."""
    temp_columns = {f"{p.name}_level": level for p, level in levels.items()}
    indices = {p.index: sub_index_fn(col(f"{p.name}_level"), p) for p in levels}
    return (
        df.withColumns(temp_columns)
        .withColumns(indices)
        .withColumn("aqi_max", greatest(*indices))
        .drop(*temp_columns)
    )
