"""Data quality checks on readings: range validation, and detection of faults that range checks miss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    isnan,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from sensorlake.functions.expressions import any_of
from sensorlake.functions.times import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    as_utc,
    micros_between,
    period_number,
    period_start,
    utc_date,
)
from sensorlake.functions.values import is_valid, rejection_status, valid_value
from sensorlake.operators.groups import MAX_GROUP_ROWS
from sensorlake.operators.medians import with_group_medians
from sensorlake.operators.reshaping import unpivot_groups
from sensorlake.operators.runs import find_runs
from sensorlake.rules import (
    FIVE_MINUTES,
    MEASURE_COLUMNS,
    POLLUTANTS,
    STALE_SECONDS,
    Period,
    Rules,
)

READING_KEYS = ("reading_id", "station_id", "event_time")

# The order in which measures are reported.
REPORT_ORDER = (
    "pm10_ug_m3",
    "pm2_5_ug_m3",
    "temperature",
    "humidity",
    "co_ppm",
    "no2_ppm",
    "o3_ppb",
    "bme_pressure",
)

_ISSUE_LABELS = {
    "null_count": "missing",
    "nan_count": "NaN",
    "out_of_range_count": "out of range",
}


def mask_out_of_range(readings: DataFrame, rules: Rules) -> DataFrame:
    """Replace NaN and out-of-range values with null. All rows and other columns are preserved."""
    return readings.withColumns(
        {measure.column: valid_value(measure) for measure in rules.measures}
    )


def rejected_values(
    readings: DataFrame,
    rules: Rules,
    keys: Sequence[str] = READING_KEYS,
    first_measure_only: bool = False,
) -> DataFrame:
    """Return one row per invalid value, with its ``measure``, ``bad_value`` and ``status``.

    ``first_measure_only`` limits the report to the first measure in ``REPORT_ORDER`` that has invalid values.
    """
    statuses = {
        column: rejection_status(rules.measure(column)) for column in REPORT_ORDER
    }
    if first_measure_only:
        invalid_counts = readings.agg(*map(F.count, statuses.values())).first()
        first_measure = next(
            (column for column, count in zip(statuses, invalid_counts) if count),
            REPORT_ORDER[0],
        )
        statuses = {first_measure: statuses[first_measure]}
    invalid = readings.filter(coalesce(*statuses.values()).isNotNull())
    column_groups = {column: [column, status] for column, status in statuses.items()}
    return unpivot_groups(
        invalid, keys, column_groups, "measure", ["bad_value", "status"]
    ).filter(isnotnull("status"))


def validation_counts(
    readings: DataFrame, rules: Rules, keys: Sequence[str] = ()
) -> DataFrame:
    """Count null, NaN and out-of-range values per group and measure in a single pass.

    NaN is also out of range, so ``total_invalid`` counts it twice; ``invalid_cells`` counts each value once. Empty
    input returns no rows.
    """
    counts = (
        struct(
            count_if(isnull(measure.column)).alias("null_count"),
            count_if(isnan(measure.column)).alias("nan_count"),
            count_if(~is_valid(measure)).alias("out_of_range_count"),
        ).alias(measure.column)
        for measure in rules.measures
    )
    invalid_cells = col("null_count") + col("out_of_range_count")
    return (
        readings.groupBy(*keys)
        .agg(F.count("*").alias("total_records"), *counts)
        .filter(col("total_records") > 0)
        .unpivot([*keys, "total_records"], list(MEASURE_COLUMNS), "measure", "counts")
        .select(*keys, "measure", "total_records", "counts.*")
        .withColumns(
            {
                "total_invalid": invalid_cells + col("nan_count"),
                "invalid_cells": invalid_cells,
            }
        )
    )


def violation_summary(counts: DataFrame) -> DataFrame:
    """Filter ``validation_counts`` to rows with violations and add ``issues``, e.g. ``3 missing, 1 NaN``."""
    issues = (
        when(col(column) > 0, concat(column, lit(f" {label}")))
        for column, label in _ISSUE_LABELS.items()
    )
    return counts.filter(col("total_invalid") > 0).withColumn(
        "issues", concat_ws(", ", *issues)
    )


def daily_completeness(
    readings: DataFrame, rules: Rules, period: Period = FIVE_MINUTES
) -> DataFrame:
    """Count complete windows per station, date and pollutant, with and without duplicate timestamps."""
    names = [pollutant.name for pollutant in POLLUTANTS]
    valid_counts = (
        readings.filter(isnotnull("event_time"))
        .groupBy("station_id", "event_time")
        .agg(
            *(
                count_if(is_valid(rules.measure(p.measure))).alias(p.name)
                for p in POLLUTANTS
            )
        )
    )
    windows = valid_counts.groupBy(
        "station_id", period_start("event_time", period.seconds).alias("window_start")
    ).agg(
        *(F.sum(name).alias(f"{name}_values") for name in names),
        *(count_if(col(name) > 0).alias(f"{name}_times") for name in names),
    )
    daily_keys = ["station_id", utc_date("window_start").alias("event_date")]
    column_groups = {name: [f"{name}_values", f"{name}_times"] for name in names}
    return (
        unpivot_groups(
            windows,
            daily_keys,
            column_groups,
            "pollutant",
            ["valid_values", "valid_times"],
        )
        .groupBy("station_id", "event_date", "pollutant")
        .agg(
            F.count("*").alias("seen_windows"),
            count_if(col("valid_values") >= period.min_count).alias("complete_windows"),
            count_if(col("valid_times") >= period.min_count).alias(
                "complete_without_repeats"
            ),
        )
        .withColumn(
            "day_coverage", col("complete_windows") / (DAY_SECONDS // period.seconds)
        )
    )


def reporting_gaps(
    readings: DataFrame, as_of: datetime, threshold_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Find reporting gaps longer than ``threshold_seconds``. A gap still open at ``as_of`` has a null ``gap_end``.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last timestamps are
    shuffled, and the per-station sort is bounded by the time range rather than the number of readings.
    """
    now = lit(as_utc(as_of))
    next_time = lead("first_time").over(
        Window.partitionBy("station_id").orderBy("first_time")
    )
    gap_micros = micros_between("gap_start", coalesce("gap_end", now))
    return (
        readings.filter(col("event_time") <= now)
        .groupBy("station_id", period_number("event_time", threshold_seconds))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("gap_start"),
        )
        .select("station_id", "gap_start", next_time.alias("gap_end"))
        .filter(gap_micros > threshold_seconds * MICROS_PER_SECOND)
        .withColumn(
            "gap_seconds",
            floor((gap_micros - gap_micros % MICROS_PER_SECOND) / MICROS_PER_SECOND),
        )
    )


def find_stuck_runs(
    readings: DataFrame, rules: Rules, min_length: int = FIVE_MINUTES.expected
) -> DataFrame:
    """Find runs in which a measure repeats the same valid value. Invalid values and gaps do not end a run."""
    masked = mask_out_of_range(readings.filter(isnotnull("event_time")), rules)
    return find_runs(
        masked,
        ["station_id"],
        ["event_time", "reading_id"],
        MEASURE_COLUMNS,
        min_length,
    ).select(
        col("column_name").alias("measure"),
        col("opening.reading_id").alias("first_reading_id"),
        "station_id",
        col("opening.event_time").alias("run_start"),
        col("closing.event_time").alias("run_end"),
        col("length").alias("reading_count"),
        col("value").alias("stuck_value"),
    )


def detect_spikes(
    readings: DataFrame,
    rules: Rules,
    period: Period = FIVE_MINUTES,
    threshold: float = 10,
    limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find valid pollutant values that deviate from their window's median by more than ``threshold`` times its MAD.

    MAD is the median absolute deviation. Incomplete windows and windows with a MAD of zero are skipped.
    """
    columns = [pollutant.measure for pollutant in POLLUTANTS]
    deviations = {
        column: F.abs(col(column) - col(f"{column}_median")) for column in columns
    }
    masked = mask_out_of_range(readings.filter(isnotnull("event_time")), rules)
    with_stats = with_group_medians(
        masked.select(
            *READING_KEYS,
            *columns,
            period_number("event_time", period.seconds).alias("period"),
        ),
        ["station_id", "period"],
        {f"{column}_median": column for column in columns},
        {f"{column}_mad": deviation for column, deviation in deviations.items()},
        limit=limit,
    )
    is_spike = {}
    for column, deviation in deviations.items():
        mad = col(f"{column}_mad")
        count = col(f"{column}_median_count")
        is_spike[column] = (
            (count >= period.min_count) & (mad > 0) & (deviation > threshold * mad)
        )
    column_groups = {
        column: [column, f"{column}_median", f"{column}_mad", is_spike[column]]
        for column in columns
    }
    value_columns = ["spike_value", "window_median", "window_mad"]
    return (
        unpivot_groups(
            with_stats.filter(any_of(is_spike.values())),
            READING_KEYS,
            column_groups,
            "measure",
            [*value_columns, "is_spike"],
        )
        .filter("is_spike")
        .select("reading_id", "measure", "station_id", "event_time", *value_columns)
    )
