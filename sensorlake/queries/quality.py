"""Data quality queries for the raw archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.times import utc_date
from sensorlake.plans import quality
from sensorlake.queries.defaults import AS_OF
from sensorlake.rules import MEASURE_COLUMNS
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.store import StoredTable
from sensorlake.sources.workspace import new_run_folder


def mask_invalid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a copy of the archive with invalid values masked.

    All rows are preserved. NaN and out-of-range values become null, so downstream consumers need no further validation.
    """
    catalog = Catalog(spark, folder)
    clean_table = StoredTable(spark, new_run_folder(spark, "clean_readings"))
    masked_df = quality.mask_out_of_range(
        catalog.table("raw_readings"), catalog.rules()
    )
    clean_table.replace(masked_df.select(*quality.READING_KEYS, *MEASURE_COLUMNS))
    return clean_table.read()


def rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """List every invalid value in the archive with its source reading and rejection reason.

    Returns one row per reading and measure with status ``NULL``, ``NaN`` or ``OUT_OF_RANGE``, to help trace when a
    fault occurred.
    """
    catalog = Catalog(spark, folder)
    rejected_df = quality.rejected_values(
        catalog.table("raw_readings"), catalog.rules()
    )
    return rejected_df.select(
        "reading_id", "measure", "station_id", "event_time", "bad_value", "status"
    )


def validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, NaN and out-of-range values per measure across the archive.

    Returns one row per measure. ``total_invalid`` counts NaN twice because it is also out of range; ``invalid_cells``
    counts it once.
    """
    catalog = Catalog(spark, folder)
    return quality.validation_counts(catalog.table("raw_readings"), catalog.rules())


def violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build a human-readable summary of validation failures by station and ingestion date.

    Returns one row per station, date and measure with invalid values, with ``issues`` such as
    ``3 missing, 2 out of range``.
    """
    catalog = Catalog(spark, folder)
    readings_df = catalog.table("raw_readings").withColumn(
        "stored_date", utc_date("stored_at")
    )
    counts_df = quality.validation_counts(
        readings_df, catalog.rules(), ["station_id", "stored_date"]
    )
    return quality.violation_summary(counts_df).select(
        "station_id",
        "stored_date",
        "measure",
        "total_records",
        "total_invalid",
        "invalid_cells",
        "issues",
    )


def station_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the five-minute windows with enough valid values per station, date and pollutant.

    Returns five rows per station and date. ``complete_without_repeats`` is the count after deduplication, which exposes
    windows that only met the threshold because of duplicates.
    """
    catalog = Catalog(spark, folder)
    return quality.daily_completeness(catalog.table("raw_readings"), catalog.rules())


def reporting_gaps(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find reporting gaps during which a station's published values would have been unavailable.

    Returns one row per gap of more than five minutes between readings. ``gap_end`` is null if the gap is still open
    at ``as_of``.
    """
    return quality.reporting_gaps(Catalog(spark, folder).table("raw_readings"), as_of)


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of 20 or more readings in which a sensor repeats the same in-range value.

    Range checks cannot detect this fault. Returns one row per run; invalid values and reporting gaps do not end a run.
    """
    catalog = Catalog(spark, folder)
    return quality.find_stuck_runs(catalog.table("raw_readings"), catalog.rules())


def reading_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect pollutant outliers that pass the range check but skew their window's mean.

    Returns one row per value more than ten median absolute deviations from the median of its five-minute window.
    """
    catalog = Catalog(spark, folder)
    return quality.detect_spikes(catalog.table("raw_readings"), catalog.rules())
