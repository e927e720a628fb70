"""Exact per-station statistics and sketch-based approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans import sketches, statistics
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.store import StoredTable
from sensorlake.sources.workspace import new_run_folder


def measure_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of pollutant and weather measures for each station.

    Returns one row per station and measure pair, using only readings where both values are valid. For example, PM
    that correlates with humidity suggests the sensor needs calibration.
    """
    catalog = Catalog(spark, folder)
    return statistics.correlations(catalog.table("raw_readings"), catalog.rules())


def clipped_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pollutant baselines for each station, using sigma clipping to exclude plumes and spikes.

    Iteratively removes values more than three standard deviations from the mean until convergence. Returns one row
    per station and pollutant.
    """
    catalog = Catalog(spark, folder)
    return statistics.baselines(catalog.table("raw_readings"), catalog.rules())


def detect_sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each station's PM2.5 drift relative to its city's median.

    Weather affects the whole city, so a trend in the ratio to the city median indicates sensor drift. Returns one row
    per station with at least 72 comparable hours.
    """
    catalog = Catalog(spark, folder)
    return statistics.sensor_drift(
        catalog.table("hourly_history"), catalog.table("stations")
    )


def unusual_pollutant_mixes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly multivariate outlier scores across the five pollutants for each station.

    Returns one row per complete hour for stations with at least 48 complete hours. Detects hours where the values are
    individually plausible but their combination is anomalous.
    """
    return statistics.score_multivariate_outliers(
        Catalog(spark, folder).table("hourly_history")
    )


def approx_measure_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of each measure for each station.

    Returns one row per station and measure with at least one valid value. Counts are exact; the rank error is well
    under 1%.
    """
    catalog = Catalog(spark, folder)
    return sketches.measure_percentiles(catalog.table("raw_readings"), catalog.rules())


def approx_active_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches of the stations reporting each pollutant and estimate daily and weekly distinct counts.

    The sketches are small enough to retain after the raw readings expire. Returns one row per pollutant and date with
    at least one active station.
    """
    catalog = Catalog(spark, folder)
    sketch_table = StoredTable(spark, new_run_folder(spark, "active_stations"))
    sketches.summarise_active_stations(
        sketch_table, catalog.table("raw_readings"), catalog.rules()
    )
    return sketches.active_stations(sketch_table.read())


def approx_series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the series and label cardinality of each metric.

    Returns one row per metric and label, to identify the labels driving metric store growth. Sample counts are exact.
    """
    return sketches.series_cardinality(Catalog(spark, folder).table("metric_samples"))


def approx_frequent_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Identify sensor error codes from each measure's most frequent out-of-range values.

    Values that account for at least 2% of a measure's finite invalid values are always included; those below 1% are
    always excluded.
    """
    catalog = Catalog(spark, folder)
    return sketches.frequent_bad_values(catalog.table("raw_readings"), catalog.rules())
