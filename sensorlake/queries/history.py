"""Reports on the hourly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans import history
from sensorlake.sources.catalog import Catalog


def aqi_category_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hours each station spent in each health category.

    Returns one row per station and observed category, with its share of the station's hours. An hour without an AQI is
    classified as ``No index``, never Good.
    """
    catalog = Catalog(spark, folder)
    return history.category_hours(catalog.table("hourly_history"), catalog.rules())


def rescore_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report how stored hours would change health category under the corrected AQI.

    Returns one row per observed pair of categories, to assess the impact before switching.
    """
    catalog = Catalog(spark, folder)
    return history.category_transitions(
        catalog.table("hourly_history"), catalog.rules()
    )


def daily_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's daily AQI over the standard 24-hour, 8-hour and 1-hour averaging periods.

    Returns one row per station and UTC date, with corrected integer indices. These are not regulatory figures.
    """
    catalog = Catalog(spark, folder)
    return history.daily_indices(catalog.table("hourly_history"), catalog.rules())


def nowcast_pm2_5(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PM2.5 NowCast, the twelve-hour weighted average used to report current conditions.

    Returns one row per stored station hour. Recent hours get more weight when concentrations change quickly. The value
    is null unless at least two of the last three hours are available.
    """
    return history.nowcast(Catalog(spark, folder).table("hourly_history"))


def dominant_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """Report which pollutants determine the AQI for each city and day.

    Returns one row per city, date and pollutant that had the highest sub-index in at least one station hour. This helps
    identify the type of pollution source.
    """
    catalog = Catalog(spark, folder)
    return history.dominant_pollutants(
        catalog.table("hourly_history"), catalog.table("stations"), catalog.rules()
    )


def unhealthy_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's episodes of unhealthy air, with their duration and peak.

    Returns one row per run of consecutive hours with an AQI of at least 101. A missing or unscored hour ends a run.
    """
    catalog = Catalog(spark, folder)
    return history.unhealthy_episodes(catalog.table("hourly_history"), catalog.rules())


def worst_stations_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three stations in each city with the largest share of unhealthy hours.

    Only hours with an AQI count, and ties are broken by lowest station id. Stations without a city are excluded.
    """
    catalog = Catalog(spark, folder)
    return history.worst_stations(
        catalog.table("hourly_history"), catalog.table("stations"), catalog.rules()
    )


def area_aqi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily AQI statistics to city, province and network level.

    Returns one row per date and area, over the hours that have an AQI. Missing locations are labelled ``unknown``, so
    that every level adds up to the network total.
    """
    catalog = Catalog(spark, folder)
    return history.area_rollup(
        catalog.table("hourly_history"), catalog.table("stations"), catalog.rules()
    )


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's typical pollution by hour of day, for weekdays and weekends.

    Returns one row per city, pollutant, day type and UTC hour, with the mean and the exact median. Rush hours and
    evening heating appear as peaks.
    """
    catalog = Catalog(spark, folder)
    return history.diurnal_profile(
        catalog.table("hourly_history"), catalog.table("stations")
    )
