"""Spatial PM2.5 queries over neighbouring stations (at most 2 km apart)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans import spatial
from sensorlake.sources.catalog import Catalog


def neighbour_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each station-hour with the median of its neighbours to distinguish local from regional pollution.

    Returns one row per valid station-hour with at least two valid neighbours. A persistent deviation indicates a local
    source or a faulty sensor.
    """
    catalog = Catalog(spark, folder)
    return spatial.neighbour_deviation(
        catalog.table("hourly_history"), catalog.table("stations")
    )


def pollution_map_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate daily PM2.5 onto a 0.01-degree grid.

    Returns one row per date and grid point with a station within 2 km. Closer stations carry more weight.
    """
    catalog = Catalog(spark, folder)
    return spatial.interpolate_pm2_5_grid(
        catalog.table("hourly_history"), catalog.table("stations")
    )


def pollution_event_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster polluted station-hours into events by spatial and temporal adjacency.

    Returns one row per event with its time span, station count and peak. An hour is polluted if PM2.5 >= 35.5 ug/m3.
    """
    catalog = Catalog(spark, folder)
    return spatial.pollution_events(
        catalog.table("hourly_history"), catalog.table("stations")
    )


def fill_hours_from_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing hours from neighbouring stations, propagating estimates iteratively across district-wide outages.

    Returns one row per missing or invalid hour. ``fill_round`` is the number of hops to the nearest measured value. If
    none is reachable, both ``fill_round`` and the estimate are null.
    """
    catalog = Catalog(spark, folder)
    return spatial.impute_from_neighbours(
        catalog.table("hourly_history"), catalog.table("stations")
    )
