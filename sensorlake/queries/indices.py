"""Queries that compute the AQI from the raw archive and maintain the aggregate tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.functions.times import as_utc
from sensorlake.plans import indices, stores
from sensorlake.queries.defaults import SECOND_LOAD_FROM
from sensorlake.rules import INDEX_COLUMNS, ONE_HOUR
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.workspace import new_run_folder


def window_aqi_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an AQI table with each station's five-minute means and indices, and return its contents.

    Returns one row per station and non-empty window, including all late-arriving readings. Use it to reproduce the
    streaming service's output for historical data or after a rule change.
    """
    catalog = Catalog(spark, folder)
    store = stores.window_store(spark, new_run_folder(spark, "window_indices"))
    stores.backfill_windows(store, catalog.table("raw_readings"), catalog.rules())
    return store.read().select("station_id", *indices.WINDOW_COLUMNS)


def window_aqi_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the corrected five-minute AQI as whole-number indices and a health category per station and window.

    Converts NO2 to the unit of its breakpoints and scores concentrations between or above the bands. Unlike the
    uncorrected AQI, it never drops the dominant pollutant.
    """
    catalog = Catalog(spark, folder)
    aqi_df = indices.corrected_window_indices(
        catalog.table("raw_readings"), catalog.rules()
    )
    return aqi_df.select("station_id", "window_start", *INDEX_COLUMNS, "category")


def network_window_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the network-wide five-minute AQI, weighting all readings equally.

    Returns one row per window with its station count. Stations with more readings carry more weight.
    """
    catalog = Catalog(spark, folder)
    aqi_df = indices.network_indices(catalog.table("raw_readings"), catalog.rules())
    return aqi_df.select(
        "window_start",
        "window_end",
        "station_count",
        *indices.MEAN_COLUMNS,
        *INDEX_COLUMNS,
    )


def hourly_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's AQI per clock hour, requiring 180 of the 240 expected values for each index.

    Five-minute windows suit live displays, but air quality is assessed hourly. Returns one row per station and hour
    with at least one reading.
    """
    catalog = Catalog(spark, folder)
    aqi_df = indices.window_indices(
        catalog.table("raw_readings"), catalog.rules(), ONE_HOUR
    )
    return aqi_df.select("station_id", *indices.WINDOW_COLUMNS)


def aqi_missing_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing five-minute indices by reason for each station and pollutant.

    Each window has exactly one outcome: scored, too few readings, too few valid values, above the highest band or
    between two bands.
    """
    catalog = Catalog(spark, folder)
    return indices.missing_index_reasons(catalog.table("raw_readings"), catalog.rules())


def upsert_late_windows(
    spark: SparkSession, folder: str, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Backfill an AQI table up to ``second_load_from``, then upsert the windows affected by readings archived later.

    Returns one row per station and window, with the second load's merge action and the previous AQI. The final
    indices match a full backfill.
    """
    catalog = Catalog(spark, folder)
    readings_df = catalog.table("raw_readings")
    rules = catalog.rules()
    store = stores.window_store(spark, new_run_folder(spark, "window_indices"))
    stores.backfill_windows(
        store, readings_df.filter(col("stored_at") < as_utc(second_load_from)), rules
    )
    stores.upsert_windows(store, readings_df, second_load_from, rules)
    return store.read().select(
        *stores.WINDOW_KEYS,
        "merge_action",
        "reading_count",
        "previous_aqi_max",
        "aqi_max",
    )


def merge_readings_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize an hourly table from the history, merge in the raw archive and return its contents.

    Only hourly means are retained after raw readings expire. Returns one row per station and hour; existing and new
    means are weighted by their counts.
    """
    catalog = Catalog(spark, folder)
    store = stores.window_store(spark, new_run_folder(spark, "hourly_means"))
    stores.initialize_history(store, catalog.table("hourly_history"))
    stores.merge_into_history(
        store, catalog.table("raw_readings"), catalog.rules(), stable=True
    )
    return store.read().select(
        *stores.WINDOW_KEYS, "merge_action", *indices.POLLUTANT_COLUMNS
    )
