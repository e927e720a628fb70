"""Model training and inference on the hourly history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.models import apportionment, corrections, forecasts, profiles
from sensorlake.queries.defaults import TRAINING_CUTOFF
from sensorlake.sources.catalog import Catalog


def forecast_next_hour_pm2_5(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before the cutoff and forecast PM2.5 for each later hour from the previous hour.

    Returns one row per valid station-hour whose previous hour is also valid, with the ``forecast``, the ``actual``
    value and the persistence baseline ``last_known``.
    """
    return forecasts.next_hour_forecasts(_read_hourly_history(spark, folder), cutoff)


def predict_unhealthy_hours(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before the cutoff and predict the probability of unhealthy PM2.5 six hours ahead.

    Returns one row per later station-hour whose target hour is also valid, with the ``probability`` and the observed
    outcome. Intended for early warnings.
    """
    return forecasts.unhealthy_probabilities(
        _read_hourly_history(spark, folder), cutoff
    )


def calibrate_pm2_5(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the upward humidity bias in PM2.5 against a reference monitor and correct the full history.

    Returns one row per valid station-hour. ``data_split`` indicates whether the row is in the ``train`` set, in the
    held-out ``test`` set or unlabelled.
    """
    return corrections.calibrate_pm2_5(
        _read_hourly_history(spark, folder),
        Catalog(spark, folder).table("monitor_hours"),
    )


def estimate_missing_ozone(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on NO2, weather and time of day to impute ozone during sensor outages.

    Returns one row per station-hour with NO2 and weather data. ``data_split`` indicates whether the ozone label is in
    the ``train`` set, in the held-out ``test`` set or ``missing``.
    """
    return corrections.estimate_ozone(_read_hourly_history(spark, folder), cutoff)


def cluster_daily_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Fit four clusters of daily PM2.5 profiles and assign each station-day to one.

    Profiles are normalized by their daily mean, so clusters reflect the timing of pollution (e.g. traffic or heating)
    rather than its magnitude. Returns one row per station-day with all 24 hours.
    """
    return profiles.cluster_profiles(_read_hourly_history(spark, folder))


def apportion_pollution_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Fit source profiles for traffic, smoke, dust and photochemistry, and apportion hourly pollution among them.

    Returns one row per source and station-hour with all five pollutants, including the source's ``share`` and its
    contribution to each pollutant.
    """
    return apportionment.apportion_sources(_read_hourly_history(spark, folder))


def _read_hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder).table("hourly_history")
