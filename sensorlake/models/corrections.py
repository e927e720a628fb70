"""Models for calibrating sensors and imputing missing readings."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, day, greatest, isnull, lit, log1p, sin, when

from sensorlake.functions.times import as_utc, utc_date, utc_hour
from sensorlake.functions.values import clamp, is_finite
from sensorlake.models.forecasts import from_level, to_level
from sensorlake.models.linear import fit_least_squares
from sensorlake.plans.history import deduplicate_hours, is_usable, usable_mean
from sensorlake.rules import O3, PM2_5
from sensorlake.sources.workspace import materialize

MAX_O3_PPM = 1
# Relative humidity knots of the piecewise linear PM2.5 correction.
HUMIDITY_KNOTS = (0.4, 0.6, 0.8)


def calibrate_pm2_5(history: DataFrame, monitor_hours: DataFrame) -> DataFrame:
    """Correct each usable hour's PM2.5 for hygroscopic particle growth in humid air.

    The model fits the log ratio of reference monitor to sensor readings as a piecewise linear function of humidity.
    Labels on every third day of the month are held out as ``test``.
    """
    labels = deduplicate_hours(
        monitor_hours.filter(is_finite("monitor_pm2_5") & (col("monitor_pm2_5") >= 0))
    )
    is_held_out = day(utc_date("window_start")) % 3 == 0
    split = (
        when(isnull("monitor_pm2_5"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    hours = materialize(
        _with_weather(history.filter(is_usable(PM2_5)), col("pm2_5_mean"))
        .join(labels, ["station_id", "window_start"], "left")
        .withColumn("data_split", split)
    )
    log_pm2_5 = to_level("pm2_5_mean")
    humidity = col("dampness")
    features = [
        log_pm2_5,
        col("warmth"),
        humidity,
        *(greatest(humidity - knot, lit(0)) for knot in HUMIDITY_KNOTS),
    ]
    log_ratio = fit_least_squares(
        _training_rows(hours), features, to_level("monitor_pm2_5") - log_pm2_5
    )
    calibrated = from_level(log_pm2_5 + log_ratio).alias("calibrated")
    return hours.select(
        "station_id",
        "window_start",
        "pm2_5_mean",
        "monitor_pm2_5",
        "data_split",
        calibrated,
    )


def estimate_ozone(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate ozone from NO2 (ozone loss) and from weather and time of day (ozone formation).

    Measured hours are ``train`` before the cutoff and ``test`` from then on. Unmeasured hours are ``missing``.
    """
    is_before_cutoff = col("window_start") < as_utc(cutoff)
    split = (
        when(isnull("measured"), "missing")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    input_columns = [
        log1p(clamp("no2_ppm_mean", 0, 2) * 1000).alias("no2"),
        usable_mean(O3).alias("measured"),
    ]
    valid_hours = _with_weather(
        history.filter(is_finite("no2_ppm_mean")), *input_columns
    )
    hours = materialize(valid_hours.withColumn("data_split", split))

    angle = utc_hour("window_start") * (math.tau / 24)
    fourier_terms = [
        trig_fn(harmonic * angle) for harmonic in (1, 2) for trig_fn in (sin, cos)
    ]
    features = [
        col("no2"),
        col("no2") ** 2,
        col("warmth"),
        col("dampness"),
        *fourier_terms,
    ]
    predicted_ppb = fit_least_squares(
        _training_rows(hours), features, clamp("measured", 0, MAX_O3_PPM) * 1000
    )
    estimate = clamp(predicted_ppb / 1000, 0, MAX_O3_PPM).alias("o3_estimate")
    return hours.select(
        "station_id", "window_start", "measured", "data_split", estimate
    )


def _with_weather(history: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` for the deduplicated hours with finite weather readings.

    Scaled humidity and temperature are included as ``dampness`` and ``warmth``.
    """
    humidity = clamp("humidity_mean", 0, 100) / 100
    temperature = clamp("temp_mean", -60, 80) / 10
    valid_hours = history.filter(is_finite("humidity_mean") & is_finite("temp_mean"))
    return deduplicate_hours(
        valid_hours.select(
            "station_id",
            "window_start",
            humidity.alias("dampness"),
            temperature.alias("warmth"),
            *columns,
        )
    )


def _training_rows(hours: DataFrame) -> DataFrame:
    return hours.filter(col("data_split") == "train")
