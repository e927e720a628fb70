"""PM2.5 forecasts based on a station's recent hours and its hour-of-day baseline.

Models are trained only on hours before a cutoff, and a row's features use only its own hour, earlier hours and
the pre-cutoff baseline. Levels are log-transformed because pollution varies multiplicatively.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    isnotnull,
    lit,
    log1p,
    try_divide,
    when,
)

from sensorlake.functions.times import HOUR_SECONDS, as_utc, plus_seconds, utc_hour
from sensorlake.functions.values import clamp
from sensorlake.models.linear import fit_least_squares, fit_logistic
from sensorlake.plans.history import hour_number, usable_pm2_5
from sensorlake.rules import UNHEALTHY_PM2_5
from sensorlake.sources.workspace import materialize

# Cap inputs and predictions so that a single extreme outlier cannot distort a fit or cause an overflow.
MAX_PM2_5 = 10_000

_FEATURES = (
    "level",
    "level_before",
    "level_of_day",
    "usual_before",
    "usual_now",
    "usual_ahead",
)


def to_level(pm2_5: str) -> Column:
    return log1p(clamp(pm2_5, 0, MAX_PM2_5))


def from_level(level: Column) -> Column:
    return clamp(expm1(level), 0, MAX_PM2_5)


def next_hour_forecasts(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``actual`` value and one-hour-ahead ``forecast`` for each usable hour at or after the cutoff."""
    examples = _build_examples(history, cutoff, hours_ahead=1)
    is_training = col("target_start") < as_utc(cutoff)
    predicted_change = fit_least_squares(
        examples.filter(is_training),
        _feature_columns(),
        to_level("target") - col("level"),
    )
    return examples.filter(~is_training).select(
        "station_id",
        col("target_start").alias("window_start"),
        col("target").alias("actual"),
        col("pm2_5_mean").alias("last_known"),
        from_level(col("level") + predicted_change).alias("forecast"),
    )


def unhealthy_probabilities(
    history: DataFrame, cutoff: datetime, hours_ahead: int = 6
) -> DataFrame:
    """Return the ``probability`` of unhealthy PM2.5 ``hours_ahead`` later and the actual outcome, from the cutoff on."""
    examples = _build_examples(history, cutoff, hours_ahead).withColumn(
        "unhealthy", col("target") >= UNHEALTHY_PM2_5
    )
    probability = fit_logistic(
        examples.filter(col("target_start") < as_utc(cutoff)),
        _feature_columns(),
        col("unhealthy"),
    )
    return examples.filter(col("window_start") >= as_utc(cutoff)).select(
        "station_id",
        "window_start",
        "target_start",
        "unhealthy",
        probability.alias("probability"),
    )


def _feature_columns() -> list[Column]:
    return [col(name) for name in _FEATURES]


def _build_examples(
    history: DataFrame, cutoff: datetime, hours_ahead: int
) -> DataFrame:
    """Build features for usable hours that have a usable future ``target``. All windows share one shuffle.

    The hour-of-day baseline excludes the row's own day to avoid target leakage, which would make the model
    overweight the baseline.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour")
    hour_of_day_window = Window.partitionBy("station_id", utc_hour("window_start"))

    def value_at_offset(column: str, offset_hours: int) -> Column:
        return F.max(column).over(
            station_window.rangeBetween(offset_hours, offset_hours)
        )

    training_level = when(col("window_start") < as_utc(cutoff), col("level"))
    other_day_count = count(training_level).over(
        hour_of_day_window
    ) - training_level.isNotNull().cast("int")
    baseline = try_divide(
        F.sum(training_level).over(hour_of_day_window)
        - coalesce(training_level, lit(0)),
        other_day_count,
    )
    features_df = (
        usable_pm2_5(history)
        .repartition("station_id")
        .withColumns({"hour": hour_number(), "level": to_level("pm2_5_mean")})
        .withColumn("usual", baseline)
        .withColumn(
            "level_of_day", avg("level").over(station_window.rangeBetween(-23, 0))
        )
        .withColumns(
            {
                "target": value_at_offset("pm2_5_mean", hours_ahead),
                "target_start": plus_seconds(
                    "window_start", hours_ahead * HOUR_SECONDS
                ),
                "level_before": coalesce(value_at_offset("level", -1), "level"),
                "usual_before": coalesce(
                    value_at_offset("usual", -1), "usual", "level_of_day"
                ),
                "usual_now": coalesce("usual", "level_of_day"),
                "usual_ahead": coalesce(
                    value_at_offset("usual", hours_ahead), "usual", "level_of_day"
                ),
            }
        )
    )
    columns = (
        "station_id",
        "window_start",
        "target_start",
        "pm2_5_mean",
        "target",
        *_FEATURES,
    )
    return materialize(features_df.filter(isnotnull("target")).select(*columns))
