"""Exact per-station statistics, computed from mergeable moments wherever a station may have many rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    get,
    inline,
    isnotnull,
    lit,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from sensorlake.functions.expressions import all_of
from sensorlake.functions.times import DAY_SECONDS
from sensorlake.operators.clipping import sigma_clip
from sensorlake.operators.mahalanobis import with_squared_distance
from sensorlake.operators.medians import with_group_medians
from sensorlake.plans.history import (
    deduplicate_hours,
    is_usable,
    usable_pm2_5,
    with_city,
)
from sensorlake.plans.quality import mask_out_of_range
from sensorlake.rules import MEASURE_COLUMNS, POLLUTANTS, Rules

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
OUTLIER_THRESHOLD = 20.5
# Below this, a station's pollutants are too collinear for the Mahalanobis distance to be meaningful.
MIN_DETERMINANT = 1e-6


def correlations(readings: DataFrame, rules: Rules) -> DataFrame:
    """Compute the Pearson correlation per station and pair of measures, over readings where both are valid.

    The 28 pairs per reading are aggregated map-side, so only their moments are shuffled.
    """
    measures = sorted(MEASURE_COLUMNS)
    pairs = (
        struct(lit(i).alias("i"), lit(j).alias("j"))
        for i, j in combinations(range(len(measures)), 2)
    )
    a = get("values", col("i"))
    b = get("values", col("j"))
    # Merged moments of a constant are not exactly zero, so detect constants by comparing min and max.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        mask_out_of_range(readings, rules)
        .select("station_id", array(*measures).alias("values"))
        .select("*", inline(array(*pairs)))
        .withColumns({"a": when(b.isNotNull(), a), "b": when(a.isNotNull(), b)})
        .groupBy("station_id", "i", "j")
        .agg(
            count("a").alias("pair_count"),
            when(both_vary, coefficient).alias("correlation"),
        )
        .withColumns(
            {"measure_a": lit(measures)[col("i")], "measure_b": lit(measures)[col("j")]}
        )
        .select("station_id", "measure_a", "measure_b", "pair_count", "correlation")
    )


def baselines(readings: DataFrame, rules: Rules) -> DataFrame:
    """Compute the background level per station and pollutant, sigma-clipping to remove plumes and spikes."""
    measures = [pollutant.measure for pollutant in POLLUTANTS]
    levels = mask_out_of_range(readings, rules).unpivot(
        "station_id", measures, "measure", "level"
    )
    clipped = sigma_clip(
        levels.filter(isnotnull("level")), ["station_id", "measure"], "level"
    )
    return clipped.withColumnsRenamed(
        {"kept_mean": "baseline_mean", "kept_sd": "baseline_sd"}
    )


def sensor_drift(
    history: DataFrame, stations: DataFrame, min_stations: int = 3, min_hours: int = 72
) -> DataFrame:
    """Compute the mean and daily trend of the ratio of each station's PM2.5 to its city's median."""
    station_hours = with_city(usable_pm2_5(history), stations)
    ratio = col("pm2_5_mean") / col("typical")
    epoch_days = unix_seconds("window_start") / DAY_SECONDS
    return (
        with_group_medians(
            station_hours, ["city", "window_start"], {"typical": "pm2_5_mean"}
        )
        .filter((col("typical_count") >= min_stations) & (col("typical") > 0))
        .groupBy("station_id")
        .agg(
            count("*").alias("hour_count"),
            avg(ratio).alias("mean_ratio"),
            regr_slope(ratio, epoch_days).alias("drift_per_day"),
        )
        .filter(col("hour_count") >= min_hours)
    )


def score_multivariate_outliers(history: DataFrame, min_hours: int = 48) -> DataFrame:
    """Score each hour by the squared Mahalanobis distance of its five pollutants from the station's mean."""
    station_hours = deduplicate_hours(
        history.filter(all_of(map(is_usable, POLLUTANTS)))
    )
    mean_columns = [pollutant.mean for pollutant in POLLUTANTS]
    score = col("squared_distance")
    return (
        with_squared_distance(
            station_hours, ["station_id"], mean_columns, min_hours, MIN_DETERMINANT
        )
        .filter(score.isNotNull())
        .select(
            "station_id",
            "window_start",
            score.alias("score"),
            (score > OUTLIER_THRESHOLD).alias("unusual"),
        )
    )
