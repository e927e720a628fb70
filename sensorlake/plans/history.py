"""Reports built on the table of hourly means.

Every report starts from ``deduplicate_hours``. After that a station has at most one row per hour, so the size of a
window partitioned by station is bounded by the time range, regardless of how many readings the station sent.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from sensorlake.functions.aqi import health_category
from sensorlake.functions.times import (
    HOUR_SECONDS,
    is_weekend,
    period_number,
    plus_seconds,
    utc_date,
    utc_hour,
)
from sensorlake.functions.values import is_finite
from sensorlake.operators.groups import top_n_per_group
from sensorlake.operators.medians import group_medians
from sensorlake.operators.reshaping import unpivot_groups
from sensorlake.plans.indices import with_corrected_indices, with_indices
from sensorlake.rules import (
    CO,
    INDEX_COLUMNS,
    NO2,
    O3,
    ONE_HOUR,
    PM2_5,
    PM10,
    POLLUTANTS,
    UNHEALTHY_INDEX,
    Pollutant,
    Rules,
)

# Minimum number of usable hours for a daily mean and for an 8-hour mean.
MIN_HOURS_PER_DAY = 18
MIN_HOURS_PER_8H_WINDOW = 6

NOWCAST_HOURS = 12

# Indices within this tolerance are treated as equal.
_TIE_TOLERANCE = 1e-6

_WEEK_HOURS = 7 * 24


def deduplicate_hours(history: DataFrame) -> DataFrame:
    """Keep one row per station and hour. Restarts can write exact duplicates."""
    return history.dropDuplicates(["station_id", "window_start"])


def hour_number() -> Column:
    return period_number("window_start", HOUR_SECONDS)


def is_usable(pollutant: Pollutant) -> Column:
    """Return whether the hourly mean is finite and based on enough valid values."""
    return (col(pollutant.count) >= ONE_HOUR.min_count) & is_finite(pollutant.mean)


def usable_mean(pollutant: Pollutant) -> Column:
    return when(is_usable(pollutant), col(pollutant.mean))


def concentration(pollutant: Pollutant) -> Column:
    """Return the hourly mean if it is usable and non-negative, otherwise null."""
    return when(col(pollutant.mean) >= 0, usable_mean(pollutant))


def usable_pm2_5(history: DataFrame) -> DataFrame:
    return deduplicate_hours(
        history.filter(is_usable(PM2_5)).select(
            "station_id", "window_start", PM2_5.mean
        )
    )


def scored_hours(history: DataFrame, rules: Rules) -> DataFrame:
    """Add AQI columns and deduplicate hours. Indices are computed first so that only those in use are shuffled."""
    return deduplicate_hours(with_indices(history, rules, ONE_HOUR.min_count))


def densify_hourly_levels(
    history: DataFrame, level: Column, longest_gap: int | None = None
) -> DataFrame:
    """Return ``level`` for every hour from a station's first to its last; it is null where ``is_stored`` is false.

    If ``longest_gap`` is set, at most that many rows are generated per gap.
    """
    hour = hour_number()
    is_stored = col("offset") == 0
    gap_hours = coalesce(lead(hour).over(_station_time_window()) - hour - 1, lit(0))
    return (
        deduplicate_hours(
            history.select("station_id", "window_start", level.alias("level"))
        )
        .withColumn("absent", least(gap_hours, lit(longest_gap)))
        # A gap can span years, so explode it in weekly chunks to keep the arrays small.
        .withColumn("week", explode(sequence(lit(0), "absent", lit(_WEEK_HOURS))))
        .withColumn(
            "offset",
            explode(sequence("week", least(col("week") + _WEEK_HOURS - 1, "absent"))),
        )
        .select(
            "station_id",
            plus_seconds("window_start", col("offset") * HOUR_SECONDS).alias(
                "window_start"
            ),
            is_stored.alias("is_stored"),
            when(is_stored, col("level")).alias("level"),
        )
    )


def with_city(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``city``, dropping rows whose station is unregistered or has no city."""
    return df.join(
        stations.filter(isnotnull("city")).select("station_id", "city"), "station_id"
    )


def with_episode_id(hours: DataFrame) -> DataFrame:
    """Add ``episode``, an ID for each run of consecutive hours within a station (gaps and islands)."""
    return hours.withColumn(
        "episode", hour_number() - row_number().over(_station_time_window())
    )


def category_hours(history: DataFrame, rules: Rules) -> DataFrame:
    """Return the count and share of hours per station and health category, including hours with no index."""
    return (
        scored_hours(history, rules)
        .groupBy("station_id", _category("aqi_max").alias("category"))
        .agg(count("*").alias("hour_count"))
        .withColumn(
            "hour_share",
            col("hour_count")
            / F.sum("hour_count").over(Window.partitionBy("station_id")),
        )
    )


def category_transitions(history: DataFrame, rules: Rules) -> DataFrame:
    """Count hours and stations for each pair of health categories under the original and corrected index."""
    original = scored_hours(history, rules).withColumnRenamed("aqi_max", "original")
    return (
        with_corrected_indices(original, rules, ONE_HOUR.min_count)
        .groupBy(
            _category("original").alias("original_category"),
            _category("aqi_max").alias("corrected_category"),
        )
        .agg(
            count("*").alias("hour_count"),
            count_distinct("station_id").alias("station_count"),
        )
    )


def daily_indices(history: DataFrame, rules: Rules) -> DataFrame:
    """Compute the corrected AQI per station and date. This is not a regulatory figure.

    Particulates use the daily mean, CO and ozone the maximum rolling 8-hour mean, and NO2 the maximum hourly mean.
    An 8-hour window may start at a missing hour and may extend into the next day.
    """

    def mean_if_complete(pollutant: Pollutant, min_hours: int) -> Column:
        return when(count(pollutant.mean) >= min_hours, avg(pollutant.mean)).alias(
            pollutant.mean
        )

    is_first_hour = col("age") == 0
    rolling_windows = (
        deduplicate_hours(
            history.withColumns({p.mean: concentration(p) for p in POLLUTANTS})
        )
        .repartition("station_id")
        .withColumn("age", explode(lit(list(range(8)))))
        .groupBy(
            "station_id",
            plus_seconds("window_start", -col("age") * HOUR_SECONDS).alias(
                "window_start"
            ),
        )
        .agg(
            bool_or(is_first_hour).alias("stored"),
            *(
                F.max(when(is_first_hour, col(p.mean))).alias(p.mean)
                for p in (PM2_5, PM10, NO2)
            ),
            *(mean_if_complete(p, MIN_HOURS_PER_8H_WINDOW) for p in (CO, O3)),
        )
    )
    daily = rolling_windows.groupBy("station_id", _aqi_date()).agg(
        bool_or("stored").alias("stored"),
        *(mean_if_complete(p, MIN_HOURS_PER_DAY) for p in (PM2_5, PM10)),
        *(F.max(p.mean).alias(p.mean) for p in (CO, NO2, O3)),
    )
    return with_corrected_indices(daily.filter("stored"), rules).select(
        "station_id", "aqi_date", *INDEX_COLUMNS
    )


def nowcast(history: DataFrame) -> DataFrame:
    """Compute the PM2.5 NowCast, a 12-hour weighted mean that favours recent hours when levels change quickly.

    The result is null unless at least two of the last three hours have a usable value.
    """
    lag_columns = {
        f"level_{lag}": F.lag("level", lag).over(_station_time_window())
        for lag in range(NOWCAST_HOURS)
    }
    levels = [col(name) for name in lag_columns]
    valid_flags = [level.isNotNull().cast("int") for level in levels]
    min_max_ratio = coalesce(try_divide(least(*levels), greatest(*levels)), lit(1.0))

    def sum_with_decay(terms: list[Column]) -> Column:
        return functools.reduce(
            lambda acc, term: acc * col("weight_factor") + term, reversed(terms)
        )

    weighted_mean = try_divide(
        sum_with_decay(list(map(zeroifnull, levels))), sum_with_decay(valid_flags)
    )
    return (
        densify_hourly_levels(history, concentration(PM2_5), longest_gap=NOWCAST_HOURS)
        .withColumns(lag_columns)
        .filter("is_stored")
        .withColumn(
            "weight_factor",
            when(sum(valid_flags[:3]) >= 2, greatest(min_max_ratio, lit(0.5))),
        )
        .withColumns({"hours_used": sum(valid_flags), "nowcast": weighted_mean})
        .select("station_id", "window_start", "hours_used", "weight_factor", "nowcast")
    )


def dominant_pollutants(
    history: DataFrame, stations: DataFrame, rules: Rules
) -> DataFrame:
    """Count the station-hours in which each pollutant had the highest sub-index (ties included), per city and date."""
    sub_indices = [
        col(pollutant.index).alias(pollutant.name) for pollutant in POLLUTANTS
    ]
    return (
        with_city(scored_hours(history, rules), stations)
        .unpivot(
            ["city", _aqi_date(), "aqi_max"], sub_indices, "pollutant", "sub_index"
        )
        .filter(col("aqi_max") - col("sub_index") <= _TIE_TOLERANCE)
        .groupBy("city", "aqi_date", "pollutant")
        .agg(count("*").alias("dominant_hours"), F.max("sub_index").alias("peak_index"))
    )


def unhealthy_episodes(history: DataFrame, rules: Rules) -> DataFrame:
    """Find runs of consecutive unhealthy hours per station. A missing or unscored hour ends a run."""
    diff_from_peak = F.max("aqi_max").over(
        Window.partitionBy("station_id", "episode")
    ) - col("aqi_max")
    return (
        with_episode_id(scored_hours(history, rules).filter(_is_unhealthy()))
        .withColumn("is_peak", diff_from_peak <= _TIE_TOLERANCE)
        .groupBy("station_id", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            plus_seconds(F.max("window_start"), HOUR_SECONDS).alias("episode_end"),
            count("*").alias("hour_count"),
            F.max("aqi_max").alias("peak_index"),
            F.min(when(col("is_peak"), col("window_start"))).alias("peak_hour"),
        )
        .drop("episode")
    )


def worst_stations(
    history: DataFrame, stations: DataFrame, rules: Rules, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` stations in each city by share of unhealthy hours."""
    shares = (
        scored_hours(history, rules)
        .filter(isnotnull("aqi_max"))
        .groupBy("station_id")
        .agg(
            count("*").alias("scored_hours"),
            count_if(_is_unhealthy()).alias("unhealthy_hours"),
        )
        .withColumn("unhealthy_share", col("unhealthy_hours") / col("scored_hours"))
    )
    order_by = [desc("unhealthy_share"), "station_id"]
    ranked = top_n_per_group(
        with_city(shares, stations), ["city"], order_by, top_n, "city_rank"
    )
    return ranked.select(
        "city",
        "city_rank",
        "station_id",
        "scored_hours",
        "unhealthy_hours",
        "unhealthy_share",
    )


def area_rollup(history: DataFrame, stations: DataFrame, rules: Rules) -> DataFrame:
    """Roll up daily AQI statistics by city, province and network. Missing locations are labelled ``unknown``.

    Hours are pre-aggregated per station and date, which avoids a distinct count of stations.
    """
    station_days = (
        scored_hours(history, rules)
        .filter(isnotnull("aqi_max"))
        .groupBy("station_id", _aqi_date())
        .agg(
            count("*").alias("hours"),
            count_if(_is_unhealthy()).alias("unhealthy"),
            F.sum("aqi_max").alias("total"),
            F.max("aqi_max").alias("peak"),
        )
    )
    aggs = {
        "station_count": count("*"),
        "scored_hours": F.sum("hours"),
        "unhealthy_hours": F.sum("unhealthy"),
        "mean_index": F.sum("total") / F.sum("hours"),
        "peak_index": F.max("peak"),
    }
    grouping_sets = [
        ["aqi_date", "province", "city"],
        ["aqi_date", "province"],
        ["aqi_date"],
    ]
    area_level = (
        when(isnull("province"), "network")
        .when(isnull("city"), "province")
        .otherwise("city")
    )
    return (
        station_days.join(stations, "station_id", "left")
        .fillna("unknown", ["province", "city"])
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .select("aqi_date", area_level.alias("area_level"), "province", "city", *aggs)
        .fillna("", ["province", "city"])
    )


def diurnal_profile(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each pollutant's mean and median per city and hour of day, split by weekday and weekend."""
    keys = ["city", "weekend", "hour_of_day"]
    names = [pollutant.name for pollutant in POLLUTANTS]
    hours = deduplicate_hours(
        history.withColumns({p.name: usable_mean(p) for p in POLLUTANTS})
    )
    enriched = hours.withColumns(
        {"weekend": is_weekend("window_start"), "hour_of_day": utc_hour("window_start")}
    )
    profiles = group_medians(
        with_city(enriched, stations),
        keys,
        {f"{name}_median": name for name in names},
        *(count(name).alias(f"{name}_hours") for name in names),
        *(avg(name).alias(f"{name}_average") for name in names),
    )
    column_groups = {
        name: [f"{name}_hours", f"{name}_average", f"{name}_median"] for name in names
    }
    value_columns = ["hour_count", "mean_value", "median_value"]
    unpivoted = unpivot_groups(
        profiles, keys, column_groups, "pollutant", value_columns
    ).filter(col("hour_count") > 0)
    return unpivoted.select(
        "city", "pollutant", "weekend", "hour_of_day", *value_columns
    )


def _station_time_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy("window_start")


def _aqi_date() -> Column:
    return utc_date("window_start").alias("aqi_date")


def _is_unhealthy() -> Column:
    return col("aqi_max") >= UNHEALTHY_INDEX


def _category(index_column: str) -> Column:
    return coalesce(health_category(col(index_column)), lit("No index"))
