"""Spatial analysis of hourly PM2.5. Only registered stations with coordinates have neighbours."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    radians,
    row_number,
    sequence,
    struct,
    when,
)

from sensorlake.functions.geo import EARTH_RADIUS_KM, distance_km
from sensorlake.functions.times import utc_date
from sensorlake.operators.components import connected_components
from sensorlake.operators.groups import MAX_GROUP_ROWS
from sensorlake.operators.medians import middle_values
from sensorlake.operators.neighbours import (
    NEIGHBOUR_KM,
    merge_dense_sites,
    find_nearby_sites,
    station_sites,
)
from sensorlake.operators.reshaping import union_by_name
from sensorlake.plans.history import (
    MIN_HOURS_PER_DAY,
    densify_hourly_levels,
    usable_mean,
    usable_pm2_5,
    with_episode_id,
)
from sensorlake.rules import PM2_5, UNHEALTHY_PM2_5
from sensorlake.sources.workspace import materialize, materialize_with_aggregate

POINTS_PER_DEGREE = 100
# Distances are clamped to this minimum to cap the weight of stations very close to a grid point.
MIN_DISTANCE_KM = 0.05

_SITE_HOUR_KEYS = ["site", "window_start"]


def neighbour_deviation(
    history: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute each station hour's deviation from the median of its neighbours, requiring at least two.

    The values around a site, including its own, form one group per hour. Excluding one value shifts the median by
    at most one rank, so each leave-one-out median follows from the three middle values. A skewed group of more than
    ``limit`` stations, such as those at default coordinates, is never processed in a single task.
    """
    level = col("pm2_5_mean")
    sites = merge_dense_sites(stations, radius_km)
    neighbour_sites = sites.withColumnRenamed("site", "near_site")
    site_pairs = find_nearby_sites(sites, radius_km).join(
        neighbour_sites.groupBy("near_site").count(), "near_site"
    )
    site_pairs = site_pairs.select(
        "site",
        "near_site",
        F.sum("count").over(Window.partitionBy("site")).alias("pooled"),
    )
    site_pairs, max_group_size = materialize_with_aggregate(
        site_pairs, coalesce(F.max("pooled"), lit(0))
    )
    neighbour_hours = (
        usable_pm2_5(history)
        .join(neighbour_sites, "station_id")
        .join(site_pairs, "near_site")
    )

    group_window = Window.partitionBy(*_SITE_HOUR_KEYS)
    group_size = col("size")
    is_own_site = col("site") == col("near_site")
    middle_exprs = (
        F.max(when(col("rank") == floor(group_size / 2) + offset, level)).over(
            group_window
        )
        for offset in (-1, 0, 1)
    )
    station_hours = (
        neighbour_hours.filter(col("pooled") <= limit)
        .withColumns(
            {
                "rank": row_number().over(group_window.orderBy(level)) - 1,
                "size": count("*").over(group_window),
            }
        )
        .withColumn("middle", array(*middle_exprs))
        .filter(is_own_site)
    )
    if max_group_size > limit:
        skewed_groups = neighbour_hours.filter(col("pooled") > limit)
        skewed_middle_values = materialize(
            middle_values(skewed_groups, _SITE_HOUR_KEYS, "pm2_5_mean", max_group_size)
        )
        station_hours = union_by_name(
            station_hours,
            skewed_groups.filter(is_own_site).join(
                skewed_middle_values, _SITE_HOUR_KEYS
            ),
        )

    def get_leave_one_out_value(index: Column | int) -> Column:
        """Return the middle value at ``index`` after excluding the current row's value."""
        return when(level > get("middle", index), get("middle", index)).otherwise(
            get("middle", index + 1)
        )

    median = (
        get_leave_one_out_value(0)
        + get_leave_one_out_value((group_size % 2).cast("int"))
    ) / 2
    return (
        station_hours.filter(group_size > 2)
        .withColumns({"neighbour_count": group_size - 1, "neighbour_median": median})
        .select(
            "station_id", "window_start", level, "neighbour_count", "neighbour_median"
        )
        .withColumn("deviation", level - col("neighbour_median"))
    )


def interpolate_pm2_5_grid(
    history: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Interpolate daily PM2.5 at every grid point near a station, weighted by inverse squared distance."""
    daily_means = (
        usable_pm2_5(history)
        .groupBy("station_id", utc_date("window_start").alias("map_date"))
        .agg(avg("pm2_5_mean").alias("level"), count("*").alias("hours"))
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
    )
    weight = 1 / greatest("km", lit(MIN_DISTANCE_KM)) ** 2
    estimate = F.sum(col("level") * weight) / F.sum(weight)
    return (
        daily_means.join(_grid_points(station_sites(stations), radius_km), "station_id")
        .groupBy("map_date", "lat_index", "lon_index")
        .agg(count("*").alias("station_count"), estimate.alias("pm2_5_estimate"))
    )


def pollution_events(
    history: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    pm2_5_threshold: float = UNHEALTHY_PM2_5,
) -> DataFrame:
    """Group polluted station hours into events: connected components over consecutive hours and neighbours.

    A station's consecutive hours are first collapsed into one node. Edges start from one representative node per
    site and hour, which avoids pairwise edges between stations that share a site.
    """
    sites = merge_dense_sites(stations, radius_km)
    polluted_hours = materialize(
        with_episode_id(
            usable_pm2_5(history.filter(col("pm2_5_mean") >= pm2_5_threshold))
        )
        .join(sites, "station_id", "left")
        .select(
            "station_id",
            "window_start",
            "pm2_5_mean",
            "site",
            struct("station_id", "episode").alias("node"),
        )
    )
    hours_with_site = polluted_hours.filter(isnotnull("site"))
    edges = (
        hours_with_site.groupBy(*_SITE_HOUR_KEYS)
        .agg(F.min("node").alias("a"))
        .join(
            find_nearby_sites(sites, radius_km).filter(col("site") <= col("near_site")),
            "site",
        )
        .select(col("near_site").alias("site"), "window_start", "a")
        .join(
            hours_with_site.select(*_SITE_HOUR_KEYS, col("node").alias("b")),
            _SITE_HOUR_KEYS,
        )
    )
    return (
        polluted_hours.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("event"))
        .agg(
            F.min("window_start").alias("first_hour"),
            F.min(struct("window_start", "station_id"))["station_id"].alias(
                "first_station_id"
            ),
            F.max("window_start").alias("last_hour"),
            count_distinct("station_id").alias("station_count"),
            count("*").alias("station_hours"),
            F.max("pm2_5_mean").alias("peak_pm2_5"),
        )
        .drop("event")
    )


def impute_from_neighbours(
    history: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Iteratively impute each station's missing or unusable hours from its neighbours.

    Each iteration fills a gap with the mean of its neighbours' values for that hour. A remaining gap had no
    neighbour with a value before, so only the values imputed in the previous iteration need to be joined, and the
    work shrinks as gaps are filled.
    """
    sites = merge_dense_sites(stations, radius_km)
    site_pairs = materialize(find_nearby_sites(sites, radius_km))
    station_hours = materialize(
        densify_hourly_levels(history, usable_mean(PM2_5)).join(sites, "station_id")
    )
    has_level = isnotnull("level")
    gaps = station_hours.filter(~has_level).drop("level")

    frontier = station_hours.filter(has_level).withColumn("stations", lit(1))
    remaining_gaps = gaps.groupBy(*_SITE_HOUR_KEYS).agg(count("*").alias("stations"))
    imputed_dfs, should_continue = [], True
    while should_continue:
        sources = frontier.withColumnsRenamed(
            {"site": "near_site", "stations": "weight"}
        )
        estimates = (
            remaining_gaps.join(site_pairs, "site")
            .join(sources, ["near_site", "window_start"], "left")
            .groupBy(*_SITE_HOUR_KEYS, "stations")
            .agg((F.sum(col("level") * col("weight")) / F.sum("weight")).alias("level"))
        )
        result, should_continue = materialize_with_aggregate(
            estimates, bool_or(has_level) & bool_or(~has_level)
        )
        frontier = result.filter(has_level)
        remaining_gaps = result.filter(~has_level).drop("level")
        imputed_dfs.append(frontier.withColumn("fill_round", lit(len(imputed_dfs) + 1)))
    filled = gaps.join(union_by_name(*imputed_dfs), _SITE_HOUR_KEYS, "left")
    return filled.select(
        "station_id", "window_start", "fill_round", col("level").alias("pm2_5_estimate")
    )


def _grid_points(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return the grid points within each station's radius and their distance ``km``, using a bounding-box search."""
    lat, lon = col("site.lat"), col("site.lon")
    max_lat_index, lon_offset, lon_point_count = (
        degrees * POINTS_PER_DEGREE for degrees in (90, 180, 360)
    )
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    contains_pole = F.abs(lat) + lat_delta >= 90
    non_polar_lon_delta = F.degrees(
        asin(least(math.sin(angular_radius) / cos(radians(lat)), lit(1.0)))
    )
    lon_delta = when(contains_pole, 180.0).otherwise(non_polar_lon_delta)

    south = greatest(floor((lat - lat_delta) * POINTS_PER_DEGREE), lit(-max_lat_index))
    north = least(ceil((lat + lat_delta) * POINTS_PER_DEGREE), lit(max_lat_index))
    west = floor((lon - lon_delta) * POINTS_PER_DEGREE)
    east = least(
        ceil((lon + lon_delta) * POINTS_PER_DEGREE), west + lon_point_count - 1
    )
    point = struct(
        *(
            (col(f"{axis}_index") / POINTS_PER_DEGREE).alias(axis)
            for axis in ("lat", "lon")
        )
    )
    return (
        sites.withColumn(
            "lat_index", explode(sequence(south.cast("int"), north.cast("int")))
        )
        .withColumn("unwrapped", explode(sequence(west.cast("int"), east.cast("int"))))
        .withColumn(
            "lon_index",
            pmod(col("unwrapped") + lon_offset, lon_point_count) - lon_offset,
        )
        .select(
            "station_id",
            "lat_index",
            "lon_index",
            distance_km(col("site"), point).alias("km"),
        )
        .filter(col("km") <= radius_km)
    )
