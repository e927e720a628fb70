"""Radius search for neighbouring stations.

Searches operate on sites, which are structs of ``lat`` and ``lon``. Any number of stations can share a site, such
as a default position or a test field, without being joined pairwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    floor,
    sequence,
    struct,
    when,
    xxhash64,
)

from sensorlake.functions.geo import cartesian_km, distance_km, is_valid_position
from sensorlake.operators.groups import split_skewed_groups
from sensorlake.sources.workspace import materialize

NEIGHBOUR_KM = 2.0
# Sites are merged when a block (a cubic grid cell one eighth of the radius wide) contains more than this many.
MAX_SITES_PER_BLOCK = 32

_BLOCKS_PER_RADIUS = 8
# Pad the search radius so that rounding errors cannot drop a pair.
_RADIUS_MARGIN = 1.001


def station_sites(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``site`` for stations with a valid position."""
    return stations.select("station_id", struct("lat", "lon").alias("site")).filter(
        is_valid_position(col("site"))
    )


def merge_dense_sites(
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    limit: int = MAX_SITES_PER_BLOCK,
) -> DataFrame:
    """Return ``station_sites`` with dense sites merged into representatives, preserving every station's neighbours.

    The neighbour sets of sites in one block can differ only within a thin ring around it. Sites with the same
    neighbours in that ring are equivalent, so one can represent them all.
    """
    sites = station_sites(stations)
    block_width = radius_km / _BLOCKS_PER_RADIUS
    site_blocks = (
        sites.select("site")
        .distinct()
        .withColumn("block", _grid_cell(col("site"), block_width))
    )
    dense_sites = split_skewed_groups(site_blocks, ["block"], limit).crowded
    if dense_sites is None:
        return sites

    diagonal = block_width * math.sqrt(3) * _RADIUS_MARGIN
    reference_sites = dense_sites.groupBy("block").agg(F.min("site").alias("site"))
    ring_sites = (
        _join_nearby_sites(reference_sites, sites, radius_km + diagonal)
        .filter(_site_distance_km() > radius_km - diagonal)
        .drop("site")
    )
    neighbour_hash = bit_xor(
        when(_site_distance_km() <= radius_km, xxhash64("near_site")).otherwise(0)
    )
    hashed_sites = (
        dense_sites.join(ring_sites, "block", "left")
        .groupBy("block", "site")
        .agg(neighbour_hash.alias("view"))
    )
    representatives = hashed_sites.join(
        hashed_sites.groupBy("block", "view").agg(F.min("site").alias("stand_in")),
        ["block", "view"],
    )
    mapped_sites = sites.join(representatives, "site", "left")
    return materialize(
        mapped_sites.select("station_id", coalesce("stand_in", "site").alias("site"))
    )


def find_nearby_sites(sites: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Pair each distinct ``site`` with every ``near_site`` within the radius, including itself."""
    return _join_nearby_sites(sites.select("site").distinct(), sites, radius_km)


def _join_nearby_sites(df: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Join each row to every ``near_site`` within the radius of its ``site``.

    Sites are indexed by cubic grid cells twice the radius wide. Each row probes the eight cells its radius overlaps,
    so the candidate count is a small multiple of the true neighbour count.
    """
    search_radius = radius_km * _RADIUS_MARGIN
    indexed_sites = sites.select(
        col("site").alias("near_site"),
        _grid_cell(col("site"), 2 * search_radius).alias("cube"),
    ).distinct()
    probe_df = df
    for axis, coordinate in zip("xyz", cartesian_km(col("site"))):
        first_cell, last_cell = (
            floor((coordinate + offset) / (2 * search_radius))
            for offset in (-search_radius, search_radius)
        )
        probe_df = probe_df.withColumn(axis, explode(sequence(first_cell, last_cell)))
    candidates = probe_df.withColumn("cube", array("x", "y", "z")).join(
        indexed_sites, "cube"
    )
    return candidates.filter(_site_distance_km() <= radius_km).select(
        *df.columns, "near_site"
    )


def _grid_cell(site: Column, width_km: float) -> Column:
    return array(*(floor(coordinate / width_km) for coordinate in cartesian_km(site)))


def _site_distance_km() -> Column:
    return distance_km(col("site"), col("near_site"))
