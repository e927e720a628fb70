"""Brute-force reference implementations of the rules and iterative algorithms."""

import math
import statistics
from fractions import Fraction

from sensorlake.rules import PM2_5, STANDARD_RULES
from tests.support import read_table_records


def is_finite(value):
    return value is not None and math.isfinite(value)


def is_valid(reading, column):
    measure = STANDARD_RULES.measure(column)
    return (
        is_finite(reading[column])
        and measure.min_valid <= reading[column] <= measure.max_valid
    )


def is_usable(hourly_row, pollutant):
    return hourly_row[pollutant.count] >= 180 and is_finite(hourly_row[pollutant.mean])


def load_hourly_history(folder):
    """Return the hourly history rows keyed by station and hour."""
    return {
        (row["station_id"], row["window_start"]): row
        for row in read_table_records(folder, "hourly_history")
    }


def load_usable_pm2_5(folder):
    return {
        key: row["pm2_5_mean"]
        for key, row in load_hourly_history(folder).items()
        if is_usable(row, PM2_5)
    }


def sigma_clipped_stats(values):
    """Return the count, mean and standard deviation after iterative 3-sigma clipping in exact arithmetic."""
    inliers = list(map(Fraction, values))
    while True:
        mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
        outliers = {
            value for value in set(inliers) if (value - mean) ** 2 > 9 * variance
        }
        if not outliers:
            return len(inliers), float(mean), math.sqrt(variance)
        inliers = [value for value in inliers if value not in outliers]


def find_connected_components(nodes, edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def find_neighbours(stations):
    """Map each station with valid coordinates to the other stations within two kilometres."""
    points = {}
    for station in stations:
        lat, lon = station["lat"], station["lon"]
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            lat, lon = math.radians(lat), math.radians(lon)
            point = (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
            points[station["station_id"]] = point
    max_chord_length = 2 * math.sin(1 / 6371)
    return {
        a: [
            b
            for b in points
            if a != b and math.dist(points[a], points[b]) <= max_chord_length
        ]
        for a in points
    }
