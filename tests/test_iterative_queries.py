"""Check exact queries that cannot be expressed in SQL against plain Python reference implementations."""

import itertools
import statistics
from datetime import timedelta

import numpy as np

from sensorlake.queries.spatial import (
    fill_hours_from_neighbours,
    pollution_event_clusters,
)
from sensorlake.queries.statistics import clipped_baselines, unusual_pollutant_mixes
from sensorlake.rules import POLLUTANTS
from tests.brute_force import (
    sigma_clipped_stats,
    find_connected_components,
    load_hourly_history,
    find_neighbours,
    is_usable,
    load_usable_pm2_5,
    is_valid,
)
from tests.support import (
    assert_same_rows,
    at,
    group_by_key,
    read_table_records,
    collect_sorted_tuples,
    write_table,
)

HOUR = timedelta(hours=1)


def test_events_are_connected_components_of_polluted_hours(spark, folder):
    neighbours = find_neighbours(read_table_records(folder, "stations"))
    polluted = {
        key: level for key, level in load_usable_pm2_5(folder).items() if level >= 35.5
    }
    edges = [
        ((station, hour), adjacent)
        for station, hour in polluted
        for adjacent in [
            (station, hour + HOUR),
            *((neighbour, hour) for neighbour in neighbours.get(station, [])),
        ]
        if adjacent in polluted
    ]
    expected = []
    for event in find_connected_components(polluted, edges):
        stations, hours = zip(*event)
        peak = max(polluted[node] for node in event)
        expected.append(
            (
                *min(zip(hours, stations)),
                max(hours),
                len(set(stations)),
                len(event),
                peak,
            )
        )
    assert max(row[3] for row in expected) > 2
    assert_same_rows(
        collect_sorted_tuples(pollution_event_clusters(spark, folder)), expected
    )


def test_missing_hours_are_imputed_iteratively_from_neighbours(spark, folder):
    neighbours, known_levels = find_neighbours(
        read_table_records(folder, "stations")
    ), load_usable_pm2_5(folder)
    gaps = {}
    for station, hours in group_by_key(load_hourly_history(folder)).items():
        hour_range = (
            min(hours) + i * HOUR for i in range((max(hours) - min(hours)) // HOUR + 1)
        )
        gaps |= {
            (station, hour): (None, None)
            for hour in hour_range
            if station in neighbours and (station, hour) not in known_levels
        }
    for fill_round in itertools.count(1):
        neighbour_levels = group_by_key(
            ((station, hour), known_levels[neighbour, hour])
            for station, hour in gaps.keys() - known_levels.keys()
            for neighbour in neighbours[station]
            if (neighbour, hour) in known_levels
        )
        if not neighbour_levels:
            break
        known_levels |= {
            gap: statistics.fmean(levels) for gap, levels in neighbour_levels.items()
        }
        gaps |= {gap: (fill_round, known_levels[gap]) for gap in neighbour_levels}
    assert fill_round > 2
    expected = [(*gap, *imputation) for gap, imputation in gaps.items()]
    assert_same_rows(
        collect_sorted_tuples(fill_hours_from_neighbours(spark, folder)), expected
    )


def test_baselines_are_sigma_clipped_means(spark, folder):
    values = group_by_key(
        ((reading["station_id"], pollutant.measure), reading[pollutant.measure])
        for reading in read_table_records(folder, "raw_readings")
        for pollutant in POLLUTANTS
        if is_valid(reading, pollutant.measure)
    )
    expected = [
        (*key, len(group), *sigma_clipped_stats(group)) for key, group in values.items()
    ]
    assert_same_rows(collect_sorted_tuples(clipped_baselines(spark, folder)), expected)


def test_mixes_are_scored_by_mahalanobis_distance(spark, folder):
    complete_hours = (
        hour
        for hour in load_hourly_history(folder).values()
        if all(is_usable(hour, p) for p in POLLUTANTS)
    )
    expected = []
    for station, hours in group_by_key(
        (hour["station_id"], hour) for hour in complete_hours
    ).items():
        means = np.array(
            [[hour[pollutant.mean] for pollutant in POLLUTANTS] for hour in hours]
        )
        if (
            len(hours) >= 48
            and np.ptp(means, axis=0).all()
            and np.linalg.det(np.corrcoef(means.T)) >= 1e-6
        ):
            centred = means - means.mean(axis=0)
            scores = (
                (centred @ np.linalg.inv(np.cov(means.T)) * centred)
                .sum(axis=1)
                .tolist()
            )
            expected += [
                (station, hour["window_start"], score, score > 20.5)
                for hour, score in zip(hours, scores)
            ]
    assert expected
    assert_same_rows(
        collect_sorted_tuples(unusual_pollutant_mixes(spark, folder)), expected
    )


def test_excludes_stations_with_too_few_hours_or_singular_covariance(spark, tmp_path):
    independent = np.random.default_rng(1).random((48, 5))
    too_short = independent[:47]
    constant = independent * [1, 1, 1, 1, 0] + 0.1
    collinear = independent[:, [0, 1, 2, 3, 0]]
    rows = [
        {"station_id": station, "window_start": at(hours=i)}
        | {p.mean: mean for p, mean in zip(POLLUTANTS, means)}
        | {p.count: 180 for p in POLLUTANTS}
        for station, hours in enumerate([independent, too_short, constant, collinear])
        for i, means in enumerate(hours)
    ]
    write_table(tmp_path / "hourly_history.parquet", "hourly_history", rows)
    assert (
        collect_sorted_tuples(
            unusual_pollutant_mixes(spark, str(tmp_path)), "station_id"
        )
        == [(0,)] * 48
    )
