"""Sketch estimates match exact results within their stated error bounds."""

import bisect
import random
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from sensorlake.plans import sketches
from sensorlake.queries import statistics
from sensorlake.rules import MEASURE_COLUMNS, POLLUTANTS, STANDARD_RULES
from sensorlake.sources.store import StoredTable
from tests.brute_force import is_finite, is_valid
from tests.support import (
    at,
    make_df,
    group_by_key,
    read_table_records,
    collect_sorted_tuples,
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=1)


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    readings = read_table_records(folder, "raw_readings")
    values_by_key = group_by_key(
        ((r["station_id"], c), r[c])
        for r in readings
        for c in MEASURE_COLUMNS
        if is_valid(r, c)
    )
    estimates = collect_sorted_tuples(
        statistics.approx_measure_percentiles(spark, folder)
    )
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(group)) for key, group in values_by_key.items()
    )
    for station_id, measure, count, *percentiles in estimates:
        sorted_values = sorted(values_by_key[station_id, measure])
        for rank, estimate in zip(sketches.PERCENTILES.values(), percentiles):
            assert (
                bisect.bisect_left(sorted_values, estimate) <= (rank + 0.01) * count + 1
            )
            assert (
                bisect.bisect_right(sorted_values, estimate)
                >= (rank - 0.01) * count - 1
            )


def test_active_stations_per_day_and_week(spark, folder):
    daily_stations = group_by_key(
        ((pollutant.name, reading["event_time"].date()), reading["station_id"])
        for reading in read_table_records(folder, "raw_readings")
        for pollutant in POLLUTANTS
        if reading["event_time"] and is_valid(reading, pollutant.measure)
    )
    expected = []
    for (pollutant, day), station_ids in sorted(daily_stations.items()):
        weekly_stations = set().union(
            *(
                ids
                for (p, d), ids in daily_stations.items()
                if p == pollutant and 0 <= (day - d).days < 7
            )
        )
        expected.append(
            (
                pollutant,
                day,
                approx_count(len(set(station_ids))),
                approx_count(len(weekly_stations)),
            )
        )
    assert (
        collect_sorted_tuples(statistics.approx_active_stations(spark, folder))
        == expected
    )


def test_stored_sketches_merge_incrementally_without_double_counting(spark, tmp_path):
    def make_daily_readings(day, station_ids):
        rows = [
            {"station_id": station_id, "event_time": at(days=day), "co_ppm": 1.0}
            for station_id in station_ids
        ]
        return make_df(spark, "raw_readings", rows)

    sketch_table = StoredTable(spark, tmp_path)
    for readings_df in (
        make_daily_readings(0, range(30_000)),
        make_daily_readings(6, range(20_000, 40_000)),
        make_daily_readings(6, range(25_000, 40_000)),
    ):
        sketches.summarise_active_stations(sketch_table, readings_df, STANDARD_RULES)
    assert collect_sorted_tuples(sketches.active_stations(sketch_table.read())) == [
        ("co", at().date(), approx_count(30_000), approx_count(30_000)),
        ("co", at(days=6).date(), approx_count(20_000), approx_count(40_000)),
    ]


def test_series_and_label_cardinality_per_metric(spark, folder):
    label_occurrences = []
    for sample in read_table_records(folder, "metric_samples"):
        series = frozenset((name, value) for name, value in sample["labels"] if value)
        label_occurrences += [
            ((sample["metric"], name), (series, value)) for name, value in series
        ]
    expected = [
        (*key, len(rows), *(approx_count(len(set(column))) for column in zip(*rows)))
        for key, rows in sorted(group_by_key(label_occurrences).items())
    ]
    assert (
        collect_sorted_tuples(statistics.approx_series_cardinality(spark, folder))
        == expected
    )


def test_finds_frequent_invalid_values(spark, folder):
    readings = read_table_records(folder, "raw_readings")
    actual = collect_sorted_tuples(statistics.approx_frequent_bad_values(spark, folder))
    assert actual
    for column in MEASURE_COLUMNS:
        counts = Counter(
            r[column]
            for r in readings
            if is_finite(r[column]) and not is_valid(r, column)
        )
        estimates = {
            value: estimate for measure, value, estimate in actual if measure == column
        }
        one_percent = counts.total() / 100
        assert {
            value for value, count in counts.items() if count >= 2 * one_percent
        } <= estimates.keys()
        assert all(
            counts[value] >= one_percent >= abs(estimate - counts[value])
            for value, estimate in estimates.items()
        )


def test_finds_frequent_error_codes_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(1)
    values = (
        [-999.0] * 1200
        + [6553.5] * 450
        + [rng.uniform(101, 200) for _ in range(50_000)]
    )
    readings_df = make_df(
        spark, "raw_readings", [{"humidity": value} for value in values]
    ).repartition(4, rand(1))
    actual = collect_sorted_tuples(
        sketches.frequent_bad_values(readings_df, STANDARD_RULES)
    )
    assert actual == [("humidity", -999.0, pytest.approx(1200, abs=len(values) / 100))]
