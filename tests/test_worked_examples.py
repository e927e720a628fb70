"""Test the AQI, validation report and metric snapshot rules on examples small enough to check by hand."""

import random

import pytest

from sensorlake.plans import quality, snapshot
from sensorlake.plans.indices import corrected_window_indices, window_indices
from sensorlake.rules import (
    INDEX_COLUMNS,
    POLLUTANTS,
    STANDARD_RULES,
    Band,
    Period,
    Rules,
)
from tests.support import NAN, assert_same_rows, at, make_df, collect_sorted_tuples

SMOG_READING = {
    "pm2_5_ug_m3": 12.05,
    "pm10_ug_m3": 100.0,
    "co_ppm": 10.0,
    "no2_ppm": 0.1,
    "o3_ppb": 250.0,
}


def readings(spark, rows):
    defaults = {"station_id": 1, "event_time": at()}
    return make_df(
        spark,
        "raw_readings",
        [
            {"reading_id": reading_id, **defaults, **row}
            for reading_id, row in enumerate(rows)
        ],
    )


def test_corrected_aqi_includes_pollutants_missing_from_uncorrected_aqi(spark):
    readings_df = readings(spark, [SMOG_READING] * 15)
    (uncorrected,) = collect_sorted_tuples(
        window_indices(readings_df, STANDARD_RULES), *INDEX_COLUMNS
    )
    assert uncorrected == pytest.approx(
        (None, 73.2727, 109.4483, 0.0943, None, 109.4483), abs=1e-4
    )
    corrected = collect_sorted_tuples(
        corrected_window_indices(readings_df, STANDARD_RULES),
        *INDEX_COLUMNS,
        "category"
    )
    assert corrected == [(50, 73, 109, 100, 301, 301, "Hazardous")]


@pytest.mark.parametrize("pollutant", POLLUTANTS, ids=lambda pollutant: pollutant.name)
def test_constant_readings_at_breakpoint_yield_breakpoint_aqi(spark, pollutant):
    breakpoints = [
        pair
        for band in STANDARD_RULES.bands[pollutant.name]
        for pair in (band[0::2], band[1::2])
    ]
    values_by_aqi = {
        aqi: round(float(concentration) * pollutant.mean_divisor, 6)
        for concentration, aqi in breakpoints
    }
    max_valid = STANDARD_RULES.measure(pollutant.measure).max_valid
    valid_values = {
        aqi: value for aqi, value in values_by_aqi.items() if value <= max_valid
    }
    readings_df = readings(
        spark,
        [
            {"station_id": aqi, pollutant.measure: value}
            for aqi, value in valid_values.items()
        ]
        * 20,
    )
    assert collect_sorted_tuples(
        window_indices(readings_df, STANDARD_RULES), "station_id", "aqi_max"
    ) == [(aqi, aqi) for aqi in valid_values]


def test_aqi_at_breakpoint_is_independent_of_reading_order(spark):
    values = [
        round(35.5 + sign * tenths / 10, 1)
        for sign in (1, -1)
        for tenths in range(1, 30, 3)
    ]
    permutations = {
        station_id: random.Random(station_id).sample(values, 20)
        for station_id in range(200)
    }
    rows = [
        {"station_id": station_id, "pm2_5_ug_m3": value}
        for station_id, permutation in permutations.items()
        for value in permutation
    ]
    assert (
        collect_sorted_tuples(
            window_indices(readings(spark, rows), STANDARD_RULES), "aqi_max"
        )
        == [(101,)] * 200
    )


def test_mean_requires_one_valid_value_and_aqi_requires_fifteen(spark):
    values_by_time = {
        at(): [6.0] * 14 + [NAN, 501.0],
        at(599): [6.0] * 15,
        at(600): [None],
        None: [6.0],
    }
    rows = [
        {"event_time": time, "pm2_5_ug_m3": value}
        for time, values in values_by_time.items()
        for value in values
    ]
    windows_df = window_indices(readings(spark, rows), STANDARD_RULES)
    assert collect_sorted_tuples(
        windows_df, "window_start", "pm2_5_count", "pm2_5_mean", "aqi_max"
    ) == [
        (at(), 14, 6, None),
        (at(300), 15, 6, 25),
        (at(600), 0, None, None),
    ]


def test_window_indices_accept_custom_bands_period_and_keys(spark):
    rules = Rules(
        STANDARD_RULES.measures,
        {**STANDARD_RULES.bands, "pm2_5": (Band(0, 10, 0, 100),)},
    )
    rows = [
        {"pm2_5_ug_m3": 2.0},
        {"station_id": 2, "event_time": at(599), "pm2_5_ug_m3": 4.0},
    ]
    windows_df = window_indices(
        readings(spark, rows), rules, Period(600, expected=4, completeness=0.5), keys=()
    )
    assert collect_sorted_tuples(
        windows_df, "window_start", "window_end", "aqi_max"
    ) == [(at(), at(600), 30)]


def test_validation_report_also_counts_nan_as_out_of_range(spark):
    readings_df = readings(
        spark, [{"humidity": value} for value in (0.0, 100.0, -0.5, 100.5, NAN, None)]
    )
    summary_df = quality.violation_summary(
        quality.validation_counts(readings_df, STANDARD_RULES)
    ).filter("measure = 'humidity'")
    assert collect_sorted_tuples(
        summary_df, "total_invalid", "invalid_cells", "issues"
    ) == [(5, 4, "1 missing, 1 NaN, 3 out of range")]


def test_snapshot_uses_only_latest_reading_within_five_minutes(spark):
    rows = [
        {"station_id": 1, "humidity": NAN},
        {"station_id": 2, "humidity": 50.0, "event_time": at(-1)},
        {"station_id": 3, "humidity": 50.0},
        {"station_id": 3, "humidity": None},
        {"station_id": 4, "humidity": 0.0},
    ]
    archive_df = readings(spark, rows)
    snapshot_df = snapshot.metric_snapshot(archive_df, STANDARD_RULES, at(300))
    humidity_rows = collect_sorted_tuples(
        snapshot_df.filter("metric = 'humidity_raw_percent'"),
        "station_id",
        "metric_value",
        "available",
    )
    assert_same_rows(humidity_rows, [(1, NAN, 1), (2, 0, 0), (3, 0, 0), (4, 0, 1)])
