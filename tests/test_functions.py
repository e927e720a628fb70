"""Edge-case tests for scalar column expressions."""

from datetime import datetime
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import array, concat_ws, lit, struct

from sensorlake.functions import aqi, times, values
from sensorlake.functions.geo import distance_km
from sensorlake.functions.labels import label_matches, series_name
from sensorlake.rules import (
    MEASURE_COLUMNS,
    NO2,
    O3,
    PM2_5,
    PM10,
    POLLUTANTS,
    STANDARD_RULES,
    Period,
    Rules,
)
from sensorlake.session import temporary_settings
from sensorlake.sources.catalog import Catalog
from tests.support import (
    INF,
    NAN,
    at,
    evaluate_expression,
    make_df,
    collect_sorted_tuples,
)

BANDS = STANDARD_RULES.bands


def make_corrected_index_fn(pollutant):
    return lambda mean: aqi.corrected_aqi(
        aqi.truncate_to_band_units(mean, pollutant), pollutant, BANDS[pollutant.name]
    )


def assert_expression_results(spark, data_type, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, data_type, expected, expression)))
        == expected
    )


def test_standard_rules_match_rule_tables(spark, sample_folder):
    assert Catalog(spark, sample_folder).read_rules() == STANDARD_RULES


def test_incomplete_rules_are_rejected():
    with pytest.raises(ValueError, match=MEASURE_COLUMNS[0]):
        Rules(STANDARD_RULES.measures[1:], BANDS)
    with pytest.raises(ValueError, match="no bands"):
        Rules(STANDARD_RULES.measures, {**BANDS, "o3": ()})


def test_min_count_is_rounded_down():
    assert [Period(300, expected).min_count for expected in (20, 21, 240)] == [
        15,
        15,
        180,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_only_complete_valid_timestamps_are_parsed(spark, zone):
    invalid = [
        "",
        "2025",
        "2025-03-01",
        "12:30:00",
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        None,
    ]
    invalid += [
        " 2025-03-01 00:00:00",
        "2025-03-01 00:00:00\n",
        "2025-03-01 00:00:00.1234567",
        "2025-3-1 00:00:00",
    ]
    valid = {
        "2025-03-01 00:00:00": at(),
        "2025-03-01T00:00:01.5Z": at(1.5),
        "2025-03-01T05:30:00+05:30": at(),
        "2025-02-28 23:00:00.000001-01:00": at(0.000001),
        "2025-03-09 02:30:00": at(days=8, hours=2, minutes=30),
    }
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark, "STRING", times.parse_event_time, valid | dict.fromkeys(invalid)
        )


def test_timestamp_rounding_matches_pandas(spark):
    timestamps = [
        at(seconds + fraction)
        for seconds in (-2, -1, 0, 1)
        for fraction in (0, 0.499999, 0.5, 0.500001)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 58, 500_000))
    assert evaluate_expression(
        spark, "TIMESTAMP", timestamps, times.round_event_time
    ) == list(pd.to_datetime(timestamps).round("1s"))


def test_date_parts_use_utc_before_and_after_epoch(spark):
    def format_date_parts(timestamp):
        formatted = [
            times.format_event_time(timestamp),
            times.format_event_time(times.period_start(timestamp, 300)),
        ]
        return concat_ws(
            " | ",
            *formatted,
            times.utc_date(timestamp),
            times.utc_hour(timestamp),
            times.is_weekend(timestamp),
        )

    expected = {
        at(
            299.999999
        ): "2025-03-01 00:04:59 | 2025-03-01 00:00:00 | 2025-03-01 | 0 | true",
        at(-0.5): "2025-02-28 23:59:59 | 2025-02-28 23:55:00 | 2025-02-28 | 23 | false",
        datetime(
            1969, 12, 31, 23, 59, 59, 1
        ): "1969-12-31 23:59:59 | 1969-12-31 23:55:00 | 1969-12-31 | 23 | false",
    }
    assert_expression_results(spark, "TIMESTAMP", format_date_parts, expected)


def test_only_decimal_numbers_are_parsed(spark):
    invalid = dict.fromkeys(
        ["", " 1", "+1", "1.", ".5", "1f", "0x1", "NaN", "inf", "1\n", "١", None]
    )
    assert_expression_results(
        spark,
        "STRING",
        values.parse_decimal,
        {"007": 7.0, "-1.5E+1": -15.0, "1e999": INF} | invalid,
    )


def test_valid_range_bounds_are_inclusive(spark):
    statuses = {
        0.0: None,
        100.0: None,
        -0.01: "OUT_OF_RANGE",
        INF: "OUT_OF_RANGE",
        NAN: "NaN",
        None: "NULL",
    }
    humidity = STANDARD_RULES.measure("humidity")
    df = make_df(spark, "humidity DOUBLE, expected STRING", list(statuses.items()))
    validated_df = df.withColumns(
        {
            "status": values.rejection_status(humidity),
            "kept": values.valid_value(humidity),
        }
    )
    for value, expected, status, valid_value in collect_sorted_tuples(validated_df):
        assert (status, valid_value) == (expected, None if expected else value)


def test_interpolated_aqi_is_null_between_and_outside_bands(spark):
    in_band = {0.0: 0.0, 6.0: 25.0, 12.0: 50.0, 12.1: 51.0, 35.5: 101.0, 500.4: 500.0}
    out_of_band = dict.fromkeys([-0.1, 12.05, 500.41, INF, -INF, NAN, None])
    assert_expression_results(
        spark,
        "DOUBLE",
        lambda mean: aqi.interpolate_aqi(mean, BANDS["pm2_5"][::-1]),
        in_band | out_of_band,
    )


def test_corrected_aqi_is_defined_between_and_above_bands(spark):
    assert_expression_results(
        spark,
        "DOUBLE",
        make_corrected_index_fn(PM2_5),
        {12.05: 50, 1e300: 500, -0.01: None, NAN: None, INF: None},
    )
    assert_expression_results(
        spark,
        "DOUBLE",
        make_corrected_index_fn(PM10),
        {54.9: 50, 604.9: 500, 1000.0: 500},
    )
    assert_expression_results(
        spark, "DOUBLE", make_corrected_index_fn(NO2), {0.053: 50, 0.101: 101}
    )
    assert_expression_results(
        spark, "DOUBLE", make_corrected_index_fn(O3), {0.2009: 300, 0.201: 301}
    )


@pytest.mark.parametrize("pollutant", POLLUTANTS, ids=lambda pollutant: pollutant.name)
def test_corrected_aqi_matches_exact_arithmetic_at_every_step(spark, pollutant):
    scale, expected = 10**pollutant.decimals, {}
    for band in BANDS[pollutant.name]:
        low = round(band.c_low * scale)
        high = round(band.c_high * scale)
        for units in range(low, high + 1):
            exact_aqi = (
                Fraction((band.i_high - band.i_low) * (units - low), high - low)
                + band.i_low
            )
            expected[units / (scale * pollutant.band_factor)] = int(
                exact_aqi + Fraction(1, 2)
            )
    assert_expression_results(
        spark, "DOUBLE", make_corrected_index_fn(pollutant), expected
    )


def test_aqi_categories_and_colours(spark):
    def build_labels(aqi_col):
        return array(
            aqi.health_category(aqi_col),
            aqi.dashboard_category(aqi_col),
            aqi.index_colour(aqi_col),
        )

    expected = {
        -1.0: ["Good", None, "green"],
        50.0: ["Good", "Good", "green"],
        50.5: ["Moderate", None, "green"],
        51.0: ["Moderate", "Moderate", "yellow"],
        300.4: ["Very Unhealthy", None, "purple"],
        501.0: ["Hazardous", None, "black"],
        None: [None, None, None],
    }
    assert_expression_results(spark, "DOUBLE", build_labels, expected)


def test_series_ignore_label_order_and_empty_labels(spark):
    label_sets = [
        [("b", "2"), ("a", "1")],
        [("a", "1"), ("c", ""), ("b", "2"), ("d", None)],
        [],
        [("a", "12")],
    ]
    samples_df = make_df(
        spark,
        "metric_samples",
        [{"metric": "up", "labels": entries} for entries in label_sets],
    )
    series_df = samples_df.select(
        series_name(), label_matches("a", "1|3"), label_matches("c", ".*")
    )
    assert collect_sorted_tuples(series_df) == [("up{a=1,b=2}", True, True)] * 2 + [
        ("up{a=12}", False, True),
        ("up{}", False, True),
    ]


def test_distance_handles_antimeridian_crossing(spark):
    origin = struct(lit(0.0).alias("lat"), lit(179.5).alias("lon"))
    points = [
        {"lat": 0.0, "lon": -179.5},
        {"lat": 90.0, "lon": 0.0},
        {"lat": 0.0, "lon": -0.5},
    ]
    distances = evaluate_expression(
        spark,
        "STRUCT<lat: DOUBLE, lon: DOUBLE>",
        points,
        lambda point: distance_km(origin, point),
    )
    assert distances == pytest.approx([111.195, 10_007.543, 20_015.087], abs=0.001)
