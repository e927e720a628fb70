"""Test named queries on small inputs against hand-computed results."""

import json
from datetime import timedelta

import pytest

from sensorlake.plans.dashboards import View
from sensorlake.plans.rollups import MetricRollups
from sensorlake.plans.spatial import neighbour_deviation
from sensorlake.queries import history, messages, metrics, spatial, streams
from tests.odd_tables import NOW, write_empty_tables
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_df,
    collect_sorted_tuples,
    write_table,
)

DAY = at().date()


@pytest.fixture
def given(tmp_path):
    """Return a function that writes the given tables to a folder, leaving all other tables empty."""

    def write_inputs(**tables):
        folder = write_empty_tables(tmp_path)
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet", name, rows)
        return folder

    return write_inputs


def hours(pm2_5_by_hour, station=1, **extra_fields):
    """Build hourly history rows with full reading counts from a mapping of hour offset to mean PM2.5."""
    base_row = {"station_id": station, "pm2_5_count": 180, **extra_fields}
    return [
        base_row | {"window_start": at(hours=hour), "pm2_5_mean": float(pm2_5)}
        for hour, pm2_5 in pm2_5_by_hour.items()
    ]


def samples(metric, values_by_second, **labels):
    """Build the samples of one metric series from a mapping of offset in seconds to value."""
    return [
        (metric, list(labels.items()), at(second), float(value))
        for second, value in values_by_second.items()
    ]


def topic(*minute_offsets):
    """Build sensor messages from (arrival time, event time) pairs, given in minutes after ``NOW``."""
    timestamps = [
        [NOW + timedelta(minutes=minute) for minute in pair] for pair in minute_offsets
    ]
    payloads = [
        json.dumps({"event_time": str(event_time), "PM2_5_ug_m3": 6})
        for _, event_time in timestamps
    ]
    return [
        (message_id, 1, timestamps[message_id][0], payload)
        for message_id, payload in enumerate(payloads)
    ]


def test_daily_aqi_requires_eighteen_hours_except_for_no2(spark, given):
    rows = hours(
        dict.fromkeys(range(9), 10) | dict.fromkeys(range(9, 18), 14.19),
        co_ppm_mean=4.49,
        co_count=180,
    )
    rows += hours(
        dict.fromkeys(range(17), 99), station=2, no2_ppm_mean=0.1009, no2_count=180
    )
    assert collect_sorted_tuples(
        history.daily_aqi(spark, given(hourly_history=rows * 2))
    ) == [
        (1, DAY, 50, None, 50, None, None, 50),
        (2, DAY, None, None, None, 100, None, 100),
    ]


def test_nowcast_weights_hours_by_age(spark, given):
    result_df = history.nowcast_pm2_5(
        spark, given(hourly_history=hours({0: 30, 1: 40, 3: 10, 6: 20}))
    )
    assert_same_rows(
        collect_sorted_tuples(result_df, "hours_used", "weight_factor", "nowcast"),
        [
            (1, None, None),
            (2, 0.75, 62.5 / 1.75),
            (3, 0.5, 23.75 / 1.375),
            (4, None, None),
        ],
    )


def test_unhealthy_episode_spans_midnight_and_ends_at_missing_hour(spark, given):
    folder = given(
        hourly_history=hours({22: 35.4, 23: 35.5, 24: 55.5, 25: 55.5, 27: 35.5})
    )
    assert collect_sorted_tuples(history.unhealthy_episodes(spark, folder)) == [
        (1, at(hours=23), at(hours=26), 3, 151, at(hours=24)),
        (1, at(hours=27), at(hours=28), 1, 101, at(hours=27)),
    ]


def test_area_rollup_aggregates_by_city_province_and_network(spark, given):
    rows = hours({0: 6, 1: 35.5, 2: 12.05}) + hours({0: 0}, station=2)
    folder = given(
        hourly_history=rows,
        stations=[{"station_id": 1, "province": "North", "city": "Aa"}],
    )
    assert collect_sorted_tuples(history.area_aqi_rollup(spark, folder)) == [
        (DAY, "city", "North", "Aa", 1, 2, 1, 63, 101),
        (DAY, "city", "unknown", "unknown", 1, 1, 0, 0, 0),
        (DAY, "network", "", "", 2, 3, 1, 42, 101),
        (DAY, "province", "North", "", 1, 2, 1, 63, 101),
        (DAY, "province", "unknown", "", 1, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("limit", [1, 100])
def test_neighbour_deviation_excludes_self_matches(spark, limit):
    pm2_5_by_station = {1: 10, 2: 20, 3: 20, 4: 40, 5: 100, 6: 999}
    stations = [
        {"station_id": n, "lat": 0.0, "lon": 1.0 if n == 6 else n % 2 / 100}
        for n in pm2_5_by_station
    ]
    rows = [
        row
        for n, pm2_5 in pm2_5_by_station.items()
        for row in hours({0: pm2_5} | ({1: pm2_5} if n > 1 else {}), n)
    ]
    result_df = neighbour_deviation(
        make_df(spark, "hourly_history", rows),
        make_df(spark, "stations", stations),
        limit=limit,
    )
    assert collect_sorted_tuples(
        result_df, "neighbour_count", "station_id", "neighbour_median"
    ) == [
        *(
            (3, station_id, median)
            for station_id, median in {2: 40, 3: 40, 4: 20, 5: 20}.items()
        ),
        *(
            (4, station_id, median)
            for station_id, median in {1: 30, 2: 30, 3: 30, 4: 20, 5: 20}.items()
        ),
    ]


def test_neighbour_medians_are_exact_for_many_colocated_stations(spark):
    stations_df = make_df(
        spark,
        "stations",
        [{"station_id": n, "lat": 0.0, "lon": 0.0} for n in range(2001)],
    )
    history_df = make_df(
        spark, "hourly_history", [row for n in range(2001) for row in hours({0: n}, n)]
    )
    medians = collect_sorted_tuples(
        neighbour_deviation(history_df, stations_df, limit=50),
        "station_id",
        "neighbour_median",
    )
    assert medians == list(enumerate([1000.5] * 1000 + [1000] + [999.5] * 1000))


def test_pollution_map_averages_two_stations_at_midpoint(spark, given):
    stations = [
        {"station_id": 1, "lat": 0.0, "lon": 0.0},
        {"station_id": 2, "lat": 0.0, "lon": 0.02},
    ]
    rows = hours(dict.fromkeys(range(18), 10)) + hours(
        dict.fromkeys(range(18), 40), station=2
    )
    expected_by_lon = {-1: (1, 10), 0: (1, 10), 1: (2, 25), 2: (1, 40), 3: (1, 40)}
    assert_same_rows(
        collect_sorted_tuples(
            spatial.pollution_map_grid(
                spark, given(hourly_history=rows, stations=stations)
            )
        ),
        [
            (DAY, lat, lon, *point)
            for lat in (-1, 0, 1)
            for lon, point in expected_by_lon.items()
        ],
    )


def test_longer_allowed_lateness_drops_fewer_messages(spark, given):
    folder = given(
        sensor_messages=topic((20, 20), (20, 0), (21, 19), (21, 14), (21, 4), (21, 20))
    )
    dropped_counts = collect_sorted_tuples(
        messages.late_message_audit(spark, folder), "allowance_minutes", "lost_count"
    )
    assert dropped_counts == [(0, 3), (1, 2), (5, 2), (15, 1), (60, 0)]


def test_late_message_is_counted_after_restart_only_if_window_is_open(spark, given):
    first_run = [(29, 29)] * 14 + [(30, 30)] * 14 + [(39, 39)]
    second_run = [(41, 29), (41, 34), (42, 42)]
    third_run = [(81, 34), (81, 39), (82, 45)]
    result_df = streams.stream_aqi_across_restarts(
        spark, given(sensor_messages=topic(*first_run, *second_run, *third_run))
    )
    assert collect_sorted_tuples(result_df) == [
        (1, NOW + timedelta(minutes=25), 1, 14, None),
        (1, NOW + timedelta(minutes=30), 2, 15, 25),
        (1, NOW + timedelta(minutes=35), 3, 2, None),
    ]


def test_outage_ends_only_on_successful_scrape(spark, given):
    rows = samples(
        "up", {0: 1, 15: 0, 30: NAN, 900: 0, 915.5: 1, 930: 0, 945: 0}
    ) + samples("up", {930: 1})
    assert collect_sorted_tuples(
        metrics.target_outages(spark, given(metric_samples=rows))
    ) == [
        ("up{}", at(15), 2, at(915.5), 900.5),
        ("up{}", at(945), 1, None, None),
    ]


def test_sum_series_distinguishes_label_sets_with_same_string_representation(
    spark, given
):
    rows = samples("m", {0: 1}, a="x,b=y") + samples("m", {1: 2}, a="x", b="y")
    rows += samples("m", {1: 2}, b="y", a="x", c="")
    assert collect_sorted_tuples(
        metrics.sum_series(spark, given(metric_samples=rows)),
        "step",
        "live_series",
        "total",
    ) == [
        (at(0), 1, 1),
        *((at(second), 2, 3) for second in range(15, 301, 15)),
    ]


def test_dashboard_filter_matches_topics_literally_and_includes_lookback_samples(
    spark, given
):
    rows = [
        row
        for metric in ("kafka_topic_partitions", "kafka_topic_partition_oldest_offset")
        for topic_name in ("a.", "ab", "")
        for row in samples(metric, {0: 5}, topic=topic_name)
    ]
    dashboard_filter = View(at(50), at(70), topics=["a.", "", "nowhere"], instances=[])
    assert collect_sorted_tuples(
        metrics.dashboard_selected_views(
            spark, given(metric_samples=rows), dashboard_filter
        ),
        "step",
        "series",
    ) == [
        (at(60), "kafka_topic_partition_oldest_offset{topic=a.}"),
        *(
            (at(60), f"kafka_topic_partitions{{{labels}}}")
            for labels in ("topic=a.", "topic=ab", "")
        ),
    ]


def test_rollups_track_counter_increase_across_periods_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    rollups = MetricRollups(spark, tmp_path)
    for values in ({0: 99}, {0: 10, 299: 14, 900: 20, 915: 2}):
        rollups.update(make_df(spark, "metric_samples", samples("sent_total", values)))
    assert collect_sorted_tuples(rollups.read(3600)) == [
        ("sent_total{}", 3600, at(), 4, 2, 20, 11.5, 2, 12)
    ]
    assert collect_sorted_tuples(rollups.read(300, at(1), at(900))) == [
        ("sent_total{}", 300, at(900), 2, 2, 20, 11, 2, 8)
    ]
