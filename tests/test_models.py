"""Models score the expected rows, beat a naive baseline on held-out data, and have no target leakage."""

import statistics
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sensorlake.functions.times import as_utc, utc_date
from sensorlake.models import apportionment, corrections, forecasts
from sensorlake.queries import models
from sensorlake.rules import O3, PM2_5, POLLUTANTS
from sensorlake.sources.catalog import Catalog
from tests.brute_force import (
    is_finite,
    load_hourly_history,
    is_usable,
    load_usable_pm2_5,
)
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    group_by_key,
    read_table_records,
    collect_sorted_tuples,
)

CUTOFF = datetime(2025, 2, 23)
HOUR = timedelta(hours=1)


@pytest.fixture
def is_realistic(folder, sample_folder):
    """Return whether the sample dataset is in use. The "odd" tables are random, so they have no signal to learn."""
    return folder == sample_folder


@pytest.fixture(scope="module")
def history(spark, sample_folder):
    return Catalog(spark, sample_folder).table("hourly_history")


def mean_absolute_error(pairs):
    return statistics.fmean(abs(a - b) for a, b in pairs)


def assert_predictions(rows, expected):
    """Assert that the rows match ``expected``, with a finite, non-negative prediction as an extra last column."""
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(is_finite(row[-1]) and row[-1] >= 0 for row in rows)


def triple_column_where(df, column, condition):
    return df.withColumn(
        column, when(condition, col(column) * 3).otherwise(col(column))
    )


def test_forecast_beats_persistence_baseline(spark, folder, is_realistic):
    levels = load_usable_pm2_5(folder)
    rows = collect_sorted_tuples(models.forecast_next_hour_pm2_5(spark, folder))
    forecast_keys = [
        (s, hour) for s, hour in levels if hour >= CUTOFF and (s, hour - HOUR) in levels
    ]
    assert_predictions(
        rows,
        [
            (s, hour, levels[s, hour], levels[s, hour - HOUR])
            for s, hour in forecast_keys
        ],
    )
    if is_realistic:
        *_, actual, last_known, forecast = zip(*rows)
        assert mean_absolute_error(zip(actual, forecast)) <= 0.95 * mean_absolute_error(
            zip(actual, last_known)
        )


def test_unhealthy_hours_get_higher_probabilities(spark, folder, is_realistic):
    levels = load_usable_pm2_5(folder)
    rows = collect_sorted_tuples(models.predict_unhealthy_hours(spark, folder))
    forecast_keys = [
        (s, hour, hour + 6 * HOUR)
        for s, hour in levels
        if hour >= CUTOFF and (s, hour + 6 * HOUR) in levels
    ]
    assert_predictions(
        rows,
        [
            (s, hour, target, levels[s, target] >= 35.5)
            for s, hour, target in forecast_keys
        ],
    )
    *_, unhealthy, probability = map(pd.Series, zip(*rows))
    assert probability.max() <= 1
    if is_realistic:
        roc_auc = (probability.rank()[unhealthy].mean() - (unhealthy.sum() + 1) / 2) / (
            ~unhealthy
        ).sum()
        assert roc_auc >= 0.75


@pytest.mark.parametrize(
    ("model", "column", "first_unseen"),
    [
        (forecasts.next_hour_forecasts, "forecast", 0 * HOUR),
        (forecasts.unhealthy_probabilities, "probability", HOUR),
    ],
)
def test_predictions_do_not_leak_future_data(history, model, column, first_unseen):
    perturbed_df = triple_column_where(
        history, "pm2_5_mean", col("window_start") >= as_utc(CUTOFF + first_unseen)
    )
    before, after = (
        collect_sorted_tuples(
            model(df, CUTOFF).where(col("window_start") == as_utc(CUTOFF)),
            "station_id",
            column,
        )
        for df in (history, perturbed_df)
    )
    assert before
    assert_same_rows(after, before)


def test_calibration_removes_most_of_the_error(spark, folder, is_realistic):
    monitor_rows = read_table_records(folder, "monitor_hours")
    labels = {
        (row["station_id"], row["window_start"]): row["monitor_pm2_5"]
        for row in monitor_rows
    }
    expected = []
    for key, hour in load_hourly_history(folder).items():
        if (
            is_usable(hour, PM2_5)
            and is_finite(hour["humidity_mean"])
            and is_finite(hour["temp_mean"])
        ):
            has_label = is_finite(labels.get(key)) and labels[key] >= 0
            label_and_split = (
                (labels[key], "train" if key[1].day % 3 else "test")
                if has_label
                else (None, "unlabelled")
            )
            expected.append((*key, hour["pm2_5_mean"], *label_and_split))
    rows = collect_sorted_tuples(models.calibrate_pm2_5(spark, folder))
    assert_predictions(rows, expected)
    if is_realistic:
        *_, uncalibrated, reference, _, calibrated = zip(
            *(row for row in rows if row[4] == "test")
        )
        assert mean_absolute_error(
            zip(reference, calibrated)
        ) <= 0.4 * mean_absolute_error(zip(reference, uncalibrated))


def test_calibration_ignores_held_out_labels(spark, sample_folder, history):
    labels = Catalog(spark, sample_folder).table("monitor_hours")
    perturbed_df = triple_column_where(
        labels, "monitor_pm2_5", F.day(utc_date("window_start")) % 3 == 0
    )
    assert_same_rows(
        *(
            collect_sorted_tuples(
                corrections.calibrate_pm2_5(history, df), "calibrated"
            )
            for df in (labels, perturbed_df)
        )
    )


def test_ozone_estimates_beat_mean_baseline(spark, folder, is_realistic):
    expected = []
    for key, hour in load_hourly_history(folder).items():
        if all(
            is_finite(hour[name])
            for name in ("no2_ppm_mean", "temp_mean", "humidity_mean")
        ):
            split = "train" if key[1] < CUTOFF else "test"
            expected.append(
                (*key, hour[O3.mean], split)
                if is_usable(hour, O3)
                else (*key, None, "missing")
            )
    rows = collect_sorted_tuples(models.estimate_missing_ozone(spark, folder))
    assert_predictions(rows, expected)
    if is_realistic:
        splits = group_by_key(
            (split, (measured, estimate)) for *_, measured, split, estimate in rows
        )
        train_mean = statistics.fmean(measured for measured, _ in splits["train"])
        assert mean_absolute_error(splits["test"]) <= 0.7 * mean_absolute_error(
            (measured, train_mean) for measured, _ in splits["test"]
        )


def test_ozone_estimates_ignore_held_out_labels(history):
    perturbed_df = triple_column_where(
        history, O3.mean, col("window_start") >= as_utc(CUTOFF)
    )
    assert_same_rows(
        *(
            collect_sorted_tuples(corrections.estimate_ozone(df, CUTOFF), "o3_estimate")
            for df in (history, perturbed_df)
        )
    )


def test_daily_profiles_are_assigned_to_nearest_centroid(spark, folder, is_realistic):
    days = group_by_key(
        ((station, hour.date()), level)
        for (station, hour), level in sorted(load_usable_pm2_5(folder).items())
    )
    full_day_profiles = {
        day: hours / np.mean(hours)
        for day, hours in days.items()
        if len(hours) == 24 and sum(hours) > 0
    }
    rows = collect_sorted_tuples(models.cluster_daily_profiles(spark, folder))
    assert [row[:2] for row in rows] == list(full_day_profiles)

    profiles = np.array(list(full_day_profiles.values()))
    clusters = np.array([row[2] for row in rows])
    distances = {
        c: ((profiles - profiles[clusters == c].mean(axis=0)) ** 2).sum(axis=1)
        for c in set(clusters)
    }
    assigned_distances = np.array(
        [distances[cluster][i] for i, cluster in enumerate(clusters)]
    )
    assert distances.keys() <= {0, 1, 2, 3}
    assert [row[3] for row in rows] == pytest.approx(assigned_distances)
    if is_realistic:
        assert (
            np.mean(assigned_distances <= np.min(list(distances.values()), axis=0))
            >= 0.95
        )
        assert (
            assigned_distances.sum()
            <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_hourly_source_shares_sum_to_one(spark, folder):
    rows = collect_sorted_tuples(models.apportion_pollution_sources(spark, folder))
    hours = load_hourly_history(folder)
    complete_keys = {
        key
        for key, hour in hours.items()
        if all(is_usable(hour, p) and hour[p.mean] >= 0 for p in POLLUTANTS)
    }
    shares = group_by_key((row[:2], row[3]) for row in rows)
    assert shares.keys() == {
        key for key in complete_keys if any(hours[key][p.mean] for p in POLLUTANTS)
    }
    assert [sum(hour_shares) for hour_shares in shares.values()] == pytest.approx(
        [1] * len(shares)
    )
    assert min(value for row in rows for value in row[3:]) >= 0


def test_synthetic_sources_are_recovered_on_held_out_hours(spark):
    # Synthetic signatures for traffic, smoke, dust and photochemistry, in the units of the five pollutant means.
    signatures = np.array(
        [
            [4, 6, 0.9, 0.05, 0],
            [40, 42, 0.7, 0, 0],
            [3, 80, 0, 0, 0],
            [1, 1, 0, 0, 0.06],
        ]
    )
    rng = np.random.default_rng(1)
    strengths = rng.exponential(size=(1200, 4)) * (rng.random((1200, 4)) < 0.5) + 0.001
    rows = [
        {"station_id": i % 2, "window_start": at(hours=i)}
        | dict(zip((p.mean for p in POLLUTANTS), means))
        for i, means in enumerate(strengths @ signatures)
    ]
    model = apportionment.fit_sources(make_df(spark, "hourly_history", rows[::2]))
    apportioned_df = apportionment.apportion_hours(
        make_df(spark, "hourly_history", rows[1::2]), model
    )
    contributions = group_by_key(
        (source, pm10)
        for source, _, pm10 in collect_sorted_tuples(
            apportioned_df, "source", "window_start", "pm10_part"
        )
    )
    for i, source in enumerate(apportionment.INITIAL_SIGNATURES):
        assert np.corrcoef(contributions[source], strengths[1::2, i])[0, 1] > 0.98
