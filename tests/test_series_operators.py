"""Time series operators match reference implementations regardless of bucket or batch size."""

import itertools
import random
from datetime import timedelta

import pandas as pd
import pytest

from sensorlake.operators.asof import asof_join_nearest
from sensorlake.operators.buckets import with_suffix_min, with_previous_row
from sensorlake.operators.grid import (
    Grid,
    counter_increase,
    counter_rate,
    sample_on_grid,
)
from sensorlake.operators.runs import find_runs
from sensorlake.session import temporary_settings
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    group_by_key,
    collect_sorted_tuples,
)

SERIES_SCHEMA = "key STRING, time TIMESTAMP, id BIGINT, value DOUBLE"


def random_series(seed, num_rows, max_offset_seconds, unique=False):
    """Generate rows for two skewed keys, sorted by key and time. Timestamps can repeat per key unless ``unique``."""
    rng = random.Random(seed)
    key_times = [
        (rng.choice("aaab"), at(rng.randrange(-max_offset_seconds, max_offset_seconds)))
        for _ in range(num_rows)
    ]
    key_times = sorted(set(key_times) if unique else key_times)
    return [
        (key, time, row_id, rng.choice((1.0, 1.0, 1.0, 2.0, None)))
        for row_id, (key, time) in enumerate(key_times)
    ]


@pytest.mark.parametrize(
    ("keys", "bucket_seconds"), [(["key"], 7), (["key"], 3600), ([], 60)]
)
def test_asof_join_nearest_matches_pandas(spark, keys, bucket_seconds):
    left, right = random_series(1, 400, 600), random_series(2, 150, 600) * 2
    right = [
        (key, time, row_id, value) for row_id, (key, time, _, value) in enumerate(right)
    ]
    joined_df = asof_join_nearest(
        make_df(spark, SERIES_SCHEMA, left),
        make_df(spark, SERIES_SCHEMA, right),
        "time",
        10,
        keys,
        ["id"],
        bucket_seconds,
    )

    columns = ["key", "time", "id", "value"]
    pandas_dfs = (
        pd.DataFrame(rows, columns=columns).sort_values(["time", "id"])
        for rows in (left, right)
    )
    expected = pd.merge_asof(
        *pandas_dfs,
        on="time",
        by=keys or None,
        direction="nearest",
        tolerance=pd.Timedelta("10s"),
    )
    expected = (
        expected[["id_x", "id_y", "value_y"]]
        .fillna(-1)
        .itertuples(index=False, name=None)
    )
    matches_df = joined_df.select("id", "nearest.id", "nearest.value").toDF(
        "id_x", "id_y", "value_y"
    )
    assert_same_rows(collect_sorted_tuples(matches_df.fillna(-1)), expected)


def test_asof_join_nearest_keeps_left_rows_with_null_timestamp(spark):
    left_df = make_df(
        spark, SERIES_SCHEMA, [("a", None, 1, None), ("a", at(), 2, None)]
    )
    right_df = make_df(
        spark,
        SERIES_SCHEMA,
        [("a", None, 3, 1.0), ("a", at(10), 4, None), ("a", at(-10.000001), 5, 1.0)],
    )
    joined_df = asof_join_nearest(left_df, right_df, "time", 10, ["key"], ["id"])
    assert collect_sorted_tuples(joined_df, "id", "nearest") == [
        (1, None),
        (2, {"time": at(10), "id": 4, "value": None}),
    ]


def test_with_previous_row_crosses_bucket_boundaries(spark):
    rows = random_series(3, 200, 2000, unique=True)
    expected = []
    for key, series in group_by_key(
        (key, {"time": time, "value": value}) for key, time, _, value in rows
    ).items():
        expected += [
            (key, *row.values(), prev_row)
            for prev_row, row in zip([None, *series], series)
        ]
    assert (
        collect_sorted_tuples(
            with_previous_row(
                make_df(spark, SERIES_SCHEMA, rows),
                ["key"],
                "time",
                ["value"],
                bucket_seconds=60,
            )
        )
        == expected
    )


def test_with_suffix_min_crosses_bucket_boundaries(spark):
    rng = random.Random(4)
    rows = [
        (key, time, row_id, value and row_id + rng.random() * 30)
        for key, time, row_id, value in random_series(4, 200, 300)
    ]
    expected = [
        (
            row_id,
            min(
                (v for k, t, _, v in rows if k == key and t >= time and v), default=None
            ),
        )
        for key, time, row_id, _ in rows
    ]
    result_df = with_suffix_min(
        make_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        "time",
        "value",
        "least",
        bucket_seconds=20,
    )
    assert collect_sorted_tuples(result_df, "id", "least") == expected


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_find_runs_merges_runs_across_arrow_batches(spark, batch_rows):
    rows = random_series(5, 400, 30)
    expected = []
    for (key, value), run in itertools.groupby(
        (row for row in rows if row[3]), key=lambda row: (row[0], row[3])
    ):
        ids = [row[2] for row in run]
        if len(ids) >= 4:
            expected.append((key, value, ids[0], ids[-1], len(ids)))

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(40 * batch_rows)}
    ):
        runs_df = find_runs(
            make_df(spark, SERIES_SCHEMA, rows[::-1]),
            ["key"],
            ["time", "id"],
            ["value"],
            min_length=4,
        )
        actual = collect_sorted_tuples(
            runs_df.select(
                "key", "value", runs_df.opening.id, runs_df.closing.id, "length"
            )
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("lookback", [0, 50, 60])
@pytest.mark.parametrize(
    "grid", [Grid(bucket_lookbacks=1), Grid(start=at(-100), end=at(400))]
)
def test_sample_on_grid_returns_latest_row_within_lookback(spark, grid, lookback):
    rows = random_series(6, 80, 900)
    expected = []
    for key, step in itertools.product("ab", map(at, range(-900, 1000, 15))):
        lookback_rows = [
            row
            for row in rows
            if row[0] == key and step - timedelta(seconds=lookback) <= row[1] <= step
        ]
        if lookback_rows and (grid.start or step) <= step <= (grid.end or step):
            expected.append((key, step, *lookback_rows[-1][1:]))
    sampled_df = sample_on_grid(
        make_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        "time",
        ["id", "value"],
        grid,
        lookback,
    )
    assert collect_sorted_tuples(sampled_df) == expected


def test_counter_increase_and_rate_extrapolate_to_range(spark):
    counters = {
        "steady": {15: 100, 30: 115, 45: 130, 60: 145},
        "restarted": {15: 100, 30: 115, 45: 5, 60: 20},
        "born at zero": {15: 0, 30: 15, 45: 30, 60: 45},
        "ended early": {5: 100, 15: 110},
        "one sample inside": {0: 100, 60: 160},
    }
    rows = [
        (key, at(second), 0, float(value))
        for key, series in counters.items()
        for second, value in series.items()
    ]
    single_step_grid = Grid(start=at(60), end=at(60), bucket_lookbacks=1)
    args = (
        make_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        "time",
        "value",
        60,
        single_step_grid,
    )
    expected_increases = {
        "steady": 60,
        "restarted": 35 * 60 / 45,
        "born at zero": 45,
        "ended early": 20,
    }
    assert_same_rows(
        collect_sorted_tuples(counter_increase(*args), "key", "increase"),
        expected_increases.items(),
    )
    expected_rates = [
        (key, increase / 60) for key, increase in expected_increases.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(counter_rate(*args), "key", "rate_per_second"),
        expected_rates,
    )
