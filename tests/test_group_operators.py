"""The code path for skewed groups gives the same results. Low limits trigger it on small test data."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators.clipping import sigma_clip
from sensorlake.operators.components import connected_components
from sensorlake.operators.groups import split_skewed_groups
from sensorlake.operators.medians import group_medians
from sensorlake.operators.neighbours import merge_dense_sites, find_nearby_sites
from sensorlake.operators.profiling import (
    distinct_values,
    drop_empty_columns,
    histograms,
    null_profile,
)
from sensorlake.operators.reshaping import union_by_name
from sensorlake.plans.quality import detect_spikes
from sensorlake.queries.quality_sql import READING_SPIKES
from sensorlake.rules import STANDARD_RULES
from sensorlake.sources.catalog import Catalog
from tests.brute_force import (
    sigma_clipped_stats,
    find_connected_components,
    find_neighbours,
)
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    group_by_key,
    collect_sorted_tuples,
)

VALUES_SCHEMA = "key STRING, value DOUBLE"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        "even": [rng.lognormvariate(0, 0.3) for _ in range(3000)],
        "odd": [rng.gauss(1e6, 1) for _ in range(2001)],
        "two halves": [1.0, 9.0] * 200,
        "constant": [0.1] * 300,
        "on the limit": [5.0] * 9 + [6.0],
        "single": [-3.0],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    return make_df(
        spark,
        VALUES_SCHEMA,
        [(key, value) for key, values in groups.items() for value in values],
    )


def test_only_groups_over_limit_are_skewed(rows):
    regular_df, skewed_df, max_group_size = split_skewed_groups(
        rows, ["key"], limit=400
    )
    assert (
        regular_df.count(),
        collect_sorted_tuples(skewed_df.select("key").distinct()),
        max_group_size,
    ) == (711, [("even",), ("odd",)], 3000)
    assert split_skewed_groups(rows, ["key"], limit=3000).crowded is None


@pytest.mark.parametrize("limit", [5, 10_000])
def test_medians_are_exact(spark, rows, groups, limit):
    with_nulls = rows.union(
        make_df(spark, VALUES_SCHEMA, [("single", None), ("blank", None)] * 20)
    )
    medians = group_medians(
        with_nulls,
        ["key"],
        {"median": "value"},
        F.count("value").alias("n"),
        limit=limit,
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert collect_sorted_tuples(medians) == sorted([*expected, ("blank", 0, None)])


def test_spike_detection_matches_sql_for_skewed_windows(spark, folders):
    readings = Catalog(spark, folders["odd"]).table("raw_readings")
    assert_matches_sql(
        detect_spikes(readings, STANDARD_RULES, limit=100),
        folders["odd"],
        READING_SPIKES,
    )


@pytest.mark.parametrize("limit", [1, 10_000])
def test_sigma_clip_iterates_until_convergence(rows, groups, limit):
    expected = [
        (key, len(values), *sigma_clipped_stats(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(sigma_clip(rows, ["key"], "value", limit=limit)), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, leaf) for leaf in range(1001, 1100)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(100)]
    labels = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", [*edges, *edges, (5, 5)])
    )
    components = group_by_key(collect_sorted_tuples(labels, "component", "node"))
    assert all(component in members for component, members in components.items())
    assert sorted(components.values()) == sorted(
        map(
            sorted,
            find_connected_components({node for edge in edges for node in edge}, edges),
        )
    )


def test_merging_dense_sites_preserves_neighbours(spark):
    rng = random.Random(3)
    spreads = [0.001] * 150 + [0.03] * 60
    stations = [
        {
            "station_id": station_id,
            "lat": 52 + rng.uniform(-spread, spread),
            "lon": 4 + rng.uniform(-spread, spread),
        }
        for station_id, spread in enumerate(spreads)
    ]
    sites = merge_dense_sites(make_df(spark, "stations", stations), limit=3)
    assert sites.select("site").distinct().count() < 100
    pairs = (
        find_nearby_sites(sites)
        .join(sites.toDF("a", "site"), "site")
        .join(sites.toDF("b", "near_site"), "near_site")
    )
    assert group_by_key(
        collect_sorted_tuples(pairs.filter("a <> b"), "a", "b")
    ) == find_neighbours(stations)


def test_histograms_match_numpy(spark, groups):
    samples = groups["even"]
    rows = [(value, 7.0, NAN) for value in samples] + [(INF, None, None)]
    histogram_df = histograms(
        make_df(spark, "`a.b` DOUBLE, flat DOUBLE, blank DOUBLE", rows),
        ["a.b", "flat", "blank"],
    )
    expected = []
    for name, values in {"a.b": samples, "flat": [7.0] * len(samples)}.items():
        counts, edges = (array.tolist() for array in np.histogram(values, bins=30))
        expected += [
            (name, i, edges[i], edges[i + 1], count) for i, count in enumerate(counts)
        ]
    assert_same_rows(collect_sorted_tuples(histogram_df), expected)


def test_profiles_treat_nan_and_absent_columns_as_missing(spark):
    first_df = make_df(
        spark, "`dust_2.5` DOUBLE, room STRING", [(NAN, ""), (None, None)]
    )
    union_df = union_by_name(
        first_df, make_df(spark, "level DOUBLE, room STRING", [(1.0, "")])
    )
    expected_profile = [
        ("dust_2.5", 3, 3, 100, 1),
        ("level", 3, 2, 66.67, 2),
        ("room", 3, 1, 33.33, 3),
    ]
    assert collect_sorted_tuples(null_profile(union_df)) == expected_profile
    assert drop_empty_columns(union_df).columns == ["room", "level"]
    assert collect_sorted_tuples(distinct_values(union_df, ["room"])) == [
        ("room", None, 1),
        ("room", "", 2),
    ]
