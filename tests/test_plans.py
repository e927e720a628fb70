"""Test physical plan properties that only matter at scale and are not visible in query results."""

import re

import pytest

from sensorlake.plans import archive, messages, snapshot
from sensorlake.queries import named_queries
from sensorlake.rules import STANDARD_RULES
from sensorlake.session import temporary_settings
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.exports import extract_export_rows, parse_exports
from sensorlake.streaming.runner import StreamRunner, await_queries
from sensorlake.streaming.service import ServiceTables, start_service
from tests.support import at, make_df, physical_plan

# Maximum number of shuffles for each read-only query when no table is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "rejected_values": 0,
    "readings_to_metrics": 0,
    "decode_messages": 0,
    "select_series": 0,
    "hourly_aqi": 1,
    "window_aqi_corrected": 1,
    "violation_summary": 1,
    "measure_correlations": 1,
    "approx_measure_percentiles": 1,
    "device_capabilities": 1,
    "earliest_device_rows": 1,
    "dashboard_air_status": 1,
    "network_window_aqi": 2,
    "reporting_gaps": 2,
    "stuck_sensor_runs": 2,
    "resample_readings_on_grid": 2,
    "counter_rate": 2,
    "daily_aqi": 2,
    "nowcast_pm2_5": 2,
    "unhealthy_episodes": 2,
    "unusual_pollutant_mixes": 2,
    "read_recent_archive": 2,
    "fuse_device_readings": 8,
    "neighbour_deviation": 10,
}


@pytest.fixture(scope="module")
def plan_of(spark, sample_folder):
    def get_plan(name):
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return physical_plan(named_queries()[name](spark, sample_folder))

    return get_plan


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_plan_avoids_unscalable_operators_and_extra_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert not re.findall(
        "CartesianProduct|Broadcast|SinglePartition|BatchEvalPython", plan
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= shuffles


@pytest.mark.parametrize(
    "name",
    [
        "hourly_aqi",
        "window_aqi_corrected",
        "aqi_missing_reasons",
        "rescore_history",
        "decode_messages",
    ],
)
def test_codegen_methods_stay_under_jit_size_limit(spark, sample_folder, name):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = physical_plan(named_queries()[name](spark, sample_folder), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(metric.*GreaterThanOrEqual\(ts",
        plan_of("dashboard_air_trends"),
    )
    assert "ReadSchema: struct<station_id:bigint,event_time:timestamp>" in plan_of(
        "reporting_gaps"
    )


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("earliest_device_rows"))


def test_time_range_filter_prunes_date_partitions(spark, tmp_path):
    archive_table = archive.raw_archive(spark, tmp_path)
    archive_table.append(
        archive.with_event_date(make_df(spark, "raw_readings", [{"event_time": at()}]))
    )
    plan = physical_plan(
        archive.readings_between(archive_table.read(), at(), at(hours=1))
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2025-03-01.*event_date#\d+ <= 2025-03-01",
        plan,
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_folder):
    catalog = Catalog(spark, sample_folder)
    decoded = messages.decode_readings(catalog.table("sensor_messages"), STANDARD_RULES)
    exported = extract_export_rows(
        parse_exports(catalog.table("export_files")), STANDARD_RULES
    )
    for df, expected_parses in ((decoded, 2), (exported, 1)):
        assert (
            physical_plan(df.filter("event_time IS NOT NULL AND humidity > 0")).count(
                "from_json("
            )
            == expected_parses
        )


def test_csv_lines_are_numbered_without_a_shuffle(spark, sample_folder):
    files = Catalog(spark, sample_folder).table("csv_files")
    assert "Exchange" not in physical_plan(
        messages.csv_lines_to_messages(files, STANDARD_RULES, at())
    )


def test_snapshot_filters_windows_before_aggregating(spark, sample_folder):
    snapshot_df = snapshot.metric_snapshot(
        Catalog(spark, sample_folder).table("raw_readings"), STANDARD_RULES, at(days=9)
    )
    assert re.search(
        r"partial_sum.*\n(.*\n){0,3}.*LeftSemi", physical_plan(snapshot_df, "simple")
    )


def test_nearest_asof_join_avoids_sort_aggregate(plan_of):
    assert "SortAggregate" not in plan_of("asof_join_nearest")


def test_histograms_shuffle_bins_and_not_values(plan_of):
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", plan_of("fused_histograms"))
    assert shuffle_keys and not any("value" in key for key in shuffle_keys)


def test_service_reads_each_message_once(spark, sample_folder, tmp_path):
    catalog = Catalog(spark, sample_folder)
    tables = ServiceTables.under(spark, tmp_path)
    runner = StreamRunner(f"{tmp_path}/checkpoints")
    query = start_service(
        catalog.stream("sensor_messages"), STANDARD_RULES, tables, runner
    )
    await_queries(query)
    assert (
        sum(batch.numInputRows for batch in query.recentProgress)
        == catalog.table("sensor_messages").count()
    )
