"""End-to-end CLI tests, from file ingestion to data lake maintenance."""

import csv
import json
from datetime import UTC, datetime, timedelta

import pytest

from sensorlake.cli import main, options
from sensorlake.queries import named_queries
from sensorlake.rules import DEVICE_MEASURES, ONE_HOUR, Period
from sensorlake.session import temporary_settings
from sensorlake.sources.store import StoredTable
from sensorlake.sources.topics import FolderTopic, KafkaTopic
from sensorlake.streaming.fusion import StreamingFusion
from tests.support import at, collect_sorted_tuples, write_table

DEVICE_VALUES = {
    "particulate": {"PM10_ug_m3": 27.0, "PM2_5_ug_m3": 35.5, "bme_pressure": 1000.0},
    "gas": {"temperature": -3.5, "humidity": 60.0, "CO_ppm": 1.0, "NO2_ppm": 0.0001},
    "ozone": {"O3_ppb": 20.0},
}
ROW_COUNT = 50


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns stdout. ``@`` expands to a folder of exports and dimension tables."""
    (tmp_path / "exports" / "late upload").mkdir(parents=True)
    for delay, (kind, values) in enumerate(DEVICE_VALUES.items()):
        rows = [
            [*values.values(), kind, str(at(15 * i + delay))]
            for i in reversed(range(ROW_COUNT))
        ]
        export = {"columns": [*values, "device_id", "time"], "values": rows}
        (tmp_path / "exports" / "late upload" / f"{kind}.json").write_text(
            json.dumps(export, indent=1)
        )
    # Simulate two corrupt uploads: one truncated, one empty.
    (tmp_path / "exports" / "cut.json").write_text('{"columns": ["ti')
    (tmp_path / "exports" / "empty.json").touch()
    write_table(
        tmp_path / "devices.parquet",
        "devices",
        [(kind, 7, kind) for kind in DEVICE_VALUES],
    )
    write_table(
        tmp_path / "stations.parquet", "stations", [{"station_id": 7, "city": "Aa"}]
    )

    def run_command(command):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: collect_sorted_tuples(
        StoredTable(spark, tmp_path / name).read(), *columns
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda name, *columns: collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/{name}"), *columns
    )


def test_exports_are_audited_profiled_and_loaded(run, stored, written):
    run("audit-exports --files @/exports --output @/audit")
    assert (
        written("audit", "readable", "row_count")
        == [(False, None)] * 2 + [(True, ROW_COUNT)] * 3
    )
    run(
        "profile-exports --files @/exports --output @/profile --quarantine @/unreadable"
    )
    assert {("time", 0), ("O3_ppb", 66.67)} <= set(
        written("profile", "column_name", "missing_pct")
    )
    for _ in range(2):
        run("load-exports --files @/exports --table @/rows --quarantine @/quarantine")
    assert len(stored("rows")) == 3 * ROW_COUNT
    assert [
        name.rpartition("/")[2] for (name,) in stored("quarantine", "file_name")
    ] == ["cut.json", "empty.json"]


def test_exports_produce_aqi_and_alerts_via_csv_and_topic(run, stored, tmp_path):
    run("fuse-exports --files @/exports --tables @ --output @/csv --report @/report")
    assert {("exported", 3 * ROW_COUNT), ("fused", ROW_COUNT)} <= set(
        stored("report", "stage", "total_rows")
    )
    expected_values = {
        name: value
        for device in DEVICE_VALUES.values()
        for name, value in device.items()
    }
    files = sorted((tmp_path / "csv" / "station_id=7").glob("*/*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [row.pop("time") for row in rows] == [
        str(at(15 * i)) for i in range(ROW_COUNT)
    ]
    assert all(
        {name: float(text) for name, text in row.items()} == expected_values
        for row in rows
    )

    run("load-csv --files @/csv --table @/loaded")
    assert stored("loaded", "station_id", "no2_ppm") == [(7, 0.0001)] * ROW_COUNT

    (tmp_path / "single").mkdir()
    (tmp_path / "single" / "a.csv").write_text(
        "PM2_5_ug_m3\nERR\n" + "35.5\n" * ROW_COUNT
    )
    run(
        "publish-csv --files @/single --station 7 --topic @/topic --quarantine @/skipped --as-of 2025-03-01T01:00+01"
    )
    assert stored("skipped", "line_no", "status", "skipped_line") == [
        (1, "wrong_type", "ERR")
    ]
    run("service --topic @/topic --lake @/lake")
    assert stored("lake/window_indices", "station_id", "window_start", "aqi_max") == [
        (7, at(), 101)
    ]
    run("watch-stations --topic @/topic --tables @ --lake @/lake")
    assert stored("lake/alerts") == [(7, at(), "raised", 101, "Aa")]


def test_lake_maintenance_commands(run, stored, written):
    for _ in range(2):
        run("replay-exports --files @/exports --tables @ --lake @/lake")
    jobs = (
        "compact",
        "backfill --until 2025-03-01T00:09",
        "revise",
        "summarise",
        "snapshot --as-of 2025-03-01T00:15",
    )
    for job in jobs:
        run(f"{job} --lake @/lake")
    assert stored("lake/hourly_means", "window_start", "pm2_5_count") == [
        (at(), ROW_COUNT)
    ]
    assert {("aqi_max", 101), ("o3_raw_ppb", 20)} <= set(
        stored("lake/metric_snapshot", "metric", "metric_value")
    )
    run(
        "query --name reporting_gaps --tables @/lake --output @/gaps --as-of 2025-03-01T01:00"
    )
    assert written("gaps") == [(7, at(735), None, 2865)]
    run("query --name aqi_category_hours --tables @/lake --output @/categories")
    assert written("categories") == [(7, "No index", 1, 1)]
    run(
        "recent --lake @/lake --tables @ --output @/recent --as-of 2025-03-01T00:02 --minutes 1"
    )
    assert written("recent", "city") == [("Aa",)] * 5
    assert (
        run("republish --lake @/lake --topic @/topic")
        == "skipped 0 readings without a time\n"
    )
    run("check-messages --files @/topic --output @/checked")
    assert written("checked", "outcome") == [("accepted",)] * ROW_COUNT

    assert (
        run("expire --lake @/lake --as-of 2025-03-03T00:05 --days 2")
        == "deleted 20 readings\n"
    )
    assert len(stored("lake/raw_archive")) == ROW_COUNT - 20
    assert len(run("obsolete --table @/lake/raw_archive --grace 0").splitlines()) == 3
    assert not run("obsolete --table @/lake/raw_archive")
    assert stored("lake/window_indices", "reading_count", "aqi_max") == [
        (10, None),
        (20, 101),
        (20, 101),
    ]


def test_file_pipeline_messages_are_independent_of_shuffle_partitions(
    spark, run, written
):
    for partitions in ("1", "4", "200"):
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            run(
                f"fuse-exports --files @/exports --tables @ --output @/csv{partitions} --report @/report"
            )
            path_args = f"--files @/csv{partitions} --topic @/topic{partitions} --quarantine @/skipped"
            run(f"publish-csv {path_args} --as-of {at().date()}")
    assert written("topic1") == written("topic4") == written("topic200")
    assert written("topic1", "arrived_at") == [(at(15 * i),) for i in range(ROW_COUNT)]


def test_document_store_feeds_snapshots_and_dashboards(run, stored, written, tmp_path):
    event_times = [at(15 * i) for i in range(ROW_COUNT)] + [at(), at(days=365)]
    payloads = (
        json.dumps({"event_time": str(event_time), "PM2_5_ug_m3": 35.5})
        for event_time in event_times
    )
    rows = [(i, 7, at(15 * i), payload) for i, payload in enumerate(payloads)]
    write_table(tmp_path / "topic" / "0.parquet", "sensor_messages", rows)
    lake_args = "--lake @/lake --documents json?path=@/documents"
    assert (
        run(f"service --topic @/topic {lake_args}")
        == "1 messages were ahead, and so archived but not scored\n"
    )
    assert not (tmp_path / "lake" / "raw_archive").exists()
    run(
        f"recent {lake_args} --tables @ --output @/recent --as-of 2025-03-01T00:02 --minutes 1"
    )
    assert written("recent", "city") == [("Aa",)] * 5

    run(f"snapshot {lake_args} --as-of 2025-03-01T00:12")
    run("feed --topic @/topic --lake @/fed")
    for name in ("lake", "fed"):
        run(
            f"dashboard --board air-status --tables @/{name} --output @/{name}_tiles --as-of 2025-03-01T00:12"
        )
        assert ("aqi_max{station_id=7}", at(720), 101) in written(
            f"{name}_tiles", "series", "last_ts", "shown_value"
        )
    run("downsample --tables @/fed --lake @/fed")
    assert len(stored("fed/metric_rollups/3600s")) == 28
    assert (
        run("upkeep --lake @/fed --as-of 2025-03-31T00:01 --free-space")
        == "deleted 1 copies and 4 expired rows\n"
    )
    run("deduplicate --topic @/topic --lake @/lake")
    assert len(stored("lake/distinct_messages")) == ROW_COUNT + 1


def test_watch_commands_fuse_readings_and_detect_counter_resets(
    spark, run, stored, tmp_path
):
    rows = [
        {"row_id": i, "device_id": kind, "time_text": str(at(i))}
        | dict.fromkeys(columns, 1.0)
        for i, (kind, columns) in enumerate(DEVICE_MEASURES.items())
    ]
    write_table(tmp_path / "device_readings.parquet", "device_readings", rows)
    run("watch-devices --tables @ --lake @/lake")
    assert collect_sorted_tuples(
        StreamingFusion(spark, tmp_path / "lake" / "fusion").readings()
    ) == [(0, 7, at(), *[1.0] * 8)]

    for second, value in enumerate([3.0, 2.0, 1.0]):
        sample = ("sent_total", [], at(second), value)
        write_table(
            tmp_path / "metric_samples.parquet" / f"{second}.parquet",
            "metric_samples",
            [sample],
        )
        if second:
            run("watch-counters --tables @ --lake @/lake")
    run("merge-files --table @/lake/counter_resets")
    assert stored("lake/counter_resets", "previous_value", "new_value") == [
        (2, 1),
        (3, 2),
    ]


def test_future_timestamps_are_quarantined_by_default(run, tmp_path):
    rows = [
        {"reading_id": clock_skew, "stored_at": at(), "event_time": at(clock_skew)}
        for clock_skew in (300, 301)
    ]
    write_table(tmp_path / "raw_readings.parquet", "raw_readings", rows)
    assert run("guard-clocks --tables @ --lake @/lake") == "set aside {'ahead': 1}\n"
    assert (
        run("guard-clocks --tables @ --lake @/unguarded --max-lead none")
        == "set aside {}\n"
    )


def test_dashboard_filters_by_instance(run, written, tmp_path):
    rows = [
        ("jvm_memory_bytes_used", [("area", "heap"), ("instance", name)], at(), 1.0)
        for name in "abc"
    ]
    write_table(tmp_path / "metric_samples.parquet", "metric_samples", rows)
    run(
        "dashboard --board processor --instances a c --tables @ --output @/shown --as-of 2025-03-01 --minutes 0"
    )
    assert written("shown", "series") == [
        (f"jvm_memory_bytes_used{{area=heap,instance={name}}}",) for name in "ac"
    ]


def test_named_queries_are_listed_and_run_on_converted_exports(
    run, written, sample_folder
):
    assert [line.partition(":")[0] for line in run("list").splitlines()] == sorted(
        named_queries()
    )
    run(
        f"convert-exports --files @/exports --output @/device_readings.parquet --rules {sample_folder}"
    )
    run("query --name device_cadence --tables @ --output @/cadence")
    assert written("cadence") == [
        (kind, ROW_COUNT, 15, 15, 0) for kind in sorted(DEVICE_VALUES)
    ]


def test_options_are_parsed():
    assert (options.period("3600"), options.period("600/10")) == (
        ONE_HOUR,
        Period(600, 10),
    )
    assert options.topic("kafka://a:1,b:2/readings") == KafkaTopic(
        "a:1,b:2", "readings"
    )
    assert options.topic("hdfs:///in?maxFilesPerTrigger=9") == FolderTopic(
        "hdfs:///in", {"maxFilesPerTrigger": "9"}
    )
    assert abs(
        options.moment("now-2h") + timedelta(hours=2) - datetime.now(UTC)
    ) < timedelta(minutes=1)
