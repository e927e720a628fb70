"""Streaming jobs store the same result when input arrives in batches and they crash between batches.

Rows are delivered in event-time order to avoid late data, except for jobs that support out-of-order input.
"""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sensorlake.operators.grid import Grid
from sensorlake.plans.messages import decode_times
from sensorlake.plans.snapshot import pivot_samples
from sensorlake.queries import metrics, streams, streams_sql
from sensorlake.rules import STANDARD_RULES
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.connectors import Connector
from sensorlake.sources.store import StoredTable
from sensorlake.streaming import service, stations
from sensorlake.streaming.alerts import start_alerts
from sensorlake.streaming.clocks import ClockGuard
from sensorlake.streaming.counters import CounterResetDetector
from sensorlake.streaming.feed import DashboardFeed
from sensorlake.streaming.fusion import StreamingFusion
from sensorlake.streaming.runner import StreamRunner, await_queries
from sensorlake.streaming.watermark import Watermark
from tests.odd_tables import NOW, write_empty_tables
from tests.support import (
    assert_matches_sql,
    at,
    collect_records,
    read_table_records,
    collect_sorted_tuples,
    write_table,
)


class StreamHarness:
    """Appends batches to a source table and restarts the streaming job for each batch."""

    def __init__(self, spark, path, monkeypatch):
        self.spark = spark
        self.path = path
        self.monkeypatch = monkeypatch
        self.runner = StreamRunner(f"{path}/checkpoints")

    def table(self, name):
        return StoredTable(self.spark, self.path / name)

    def run(self, name, rows, start, crash=True, parts=2):
        """Stream the rows in batches. If ``crash``, the second batch fails after its first write and is retried."""
        for batch_index in range(parts):
            batch = rows[
                len(rows)
                * batch_index
                // parts : len(rows)
                * (batch_index + 1)
                // parts
            ]
            write_table(
                self.path / f"{name}.parquet" / f"{batch_index}.parquet", name, batch
            )
            stream_df = Catalog(self.spark, str(self.path)).stream(name)
            if crash and batch_index == 1:
                with self.monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(
                        StoredTable, "append", crash_after(StoredTable.append)
                    )
                    patch.setattr(
                        StoredTable, "replace", crash_after(StoredTable.replace)
                    )
                    await_queries(*start(stream_df))
            await_queries(*start(stream_df))


def crash_after(write_fn):
    def write_then_raise(*args, **kwargs):
        write_fn(*args, **kwargs)
        raise OSError("power cut")

    return write_then_raise


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


@pytest.fixture(scope="module")
def odd(folders):
    return folders["odd"]


@pytest.fixture(scope="module")
def messages(spark, odd):
    decoded = collect_records(
        decode_times(Catalog(spark, odd).table("sensor_messages"))
    )
    return sorted(decoded, key=lambda message: message["event_time"] or datetime.min)


def sent(message_id, arrived_at, event_time):
    return (message_id, 1, arrived_at, json.dumps({"event_time": str(event_time)}))


def shuffled(rows):
    return random.Random(1).sample(rows, len(rows))


def test_service_outputs_match_reference_sql(spark, feed, odd, messages):
    tables = service.ServiceTables.under(spark, feed.path)

    def start_queries(rows):
        return [service.start_service(rows, STANDARD_RULES, tables, feed.runner)]

    feed.run("sensor_messages", messages, start_queries)

    assert_matches_sql(tables.windows.read(), odd, streams_sql.STREAM_AQI_SERVICE)
    archive_df = tables.archive.read().withColumnRenamed("reading_id", "message_id")
    assert_matches_sql(archive_df, odd, streams_sql.STREAM_RAW_ARCHIVE)
    report_df = service.build_validation_report(tables.validation)
    assert_matches_sql(report_df, odd, streams_sql.STREAM_VALIDATION_REPORT)
    assert tables.rejected.read().count() == sum(
        row["invalid_cells"] for row in collect_records(report_df)
    )


def test_max_lead_prevents_future_timestamps_from_closing_windows(feed):
    def make_message(station_id, arrived_at, event_time):
        return (0, station_id, arrived_at, json.dumps({"event_time": str(event_time)}))

    def start_queries(rows):
        return [
            service.start_indices(
                rows, STANDARD_RULES, windows_table, feed.runner, watermark=watermark
            )
        ]

    windows_table = feed.table("windows")
    watermark = Watermark(max_lead_seconds=60)
    on_time_messages = [
        make_message(1, at(minutes=minute), at(minutes=minute + 1))
        for minute in (0, 1, 9)
    ]
    feed.run(
        "sensor_messages",
        [make_message(2, at(), at(days=365)), *on_time_messages],
        start_queries,
        crash=False,
    )
    assert collect_sorted_tuples(
        windows_table.read(), "station_id", "window_start", "reading_count"
    ) == [(1, at(), 2)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (streams.stream_aqi_service, streams_sql.STREAM_AQI_SERVICE),
        (streams.stream_sliding_hour_aqi, streams_sql.STREAM_SLIDING_HOUR_AQI),
        (streams.stream_station_sessions, streams_sql.STREAM_STATION_SESSIONS),
    ],
    ids=["windows", "sliding", "sessions"],
)
def test_replay_includes_pre_epoch_event_times(spark, tmp_path, query, statement):
    event_times = [
        "1900-01-01 00:00:00",
        "1970-01-01T00:59:59+01:00",
        "1970-01-01 00:00:00",
        str(at()),
    ]
    rows = [
        (message_id, 1, at(), json.dumps({"event_time": time}))
        for message_id, time in enumerate(event_times)
    ]
    folder = write_empty_tables(tmp_path)
    write_table(tmp_path / "sensor_messages.parquet", "sensor_messages", rows)
    assert_matches_sql(query(spark, folder), folder, statement)


def test_alerts_match_reference_sql(spark, feed, odd, messages):
    stations_df = Catalog(spark, odd).table("stations")
    alerts_table = feed.table("alerts")
    state_table = feed.table("states")

    def start_queries(rows):
        return [
            start_alerts(
                rows,
                stations_df,
                STANDARD_RULES,
                alerts_table,
                state_table,
                feed.runner,
            )
        ]

    feed.run("sensor_messages", messages, start_queries)
    assert_matches_sql(alerts_table.read(), odd, streams_sql.STREAM_AQI_ALERTS)


def test_sessions_match_reference_sql(feed, odd, messages):
    sessions_table = feed.table("sessions")

    def start_queries(rows):
        return [
            stations.start_sessions(
                stations.sessionize_messages(rows), sessions_table, feed.runner
            )
        ]

    feed.run("sensor_messages", messages, start_queries)
    assert_matches_sql(sessions_table.read(), odd, streams_sql.STREAM_STATION_SESSIONS)


def test_sliding_indices_are_written_to_connector_sink(spark, feed, odd, messages):
    sink = Connector("orc", {"path": f"{feed.path}/sliding"})

    def start_queries(rows):
        return [
            feed.runner.append(
                "sliding", stations.sliding_indices(rows, STANDARD_RULES), sink
            )
        ]

    feed.run("sensor_messages", messages, start_queries, crash=False)
    assert_matches_sql(sink.read(spark), odd, streams_sql.STREAM_SLIDING_HOUR_AQI)


def test_latest_readings_handle_out_of_order_input(feed, odd, messages):
    latest_table = feed.table("latest")

    def start_queries(rows):
        return [
            stations.start_latest_readings(
                rows, STANDARD_RULES, latest_table, feed.runner
            )
        ]

    feed.run("sensor_messages", shuffled(messages), start_queries)
    assert_matches_sql(latest_table.read(), odd, streams_sql.STREAM_LATEST_READINGS)


def test_deduplication_handles_out_of_order_input(feed, odd, messages):
    message_store = stations.open_message_store(feed.spark, feed.path / "kept")

    def start_queries(rows):
        return [stations.start_deduplication(rows, message_store, feed.runner)]

    feed.run("sensor_messages", shuffled(messages), start_queries)
    assert_matches_sql(message_store.read(), odd, streams_sql.DISTINCT_MESSAGES)


def test_deduplication_keeps_one_message_per_duplicate_group(spark, folder):
    deduplicated_df = streams.stream_deduplicate_messages(spark, folder)
    assert_matches_sql(deduplicated_df, folder, streams_sql.DISTINCT_MESSAGES)
    source_messages = {
        (row["message_id"], row["station_id"], row["payload"])
        for row in read_table_records(folder, "sensor_messages")
    }
    assert (
        set(
            collect_sorted_tuples(
                deduplicated_df, "message_id", "station_id", "payload"
            )
        )
        <= source_messages
    )


def test_deduplication_drops_duplicates_weeks_apart_and_keeps_late_messages(
    spark, feed
):
    message_store = stations.open_message_store(spark, feed.path / "kept")
    rows = [
        sent(1, at(days=7), at()),
        sent(2, at(days=14), at(1)),
        sent(3, at(days=21), at()),
        sent(4, at(), at(2)),
    ]
    feed.run(
        "sensor_messages",
        rows,
        lambda rows: [stations.start_deduplication(rows, message_store, feed.runner)],
        parts=4,
    )
    assert collect_sorted_tuples(message_store.read(), "message_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_counter_reset_detection_handles_out_of_order_input(spark, feed, odd):
    detector = CounterResetDetector(spark, feed.path)
    samples = shuffled(read_table_records(odd, "metric_samples"))
    feed.run(
        "metric_samples",
        samples,
        lambda rows: [detector.start(rows, feed.runner)],
        parts=3,
    )
    assert_matches_sql(detector.resets(), odd, streams_sql.STREAM_COUNTER_RESETS)


def test_late_sample_updates_counter_reset_between_samples_weeks_apart(spark, feed):
    detector = CounterResetDetector(spark, feed.path)
    samples = [
        ("sent_total", [], at(days=day), value)
        for day, value in [(14, 5.0), (0, 9.0), (7, 2.0), (21, 6.0)]
    ]
    feed.run(
        "metric_samples",
        samples,
        lambda rows: [detector.start(rows, feed.runner)],
        parts=4,
    )
    assert collect_sorted_tuples(detector.resets()) == [
        ("sent_total{}", at(days=7), at(), 9, 2)
    ]


def test_service_quarantines_future_dated_and_late_messages(spark, feed):
    tables = service.ServiceTables.under(spark, feed.path)
    watermark = Watermark(max_lead_seconds=60)
    rows = [sent(1, at(), at(days=365)), sent(2, at(), at()), sent(3, at(600), at(600))]
    rows += [
        sent(4, at(601), at(299)),
        sent(5, at(602), at(300)),
        sent(6, at(900), at(900)),
    ]

    def start_queries(rows):
        return [
            service.start_service(
                rows, STANDARD_RULES, tables, feed.runner, watermark=watermark
            )
        ]

    feed.run("sensor_messages", rows, start_queries)
    assert collect_sorted_tuples(
        tables.windows.read(), "window_start", "reading_count"
    ) == [(at(), 1), (at(300), 1)]
    assert collect_sorted_tuples(tables.set_aside.read(), "message_id", "verdict") == [
        (1, "ahead"),
        (4, "late"),
    ]
    assert tables.archive.read().count() == 6


def test_clock_guard_restores_watermark_after_crash(spark, feed):
    timestamps = [(at(), at(days=365)), (at(300), at(600)), (at(), None)]
    timestamps += [(at(700), at(299)), (at(700), at(300)), (at(), at(301))]
    rows = [
        {"reading_id": i, "stored_at": stored_at, "event_time": event_time}
        for i, (stored_at, event_time) in enumerate(timestamps)
    ]
    guard = ClockGuard.under(spark, feed.path)
    feed.run("raw_readings", rows, lambda rows: [guard.start(rows, feed.runner)])
    expected_verdicts = ["ahead", "accepted", "no_time", "late", "accepted", "ahead"]
    assert collect_sorted_tuples(
        guard.verdicts.read(), "reading_id", "verdict", "late_without_guard"
    ) == [
        (reading_id, verdict, reading_id > 2)
        for reading_id, verdict in enumerate(expected_verdicts)
    ]
    assert collect_sorted_tuples(guard.accepted.read(), "reading_id") == [(1,), (4,)]
    assert guard.set_aside() == {"ahead": 2, "late": 1, "no_time": 1}


@pytest.mark.parametrize("documents", [False, True])
def test_dashboard_feed_is_independent_of_batch_boundaries(
    spark, feed, odd, messages, documents
):
    document_store = (
        Connector("json", {"path": f"{feed.path}/documents"}) if documents else None
    )
    end = NOW + timedelta(hours=2)
    dashboard_feed = DashboardFeed.under(
        spark,
        feed.path,
        STANDARD_RULES,
        Grid(start=NOW, end=end),
        documents=document_store,
    )
    messages_by_arrival = sorted(messages, key=lambda message: message["arrived_at"])
    feed.run(
        "sensor_messages",
        messages_by_arrival,
        lambda rows: [dashboard_feed.start(rows, feed.runner)],
        parts=4 - documents,
    )
    for _ in range(2):
        dashboard_feed.scrape_until(end)
    scrapes_df = pivot_samples(dashboard_feed.samples.read(), STANDARD_RULES)
    assert_matches_sql(scrapes_df, odd, streams_sql.STREAM_AIR_DASHBOARD_FEED)
    assert dashboard_feed.samples.read().count() == 28 * scrapes_df.count()
    archive_df = dashboard_feed.archive.read().withColumnRenamed(
        "reading_id", "message_id"
    )
    assert_matches_sql(archive_df, odd, streams_sql.STREAM_RAW_ARCHIVE)
    window_keys = collect_sorted_tuples(
        dashboard_feed.windows.read(), "station_id", "window_start"
    )
    assert len(window_keys) == len(set(window_keys)) > 0
    assert metrics.dashboard_air_status(spark, str(feed.path), end).count() > 0


def test_fusion_handles_out_of_order_input(spark, feed, odd):
    fusion = StreamingFusion(spark, feed.path)
    devices_df = Catalog(spark, odd).table("devices")
    device_rows = shuffled(read_table_records(odd, "device_readings"))
    feed.run(
        "device_readings",
        device_rows,
        lambda rows: [fusion.start(rows, devices_df, feed.runner)],
    )
    assert_matches_sql(fusion.readings(), odd, streams_sql.STREAM_FUSE_DEVICES)
    fusion.compact()
    assert_matches_sql(fusion.readings(), odd, streams_sql.STREAM_FUSE_DEVICES)
