"""Streaming jobs that process all available input and return the persisted output."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sensorlake.functions.times import as_utc
from sensorlake.operators.grid import Grid
from sensorlake.plans.archive import raw_archive
from sensorlake.plans.indices import WINDOW_COLUMNS
from sensorlake.plans.snapshot import pivot_samples
from sensorlake.plans.stores import to_window_store_rows, window_store
from sensorlake.queries.defaults import AS_OF, DELIVERY_CUTOFFS, RESTART_TIMES
from sensorlake.rules import MEASURE_COLUMNS
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.connectors import Connector
from sensorlake.sources.store import StoredTable
from sensorlake.sources.topics import FolderTopic
from sensorlake.sources.workspace import new_run_folder
from sensorlake.streaming import service, stations
from sensorlake.streaming.alerts import start_alerts
from sensorlake.streaming.clocks import ClockGuard
from sensorlake.streaming.counters import CounterResetDetector
from sensorlake.streaming.feed import DashboardFeed
from sensorlake.streaming.fusion import StreamingFusion
from sensorlake.streaming.runner import StreamRunner, await_queries
from sensorlake.streaming.watermark import GUARDED_WATERMARK, Watermark

logger = logging.getLogger(__name__)


def stream_aqi_service(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one topic to the raw archive, validation report and AQI store, and return the stored AQI windows.

    Returns one row per station and closed five-minute window. A window closes once the maximum event time is at least
    five minutes past the window end.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_service")
    messages = catalog.stream("sensor_messages")
    tables = service.ServiceTables.under(spark, run_folder)
    await_queries(service.start_service(messages, catalog.rules(), tables, runner))
    return tables.windows.read().select("station_id", *WINDOW_COLUMNS)


def stream_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Decode messages and append them to the raw archive without validation.

    Returns one row per message, including duplicates and malformed payloads, so that an incorrect validation rule
    cannot cause data loss.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_archive")
    archive = raw_archive(spark, f"{run_folder}/raw_archive")
    await_queries(
        service.start_archive(
            catalog.stream("sensor_messages"), catalog.rules(), archive, runner
        )
    )
    message_id = col("reading_id").alias("message_id")
    return archive.read().select(
        message_id, "station_id", "event_date", "event_time", *MEASURE_COLUMNS
    )


def stream_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each measure's missing, NaN and out-of-range values per five-minute arrival-time window.

    Returns one row per window and measure, aggregated across all stations. Rejected values are written to a separate
    table.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_validation")
    counts = StoredTable(spark, f"{run_folder}/counts")
    rejected = StoredTable(spark, f"{run_folder}/rejected")
    await_queries(
        service.start_validation(
            catalog.stream("sensor_messages"), catalog.rules(), counts, rejected, runner
        )
    )
    return service.build_validation_report(counts)


def stream_aqi_across_restarts(
    spark: SparkSession, folder: str, restart_times: Sequence[datetime] = RESTART_TIMES
) -> DataFrame:
    """Replay the topic, restarting the AQI stream from its checkpoint at the given arrival times.

    Returns one row per station and closed window; ``closed_after`` is the delivery batch that closed it. Open window
    state is preserved across restarts, and late messages for closed windows are dropped.
    """
    catalog, run_folder, runner = _prepare_stream_run(
        spark, folder, "restarted_indices"
    )
    topic = FolderTopic(f"{run_folder}/topic")
    store = window_store(spark, f"{run_folder}/window_indices")
    windows = service.score_closed_windows(topic.subscribe(spark), catalog.rules())
    for delivery in range(1, len(restart_times) + 2):
        topic.publish(
            catalog.table("sensor_messages").filter(
                _delivery_number("arrived_at", restart_times) == delivery
            )
        )
        output_df = to_window_store_rows(windows).withColumn(
            "closed_after", lit(delivery)
        )
        await_queries(runner.append("indices", output_df, store))
    message_count = col("reading_count").alias("message_count")
    return store.read().select(
        "station_id", "window_start", "closed_after", message_count, "aqi_max"
    )


def stream_clock_guard(
    spark: SparkSession,
    folder: str,
    delivery_cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
    watermark: Watermark = GUARDED_WATERMARK,
) -> DataFrame:
    """Replay the archive in batches through the clock skew guard and return each reading's classification.

    Returns one row per reading. ``late_without_guard`` flags readings that would be dropped as late if future-dated
    readings could advance the watermark.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "clock_guard")
    guard = ClockGuard.under(spark, run_folder)
    delivery_number = _delivery_number("stored_at", delivery_cutoffs)
    for delivery in range(1, len(delivery_cutoffs) + 2):
        batch_df = catalog.table("raw_readings").filter(delivery_number == delivery)
        batch_df.write.mode("append").parquet(f"{run_folder}/raw_readings.parquet")
        await_queries(
            guard.start(
                Catalog(spark, run_folder).stream("raw_readings"), runner, watermark
            )
        )
    logger.info("set aside %s", guard.set_aside())
    classified_readings = guard.verdicts.read().withColumn("delivery", delivery_number)
    return classified_readings.select(
        "reading_id", "station_id", "delivery", "verdict", "late_without_guard"
    )


def stream_air_dashboard_feed(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    duration: timedelta = timedelta(hours=2),
    document_store: Connector | None = None,
) -> DataFrame:
    """Stream the topic to the archive, AQI store and metric store, and return the scraped samples.

    Returns one row per station and 15-second scrape from ``as_of`` to ``as_of + duration``. Each row has the latest raw
    values from the last five minutes and the AQI values of the last closed window. Unavailable values are null.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "dashboard_feed")
    feed = DashboardFeed.under(
        spark,
        run_folder,
        catalog.rules(),
        Grid(start=as_of, end=as_of + duration),
        documents=document_store,
    )
    await_queries(feed.start(catalog.stream("sensor_messages"), runner))
    feed.scrape_until(as_of + duration)
    return pivot_samples(feed.samples.read(), feed.rules)


def stream_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of the latest reading for each station.

    Returns one row per station, with the unvalidated values of its latest message by event time.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_latest")
    latest_table = StoredTable(spark, f"{run_folder}/latest")
    await_queries(
        stations.start_latest_readings(
            catalog.stream("sensor_messages"), catalog.rules(), latest_table, runner
        )
    )
    return latest_table.read()


def stream_deduplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered messages so that they do not inflate window completeness.

    Duplicates have the same station and an identical payload. Returns one row per station and payload, excluding
    messages without an event time.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_distinct")
    message_store = stations.open_message_store(spark, f"{run_folder}/messages")
    await_queries(
        stations.start_deduplication(
            catalog.stream("sensor_messages"), message_store, runner
        )
    )
    return message_store.read().select(
        "station_id", "payload", "event_time", "message_id"
    )


def stream_sliding_hour_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each station's AQI over a one-hour window that slides every five minutes.

    This combines the stability of the hourly AQI with the freshness of the five-minute AQI. Returns one row per
    station and closed window.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_sliding")
    windows = stations.sliding_indices(
        catalog.stream("sensor_messages"), catalog.rules()
    )
    sink = Connector.parquet(f"{run_folder}/windows")
    await_queries(runner.append("sliding", windows, sink))
    return sink.read(spark, windows.schema)


def stream_station_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each station's messages and emit sessions once they close.

    A session ends after an inactivity gap of more than five minutes, the threshold at which values become stale.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_sessions")
    sessions = stations.sessionize_messages(catalog.stream("sensor_messages"))
    sink = Connector.parquet(f"{run_folder}/sessions")
    await_queries(stations.start_sessions(sessions, sink, runner))
    return sink.read(spark, sessions.schema)


def stream_aqi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert when a station's AQI reaches the unhealthy threshold, and clear it when the AQI drops below it.

    Returns one row per closed five-minute window in which the AQI crosses 101. Windows without an AQI and gaps in the
    data leave the alert state unchanged.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_alerts")
    alert_table = StoredTable(spark, f"{run_folder}/alerts")
    state_table = StoredTable(spark, f"{run_folder}/states")
    messages = catalog.stream("sensor_messages")
    stations_df = catalog.table("stations")
    await_queries(
        start_alerts(
            messages, stations_df, catalog.rules(), alert_table, state_table, runner
        )
    )
    return alert_table.read()


def stream_counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect service restarts from counter resets in the metric stream.

    Returns one row per sample that is lower than the previous sample by timestamp, regardless of arrival order. Each
    row includes both samples.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_resets")
    detector = CounterResetDetector(spark, run_folder)
    await_queries(detector.start(catalog.stream("metric_samples"), runner))
    return detector.resets()


def stream_fuse_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Join the particulate, gas and ozone device streams on the nearest timestamp.

    A late row updates any fused readings for which it is a closer match, so the result matches the batch job
    regardless of arrival order.
    """
    catalog, run_folder, runner = _prepare_stream_run(spark, folder, "live_fusion")
    fusion = StreamingFusion(spark, run_folder)
    await_queries(
        fusion.start(
            catalog.stream("device_readings"), catalog.table("devices"), runner
        )
    )
    return fusion.readings()


def _delivery_number(time_column: str, cutoffs: Sequence[datetime]) -> Column:
    """Bucket a timestamp column by the given cutoffs and return the 1-based delivery batch number."""
    return sum(
        ((col(time_column) >= as_utc(cutoff)).cast("int") for cutoff in cutoffs), lit(1)
    )


def _prepare_stream_run(
    spark: SparkSession, folder: str, job_name: str
) -> tuple[Catalog, str, StreamRunner]:
    run_folder = new_run_folder(spark, job_name)
    return Catalog(spark, folder), run_folder, StreamRunner(f"{run_folder}/checkpoints")
