"""CLI jobs. They operate on persistent tables, most of which are stored under a single ``lake`` folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from sensorlake.plans import archive, dashboards, exports, messages, sketches, stores
from sensorlake.plans.rollups import MetricRollups
from sensorlake.plans.snapshot import LakeSnapshots
from sensorlake.plans.upkeep import run_nightly_maintenance
from sensorlake.queries import named_queries
from sensorlake.rules import Period, Rules
from sensorlake.sources import csv_files
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.connectors import Connector
from sensorlake.sources.exports import parse_exports, explode_exports
from sensorlake.sources.files import read_csv_folder, read_export_folder
from sensorlake.sources.store import StoredTable
from sensorlake.sources.topics import FolderTopic, Topic
from sensorlake.streaming import stations
from sensorlake.streaming.alerts import start_alerts
from sensorlake.streaming.clocks import ClockGuard
from sensorlake.streaming.counters import CounterResetDetector
from sensorlake.streaming.feed import DashboardFeed
from sensorlake.streaming.fusion import StreamingFusion
from sensorlake.streaming.runner import StreamRunner, await_queries
from sensorlake.streaming.service import ServiceTables, start_service
from sensorlake.streaming.watermark import Watermark

JOBS: dict[str, Callable[..., None]] = {}


def job(function: Callable[..., None]) -> Callable[..., None]:
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def query(
    spark: SparkSession,
    name: str,
    tables: str,
    output: str,
    as_of: datetime,
    cutoff: datetime,
) -> None:
    """Run a named query on a folder of input tables or a lake, and write its result as Parquet."""
    query_fn = named_queries()[name]
    time_args = {"as_of": as_of, "cutoff": cutoff}
    kwargs = {
        param: time_args[param]
        for param in inspect.signature(query_fn).parameters
        if param in time_args
    }
    query_fn(spark, tables, **kwargs).write.parquet(output)


@job
def service(
    spark: SparkSession,
    topic: Topic,
    lake: str,
    interval: int | None,
    lateness: int,
    max_lead: int | None,
    period: Period,
    rules: Rules,
    documents: Connector | None,
) -> None:
    """Stream a topic into the raw archive, the validation report and the index store."""
    tables = ServiceTables.under(spark, lake, documents)
    runner = _create_stream_runner(lake, interval)
    await_queries(
        start_service(
            topic.subscribe(spark),
            rules,
            tables,
            runner,
            period,
            Watermark(lateness, max_lead),
        )
    )
    for verdict, count in sorted(
        tables.set_aside.read().groupBy("verdict").count().collect()
    ):
        print(f"{count} messages were {verdict}, and so archived but not scored")


@job
def feed(
    spark: SparkSession,
    topic: Topic,
    lake: str,
    interval: int | None,
    lateness: int,
    max_lead: int | None,
    rules: Rules,
    documents: Connector | None,
) -> None:
    """Stream a topic into the raw archive, the index store and the air-quality dashboards. Run instead of 'service'."""
    pipeline = DashboardFeed.under(
        spark, lake, rules, watermark=Watermark(lateness, max_lead), documents=documents
    )
    await_queries(
        pipeline.start(topic.subscribe(spark), _create_stream_runner(lake, interval))
    )


@job
def deduplicate(
    spark: SparkSession, topic: Topic, lake: str, interval: int | None
) -> None:
    """Stream a topic's messages into a table, dropping duplicates caused by redelivery."""
    sink = stations.open_message_store(spark, f"{lake}/distinct_messages")
    await_queries(
        stations.start_deduplication(
            topic.subscribe(spark), sink, _create_stream_runner(lake, interval)
        )
    )


@job
def guard_clocks(
    spark: SparkSession,
    tables: str,
    lake: str,
    interval: int | None,
    lateness: int,
    max_lead: int | None,
) -> None:
    """Stream the raw readings table and quarantine readings that are future-dated, late or missing an event time."""
    guard = ClockGuard.under(spark, f"{lake}/clock_guard")
    readings = Catalog(spark, tables).stream("raw_readings")
    await_queries(
        guard.start(
            readings,
            _create_stream_runner(lake, interval),
            Watermark(lateness, max_lead),
        )
    )
    print(f"set aside {guard.set_aside()}")


@job
def watch_stations(
    spark: SparkSession,
    topic: Topic,
    tables: str,
    lake: str,
    interval: int | None,
    lateness: int,
    max_lead: int | None,
    rules: Rules,
) -> None:
    """Update each station's alerts, latest reading, trailing-hour index and sessions from a topic."""
    stream = topic.subscribe(spark)
    stations_df = Catalog(spark, tables).table("stations")
    runner = _create_stream_runner(lake, interval)
    watermark = Watermark(lateness, max_lead)
    alerts, states, latest, sliding, sessions = (
        StoredTable(spark, f"{lake}/{name}")
        for name in (
            "alerts",
            "alert_states",
            "latest_readings",
            "sliding_indices",
            "sessions",
        )
    )
    await_queries(
        start_alerts(
            stream, stations_df, rules, alerts, states, runner, watermark=watermark
        ),
        stations.start_latest_readings(stream, rules, latest, runner),
        runner.append(
            "sliding",
            stations.sliding_indices(stream, rules, watermark=watermark),
            sliding,
        ),
        stations.start_sessions(
            stations.sessionize_messages(stream, watermark=watermark), sessions, runner
        ),
    )


@job
def watch_counters(
    spark: SparkSession, tables: str, lake: str, interval: int | None
) -> None:
    """Stream the metric samples table and record service restarts."""
    await_queries(
        CounterResetDetector(spark, lake).start(
            Catalog(spark, tables).stream("metric_samples"),
            _create_stream_runner(lake, interval),
        )
    )


@job
def watch_devices(
    spark: SparkSession, tables: str, lake: str, interval: int | None
) -> None:
    """Stream the device readings table and fuse per-device rows into complete readings."""
    catalog = Catalog(spark, tables)
    fusion = StreamingFusion(spark, f"{lake}/fusion")
    await_queries(
        fusion.start(
            catalog.stream("device_readings"),
            catalog.table("devices"),
            _create_stream_runner(lake, interval),
        )
    )


@job
def snapshot(
    spark: SparkSession,
    lake: str,
    as_of: datetime,
    rules: Rules,
    documents: Connector | None,
) -> None:
    """Overwrite the snapshot of each station's values and indices, and record them for the air-quality dashboards."""
    tables = ServiceTables.under(spark, lake, documents)
    LakeSnapshots(spark, lake).take(tables.archive, tables.windows, rules, as_of)


@job
def recent(
    spark: SparkSession,
    lake: str,
    tables: str,
    output: str,
    as_of: datetime,
    minutes: int,
    documents: Connector | None,
) -> None:
    """Write recent raw readings, enriched with station name and city, as Parquet."""
    lookback = timedelta(minutes=minutes)
    archive_table = ServiceTables.under(spark, lake, documents).archive
    readings = archive_table.read_between((as_of - lookback).date(), as_of.date())
    archive.recent_readings(
        readings, Catalog(spark, tables).table("stations"), as_of, lookback
    ).write.parquet(output)


@job
def dashboard(
    spark: SparkSession,
    board: str,
    tables: str,
    output: str,
    as_of: datetime,
    minutes: int,
    topics: list[str] | None,
    instances: list[str] | None,
) -> None:
    """Write a dashboard's metrics for the selected time range, topics and instances as Parquet."""
    filters = dashboards.View(
        as_of - timedelta(minutes=minutes), as_of, topics, instances
    )
    dashboards.query_dashboard(
        board, Catalog(spark, tables).table("metric_samples"), filters
    ).write.parquet(output)


@job
def downsample(spark: SparkSession, tables: str, lake: str) -> None:
    """Store five-minute and hourly rollups of the metric samples."""
    MetricRollups(spark, f"{lake}/metric_rollups").update(
        Catalog(spark, tables).table("metric_samples")
    )


@job
def backfill(
    spark: SparkSession,
    lake: str,
    since: datetime | None,
    until: datetime,
    period: Period,
    rules: Rules,
) -> None:
    """Rebuild the index store after a rule change, starting from the later of --since and the retention cutoff."""
    tables = ServiceTables.under(spark, lake)
    since = max(
        filter(None, (since, archive.get_retention_cutoff(tables.archive))),
        default=None,
    )
    archived = tables.archive.read_between(since.date() if since else date.min)
    readings = stores.filter_to_full_windows(archived, since, until, period)
    stores.backfill_windows(tables.windows, readings, rules, period)


@job
def revise(
    spark: SparkSession,
    lake: str,
    since: datetime | None,
    until: datetime,
    period: Period,
    rules: Rules,
) -> None:
    """Upsert the stored windows to include late-arriving readings from the archive."""
    tables = ServiceTables.under(spark, lake)
    readings = stores.filter_to_full_windows(tables.archive.read(), None, until, period)
    stores.upsert_windows(
        tables.windows,
        readings,
        since,
        rules,
        period,
        archive.get_retention_cutoff(tables.archive),
    )


@job
def summarise(spark: SparkSession, lake: str, rules: Rules) -> None:
    """Merge new readings into the hourly means and the active-station sketches. Run before 'expire'."""
    readings = ServiceTables.under(spark, lake).archive.read()
    stores.merge_into_history(
        stores.window_store(spark, f"{lake}/hourly_means"), readings, rules
    )
    sketches.summarise_active_stations(
        StoredTable(spark, f"{lake}/active_stations"), readings, rules
    )


@job
def expire(spark: SparkSession, lake: str, as_of: datetime, days: int) -> None:
    """Delete readings past the retention period from the raw archive. Aggregates are retained."""
    print(
        f"deleted {archive.apply_retention(ServiceTables.under(spark, lake).archive, as_of, days)} readings"
    )


@job
def compact(spark: SparkSession, lake: str, since: datetime | None) -> None:
    """Deduplicate the raw archive and compact its small files."""
    print(
        f"deleted {archive.compact_archive(ServiceTables.under(spark, lake).archive, since)} copies"
    )


@job
def upkeep(
    spark: SparkSession,
    lake: str,
    as_of: datetime,
    days: int,
    free_space: bool,
    rules: Rules,
) -> None:
    """Run nightly maintenance: merge new readings into the hourly means, deduplicate, and expire old readings."""
    raw_archive = ServiceTables.under(spark, lake).archive
    hourly = stores.window_store(spark, f"{lake}/hourly_means")
    report = run_nightly_maintenance(
        raw_archive, hourly, rules, as_of, days, free_space=free_space
    )
    print(f"deleted {report.copies} copies and {report.expired} expired rows")


@job
def republish(spark: SparkSession, lake: str, topic: Topic, rules: Rules) -> None:
    """Republish the raw archive to a topic."""
    skipped_count = messages.republish(
        ServiceTables.under(spark, lake).archive.read(), rules, topic
    )
    print(f"skipped {skipped_count} readings without a time")


@job
def check_messages(spark: SparkSession, files: str, output: str, rules: Rules) -> None:
    """Validate a folder of messages against the message contract, splitting it into valid and quarantined messages."""
    messages.enforce_contract(FolderTopic(files).read(spark), rules, output)


@job
def audit_exports(
    spark: SparkSession, files: str, pattern: str | None, output: str, rules: Rules
) -> None:
    """Audit a folder of export files before loading it, and write the findings as Parquet."""
    exports.audit_files(_read_exports(spark, files, pattern), rules).write.parquet(
        output
    )


@job
def profile_exports(
    spark: SparkSession, files: str, pattern: str | None, output: str, quarantine: str
) -> None:
    """Rank the columns in a folder of export files by missing values, and write the profile as Parquet."""
    exports.profile_files(
        _read_exports(spark, files, pattern), StoredTable(spark, quarantine)
    ).write.parquet(output)


@job
def convert_exports(
    spark: SparkSession, files: str, pattern: str | None, output: str, rules: Rules
) -> None:
    """Convert a folder of export files to a 'device_readings' table for the named device queries."""
    readings = explode_exports(
        parse_exports(_read_exports(spark, files, pattern)), rules
    )
    readings.select(monotonically_increasing_id().alias("row_id"), "*").write.parquet(
        output
    )


@job
def load_exports(
    spark: SparkSession,
    files: str,
    pattern: str | None,
    table: str,
    quarantine: str,
    rules: Rules,
) -> None:
    """Load a folder of export files into one typed table."""
    target_table = StoredTable(spark, table)
    quarantine_table = StoredTable(spark, quarantine)
    exports.load_files(
        _read_exports(spark, files, pattern), rules, target_table, quarantine_table
    )


@job
def fuse_exports(
    spark: SparkSession,
    files: str,
    pattern: str | None,
    tables: str,
    output: str,
    report: str,
    rules: Rules,
) -> None:
    """Fuse the device readings in a folder of export files and write them as CSV."""
    devices = Catalog(spark, tables).table("devices")
    exports.fuse_to_csv(
        _read_exports(spark, files, pattern),
        devices,
        rules,
        output,
        StoredTable(spark, report),
    )


@job
def replay_exports(
    spark: SparkSession,
    files: str,
    pattern: str | None,
    tables: str,
    lake: str,
    rules: Rules,
) -> None:
    """Backfill the raw archive and the index store from a folder of export files."""
    sinks = ServiceTables.under(spark, lake)
    devices = Catalog(spark, tables).table("devices")
    message_table = StoredTable(spark, f"{lake}/replayed_messages")
    exports.backfill_indices_from_exports(
        _read_exports(spark, files, pattern),
        devices,
        rules,
        message_table,
        sinks.archive,
        sinks.windows,
    )


@job
def load_csv(
    spark: SparkSession,
    files: str,
    pattern: str | None,
    table: str,
    station: int,
    rules: Rules,
) -> None:
    """Load a folder of fused CSV files into one typed table."""
    csv_files.load_csv(
        _report_file_errors(read_csv_folder(spark, files, station, pattern)),
        rules,
        StoredTable(spark, table),
    )


@job
def publish_csv(
    spark: SparkSession,
    files: str,
    pattern: str | None,
    topic: Topic,
    quarantine: str,
    station: int,
    as_of: datetime,
    clock: str,
    rules: Rules,
) -> None:
    """Assign send timestamps to the rows in a folder of fused CSV files, and publish the valid rows."""
    files_df = _report_file_errors(read_csv_folder(spark, files, station, pattern))
    messages.publish_csv(
        files_df,
        rules,
        as_of,
        topic,
        StoredTable(spark, quarantine),
        per_station=clock == "station",
    )


@job
def merge_files(spark: SparkSession, table: str) -> None:
    """Compact each date partition of a stored table into a single write."""
    StoredTable(spark, table).merge_writes()


@job
def obsolete(spark: SparkSession, table: str, grace: int) -> None:
    """List a stored table's unreferenced folders that are past the grace period and safe to delete."""
    for folder in StoredTable(spark, table).obsolete_folders(grace):
        print(folder)


def _read_exports(spark: SparkSession, folder: str, pattern: str | None) -> DataFrame:
    return _report_file_errors(read_export_folder(spark, folder, pattern))


def _report_file_errors(files: DataFrame) -> DataFrame:
    for (name,) in files.filter("skipped").select("file_name").toLocalIterator():
        print(f"not read, because it is hidden or does not match the pattern: {name}")
    return files


def _create_stream_runner(lake: str, interval: int | None) -> StreamRunner:
    return StreamRunner(f"{lake}/checkpoints", interval)
