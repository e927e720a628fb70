"""Queries that maintain the raw archive and publish its readings as metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sensorlake.functions.times import HOUR_SECONDS, period_start
from sensorlake.plans import archive, snapshot, stores
from sensorlake.plans.indices import POLLUTANT_COLUMNS
from sensorlake.plans.metrics import keep_series_name, with_series
from sensorlake.plans.upkeep import run_nightly_maintenance
from sensorlake.queries.defaults import AS_OF, NIGHTLY_RUN_TIMES
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.store import StoredTable
from sensorlake.sources.workspace import new_run_folder


def expire_raw_readings(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    retention_days: int = archive.RETENTION_DAYS,
) -> DataFrame:
    """Apply the retention policy to a stored copy of the archive and report deletions per station.

    Raw readings are bulky and only needed for a month. Readings with an event time more than ``retention_days`` before
    ``as_of`` are deleted and their storage is reclaimed; readings with a null event time are retained. Returns one row
    per station, even if all of its readings are deleted.
    """
    archive_table = archive.raw_archive(spark, new_run_folder(spark, "raw_archive"))
    readings = Catalog(spark, folder).table("raw_readings")
    archive_table.replace(archive.with_event_date(readings))
    archive.apply_retention(archive_table, as_of, retention_days)
    archive_table.purge()
    return archive.retention_report(readings, archive_table.read())


def compact_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered readings, then write and return the archive.

    Duplicates share a station, event time and all eight values, and would make a window look more complete than it is.
    The row with the lowest id is kept, with the size of its group in ``copy_count``.
    """
    table = archive.raw_archive(spark, new_run_folder(spark, "raw_archive"))
    table.replace(
        archive.with_event_date(
            archive.without_copies(Catalog(spark, folder).table("raw_readings"))
        )
    )
    return table.read().drop("event_date")


def nightly_archive_upkeep(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime] = NIGHTLY_RUN_TIMES,
    retention_days: int = archive.RETENTION_DAYS,
) -> DataFrame:
    """Run nightly maintenance at each of ``run_times`` and return the hourly store.

    Starts from an empty archive and the hourly history. Each run ingests newly stored readings, aggregates them by
    hour, and removes duplicate and expired readings. Returns one row per station and hour, with the number of rows
    still in the archive and the number of readings they represent.
    """
    catalog = Catalog(spark, folder)
    run_dir = new_run_folder(spark, "upkeep")
    archive_table = archive.raw_archive(spark, f"{run_dir}/raw_archive")
    hourly_table = stores.window_store(spark, f"{run_dir}/hourly_means")
    readings = catalog.table("raw_readings")
    rules = catalog.rules()
    stores.initialize_history(hourly_table, catalog.table("hourly_history"))
    for as_of in run_times:
        run_nightly_maintenance(
            archive_table,
            hourly_table,
            rules,
            as_of,
            retention_days,
            readings,
            free_space=True,
        )
    retained = archive_table.read().withColumn(
        "window_start", period_start("event_time", HOUR_SECONDS)
    )
    count_exprs = {
        "archived_rows": count("*"),
        "archived_readings": F.sum(archive.get_copy_count(retained)),
    }
    archive_counts = retained.groupBy(*stores.WINDOW_KEYS).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    hourly_means = hourly_table.read().select(*stores.WINDOW_KEYS, *POLLUTANT_COLUMNS)
    return hourly_means.join(archive_counts, [*stores.WINDOW_KEYS], "left").fillna(
        0, [*count_exprs]
    )


def read_recent_archive(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return recent raw readings (the last hour by default) with each station's name and city.

    Intended for troubleshooting, so values are not validated and both ends of the range are inclusive.
    Unregistered stations have a null name and city.
    """
    catalog = Catalog(spark, folder)
    return archive.recent_readings(
        catalog.table("raw_readings"), catalog.table("stations"), as_of, lookback
    )


def export_metric_snapshot(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write and return each station's current raw values and indices as metrics with availability flags.

    Returns fourteen rows per station: eight from its latest reading in the last five minutes, and six from its latest
    closed window. Missing values are published as 0 with ``available`` set to 0.
    """
    catalog = Catalog(spark, folder)
    snapshot_table = StoredTable(spark, new_run_folder(spark, "metric_snapshot"))
    snapshot_table.replace(
        snapshot.metric_snapshot(catalog.table("raw_readings"), catalog.rules(), as_of)
    )
    return snapshot_table.read().drop("flag_metric")


def snapshot_samples(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's snapshot as 28 labelled samples (values and flags) in the format the dashboards read.

    Returns one row per series, such as ``aqi_max{station_id=7}``, with ``as_of`` as the timestamp.
    """
    catalog = Catalog(spark, folder)
    current_metrics = snapshot.metric_snapshot(
        catalog.table("raw_readings"), catalog.rules(), as_of
    )
    return keep_series_name(with_series(snapshot.to_samples(current_metrics, as_of)))


def readings_to_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the whole archive to metric rows with availability flags, to backfill a metrics store.

    Returns eight rows per reading that has an event time. Values are not validated; nulls are published as 0 with
    ``available`` set to 0.
    """
    catalog = Catalog(spark, folder)
    return snapshot.reading_metrics(catalog.table("raw_readings"), catalog.rules())


def resample_readings_on_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each station's readings onto a 15-second grid, as a metrics scraper would record them.

    Returns one row per station and step, so that stations can be compared at the same timestamps. The latest reading
    is forward-filled as a whole for up to five minutes; steps beyond that produce no rows.
    """
    return snapshot.resample_readings(Catalog(spark, folder).table("raw_readings"))


def latest_stored_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the indices and availability flags of each registered station's latest stored hour, regardless of age.

    Returns six rows per station. Missing values never fall back to earlier hours, and a station without history gets
    zeros.
    """
    catalog = Catalog(spark, folder)
    return snapshot.latest_hour_metrics(
        catalog.table("stations"), catalog.table("hourly_history"), catalog.rules()
    )
