"""Queries over export and CSV files, read from the ``export_files`` and ``csv_files`` subfolders or tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.profiling import histograms
from sensorlake.plans import exports
from sensorlake.plans.archive import raw_archive
from sensorlake.plans.indices import WINDOW_COLUMNS
from sensorlake.plans.stores import window_store
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.csv_files import (
    extract_csv_readings,
    load_csv,
    read_station_csv,
)
from sensorlake.sources.exports import parse_exports, explode_exports
from sensorlake.sources.store import StoredTable
from sensorlake.sources.workspace import new_run_folder

HISTOGRAM_MEASURES = (
    "humidity",
    "temperature",
    "bme_pressure",
    "co_ppm",
    "no2_ppm",
    "o3_ppb",
)


def audit_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each export file for readability, shape, missing measures and duplicate uploads.

    Returns one row per file, for review before loading. ``duplicate_of`` is the lowest id of an earlier file with
    identical content.
    """
    catalog = Catalog(spark, folder)
    return exports.audit_files(catalog.files("export_files"), catalog.rules()).drop(
        "file_name"
    )


def profile_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the columns of all export files by their share of missing values.

    Returns one row per column name found in any readable file. A value is missing if it is null, NaN, or absent from
    its row or file. Unreadable files are recorded in a separate table.
    """
    quarantine = StoredTable(spark, new_run_folder(spark, "unreadable_exports"))
    return exports.profile_files(
        Catalog(spark, folder).files("export_files"), quarantine
    )


def stack_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the export files into the wide, sparse table that the device reports read.

    Returns every row of every readable file, with all known columns and the timestamp still as a string.
    """
    catalog = Catalog(spark, folder)
    return explode_exports(
        parse_exports(catalog.files("export_files")), catalog.rules()
    )


def load_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export files into one typed table, quarantining unreadable files, and return the table.

    Returns every row of every readable file. Values are resolved by each file's own column names, and are null if they
    cannot be parsed.
    """
    catalog = Catalog(spark, folder)
    run_dir = new_run_folder(spark, "loaded_exports")
    table = StoredTable(spark, f"{run_dir}/rows")
    quarantine = StoredTable(spark, f"{run_dir}/quarantine")
    exports.load_files(
        catalog.files("export_files"), catalog.rules(), table, quarantine
    )
    return table.read()


def fuse_exports_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Fuse the export files into complete readings, write them as CSV and read the result back.

    Each particulate row is joined to its station's nearest gas and ozone rows within one minute, and is kept if it then
    has all eight values. Missing-value counts before and after fusion are written alongside the CSV.
    """
    catalog = Catalog(spark, folder)
    run_dir = new_run_folder(spark, "fused_exports")
    report = StoredTable(spark, f"{run_dir}/report")
    exports.fuse_to_csv(
        catalog.files("export_files"),
        catalog.table("devices"),
        catalog.rules(),
        f"{run_dir}/csv",
        report,
    )
    return read_station_csv(spark, f"{run_dir}/csv")


def fusion_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing values per measure in the export files, after matching and in the fused readings.

    Returns one row per stage and measure. This shows which kind of device causes fusion to drop the most rows.
    """
    catalog = Catalog(spark, folder)
    _, report = exports.fuse_files(
        catalog.files("export_files"), catalog.table("devices"), catalog.rules()
    )
    return report


def exports_to_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the index store from the export files, via fusion, messages and the archive, and return it.

    Historical data goes through the same pipeline as live data, so it gets the same indices. Returns one row per
    station and five-minute window.
    """
    catalog = Catalog(spark, folder)
    run_dir = new_run_folder(spark, "replayed_exports")
    index_table = window_store(spark, f"{run_dir}/window_indices")
    exports.backfill_indices_from_exports(
        catalog.files("export_files"),
        catalog.table("devices"),
        catalog.rules(),
        messages=StoredTable(spark, f"{run_dir}/messages"),
        archive=raw_archive(spark, f"{run_dir}/raw_archive"),
        windows=index_table,
    )
    return index_table.read().select("station_id", *WINDOW_COLUMNS)


def load_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fused CSV files into one typed table, using each file's own header, and return the table.

    Returns one row per non-empty data line, with its original timestamp. Unparseable values become null; no line is
    dropped.
    """
    catalog = Catalog(spark, folder)
    table = StoredTable(spark, new_run_folder(spark, "loaded_csv"))
    load_csv(catalog.files("csv_files"), catalog.rules(), table)
    return table.read()


def fused_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of six fused measures, with thirty equal-width bins each.

    Returns one row per measure and bin, including empty bins. Out-of-range values are counted to keep faults visible.
    """
    catalog = Catalog(spark, folder)
    return histograms(
        extract_csv_readings(catalog.files("csv_files"), catalog.rules()),
        HISTOGRAM_MEASURES,
    )
