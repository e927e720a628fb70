"""Profiling and sensor fusion queries over the combined device export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.profiling import distinct_values, null_profile
from sensorlake.plans import devices, fusion
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.exports import TEXT_COLUMNS
from sensorlake.sources.workspace import new_run_folder


def device_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the columns of the combined export by their share of null or NaN values.

    Returns one row per column. Use it as a first check on an export, to find columns that are not worth keeping.
    """
    return null_profile(Catalog(spark, folder).table("device_readings"))


def metadata_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows for each distinct device, placement, application, site and room.

    Returns one row per column and value. Null counts as a distinct value and strings are compared exactly, to expose
    labels that differ only in case or whitespace.
    """
    return distinct_values(
        Catalog(spark, folder).table("device_readings"), TEXT_COLUMNS
    )


def device_capabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Report column completeness for each device.

    Returns one row per device and column that it populates at least once. This shows which devices can serve as a
    station's particulate, gas and ozone source.
    """
    return devices.profile_device_columns(
        Catalog(spark, folder).table("device_readings")
    )


def split_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export so that each device can be read back with only its own columns, and list the devices.

    Returns one row per device, with its row count, its columns and the range of its parseable timestamps.
    """
    store = devices.DeviceStore(spark, new_run_folder(spark, "by_device"))
    store.write(Catalog(spark, folder).table("device_readings"))
    return store.devices()


def earliest_device_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's first five rows in time order.

    Previews the fusion input: timestamps are rounded to the second, and rows with unparseable ones are excluded.
    """
    return devices.earliest_rows(Catalog(spark, folder).table("device_readings"))


def device_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Report each device's observed reporting interval and the number of gaps too wide for fusion.

    Returns one row per device, based on the gaps between its distinct timestamps rounded to the second. A gap is wide
    if it exceeds twice the fusion tolerance.
    """
    return devices.cadence(Catalog(spark, folder).table("device_readings"))


def asof_join_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Join each particulate row to its station's nearest gas row within one minute.

    Devices have independent clocks, so their timestamps do not align. ``offset_seconds`` is the time difference to the
    matched row. Unmatched rows have null gas columns.
    """
    return fusion.nearest_gas_readings(_load_fusion_input(spark, folder))


def fuse_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Fuse the combined export into complete readings in batch mode.

    Returns each particulate row that has all eight values after joining the nearest gas and ozone rows within a minute.
    """
    return fusion.fuse_sensors(_load_fusion_input(spark, folder), ["row_id"])


def fusion_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows fusion retains per station at several tolerances, and at which stage it drops the rest.

    Returns one row per station and tolerance (15, 30, 60 and 120 seconds), to help tune the tolerance.
    """
    return fusion.fusion_yield(_load_fusion_input(spark, folder))


def _load_fusion_input(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    return fusion.prepare_fusion_input(
        catalog.table("device_readings"), catalog.table("devices"), ["row_id"]
    )
