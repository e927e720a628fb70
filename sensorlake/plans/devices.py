"""Per-device profiling and storage for wide, sparse exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    median,
    unix_seconds,
    when,
)

from sensorlake.functions.times import DAY_SECONDS
from sensorlake.operators.buckets import with_previous_row
from sensorlake.operators.groups import top_n_per_group
from sensorlake.operators.profiling import (
    drop_empty_columns,
    count_non_missing,
    non_missing_conditions,
)
from sensorlake.plans.fusion import (
    TOLERANCE_SECONDS,
    filter_timestamped_rows,
    with_event_time,
)
from sensorlake.rules import MEASURE_COLUMNS
from sensorlake.sources.store import StoredTable

USED_COLUMNS = (
    "time_text",
    "site_id",
    "room_id",
    *MEASURE_COLUMNS,
    "lat",
    "lon",
    "gps_spd",
)


def select_measures(device_readings: DataFrame) -> DataFrame:
    """Select rows with a non-null ``device_id``, omitting columns known to be empty, constant or unused."""
    return device_readings.filter(isnotnull("device_id")).select(
        "row_id", "device_id", *USED_COLUMNS
    )


def profile_device_columns(device_readings: DataFrame) -> DataFrame:
    """Count non-missing values per device and column, omitting columns that the device never populates."""
    counts = count_non_missing(
        select_measures(device_readings), ["device_id"], USED_COLUMNS
    )
    return counts.filter(col("filled_rows") > 0).withColumnRenamed(
        "total_rows", "device_rows"
    )


def earliest_rows(device_readings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows per device, ordered by rounded event time."""
    earliest_df = top_n_per_group(
        _select_timestamped_measures(device_readings),
        ["device_id"],
        ["reading_time", "row_id"],
        limit,
        "row_rank",
    )
    return earliest_df.select(
        "device_id", "row_rank", "row_id", "reading_time", *MEASURE_COLUMNS
    )


def cadence(
    device_readings: DataFrame, gap_threshold_seconds: int = 2 * TOLERANCE_SECONDS
) -> DataFrame:
    """Summarise the gaps between each device's distinct reading times. Wide gaps leave periods fusion cannot match.

    Gaps are whole seconds that sum to the duration of the series, so a year has fewer than 8,000 distinct gap values.
    The exact median is therefore safe to compute at any reporting frequency.
    """
    reading_times = (
        _select_timestamped_measures(device_readings)
        .select("device_id", "reading_time")
        .distinct()
    )
    gap_seconds = unix_seconds("reading_time") - unix_seconds("previous.reading_time")
    return (
        with_previous_row(
            reading_times, ["device_id"], "reading_time", bucket_seconds=DAY_SECONDS
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("time_count"),
            median(gap_seconds).alias("median_gap"),
            F.max(gap_seconds).alias("max_gap"),
            count_if(gap_seconds > gap_threshold_seconds).alias("wide_gaps"),
        )
    )


class DeviceStore:
    """A table of export rows clustered by device.

    One directory per device would create millions of small files, with paths built from ids that may contain any
    character. Instead, rows are range-partitioned and sorted by device, so single-device reads skip the row groups of
    other devices, and a high-volume device is spread over several files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = StoredTable(spark, path)

    def write(self, device_readings: DataFrame) -> None:
        partitioned_df = select_measures(device_readings).repartitionByRange(
            "device_id", "row_id"
        )
        self._rows.replace(partitioned_df.sortWithinPartitions("device_id", "row_id"))

    def devices(self) -> DataFrame:
        """Return the row count, populated columns and first and last event time of each stored device."""
        df = self._rows.read()
        populated_columns = (
            when(bool_or(has_value), name)
            for name, has_value in non_missing_conditions(
                df, sorted(USED_COLUMNS)
            ).items()
        )
        return (
            with_event_time(df)
            .groupBy("device_id")
            .agg(
                count("*").alias("row_count"),
                concat_ws(",", *populated_columns).alias("kept_columns"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )

    def read(self, device_id: str) -> DataFrame:
        """Read one device's rows, dropping the columns that it never populates."""
        return drop_empty_columns(
            self._rows.read()
            .filter(col("device_id") == device_id)
            .select(*USED_COLUMNS)
        )


def _select_timestamped_measures(device_readings: DataFrame) -> DataFrame:
    return filter_timestamped_rows(with_event_time(select_measures(device_readings)))
