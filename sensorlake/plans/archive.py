"""The raw archive of readings as ingested, partitioned by the UTC date of their event time."""

from __future__ import annotations

import logging
import operator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    min_by,
    when,
)

from sensorlake.functions.times import as_utc, epoch_micros, from_epoch_micros, utc_date
from sensorlake.rules import MEASURE_COLUMNS
from sensorlake.sources.store import (
    ConcurrentModificationError,
    Dates,
    WriterProgress,
    StoredTable,
    TableVersion,
)

ARCHIVE_COLUMNS = (
    "reading_id",
    "station_id",
    "stored_at",
    "event_time",
    *MEASURE_COLUMNS,
)
RETENTION_DAYS = 30
# Approximate row count at which a (station, event time) key is skewed and needs partial aggregation before a shuffle.
FLOOD_ROWS = 100_000

_EXPIRED_BEFORE = "expired_before"
_ROWS_PER_TASK = 500_000
_DRAWS_PER_FLOOD = 100

logger = logging.getLogger(__name__)


def raw_archive(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, "event_date")


def with_event_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_date", utc_date("event_time"))


def to_archive_rows(decoded_df: DataFrame) -> DataFrame:
    """Convert decoded messages to the archive schema without validation, using the message id as the reading id."""
    readings = decoded_df.withColumns(
        {"reading_id": col("message_id"), "stored_at": current_timestamp()}
    )
    return with_event_date(readings.select(*ARCHIVE_COLUMNS))


def get_copy_count(readings: DataFrame) -> Column:
    """Return the number of readings each row represents, defaulting to 1 for uncompacted rows."""
    default_count = lit(1).cast("bigint")
    return (
        coalesce("copy_count", default_count)
        if "copy_count" in readings.columns
        else default_count
    )


def readings_between(
    readings: DataFrame, start: datetime | None, end: datetime | None = None
) -> DataFrame:
    """Filter readings to an inclusive event time range, pruning date partitions when reading a stored archive."""
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            readings = readings.filter(compare(col("event_time"), as_utc(bound)))
            if "event_date" in readings.columns:
                readings = readings.filter(
                    compare(col("event_date"), as_utc(bound).date())
                )
    return readings


def recent_readings(
    archive: DataFrame, stations: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return readings from the ``lookback`` period up to ``as_of``, with the name and city of registered stations."""
    enriched_df = readings_between(archive, as_of - lookback, as_of).join(
        stations, "station_id", "left"
    )
    return enriched_df.select(
        "reading_id",
        "station_id",
        "station_name",
        "city",
        "event_time",
        *MEASURE_COLUMNS,
    )


def apply_retention(
    archive: StoredTable, as_of: datetime, days: int = RETENTION_DAYS
) -> int:
    """Delete readings whose event time is more than ``days`` before ``as_of``, and return the deleted row count.

    Only the cutoff date's partition is rewritten; earlier partitions are dropped. Readings with a null event time
    are retained.
    """
    cutoff = as_utc(as_of) - timedelta(days=days)
    base_version = archive.version()
    affected_dates = {
        day for day in base_version.dates() if day is not None and day <= cutoff.date()
    }
    expired_count = (
        archive.read(base_version, affected_dates)
        .filter(col("event_time") < cutoff)
        .count()
    )
    if expired_count:
        progress = WriterProgress(_EXPIRED_BEFORE, epoch_micros(cutoff))
        retained_df = readings_between(
            archive.read(base_version, {cutoff.date()}), cutoff
        )
        archive.replace(
            retained_df,
            affected_dates,
            base_version,
            None if base_version.covers(progress) else progress,
        )
    logger.info(
        "removed %d readings from before %s from %s",
        expired_count,
        cutoff,
        archive.path,
    )
    return expired_count


def get_retention_cutoff(archive: StoredTable) -> datetime | None:
    """Return the latest cutoff at which retention deleted readings, or None if it has never deleted any."""
    cutoff = archive.version().progress.get(_EXPIRED_BEFORE)
    return None if cutoff is None else from_epoch_micros(cutoff)


def retention_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report each station's row counts before and after retention, and its oldest retained event time."""
    before_stats = before.groupBy("station_id").agg(count("*").alias("rows_before"))
    after_stats = after.groupBy("station_id").agg(
        count("*").alias("rows_kept"), F.min("event_time").alias("oldest_kept")
    )
    rows_deleted = (col("rows_before") - col("rows_kept")).alias("rows_deleted")
    joined_df = before_stats.join(after_stats, "station_id", "left").fillna(
        0, ["rows_kept"]
    )
    return joined_df.select(
        "station_id", "rows_before", rows_deleted, "rows_kept", "oldest_kept"
    )


def without_copies(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by station, event time and measures, keeping the lowest id and the total ``copy_count``.

    Readings with a null event time are never treated as duplicates. Counts from earlier compactions carry over.
    Using an aggregate lets Spark combine heavily duplicated rows map-side, before the shuffle.
    """
    null_time_key = when(isnull("event_time"), col("reading_id"))
    return (
        readings.groupBy("station_id", "event_time", *MEASURE_COLUMNS, null_time_key)
        .agg(
            F.min("reading_id").alias("reading_id"),
            min_by("stored_at", "reading_id").alias("stored_at"),
            F.sum(get_copy_count(readings)).alias("copy_count"),
        )
        .select(*ARCHIVE_COLUMNS, "copy_count")
    )


def compact_archive(archive: StoredTable, since: datetime | None = None) -> int:
    """Deduplicate and compact the date partitions that have new rows, and return the number of rows removed.

    Dates before ``since`` are skipped if it is set. If a running stream concurrently merges a partition's files,
    that partition is deferred to the next run without blocking the others.
    """
    base_version = archive.version()
    df = archive.read(
        base_version,
        since
        and {
            day for day in base_version.dates() if day and day >= as_utc(since).date()
        },
    )
    dates = archive.dates_in(
        df.filter(isnull("copy_count")) if "copy_count" in df.columns else df
    )
    try:
        return _compact_dates(archive, dates) if dates else 0
    except ConcurrentModificationError:
        removed_count = 0
        for day in dates:
            try:
                removed_count += _compact_dates(archive, {day})
            except ConcurrentModificationError:
                logger.warning(
                    "%s of %s is being written to and was not compacted",
                    day,
                    archive.path,
                )
        return removed_count


def _compact_dates(archive: StoredTable, dates: Dates) -> int:
    base_version = archive.version()
    observation = Observation()
    row_count = archive.read(base_version, dates).count()
    deduped_df = _deduplicate_partitions(
        archive, base_version, dates, row_count
    ).observe(observation, count("*").alias("rows"))
    sorted_df = deduped_df.sortWithinPartitions(
        "event_date", "station_id", "event_time"
    )
    archive.replace(sorted_df, dates, base_version, arranged=True)
    return row_count - observation.get["rows"]


def _deduplicate_partitions(
    archive: StoredTable, version: TableVersion, dates: Dates, row_count: int
) -> DataFrame:
    """Deduplicate the ``row_count`` rows in ``dates``, so that each output partition spans only a few dates.

    A single range shuffle on event time co-locates duplicates and clusters rows by date. Dates with skewed keys take
    two shuffles, so that duplicates are partially aggregated first. Skew is detected by sampling, which affects only
    the execution plan, never the result.
    """
    sample_df = archive.read(version, dates).sample(
        _DRAWS_PER_FLOOD / FLOOD_ROWS, seed=0
    )
    key_counts = sample_df.groupBy("event_date", "station_id", "event_time").count()
    skewed_dates = archive.dates_in(key_counts.filter(col("count") >= _DRAWS_PER_FLOOD))
    non_skewed_df = archive.read(version, set(dates) - skewed_dates)
    partitioned_df = non_skewed_df.repartitionByRange(
        row_count // _ROWS_PER_TASK + 1, "event_time", "station_id"
    )
    deduped_df = with_event_date(without_copies(partitioned_df))
    if not skewed_dates:
        return deduped_df
    return deduped_df.union(
        with_event_date(without_copies(archive.read(version, skewed_dates))).hint(
            "rebalance", "event_date"
        )
    )
