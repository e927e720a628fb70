"""Stores for five-minute indices and hourly means, which are retained after the raw readings expire.

``merge_action`` records the last operation on each row: ``kept`` as first written, or ``inserted`` or
``updated`` for late-arriving readings.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorlake.functions.times import as_utc, period_start, utc_date
from sensorlake.functions.values import is_finite
from sensorlake.plans.archive import get_copy_count, readings_between, with_event_date
from sensorlake.plans.indices import (
    MEAN_COLUMNS,
    window_indices,
    window_means,
    window_totals,
)
from sensorlake.rules import (
    FIVE_MINUTES,
    MEASURE_COLUMNS,
    ONE_HOUR,
    POLLUTANTS,
    WEATHER_MEANS,
    Period,
    Rules,
)
from sensorlake.sources.store import Dates, WriterProgress, StoredTable
from sensorlake.sources.workspace import materialize, temporary_folder

WINDOW_KEYS = ("station_id", "window_start")

_MERGE_COUNT_KEY = "merges"
_LEDGER_SCHEMA = "reading_id BIGINT, event_time TIMESTAMP, content BIGINT, copy_count BIGINT, merge_no INT, event_date DATE"


def window_store(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, "window_date")


def to_window_store_rows(windows: DataFrame) -> DataFrame:
    """Convert scored windows to index store rows with initial merge metadata."""
    merge_defaults = {"merge_action": lit("kept"), "previous_aqi_max": col("aqi_max")}
    return _with_window_date(windows.withColumns(merge_defaults))


def filter_to_full_windows(
    readings: DataFrame,
    since: datetime | None,
    until: datetime,
    period: Period = FIVE_MINUTES,
) -> DataFrame:
    """Keep the readings whose windows lie entirely within the time range.

    Only those are safe to rebuild when earlier readings have expired, or later windows are open in the live service.
    """
    window_start = period_start("event_time", period.seconds)
    is_in_range = window_start <= as_utc(until) - timedelta(seconds=period.seconds)
    if since:
        is_in_range &= window_start >= as_utc(since)
    return readings_between(readings, since, until).filter(is_in_range)


def backfill_windows(
    store: StoredTable, readings: DataFrame, rules: Rules, period: Period = FIVE_MINUTES
) -> None:
    """Rebuild and upsert every window that contains one of the readings. Other stored windows are unchanged."""
    store.upsert(
        to_window_store_rows(window_indices(readings, rules, period)), WINDOW_KEYS
    )


def upsert_windows(
    store: StoredTable,
    archive: DataFrame,
    stored_since: datetime | None,
    rules: Rules,
    period: Period = FIVE_MINUTES,
    complete_from: datetime | None = None,
) -> None:
    """Upsert the windows for readings archived since ``stored_since``, rewriting only the affected date partitions.

    A window is rebuilt from all its archived readings, including compacted duplicates, and replaces the stored row
    only if its reading count is higher, so reruns are idempotent. A window that starts before ``complete_from``
    may have lost readings to retention, so it is insert-only.
    """
    window_date = utc_date(period_start("event_time", period.seconds)).alias(
        "window_date"
    )
    timestamped = archive.filter(isnotnull("event_time"))
    new_readings = (
        timestamped.filter(col("stored_at") >= as_utc(stored_since))
        if stored_since
        else timestamped
    )
    dates = store.dates_in(new_readings.select(window_date))
    if not dates:
        return
    partition_date = (
        col("event_date") if "event_date" in archive.columns else window_date
    )
    affected_readings = timestamped.filter(
        partition_date.isin([day.isoformat() for day in dates])
    )
    rebuilt = to_window_store_rows(window_indices(affected_readings, rules, period))

    store.create(rebuilt.schema)
    base_version = store.version()
    stored = store.read(base_version, dates)
    candidates = stored.withColumn("is_new", lit(False)).unionByName(
        rebuilt.withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    is_partial = is_new & (
        col("window_start") < as_utc(complete_from) if complete_from else False
    )
    priority_window = Window.partitionBy(*WINDOW_KEYS).orderBy(
        is_partial, desc("reading_count"), is_new
    )
    action = when(lead("is_new").over(priority_window).isNull(), "inserted").otherwise(
        "updated"
    )
    ranked = candidates.withColumns(
        {
            "rank": row_number().over(priority_window),
            "merge_action": when(is_new, action).otherwise(col("merge_action")),
            "previous_aqi_max": when(
                is_new, lead("aqi_max").over(priority_window)
            ).otherwise(col("previous_aqi_max")),
        }
    )
    store.replace(
        ranked.filter(col("rank") == 1).select(*stored.columns), dates, base_version
    )


def initialize_history(store: StoredTable, history: DataFrame) -> None:
    """Load existing hourly means into an hourly store, deduplicated by station and hour."""
    hourly_means = history.dropDuplicates(list(WINDOW_KEYS))
    store.replace(
        _with_window_date(hourly_means.withColumn("merge_action", lit("kept")))
    )


def merge_into_history(
    store: StoredTable, archive: DataFrame, rules: Rules, stable: bool = False
) -> bool:
    """Merge unprocessed readings into the hourly store, and return whether there were any.

    A ledger table tracks merged readings, so the job can run on the whole archive every night, regardless of when
    or how often a reading was archived. Ledger entries are written first, tagged with the merge number, and count
    as committed only once the store reaches that number; entries left by an interrupted attempt are replaced.

    New readings are materialized first, unless the archive is ``stable``: its reads are repeatable, as with files
    or a fixed version of a stored table.
    """
    base_version = store.version()
    ledger = _open_ledger(store)
    progress = WriterProgress(
        _MERGE_COUNT_KEY, base_version.progress.get(_MERGE_COUNT_KEY, 0) + 1
    )
    merge_no = lit(progress.position).alias("merge_no")
    with temporary_folder(store.spark) as temp_dir:
        new_readings = _find_new_readings(store, archive, stable, temp_dir)
        if new_readings.isEmpty():
            return False
        entries = (
            with_event_date(new_readings)
            .select("*", merge_no)
            .select(*StructType.fromDDL(_LEDGER_SCHEMA).names)
        )
        if not ledger.append(entries, progress):
            ledger.upsert(
                entries, ["merge_no"], replacing=store.spark.range(1).select(merge_no)
            )
        hourly_means = window_means(
            window_totals(new_readings, rules, ONE_HOUR)
        ).select(*WINDOW_KEYS, *MEAN_COLUMNS)
        added = materialize(
            _with_window_date(hourly_means.withColumn("merge_action", lit("inserted"))),
            temp_dir,
        )
        dates = store.dates_in(added)
        merged = (
            _with_window_date(
                _merge_hourly_means(store.read(base_version, dates), added)
            )
            if base_version.schema
            else added
        )
        return store.replace(merged, dates, base_version, progress)


def merged_readings(store: StoredTable) -> DataFrame:
    """Return the committed ledger entries of an hourly store, including readings with a null event time."""
    return (
        _open_ledger(store)
        .read()
        .filter(col("merge_no") <= store.version().progress.get(_MERGE_COUNT_KEY, 0))
    )


def _open_ledger(store: StoredTable) -> StoredTable:
    ledger = StoredTable(store.spark, f"{store.path}/merged_readings", "event_date")
    ledger.create(StructType.fromDDL(_LEDGER_SCHEMA))
    return ledger


def _find_new_readings(
    store: StoredTable, archive: DataFrame, stable: bool, temp_dir: str
) -> DataFrame:
    """Return unmerged readings with their ``content`` hash. Dates absent from the ledger skip the join."""
    readings = archive.withColumn("copy_count", get_copy_count(archive))
    readings = readings.select(
        "reading_id", "station_id", "event_time", *MEASURE_COLUMNS, "copy_count"
    )
    dates = _open_ledger(store).version().dates()
    dates = dates and dates & {
        day for (day,) in readings.select(utc_date("event_time")).distinct().collect()
    }
    ledger_df = merged_readings(store).filter(_is_in_dates(col("event_date"), dates))
    is_ledger_date = _is_in_dates(utc_date("event_time"), dates)
    new_readings = readings.filter(~is_ledger_date)
    if dates:
        late_readings = _exclude_merged_readings(
            readings.filter(is_ledger_date), ledger_df
        )
        new_readings = new_readings.unionByName(
            materialize(late_readings, temp_dir) if stable else late_readings
        )
    return (new_readings if stable else materialize(new_readings, temp_dir)).withColumn(
        "content", _content_hash()
    )


def _is_in_dates(date_column: Column, dates: Dates) -> Column:
    return when(date_column.isNull(), None in dates).otherwise(
        date_column.isin([day.isoformat() for day in dates if day])
    )


def _content_hash() -> Column:
    return xxhash64("station_id", *MEASURE_COLUMNS, *map(isnull, MEASURE_COLUMNS))


def _exclude_merged_readings(readings: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the archive rows with readings missing from the ledger, with the unmerged count as ``copy_count``.

    Readings are matched by id. Compaction drops the ids of duplicates, so those are counted by content hash.
    """
    copy_count = col("copy_count")
    micros = coalesce(unix_micros("event_time"), lit(0))
    entries = ledger_df.select("reading_id", "content", micros, copy_count).toDF(
        "merged_id", "content", "micros", "known"
    )
    # Compute the readings' join keys in the condition to avoid shuffling them as extra columns.
    join_condition = (_content_hash() == col("content")) & (micros == col("micros"))
    uncompacted = readings.filter(copy_count == 1).join(
        entries, join_condition & (col("reading_id") == col("merged_id")), "left_anti"
    )
    merged_counts = entries.groupBy("content", "micros").agg(
        F.sum("known").alias("known")
    )
    compacted = (
        readings.filter(copy_count > 1)
        .join(merged_counts, join_condition, "left")
        .fillna(0, ["known"])
    )
    return uncompacted.union(
        compacted.withColumn("copy_count", copy_count - col("known"))
        .filter(copy_count > 0)
        .select(readings.columns)
    )


def _merge_hourly_means(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge pollutant means weighted by count. Weather means have no counts, so a finite stored value is kept."""
    is_unchanged = isnull("added.merge_action")
    updates = {
        "merge_action": when(isnull("stored.merge_action"), "inserted").otherwise(
            "updated"
        )
    }
    for p in POLLUTANTS:
        old_mean = col(f"stored.{p.mean}")
        new_mean = col(f"added.{p.mean}")
        new_count = col(f"added.{p.count}")
        old_count = when(is_finite(old_mean), col(f"stored.{p.count}")).otherwise(0)
        weighted_mean = try_divide(
            old_mean * old_count + new_mean * new_count, old_count + new_count
        )
        updates[p.mean] = (
            when(old_count == 0, new_mean)
            .when(new_count == 0, old_mean)
            .otherwise(weighted_mean)
        )
        updates[p.count] = old_count + new_count
    for name in WEATHER_MEANS.values():
        updates[name] = when(
            is_finite(f"stored.{name}"), col(f"stored.{name}")
        ).otherwise(col(f"added.{name}"))
    columns = (
        when(is_unchanged, col(f"stored.{name}")).otherwise(expr).alias(name)
        for name, expr in updates.items()
    )
    return (
        stored.alias("stored")
        .join(added.alias("added"), list(WINDOW_KEYS), "full")
        .select(*WINDOW_KEYS, *columns)
    )


def _with_window_date(windows: DataFrame) -> DataFrame:
    return windows.withColumn("window_date", utc_date("window_start"))
