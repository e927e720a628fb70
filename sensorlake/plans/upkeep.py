"""Nightly maintenance of the raw archive: ingest, aggregate, deduplicate, apply retention and purge."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, unix_micros, when

from sensorlake.functions.times import as_utc
from sensorlake.plans.archive import (
    RETENTION_DAYS,
    apply_retention,
    compact_archive,
    with_event_date,
)
from sensorlake.plans.stores import merge_into_history, merged_readings
from sensorlake.rules import Rules
from sensorlake.sources.store import StoredTable

logger = logging.getLogger(__name__)


class MaintenanceReport(NamedTuple):
    """Counts of the archive rows deleted and the folders purged by a maintenance run."""

    copies: int
    expired: int
    freed_folders: int


def run_nightly_maintenance(
    archive: StoredTable,
    hourly_store: StoredTable,
    rules: Rules,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
    incoming: DataFrame | None = None,
    free_space: bool = False,
) -> MaintenanceReport:
    """Archive the ``incoming`` readings stored by ``as_of`` and not yet ingested, then maintain the archive.

    Readings are aggregated before any are deleted, and every step detects its own pending work, so a run can be
    repeated or resumed. ``free_space`` purges the superseded folders written by these two table instances; enable
    it only when there are no concurrent readers.
    """
    if incoming is not None:
        eligible_readings = with_event_date(
            incoming.filter(col("stored_at") <= as_utc(as_of))
        )
        archive.create(eligible_readings.schema)
        ingested_ids = (
            archive.read()
            .select("reading_id")
            .union(merged_readings(hourly_store).select("reading_id"))
        )
        archive.append(_exclude_ingested_readings(eligible_readings, ingested_ids))
    merge_into_history(hourly_store, archive.read(), rules, stable=True)
    duplicate_count = compact_archive(archive)
    expired_count = apply_retention(archive, as_of, retention_days)
    report = MaintenanceReport(
        duplicate_count,
        expired_count,
        archive.purge() + hourly_store.purge() if free_space else 0,
    )
    logger.info(
        "the night of %s deleted %d copies and %d expired rows, and freed %d folders",
        as_of,
        *report,
    )
    return report


def _exclude_ingested_readings(
    readings: DataFrame, ingested_ids: DataFrame
) -> DataFrame:
    """Return the readings whose id is not in ``ingested_ids``.

    An id-only join finds the ``stored_at`` range where old and new readings overlap. Full rows are joined only there.
    """
    stored_micros = unix_micros(col("stored_at").cast("timestamp"))
    is_new = isnull("is_taken")
    ingested_flags = ingested_ids.distinct().withColumn("is_taken", lit(True))
    flagged = readings.select("reading_id", "stored_at").join(
        ingested_flags, "reading_id", "left"
    )
    first_new, last_ingested = flagged.agg(
        F.min(when(is_new, stored_micros)), F.max(when(~is_new, stored_micros))
    ).first()
    if first_new is None:
        return readings.limit(0)
    if last_ingested is None or last_ingested < first_new:
        return readings.filter(stored_micros >= first_new)
    new_in_overlap = readings.filter(
        stored_micros.between(first_new, last_ingested)
    ).join(ingested_ids, "reading_id", "left_anti")
    return readings.filter(stored_micros > last_ingested).unionByName(new_in_overlap)
