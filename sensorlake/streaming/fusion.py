"""Streaming sensor fusion of device readings.

An arbitrarily late row may be a closer match than the one already used. Instead of waiting for a watermark, each
micro-batch therefore recomputes the fusion for the minutes around its rows and appends the results as revisions.
The cost scales with the batch size, and no rows are dropped or delayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import period_number, plus_seconds, utc_date
from sensorlake.operators.groups import last_row_per_group
from sensorlake.plans import fusion
from sensorlake.rules import MEASURE_COLUMNS
from sensorlake.sources.store import Dates, WriterProgress, StoredTable
from sensorlake.streaming.runner import StreamRunner

_ROW_ID = ("row_id",)
_REVISION_COLUMNS = ("station_id", "reading_time", *MEASURE_COLUMNS, "reading_date")


class StreamingFusion:
    """Maintains the received device rows and a revision log of fused readings, both partitioned by date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance_seconds: int = fusion.TOLERANCE_SECONDS,
    ) -> None:
        self.received = StoredTable(spark, f"{folder}/received", "reading_date")
        self.revisions = StoredTable(spark, f"{folder}/revisions", "reading_date")
        self.tolerance_seconds = tolerance_seconds

    def start(
        self, device_readings: DataFrame, devices: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        input_df = fusion.prepare_fusion_input(device_readings, devices, _ROW_ID)
        self.revisions.create(self._as_revision(input_df).schema)
        return runner.each_cached_batch(
            "fusion",
            input_df.withColumn("reading_date", utc_date("reading_time")),
            self._fuse,
        )

    def readings(self, dates: Dates | None = None) -> DataFrame:
        """Return each particulate row's latest fused revision if it is complete, optionally filtered by date."""
        latest_revisions = _get_latest_revisions(self.revisions.read(dates=dates))
        return fusion.filter_complete_readings(
            latest_revisions.drop("revision", "reading_date")
        )

    def compact(self, dates: Dates | None = None) -> None:
        """Remove all superseded revisions. The stream already removes most of them when it merges its writes."""
        base_version = self.revisions.version()
        self.revisions.replace(
            _get_latest_revisions(self.revisions.read(base_version, dates)),
            dates,
            base_version,
        )

    def _fuse(self, batch: DataFrame, progress: WriterProgress) -> None:
        self.received.append(batch, progress)
        matched = fusion.match_devices(
            self._surroundings(batch), _ROW_ID, self.tolerance_seconds
        )
        self.revisions.append(
            self._as_revision(fusion.combine_measures(matched, _ROW_ID)),
            progress,
            _get_latest_revisions,
        )

    def _as_revision(self, readings: DataFrame) -> DataFrame:
        revision = lit(self.revisions.version().number).cast("bigint").alias("revision")
        return readings.withColumn("reading_date", utc_date("reading_time")).select(
            *_ROW_ID, revision, *_REVISION_COLUMNS
        )

    def _surroundings(self, batch: DataFrame) -> DataFrame:
        """Return the received particulate rows that the batch may affect, and all their candidate matches.

        Time is bucketed into slots as wide as the tolerance. Affected rows lie within one slot of a batch row, and
        their candidates within two.
        """
        slots = (
            batch.select("station_id", self._slot().alias("slot"))
            .distinct()
            .withColumn("shift", explode(lit([-2, -1, 0, 1, 2])))
            .groupBy("station_id", (col("slot") + col("shift")).alias("slot"))
            .agg(bool_or(F.abs("shift") <= 1).alias("affected"))
        )
        return (
            self._received_during(batch, 3 * self.tolerance_seconds)
            .withColumn("slot", self._slot())
            # AQE splits a skewed slot only if both sides of the join come directly from a shuffle.
            .join(slots.hint("rebalance"), ["station_id", "slot"])
            .filter(col("affected") | (col("device_kind") != fusion.ANCHOR_KIND))
        )

    def _received_during(self, batch: DataFrame, margin_seconds: int) -> DataFrame:
        """Read the received rows within the batch's dates and time range, plus a margin, pruning other files."""
        lower_bound = plus_seconds("reading_time", -margin_seconds)
        upper_bound = plus_seconds("reading_time", margin_seconds)
        time_range = batch.agg(
            flatten(
                collect_set(sequence(utc_date(lower_bound), utc_date(upper_bound)))
            ).alias("dates"),
            unix_micros(F.min(lower_bound)).alias("start"),
            unix_micros(F.max(upper_bound)).alias("end"),
        ).first()
        start = timestamp_micros(lit(time_range.start))
        end = timestamp_micros(lit(time_range.end))
        return self.received.read(dates=set(time_range.dates)).filter(
            col("reading_time").between(start, end)
        )

    def _slot(self) -> Column:
        return period_number("reading_time", self.tolerance_seconds)


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    return last_row_per_group(revisions, _ROW_ID, ["revision"], _REVISION_COLUMNS)
