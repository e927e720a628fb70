"""Prevent clock skew at one station from closing the windows of all stations.

Windows close relative to the frontier, the maximum event time accepted so far. A single clock that is a year ahead
would advance it enough to make every valid reading late. Readings whose event time is too far ahead of their
arrival time are therefore quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import period_start, plus_seconds
from sensorlake.plans.archive import raw_archive, with_event_date
from sensorlake.rules import FIVE_MINUTES, Period
from sensorlake.sources.store import WriterProgress, StoredTable
from sensorlake.streaming.runner import StreamRunner
from sensorlake.streaming.watermark import GUARDED_WATERMARK, Watermark

ACCEPTED = "accepted"


def is_window_closed(
    time_column: str, frontier_micros: int | None, watermark: Watermark, period: Period
) -> Column:
    """Check whether the frontier has reached the end of a timestamp's window plus the allowed lateness.

    Evaluates to false if the timestamp or the frontier is null.
    """
    closes_at = plus_seconds(
        period_start(time_column, period.seconds),
        period.seconds + watermark.lateness_seconds,
    )
    return (unix_micros(closes_at) <= lit(frontier_micros)).eqNullSafe(True)


def classify_event_time(
    arrival_column: str,
    frontier_micros: int | None,
    watermark: Watermark,
    period: Period,
) -> Column:
    """Classify ``event_time`` as ``no_time``, ``ahead``, ``late`` or ``accepted``, in that order of precedence."""
    return (
        when(isnull("event_time"), "no_time")
        .when(watermark.is_ahead(arrival_column), "ahead")
        .when(
            is_window_closed("event_time", frontier_micros, watermark, period), "late"
        )
        .otherwise(ACCEPTED)
    )


@dataclass(frozen=True)
class ClockGuard:
    """Routes a stream of readings to the ``accepted`` and ``quarantine`` tables.

    ``verdicts`` logs each reading's classification and whether it would have been late without the guard.
    ``frontiers`` holds a single row with the guarded and unguarded frontiers.
    """

    accepted: StoredTable
    quarantine: StoredTable
    verdicts: StoredTable
    frontiers: StoredTable

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> ClockGuard:
        other_tables = (
            StoredTable(spark, f"{folder}/{name}")
            for name in ("quarantine", "verdicts", "frontiers")
        )
        return cls(raw_archive(spark, f"{folder}/accepted"), *other_tables)

    def start(
        self,
        readings_df: DataFrame,
        runner: StreamRunner,
        watermark: Watermark = GUARDED_WATERMARK,
        period: Period = FIVE_MINUTES,
    ) -> StreamingQuery:
        """Start the query. The frontiers are written last, so that a retried batch is classified identically."""
        is_accepted = col("verdict") == ACCEPTED
        event_micros = unix_micros("event_time")

        def build_outputs(
            batch_df: DataFrame,
            guarded_frontier: int | None,
            unguarded_frontier: int | None,
        ) -> list[DataFrame]:
            classified_df = batch_df.withColumn(
                "verdict",
                classify_event_time("stored_at", guarded_frontier, watermark, period),
            )
            late_without_guard = is_window_closed(
                "event_time", unguarded_frontier, watermark, period
            ).alias("late_without_guard")
            return [
                with_event_date(classified_df.filter(is_accepted).drop("verdict")),
                classified_df.filter(~is_accepted),
                classified_df.select(
                    "reading_id",
                    "station_id",
                    "stored_at",
                    "verdict",
                    late_without_guard,
                ),
                classified_df.agg(
                    greatest(
                        F.max(when(is_accepted, event_micros)), lit(guarded_frontier)
                    ).alias("guarded"),
                    greatest(F.max(event_micros), lit(unguarded_frontier)).alias(
                        "unguarded"
                    ),
                ),
            ]

        def process_batch(batch_df: DataFrame, progress: WriterProgress) -> None:
            *append_dfs, frontiers_df = build_outputs(
                batch_df, *(self.frontiers.read().first() or (None, None))
            )
            for table, df in zip(tables, append_dfs):
                table.append(df, progress)
            self.frontiers.replace(frontiers_df, progress=progress)

        tables = (self.accepted, self.quarantine, self.verdicts, self.frontiers)
        for table, df in zip(tables, build_outputs(readings_df, None, None)):
            table.create(df.schema)
        return runner.each_cached_batch("clock_guard", readings_df, process_batch)

    def set_aside(self) -> dict[str, int]:
        """Count quarantined readings by verdict."""
        return {
            verdict: count
            for verdict, count in self.quarantine.read()
            .groupBy("verdict")
            .count()
            .collect()
        }
