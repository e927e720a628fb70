"""Per-station streaming views of the message topic: latest readings, deduplication, sliding indices and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    session_window,
    sha2,
    timestamp_micros,
    unhex,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import utc_date
from sensorlake.operators.groups import last_row_per_group
from sensorlake.plans.indices import (
    STATION_KEYS,
    sum_totals_aggs,
    window_means,
    window_totals,
    with_indices,
)
from sensorlake.plans.messages import decode_readings, decode_times
from sensorlake.rules import (
    FIVE_MINUTES,
    INDEX_COLUMNS,
    MEASURE_COLUMNS,
    ONE_HOUR,
    STALE_SECONDS,
    Period,
    Rules,
)
from sensorlake.session import temporary_settings
from sensorlake.sources.store import WriterProgress, StoredTable
from sensorlake.streaming.runner import Sink, StreamRunner
from sensorlake.streaming.watermark import STANDARD_WATERMARK, Watermark

_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_latest_readings(
    messages: DataFrame, rules: Rules, target_table: StoredTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each station's latest reading into a table. A late message never replaces a newer one."""
    columns = ("station_id", "message_id", "event_time", *MEASURE_COLUMNS)
    readings = (
        decode_readings(messages, rules)
        .filter(isnotnull("event_time"))
        .select(*columns)
    )

    def upsert(batch: DataFrame, progress: WriterProgress) -> None:
        base_version = target_table.version()
        latest = last_row_per_group(
            batch.unionByName(target_table.read(base_version)),
            STATION_KEYS,
            ["event_time", "message_id"],
            MEASURE_COLUMNS,
        )
        target_table.replace(
            latest.select(*columns), based_on=base_version, progress=progress
        )

    target_table.create(readings.schema)
    return runner.each_batch("latest", readings, upsert)


def open_message_store(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, "event_date")


def start_deduplication(
    messages: DataFrame, target_table: StoredTable, runner: StreamRunner
) -> StreamingQuery:
    """Append messages deduplicated by station and payload, dropping those without an event time.

    Duplicates share an event time, so each batch is anti-joined with only its own time range of the target table
    (see ``open_message_store``). This detects duplicates however late or early they arrive. Large bursts of
    duplicates are partially deduplicated before the shuffle.
    """
    dedup_keys = ["station_id", "digest"]
    event_micros = unix_micros("event_time")
    decoded = decode_times(messages).filter(isnotnull("event_time"))
    decoded = decoded.withColumns(
        {"digest": unhex(sha2("payload", 256)), "event_date": utc_date("event_time")}
    )

    def append_new(batch: DataFrame, progress: WriterProgress) -> None:
        dates, *time_range = batch.agg(
            collect_set("event_date"), F.min(event_micros), F.max(event_micros)
        ).first()
        in_range = col("event_time").between(
            *(timestamp_micros(lit(bound)) for bound in time_range)
        )
        new_messages = batch.dropDuplicates(dedup_keys).join(
            target_table.read(dates=dates).filter(in_range), dedup_keys, "left_anti"
        )
        target_table.append(new_messages.select(*decoded.columns), progress)

    target_table.create(decoded.schema)
    return runner.each_cached_batch("distinct", decoded, append_new)


def sliding_indices(
    messages: DataFrame,
    rules: Rules,
    period: Period = ONE_HOUR,
    slide: Period = FIVE_MINUTES,
    watermark: Watermark = STANDARD_WATERMARK,
) -> DataFrame:
    """Compute each station's index over a sliding window of length ``period``, once per ``slide``.

    Messages are pre-aggregated per slide interval, so only those totals are replicated into overlapping windows.
    """

    def compute_sliding_means(df: DataFrame) -> DataFrame:
        sliding_window = window("window", period.duration, slide.duration)
        return window_means(
            window_totals(df, rules, slide)
            .groupBy("station_id", sliding_window)
            .agg(*sum_totals_aggs())
        )

    windows = watermark.aggregate(
        decode_readings(messages, rules), compute_sliding_means, slide.seconds
    )
    return with_indices(windows, rules, period.min_count).select(
        "station_id",
        "window_start",
        "window_end",
        col("reading_count").alias("message_count"),
        *INDEX_COLUMNS,
    )


def sessionize_messages(
    messages: DataFrame,
    gap_seconds: int = STALE_SECONDS,
    watermark: Watermark = STANDARD_WATERMARK,
) -> DataFrame:
    """Emit each station's completed sessions. A session ends after more than ``gap_seconds`` of inactivity."""

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "station_id", session_window("event_time", f"{gap_seconds} seconds")
        ).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("message_count"),
        )

    return watermark.aggregate(decode_times(messages), aggregate_sessions).drop(
        "session_window"
    )


def start_sessions(
    sessions: DataFrame, sink: Sink, runner: StreamRunner
) -> StreamingQuery:
    """Append the output of ``sessionize_messages`` to the sink.

    Sessions are merged within each partition first, so a high-volume station shuffles few rows.
    """
    with temporary_settings(sessions.sparkSession, _MERGE_SESSIONS_BEFORE_SHUFFLE):
        return runner.append("sessions", sessions, sink)
