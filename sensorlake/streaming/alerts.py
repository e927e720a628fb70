"""Streaming alerts on the air quality index (AQI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnotnull, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.groups import last_row_per_group
from sensorlake.rules import UNHEALTHY_INDEX, Rules
from sensorlake.sources.store import WriterProgress, StoredTable
from sensorlake.streaming.runner import StreamRunner
from sensorlake.streaming.service import score_closed_windows
from sensorlake.streaming.watermark import STANDARD_WATERMARK, Watermark


def start_alerts(
    messages_df: DataFrame,
    stations_df: DataFrame,
    rules: Rules,
    alerts_table: StoredTable,
    state_table: StoredTable,
    runner: StreamRunner,
    threshold: float = UNHEALTHY_INDEX,
    watermark: Watermark = STANDARD_WATERMARK,
) -> StreamingQuery:
    """Append an alert whenever a station's AQI crosses ``threshold``. Windows without an AQI are ignored.

    ``state_table`` holds each station's latest scored window, and therefore which alerts are active. It is written
    after the alerts, so a batch retried after a failure between the two writes still sees the previous state.
    """
    scored_df = (
        score_closed_windows(messages_df, rules, watermark=watermark)
        .select("station_id", "window_start", "aqi_max")
        .withColumn("raised", col("aqi_max") >= threshold)
    )

    def process_batch(batch_df: DataFrame, progress: WriterProgress) -> None:
        base = state_table.version()
        windows_df = batch_df.filter(isnotnull("aqi_max"))
        state_df = state_table.read(base)
        alerts_table.append(
            _detect_alert_transitions(windows_df, state_df, stations_df), progress
        )
        latest_df = last_row_per_group(
            state_df.unionByName(windows_df),
            ["station_id"],
            ["window_start"],
            ["aqi_max", "raised"],
        )
        state_table.replace(latest_df, based_on=base, progress=progress)

    state_table.create(scored_df.schema)
    alerts_table.create(
        _detect_alert_transitions(
            state_table.read(), state_table.read(), stations_df
        ).schema
    )
    return runner.each_cached_batch("alerts", scored_df, process_batch)


def _detect_alert_transitions(
    windows_df: DataFrame, state_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Return the windows in which a station's alert is raised or cleared. A station has at most 288 windows a day."""
    previous_raised = lag("raised").over(
        Window.partitionBy("station_id").orderBy("window_start")
    )
    alert = when(col("raised"), "raised").otherwise("cleared")
    return (
        windows_df.join(
            state_df.select("station_id", col("raised").alias("was_raised")),
            "station_id",
            "left",
        )
        .withColumn("was_raised", coalesce(previous_raised, "was_raised", lit(False)))
        .filter(col("raised") != col("was_raised"))
        .join(stations_df, "station_id", "left")
        .select("station_id", "window_start", alert.alias("alert"), "aqi_max", "city")
    )
