"""Queries for the four dashboards: air quality, message broker, database and stream processor."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from sensorlake.functions.aqi import index_colour, threshold_band, dashboard_category
from sensorlake.functions.labels import label
from sensorlake.functions.values import bytes_to_megabytes
from sensorlake.operators.grid import Grid
from sensorlake.operators.reshaping import union_by_name
from sensorlake.plans import metrics
from sensorlake.plans.metrics import Selector

AIR_LOOKBACK = timedelta(minutes=30)
SERVICE_LOOKBACK = timedelta(hours=1)

# The metrics that each dashboard shows, under the names that their exporters publish.
AIR_TILES = (
    "aqi_max",
    "aqi_pm25",
    "aqi_pm10",
    "aqi_co",
    "aqi_no2",
    "aqi_o3",
    "temperature_raw_celsius",
    "humidity_raw_percent",
    "pressure_raw_hpa",
)
AIR_CHARTS = (
    "pm25_raw_ug_m3",
    "pm10_raw_ug_m3",
    "co_raw_ppm",
    "no2_raw_ppm",
    "o3_raw_ppb",
    "process_resident_memory_bytes",
    "process_cpu_seconds_total",
    "python_gc_objects_collected_total",
    "python_gc_objects_uncollectable_total",
    "python_gc_collections_total",
)
STATUS_LIGHTS = ("kafka_brokers", "mongodb_up", "kafka_broker_info")
FILE_DESCRIPTORS = ("process_open_fds", "process_max_fds")
GO_RUNTIME = (
    "go_goroutines",
    "go_threads",
    "go_memstats_alloc_bytes",
    "go_memstats_heap_inuse_bytes",
    "go_memstats_sys_bytes",
)
PROCESS_RATES = (
    "process_cpu_seconds_total",
    "process_network_receive_bytes_total",
    "process_network_transmit_bytes_total",
)
BROKER_RATES = ("kafka_topic_partition_current_offset", *PROCESS_RATES)
BROKER_TOPIC_METRICS = (
    "kafka_topic_partition_current_offset",
    "kafka_topic_partition_oldest_offset",
    "kafka_topic_partition_in_sync_replica",
)
BROKER_VALUES = (
    "kafka_topic_partitions",
    *BROKER_TOPIC_METRICS,
    *GO_RUNTIME,
    *FILE_DESCRIPTORS,
)
BROKER_SUMS = ("kafka_topic_partition_under_replicated_partition",)
DATABASE_VALUES = (*GO_RUNTIME, "go_gc_duration_seconds", *FILE_DESCRIPTORS)
PROCESSOR_VALUES = (
    Selector("jvm_memory_bytes_used", matching={"area": "heap|nonheap"}),
    Selector("jvm_memory_bytes_committed", matching={"area": "heap|nonheap"}),
    Selector("jvm_memory_bytes_max", equal={"area": "heap"}),
    "jvm_memory_pool_bytes_used",
    "jvm_memory_pool_bytes_committed",
    "jvm_threads_current",
    "jvm_threads_peak",
    "process_resident_memory_bytes",
    *FILE_DESCRIPTORS,
)
PROCESSOR_INCREASES = {
    "jvm_gc_collection_seconds_sum": 300,
    "jvm_gc_collection_seconds_count": 300,
    "process_cpu_seconds_total": 60,
}
SELECTOR_LABELS = (
    ("kafka_topic_partitions", "topic"),
    ("mongodb_up", "instance"),
    ("jvm_memory_bytes_used", "instance"),
)

# Tile colour thresholds, as (lower bound, colour) pairs.
DEFAULT_COLOUR_THRESHOLDS = ((0, "green"), (80, "red"))
STATUS_COLOUR_THRESHOLDS = ((0, "red"), (1, "green"))


@dataclass(frozen=True)
class View:
    """An inclusive time range with optional exact-match topic and instance filters (None selects all).

    ``topics`` filters the broker's partition charts and ``instances`` filters the processor's charts. Filters only
    select what is shown; they never change the computed values.
    """

    start: datetime
    end: datetime
    topics: Collection[str] | None = None
    instances: Collection[str] | None = None

    @classmethod
    def last(cls, lookback: timedelta, as_of: datetime) -> View:
        return cls(as_of - lookback, as_of)

    @property
    def grid(self) -> Grid:
        return Grid(start=self.start, end=self.end)


def air_status(samples: DataFrame, view: View) -> DataFrame:
    """Return the air quality tiles. Availability flags are ignored, so an index published as zero shows as Good."""
    value = col("shown_value")
    is_overall = col("metric") == "aqi_max"
    return metrics.last_values(
        metrics.select(samples, AIR_TILES), view.start, view.end
    ).select(
        "series",
        "last_ts",
        value,
        when(is_overall, dashboard_category(value)).alias("category"),
        when(is_overall, index_colour(value))
        .otherwise(threshold_band(value, DEFAULT_COLOUR_THRESHOLDS))
        .alias("colour"),
    )


def air_trends(samples: DataFrame, view: View) -> DataFrame:
    """Return the air quality chart series, with memory converted to megabytes."""
    value = col("sample_value")
    is_memory = col("metric") == "process_resident_memory_bytes"
    panel_value = when(is_memory, bytes_to_megabytes(value)).otherwise(value)
    points = metrics.step_values(metrics.select(samples, AIR_CHARTS), view.grid)
    return points.select("series", "step", panel_value.alias("panel_value"))


def status_lights(samples: DataFrame, view: View) -> DataFrame:
    """Return the latest broker and database statuses as red or green indicators."""
    value = col("shown_value")
    is_info = col("metric") == "kafka_broker_info"
    colour = when(is_info, threshold_band(value, DEFAULT_COLOUR_THRESHOLDS)).otherwise(
        threshold_band(value, STATUS_COLOUR_THRESHOLDS)
    )
    latest_df = metrics.last_values(
        metrics.select(samples, STATUS_LIGHTS), view.start, view.end
    )
    return latest_df.select("series", "last_ts", value, colour.alias("colour"))


def broker_charts(samples: DataFrame, view: View) -> DataFrame:
    """Return the broker chart series: partitions, offsets, message rates, replication and resource usage."""
    grid = view.grid
    samples = samples.filter(
        ~col("metric").isin(*BROKER_TOPIC_METRICS) | _label_filter("topic", view.topics)
    )
    sums = metrics.sum_over_series(
        metrics.step_values(metrics.select(samples, BROKER_SUMS), grid)
    )
    return union_by_name(
        _to_chart_rows(
            "value",
            metrics.step_values(metrics.select(samples, BROKER_VALUES), grid),
            "sample_value",
        ),
        _to_chart_rows(
            "rate", metrics.rates(samples, BROKER_RATES, grid), "rate_per_second"
        ),
        _to_chart_rows("sum", sums.withColumnRenamed("metric", "series"), "total"),
    )


def database_charts(samples: DataFrame, view: View) -> DataFrame:
    """Return the database chart series: CPU and network rates, memory, threads, GC pauses and file descriptors."""
    grid = view.grid
    return union_by_name(
        _to_chart_rows(
            "value",
            metrics.step_values(metrics.select(samples, DATABASE_VALUES), grid),
            "sample_value",
        ),
        _to_chart_rows(
            "rate", metrics.rates(samples, PROCESS_RATES, grid), "rate_per_second"
        ),
    )


def processor_charts(samples: DataFrame, view: View) -> DataFrame:
    """Return the stream processor chart series for each selected instance that has ever reported JVM memory."""
    grid = view.grid
    jvm_instances = metrics.label_values(
        samples, [("jvm_memory_bytes_used", "instance")]
    ).select("label_value")
    selected_df = samples.filter(_label_filter("instance", view.instances))
    jvm_df = selected_df.withColumn("label_value", label("instance")).join(
        jvm_instances, "label_value", "left_semi"
    )
    return union_by_name(
        _to_chart_rows(
            "value",
            metrics.step_values(metrics.select(jvm_df, PROCESSOR_VALUES), grid),
            "sample_value",
        ),
        _to_chart_rows(
            "increase", metrics.increases(jvm_df, PROCESSOR_INCREASES, grid), "increase"
        ),
    )


DASHBOARDS = {
    "air-status": air_status,
    "air-trends": air_trends,
    "status-lights": status_lights,
    "broker": broker_charts,
    "database": database_charts,
    "processor": processor_charts,
}


def query_dashboard(dashboard: str, samples: DataFrame, view: View) -> DataFrame:
    """Run the named query from ``DASHBOARDS`` and prepend its name as the ``dashboard`` column."""
    return DASHBOARDS[dashboard](samples, view).select(
        lit(dashboard).alias("dashboard"), "*"
    )


def _label_filter(name: str, allowed_values: Collection[str] | None) -> Column:
    return (
        lit(True)
        if allowed_values is None
        else label(name).isin([value for value in allowed_values if value])
    )


def _to_chart_rows(calc: str, points: DataFrame, value_column: str) -> DataFrame:
    return points.select(
        lit(calc).alias("calc"),
        "series",
        "step",
        col(value_column).alias("panel_value"),
    )
