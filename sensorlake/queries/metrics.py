"""Service metric and dashboard queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.reshaping import union_by_name
from sensorlake.plans import dashboards, metrics
from sensorlake.plans.dashboards import AIR_LOOKBACK, SERVICE_LOOKBACK, View
from sensorlake.plans.metrics import Selector
from sensorlake.plans.rollups import MetricRollups
from sensorlake.queries.defaults import AS_OF
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.workspace import new_run_folder

PANEL_SELECTORS = (
    Selector(
        "jvm_memory_bytes_used",
        equal={"area": "heap"},
        matching={"instance": "processor-.*"},
    ),
    Selector("jvm_memory_pool_bytes_used", matching={"pool": ".*"}),
    Selector(
        "kafka_topic_partition_current_offset", matching={"topic": "readings|notices"}
    ),
)
SELECTED_VIEW = View(
    start=AS_OF - timedelta(hours=3, minutes=2),
    end=AS_OF - timedelta(minutes=2),
    topics=("readings", "notices-1"),
    instances=("processor-0.invalid:7101", "processor-3.invalid:7101"),
)


def select_series(
    spark: SparkSession, folder: str, selectors: Sequence[Selector] = PANEL_SELECTORS
) -> DataFrame:
    """Filter raw samples for dashboard panels by metric name, label value and label regex.

    A regex must match the entire label value, and missing labels are treated as empty. Duplicates, nulls and NaN are
    preserved.
    """
    return metrics.keep_series_name(
        metrics.with_series(metrics.select(_load_samples(spark, folder), selectors))
    )


def label_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the options for the dashboards' topic and instance selectors.

    Returns one row per distinct metric, label and non-empty value across the full history.
    """
    return metrics.label_values(
        _load_samples(spark, folder), dashboards.SELECTOR_LABELS
    )


def sum_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each metric over its active series, aligning their different scrape times to 15-second steps.

    Returns one row per metric and step. A series is active while its latest sample is at most five minutes old.
    """
    return metrics.sum_over_series(metrics.step_values(_load_samples(spark, folder)))


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-second rates of the message, CPU and network counters over a trailing one-minute window.

    Returns one row per series and 15-second step with at least two samples in its window. A decrease is treated as a
    counter reset.
    """
    return metrics.keep_series_name(
        metrics.rates(_load_samples(spark, folder), dashboards.BROKER_RATES)
    )


def counter_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the increase of the garbage collection counters over five minutes and the CPU counter over one minute.

    Returns one row per series and 15-second step with at least two samples in its window. A decrease is treated as a
    counter reset.
    """
    return metrics.keep_series_name(
        metrics.increases(_load_samples(spark, folder), dashboards.PROCESSOR_INCREASES)
    )


def target_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which a scrape target was down.

    Returns one row per run of consecutive samples with ``up`` equal to 0. ``recovered_at`` is null for ongoing outages.
    """
    return metrics.outages(_load_samples(spark, folder))


def resource_saturation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly memory and file descriptor utilization for each process.

    Returns one row per series and hour, with the mean and peak usage-to-limit ratio. A limit of zero or less means
    unlimited.
    """
    return metrics.saturation(_load_samples(spark, folder))


def service_status_lights(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest broker and database status as red or green.

    The result has one row per series with a finite sample in the last hour.
    """
    return dashboards.status_lights(
        _load_samples(spark, folder), View.last(SERVICE_LOOKBACK, as_of)
    )


def dashboard_air_status(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Query the air quality dashboard's tiles: latest AQI and weather values, with health category and colour.

    Returns one row per series with a finite sample in the last 30 minutes. Only ``aqi_max`` has a category.
    """
    return dashboards.air_status(
        _load_samples(spark, folder), View.last(AIR_LOOKBACK, as_of)
    )


def dashboard_air_trends(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Query the air quality dashboard's raw pollutant and exporter health charts for the last 30 minutes.

    Returns one row per series and 15-second step, using the latest sample within a five-minute lookback.
    """
    return dashboards.air_trends(
        _load_samples(spark, folder), View.last(AIR_LOOKBACK, as_of)
    )


def dashboard_broker(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Query the message broker dashboard's charts for the last hour.

    Returns one row per series and 15-second step; ``calc`` identifies the calculation: ``value``, ``rate`` or ``sum``
    across series.
    """
    return dashboards.broker_charts(
        _load_samples(spark, folder), View.last(SERVICE_LOOKBACK, as_of)
    )


def dashboard_database(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Query the database dashboard's charts for the last hour.

    Returns one row per series and 15-second step; ``calc`` identifies the calculation: ``value`` or ``rate``.
    """
    return dashboards.database_charts(
        _load_samples(spark, folder), View.last(SERVICE_LOOKBACK, as_of)
    )


def dashboard_processor(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Query the stream processor dashboard's charts for the last hour.

    Returns one row per JVM series and 15-second step; ``calc`` identifies the calculation: ``value`` or ``increase``.
    """
    return dashboards.processor_charts(
        _load_samples(spark, folder), View.last(SERVICE_LOOKBACK, as_of)
    )


def dashboard_selected_views(
    spark: SparkSession, folder: str, filters: View = SELECTED_VIEW
) -> DataFrame:
    """Query the broker and processor dashboards, filtered by time range, topics and instances.

    Returns one row per dashboard, calculation, series and 15-second step. Values match the unfiltered dashboard.
    """
    return union_by_name(
        *(
            dashboards.query_dashboard(name, _load_samples(spark, folder), filters)
            for name in ("broker", "processor")
        )
    )


def downsample_metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return five-minute and hourly rollups of every series, for charts over long time ranges.

    Returns one row per series and period with the min, max, mean and last value, plus the increase for counters.
    """
    rollups = MetricRollups(spark, new_run_folder(spark, "metric_rollups"))
    rollups.update(_load_samples(spark, folder))
    return union_by_name(*map(rollups.read, rollups.tables))


def _load_samples(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder).table("metric_samples")
