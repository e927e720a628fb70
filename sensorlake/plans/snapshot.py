"""Readings and indices as named metrics with availability flags."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, isnotnull, lit, when

from sensorlake.functions.labels import label
from sensorlake.functions.times import (
    as_utc,
    epoch_micros,
    from_epoch_micros,
    period_start,
    utc_date,
)
from sensorlake.operators.grid import UNBOUNDED_GRID, Grid, sample_on_grid
from sensorlake.operators.groups import last_row_per_group
from sensorlake.operators.reshaping import union_by_name, unpivot_groups
from sensorlake.plans.archive import readings_between
from sensorlake.plans.indices import (
    POLLUTANT_COLUMNS,
    STATION_KEYS,
    window_indices,
    with_indices,
)
from sensorlake.rules import (
    FIVE_MINUTES,
    INDEX_COLUMNS,
    MEASURE_COLUMNS,
    ONE_HOUR,
    POLLUTANTS,
    STALE_SECONDS,
    Rules,
)
from sensorlake.sources.connectors import Store
from sensorlake.sources.store import WriterProgress, StoredTable
from sensorlake.sources.workspace import materialize

_STALE_AFTER = timedelta(seconds=STALE_SECONDS)


class Gauge(NamedTuple):
    """A published column, with the metric names of its value and of its availability flag."""

    column: str
    metric: str
    flag_metric: str


INDEX_GAUGES = (
    *(Gauge(p.index, p.metric, f"{p.index.upper()}_available") for p in POLLUTANTS),
    Gauge("aqi_max", "aqi_max", "AQI_Max_available"),
)


def raw_gauges(rules: Rules) -> list[Gauge]:
    return [
        Gauge(measure.column, measure.metric, f"{measure.wire_name}_available")
        for measure in rules.measures
    ]


def gauges(rules: Rules) -> list[Gauge]:
    return [*raw_gauges(rules), *INDEX_GAUGES]


def to_metric_rows(
    df: DataFrame, keys: Sequence[str], published_gauges: Sequence[Gauge]
) -> DataFrame:
    """Unpivot to one row per input row and gauge, with ``metric``, ``metric_value``, ``flag_metric`` and ``available``.

    A gauge cannot be null, so a null becomes 0 with ``available`` 0. NaN is preserved and counts as available.
    """
    columns_by_metric = {}
    for column, metric, flag_metric in published_gauges:
        metric_value = coalesce(col(column).try_cast("double"), lit(0.0))
        columns_by_metric[metric] = [
            metric_value,
            lit(flag_metric),
            isnotnull(column).cast("int"),
        ]
    return unpivot_groups(
        df,
        keys,
        columns_by_metric,
        "metric",
        ["metric_value", "flag_metric", "available"],
    )


def reading_metrics(readings: DataFrame, rules: Rules) -> DataFrame:
    """Return eight metric rows for each reading with a non-null event time."""
    timestamped = readings.filter(isnotnull("event_time"))
    metrics = to_metric_rows(
        timestamped, ["reading_id", "station_id", "event_time"], raw_gauges(rules)
    )
    return metrics.select(
        "reading_id",
        "metric",
        "station_id",
        "event_time",
        "metric_value",
        "flag_metric",
        "available",
    )


def metric_snapshot(readings: DataFrame, rules: Rules, as_of: datetime) -> DataFrame:
    """Return fourteen metric rows for each station that has readings.

    Raw values come from the latest non-stale reading, without validation. Indices come from the latest window that
    the live service would have closed by ``as_of``, regardless of its age. A two-column scan finds that window,
    and only that window is scored.
    """
    window_start = period_start("event_time", FIVE_MINUTES.seconds)
    is_closed = window_start <= as_utc(as_of) - _STALE_AFTER - timedelta(
        seconds=FIVE_MINUTES.seconds
    )
    latest_windows = materialize(
        readings.groupBy("station_id").agg(
            F.max(when(is_closed, window_start)).alias("last_start")
        )
    )
    window_readings = readings.withColumn("last_start", window_start).join(
        latest_windows, ["station_id", "last_start"], "left_semi"
    )
    return _build_snapshot_metrics(
        latest_windows.join(
            window_indices(window_readings, rules), "station_id", "left"
        ),
        readings,
        rules,
        as_of,
    )


class _SnapshotCheckpoint(NamedTuple):
    """A snapshot's window cutoff, in epoch microseconds, and the table versions it read."""

    closed_by: int = 0
    archive_version: int = 0
    windows_version: int = 0


class LakeSnapshots:
    """Tables holding a lake's current snapshot, the samples of all snapshots, and each station's last closed window."""

    def __init__(self, spark: SparkSession, lake: str) -> None:
        self.current = StoredTable(spark, f"{lake}/metric_snapshot")
        self.samples = metric_store(spark, lake)
        self.last_windows = StoredTable(spark, f"{lake}/last_windows")

    def take(
        self, archive: Store, windows: Store, rules: Rules, as_of: datetime
    ) -> None:
        """Overwrite ``metric_snapshot`` and append its samples, unless a later snapshot was already appended."""
        stale_cutoff = as_utc(as_of) - _STALE_AFTER
        self._update_last_windows(archive, windows, stale_cutoff)
        readings = archive.read_between(stale_cutoff.date())
        self.current.replace(
            _build_snapshot_metrics(self.last_windows.read(), readings, rules, as_of)
        )
        samples = with_sample_date(to_samples(self.current.read(), as_of))
        self.samples.append(samples, WriterProgress("snapshot", epoch_micros(as_of)))

    def _update_last_windows(
        self, archive: Store, windows: Store, closed_by: datetime
    ) -> None:
        """Update ``last_windows``. For stored tables, read only dates open at or changed since the last snapshot."""
        checkpoint, existing_dfs = _SnapshotCheckpoint(epoch_micros(closed_by)), []
        if isinstance(archive, StoredTable):
            previous = self._seen_before(checkpoint.closed_by)
            archive_version = archive.version()
            windows_version = windows.version()
            checkpoint = _SnapshotCheckpoint(
                checkpoint.closed_by, archive_version.number, windows_version.number
            )
            first_open_date = (
                from_epoch_micros(previous.closed_by) - timedelta(days=1)
            ).date()
            window_dates = windows_version.dates_changed_since(
                windows.version(previous.windows_version)
            )
            scored = windows.read(
                windows_version,
                window_dates
                | {day for day in windows_version.dates() if day >= first_open_date},
            )
            reading_dates = archive_version.dates_changed_since(
                archive.version(previous.archive_version)
            )
            readings = archive.read(archive_version, reading_dates)
            existing_dfs = (
                [self.last_windows.read()] if previous.archive_version else []
            )
        else:
            readings, scored = archive.read(), windows.read()
        closed_windows = scored.filter(col("window_end") <= closed_by).withColumn(
            "is_new", lit(True)
        )
        candidates = union_by_name(
            closed_windows, readings.select("station_id").distinct(), *existing_dfs
        )
        latest_windows = last_row_per_group(
            candidates, STATION_KEYS, ["window_start", "is_new"], INDEX_COLUMNS
        ).drop("is_new")
        self.last_windows.replace(
            latest_windows.withColumns(
                {name: lit(value) for name, value in checkpoint._asdict().items()}
            )
        )

    def _seen_before(self, closed_by: int) -> _SnapshotCheckpoint:
        """Return the previous checkpoint, or an empty one if it is missing or later than ``closed_by``."""
        row = (
            self.last_windows.read().select(*_SnapshotCheckpoint._fields).first()
            if self.last_windows.version().number
            else None
        )
        return (
            _SnapshotCheckpoint(*row)
            if row and row.closed_by <= closed_by
            else _SnapshotCheckpoint()
        )


def metric_store(spark: SparkSession, lake: str) -> StoredTable:
    """Return the table that named queries on the lake read as ``metric_samples``."""
    return StoredTable(spark, f"{lake}/metric_store", "sample_date")


def with_sample_date(samples: DataFrame) -> DataFrame:
    return samples.withColumn("sample_date", utc_date("ts"))


def to_samples(snapshot: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Convert metric rows to scrape samples for the dashboards, timestamped with ``as_of`` or their own ``ts``.

    Each value and each flag is a separate series, labelled by station.
    """
    labels = create_map(lit("station_id"), col("station_id").cast("string")).alias(
        "labels"
    )
    ts = lit(as_utc(as_of)).alias("ts") if as_of else col("ts")
    series = {
        "value": ["metric", "metric_value"],
        "flag": ["flag_metric", col("available").cast("double")],
    }
    samples = unpivot_groups(
        snapshot, [labels, ts], series, "kind", ["metric", "sample_value"]
    )
    return samples.select("metric", "labels", "ts", "sample_value")


def pivot_samples(samples: DataFrame, rules: Rules) -> DataFrame:
    """Pivot ``to_samples`` output to one row per station and scrape, with null for values flagged unavailable."""
    values = []
    for gauge in gauges(rules):
        value, flag = (
            F.max(when(col("metric") == name, col("sample_value")))
            for name in gauge[1:]
        )
        values.append(when(flag == 1, value).alias(gauge.metric))
    return samples.groupBy(
        label("station_id").cast("bigint").alias("station_id"), "ts"
    ).agg(*values)


def latest_hour_metrics(
    stations: DataFrame, history: DataFrame, rules: Rules
) -> DataFrame:
    """Return the six indices for each registered station's latest stored hour. Only that hour is scored."""
    latest = with_indices(
        last_row_per_group(history, STATION_KEYS, ["window_start"], POLLUTANT_COLUMNS),
        rules,
        ONE_HOUR.min_count,
    )
    registered = stations.select("station_id").join(latest, "station_id", "left")
    metrics = to_metric_rows(registered, ["station_id", "window_start"], INDEX_GAUGES)
    return metrics.select(
        "station_id", "metric", "window_start", "metric_value", "available"
    )


def resample_readings(readings: DataFrame, grid: Grid = UNBOUNDED_GRID) -> DataFrame:
    """Return each station's latest non-stale reading at every grid step, as a scraper would have seen it."""
    sampled = sample_on_grid(
        readings, STATION_KEYS, "event_time", ["reading_id", *MEASURE_COLUMNS], grid
    )
    return sampled.select(
        "station_id", "step", "reading_id", "event_time", *MEASURE_COLUMNS
    )


def _build_snapshot_metrics(
    station_indices: DataFrame, readings: DataFrame, rules: Rules, as_of: datetime
) -> DataFrame:
    """Join each station's indices to its latest non-stale reading and unpivot to metric rows."""
    recent_readings = readings_between(readings, as_utc(as_of) - _STALE_AFTER)
    latest_readings = last_row_per_group(
        recent_readings, STATION_KEYS, ["event_time", "reading_id"], MEASURE_COLUMNS
    )
    return to_metric_rows(
        station_indices.join(latest_readings, "station_id", "left"),
        STATION_KEYS,
        gauges(rules),
    )
