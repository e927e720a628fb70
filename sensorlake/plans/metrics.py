"""Queries over service metric samples of ``(metric, labels, ts, sample_value)``.

Apart from selection, every function ignores non-finite samples and keeps the maximum value per series and timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, isnotnull, when

from sensorlake.functions.expressions import all_of, any_of, lookup
from sensorlake.functions.labels import label, label_matches, label_set, series_name
from sensorlake.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    as_utc,
    micros_between,
    period_start,
)
from sensorlake.functions.values import is_finite
from sensorlake.operators.buckets import with_suffix_min, with_previous_row
from sensorlake.operators.grid import (
    UNBOUNDED_GRID,
    Grid,
    counter_increase,
    counter_rate,
    sample_on_grid,
)
from sensorlake.operators.groups import last_row_per_group

# Columns that identify a series. Results expose only its name, ``series``.
SERIES_KEYS = ("metric", "series", "label_set")
RATE_SECONDS = 60
COUNTER_SUFFIXES = ("_total", "_count", "_sum")
RESOURCE_LIMITS = {
    "jvm_memory_bytes_used": "jvm_memory_bytes_max",
    "process_open_fds": "process_max_fds",
}

# Time bucket size, which limits how much of a series one task sorts at a time.
_BUCKET_SECONDS = 600


@dataclass(frozen=True)
class Selector:
    """A metric name with label filters, each an exact value or a regular expression that must fully match."""

    metric: str
    equal: Mapping[str, str] = field(default_factory=dict)
    matching: Mapping[str, str] = field(default_factory=dict)

    def condition(self) -> Column:
        return all_of(
            [
                col("metric") == self.metric,
                *(label(name) == value for name, value in self.equal.items()),
                *(
                    label_matches(name, pattern)
                    for name, pattern in self.matching.items()
                ),
            ]
        )


def select(samples: DataFrame, selectors: Iterable[Selector | str]) -> DataFrame:
    """Return samples matching any selector; a string selects a whole metric. The metric name filter is pushed down."""
    selectors = [
        Selector(selector) if isinstance(selector, str) else selector
        for selector in selectors
    ]
    filtered = samples.filter(
        col("metric").isin(sorted({selector.metric for selector in selectors}))
    )
    if any(selector.equal or selector.matching for selector in selectors):
        return filtered.filter(any_of(selector.condition() for selector in selectors))
    return filtered


def is_counter() -> Column:
    """Return whether a sample's metric is a counter, based on its name suffix."""
    return any_of(col("metric").endswith(suffix) for suffix in COUNTER_SUFFIXES)


def with_series(samples: DataFrame) -> DataFrame:
    """Replace each sample's labels with the ``SERIES_KEYS`` columns."""
    return samples.select(
        "metric",
        series_name().alias("series"),
        label_set().alias("label_set"),
        "ts",
        "sample_value",
    )


def keep_series_name(df: DataFrame) -> DataFrame:
    """Drop all ``SERIES_KEYS`` columns except ``series``."""
    return df.drop("metric", "label_set")


def finite_samples(samples: DataFrame) -> DataFrame:
    return with_series(samples.filter(is_finite("sample_value")))


def deduplicate_samples(finite_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``finite_samples``, keeping the maximum value per series and timestamp."""
    return finite_df.groupBy(*SERIES_KEYS, "ts").agg(
        F.max("sample_value").alias("sample_value")
    )


def latest_samples(finite_df: DataFrame) -> DataFrame:
    """Return the latest row per series from the output of ``finite_samples``."""
    return last_row_per_group(finite_df, SERIES_KEYS, ["ts", "sample_value"])


def label_values(samples: DataFrame, labels: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the distinct non-empty values of each ``(metric, label name)`` pair."""
    is_requested = any_of(
        (col("metric") == metric) & (col("label_name") == name)
        for metric, name in labels
    )
    return (
        select(samples, (metric for metric, _ in labels))
        .select("metric", explode("labels").alias("label_name", "label_value"))
        .filter(is_requested & (col("label_value") != ""))
        .distinct()
    )


def last_values(samples: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return each series' ``last_ts`` and ``shown_value`` in ``[start, end]``, ignoring newer nulls and NaNs."""
    in_range = samples.filter(col("ts").between(as_utc(start), as_utc(end)))
    return latest_samples(finite_samples(in_range)).withColumnsRenamed(
        {"ts": "last_ts", "sample_value": "shown_value"}
    )


def step_values(samples: DataFrame, grid: Grid = UNBOUNDED_GRID) -> DataFrame:
    """Forward-fill each series' latest ``sample_value`` to every grid step until it goes stale."""
    return sample_on_grid(
        finite_samples(samples), SERIES_KEYS, "ts", ["sample_value"], grid
    ).drop("ts")


def sum_over_series(values: DataFrame) -> DataFrame:
    """Sum the output of ``step_values`` per metric and step."""
    return values.groupBy("metric", "step").agg(
        count("*").alias("live_series"), F.sum("sample_value").alias("total")
    )


def increases(
    samples: DataFrame, ranges: Mapping[str, int], grid: Grid = UNBOUNDED_GRID
) -> DataFrame:
    """Compute each counter's ``increase`` at every step; ``ranges`` maps metric names to lookback seconds."""
    selected = finite_samples(
        select(samples, ranges).filter(grid.reaches("ts", max(ranges.values())))
    )
    return counter_increase(
        deduplicate_samples(selected),
        SERIES_KEYS,
        "ts",
        "sample_value",
        lookup(ranges, "metric"),
        grid,
    )


def rates(
    samples: DataFrame,
    metrics: Iterable[str],
    grid: Grid = UNBOUNDED_GRID,
    seconds: int = RATE_SECONDS,
) -> DataFrame:
    """Compute ``rate_per_second`` for the given counters over the trailing ``seconds`` at every step."""
    selected = finite_samples(
        select(samples, metrics).filter(grid.reaches("ts", seconds))
    )
    return counter_rate(
        deduplicate_samples(selected), SERIES_KEYS, "ts", "sample_value", seconds, grid
    )


def counter_resets(deduplicated_df: DataFrame) -> DataFrame:
    """Return the rows of ``deduplicate_samples`` whose value is below the previous sample's, regardless of its age."""
    return (
        with_previous_row(
            deduplicated_df, SERIES_KEYS, "ts", ["sample_value"], _BUCKET_SECONDS
        )
        .filter(col("sample_value") < col("previous.sample_value"))
        .select(
            *SERIES_KEYS,
            "ts",
            col("previous.ts").alias("previous_ts"),
            col("previous.sample_value").alias("previous_value"),
            col("sample_value").alias("new_value"),
        )
    )


def outages(samples: DataFrame) -> DataFrame:
    """Find runs of failed scrapes. Only a non-zero ``up`` sample ends an outage; missing scrapes do not.

    Failures are grouped into outages by the timestamp of the next successful scrape.
    """
    scrapes = deduplicate_samples(finite_samples(select(samples, ["up"])))
    is_down = col("sample_value") == 0
    return (
        with_suffix_min(
            scrapes,
            SERIES_KEYS,
            "ts",
            when(~is_down, col("ts")),
            "recovered_at",
            _BUCKET_SECONDS,
        )
        .filter(is_down)
        .groupBy(*SERIES_KEYS, "recovered_at")
        .agg(F.min("ts").alias("down_from"), count("*").alias("failed_scrapes"))
        .select("series", "down_from", "failed_scrapes", "recovered_at")
        .withColumn(
            "down_seconds",
            micros_between("down_from", "recovered_at") / MICROS_PER_SECOND,
        )
    )


def saturation(
    samples: DataFrame, limits: Mapping[str, str] = RESOURCE_LIMITS
) -> DataFrame:
    """Compute the usage-to-limit ratio per series and hour; ``limits`` maps usage metrics to limit metrics.

    Each limit metric is renamed to its usage metric, so a single aggregation deduplicates and pairs the samples.
    """
    usage_metric = coalesce(
        lookup({limit: usage for usage, limit in limits.items()}, "metric"), "metric"
    )
    is_usage = col("metric").isin(list(limits))
    value = col("sample_value")
    return keep_series_name(
        select(samples, [*limits, *limits.values()])
        .filter(is_finite(value))
        .groupBy(
            series_name(usage_metric).alias("series"),
            label_set().alias("label_set"),
            "ts",
        )
        .agg(
            F.max(when(is_usage, value)).alias("used"),
            F.max(when(~is_usage, value)).alias("allowed"),
        )
        .filter(isnotnull("used") & (col("allowed") > 0))
        .withColumn("ratio", col("used") / col("allowed"))
        .groupBy(
            "series", "label_set", period_start("ts", HOUR_SECONDS).alias("hour_start")
        )
        .agg(
            count("*").alias("pair_count"),
            avg("ratio").alias("mean_ratio"),
            F.max("ratio").alias("peak_ratio"),
        )
    )
