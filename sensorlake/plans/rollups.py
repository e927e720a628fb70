"""Periodic rollups of the metric store that preserve peaks and counter increases for long-range charts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from sensorlake.functions.times import HOUR_SECONDS, as_utc, period_start, utc_date
from sensorlake.operators.buckets import with_previous_row
from sensorlake.plans.metrics import (
    SERIES_KEYS,
    keep_series_name,
    finite_samples,
    is_counter,
    deduplicate_samples,
)
from sensorlake.sources.store import StoredTable
from sensorlake.sources.workspace import materialize

PERIOD_SECONDS = (300, HOUR_SECONDS)
# Counters that do not follow the counter naming convention.
OTHER_COUNTERS = ("kafka_topic_partition_current_offset",)


class MetricRollups:
    """One date-partitioned rollup table per period length. Every length must be a multiple of the shortest."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        periods: Sequence[int] = PERIOD_SECONDS,
    ) -> None:
        if any(seconds % min(periods) for seconds in periods):
            raise ValueError(f"the periods {periods} are not multiples of the shortest")
        self.tables = {
            seconds: StoredTable(spark, f"{base_path}/{seconds}s", "period_date")
            for seconds in periods
        }

    def update(self, samples: DataFrame) -> None:
        """Aggregate the samples and upsert the rollups by series and period."""
        value = col("sample_value")
        previous = col("previous.sample_value")
        increase = when(value < previous, value).otherwise(
            coalesce(value - previous, lit(0.0))
        )
        sample_stats = with_previous_row(
            deduplicate_samples(finite_samples(samples)),
            SERIES_KEYS,
            "ts",
            ["sample_value"],
        ).select(
            *SERIES_KEYS,
            col("ts").alias("period_start"),
            lit(1).alias("sample_count"),
            *(
                value.alias(name)
                for name in ("min_value", "max_value", "total", "end_value")
            ),
            when(is_counter() | col("metric").isin(*OTHER_COUNTERS), increase).alias(
                "growth"
            ),
        )
        base_rollup = materialize(_roll_up_summaries(sample_stats, min(self.tables)))
        for seconds, table in self.tables.items():
            rollup = (
                base_rollup
                if seconds == min(self.tables)
                else _roll_up_summaries(base_rollup, seconds)
            )
            table.upsert(
                rollup.withColumn("period_date", utc_date("period_start")),
                [*SERIES_KEYS, "period_start"],
            )

    def read(
        self, seconds: int, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rollups for one period length, optionally filtered to an inclusive ``period_start`` range."""
        start_date = as_utc(start or datetime.min).date()
        end_date = as_utc(end or datetime.max).date()
        rollup = self.tables[seconds].read_between(start_date, end_date)
        if start:
            rollup = rollup.filter(col("period_start") >= as_utc(start))
        if end:
            rollup = rollup.filter(col("period_start") <= as_utc(end))
        mean = (col("total") / col("sample_count")).alias("mean_value")
        stat_columns = [
            "sample_count",
            "min_value",
            "max_value",
            mean,
            "end_value",
            "growth",
        ]
        return keep_series_name(rollup).select(
            "series",
            lit(seconds).alias("period_seconds"),
            "period_start",
            *stat_columns,
        )


def _roll_up_summaries(summaries: DataFrame, seconds: int) -> DataFrame:
    return (
        summaries.withColumnRenamed("period_start", "start")
        .groupBy(*SERIES_KEYS, period_start("start", seconds).alias("period_start"))
        .agg(
            *(F.sum(name).alias(name) for name in ("sample_count", "total", "growth")),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            max_by("end_value", "start").alias("end_value"),
        )
    )
