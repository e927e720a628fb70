"""Detect service restarts from counter resets in the live metric stream.

Samples can arrive out of order. For each batch, resets are therefore recomputed over the stored samples in each
series' time range, plus the nearest sample on either side. There is no limit on lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import utc_date
from sensorlake.plans.metrics import (
    SERIES_KEYS,
    keep_series_name,
    counter_resets,
    finite_samples,
    is_counter,
)
from sensorlake.sources.store import WriterProgress, StoredTable
from sensorlake.sources.workspace import materialize, temporary_folder
from sensorlake.streaming.runner import StreamRunner

_SERIES_DATE_KEYS = [*SERIES_KEYS, "sample_date"]


class CounterResetDetector:
    """Maintains date-partitioned counter samples, an index of each series' sample dates, and the detected resets."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.received = StoredTable(spark, f"{folder}/counter_samples", "sample_date")
        self.series_days = StoredTable(spark, f"{folder}/counter_days")
        self.found = StoredTable(spark, f"{folder}/counter_resets")

    def start(self, samples_df: DataFrame, runner: StreamRunner) -> StreamingQuery:
        counters_df = finite_samples(samples_df.filter(is_counter())).withColumn(
            "sample_date", utc_date("ts")
        )
        self.received.create(counters_df.schema)
        self.series_days.create(counters_df.select(_SERIES_DATE_KEYS).schema)
        self.found.create(counter_resets(self.received.read(dates=())).schema)
        return runner.each_cached_batch("resets", counters_df, self._detect)

    def resets(self) -> DataFrame:
        return keep_series_name(self.found.read())

    def _detect(self, batch_df: DataFrame, progress: WriterProgress) -> None:
        """Store a batch and upsert its resets. Existing resets are rewritten only if a late sample affects them."""
        self.received.append(batch_df, progress)
        new_dates_df = (
            batch_df.select(_SERIES_DATE_KEYS)
            .distinct()
            .join(self.series_days.read(), _SERIES_DATE_KEYS, "left_anti")
        )
        self.series_days.append(new_dates_df, progress)
        with temporary_folder(batch_df.sparkSession) as folder:
            samples_df = materialize(self._with_neighbours(batch_df), folder)
            self.found.upsert(
                counter_resets(samples_df),
                [*SERIES_KEYS, "ts"],
                replacing=samples_df.filter(col("side") >= 0),
            )

    def _with_neighbours(self, batch_df: DataFrame) -> DataFrame:
        """Return each series' deduplicated samples in the batch's time range, plus the nearest on either side.

        ``side`` is -1 before the range, 0 within it and 1 after it.
        """
        ts, sample_date, min_ts, max_ts = (
            col(name) for name in ("ts", "sample_date", "first", "last")
        )
        time_ranges_df = batch_df.groupBy(*SERIES_KEYS).agg(
            F.min(ts).alias("first"), F.max(ts).alias("last")
        )
        nearest_dates = array(
            F.max(when(sample_date < utc_date(min_ts), sample_date)),
            F.min(when(sample_date > utc_date(max_ts), sample_date)),
        )
        dates_in_range = collect_list(
            when(sample_date.between(utc_date(min_ts), utc_date(max_ts)), sample_date)
        )
        dates_df = (
            self.series_days.read()
            .join(time_ranges_df, [*SERIES_KEYS])
            .groupBy(*SERIES_KEYS)
            .agg(concat(nearest_dates, dates_in_range).alias("days"))
            .select(explode("days").alias("sample_date"))
        )
        side = when(ts < min_ts, -1).when(ts > max_ts, 1).otherwise(0)
        nearest_sample = F.max(
            struct(-side * unix_micros(ts), ts, "sample_value")
        ).alias("nearest")
        return (
            self.received.read(dates=self.received.dates_in(dates_df))
            # AQE skew join handling splits a skewed series only if both join sides come directly from a shuffle.
            .join(time_ranges_df.hint("rebalance"), [*SERIES_KEYS])
            .groupBy(*SERIES_KEYS, side.alias("side"), when(side == 0, ts))
            .agg(nearest_sample)
            .select(*SERIES_KEYS, "side", "nearest.ts", "nearest.sample_value")
        )
