"""Approximate statistics from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_entries,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sensorlake.functions.times import utc_date
from sensorlake.functions.values import is_finite, is_valid
from sensorlake.plans.quality import mask_out_of_range
from sensorlake.rules import MEASURE_COLUMNS, POLLUTANTS, Rules
from sensorlake.sources.store import StoredTable

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
HLL_BITS = 14
# Rank error is below 0.3 percent with 99 percent confidence, in about 24 KB.
KLL_SIZE = 1000
# Count error is at most 3.5 * N / MAX_ITEMS_TRACKED for N input values.
MAX_ITEMS_TRACKED = 4096


def measure_percentiles(readings: DataFrame, rules: Rules) -> DataFrame:
    """Estimate the 50th, 90th and 98th percentiles of valid values per station and measure."""
    sketch_aggs = (
        struct(
            count(column).alias("value_count"),
            kll_sketch_agg_double(column, KLL_SIZE).alias("sketch"),
        )
        for column in MEASURE_COLUMNS
    )
    estimates = (
        kll_sketch_get_quantile_double("summary.sketch", lit(rank)).alias(name)
        for name, rank in PERCENTILES.items()
    )
    return (
        mask_out_of_range(readings, rules)
        .groupBy("station_id")
        .agg(
            *(
                sketch_agg.alias(column)
                for column, sketch_agg in zip(MEASURE_COLUMNS, sketch_aggs)
            )
        )
        .unpivot("station_id", None, "measure", "summary")
        .filter(col("summary.value_count") > 0)
        .select("station_id", "measure", "summary.value_count", *estimates)
    )


def summarise_active_stations(
    sketch_table: StoredTable, readings: DataFrame, rules: Rules
) -> None:
    """Update the stored HLL sketches of the stations that reported each pollutant on each date.

    New sketches are merged with the stored ones, so the update is idempotent and a date keeps its stations
    after its readings have expired.
    """
    sketch_aggs = (
        hll_sketch_agg(
            when(is_valid(rules.measure(p.measure)), col("station_id")), HLL_BITS
        ).alias(p.name)
        for p in POLLUTANTS
    )
    daily_sketches = (
        readings.filter(isnotnull("event_time"))
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(*sketch_aggs)
        .unpivot("event_date", None, "pollutant", "stations")
        .filter(hll_sketch_estimate("stations") > 0)
    )
    base_version = sketch_table.version()
    if base_version.schema:
        combined = daily_sketches.unionByName(sketch_table.read(base_version))
        daily_sketches = combined.groupBy("event_date", "pollutant").agg(
            hll_union_agg("stations").alias("stations")
        )
    sketch_table.replace(daily_sketches, based_on=base_version)


def active_stations(daily_sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct stations per pollutant for each date and its trailing week, using only the sketches."""
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(trailing_days)))))
        .groupBy("pollutant", date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("stations"))).alias(
                "day_stations"
            ),
            hll_sketch_estimate(hll_union_agg("stations")).alias("week_stations"),
        )
        .filter(isnotnull("day_stations"))
    )


def series_cardinality(samples: DataFrame) -> DataFrame:
    """Estimate the number of series and distinct label values per metric and label.

    Samples are pre-aggregated by label set, so labels are exploded once per series rather than once per scrape.
    """
    non_empty_labels = sort_array(
        F.filter("entries", lambda entry: entry["value"] != "")
    )
    return (
        samples.groupBy("metric", map_entries("labels").alias("entries"))
        .count()
        .withColumn("series", xxhash64(non_empty_labels))
        .select("*", inline(non_empty_labels).alias("label_name", "label_value"))
        .groupBy("metric", "label_name")
        .agg(
            F.sum("count").alias("sample_count"),
            hll_sketch_estimate(hll_sketch_agg("series", HLL_BITS)).alias(
                "series_estimate"
            ),
            hll_sketch_estimate(hll_sketch_agg("label_value", HLL_BITS)).alias(
                "value_estimate"
            ),
        )
    )


def frequent_bad_values(
    readings: DataFrame, rules: Rules, min_share: float = 0.015
) -> DataFrame:
    """Find likely error codes: values making up about ``min_share`` or more of a measure's finite invalid values."""
    # Adding zero normalises -0.0 to 0.0; the sketch would otherwise count them separately.
    invalid_values = (
        when(~is_valid(m), col(m.column) + 0.0).alias(m.column) for m in rules.measures
    )
    top_k = call_function(
        "approx_top_k", "value", lit(int(2 / min_share)), lit(MAX_ITEMS_TRACKED)
    )
    return (
        readings.select(*invalid_values)
        .unpivot([], None, "measure", "value")
        .filter(is_finite("value"))
        .groupBy("measure")
        .agg(count("*").alias("total"), top_k.alias("leaders"))
        .select(
            "measure", "total", inline("leaders").alias("bad_value", "count_estimate")
        )
        .filter(col("count_estimate") >= min_share * col("total"))
        .drop("total")
    )
