"""Fuse each station's particulate, gas and ozone data into complete readings with a nearest-time as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    unix_seconds,
)

from sensorlake.functions.expressions import all_of, evaluate_once
from sensorlake.functions.times import parse_event_time, round_event_time
from sensorlake.functions.values import is_present
from sensorlake.operators.asof import MatchSpec, match_nearest
from sensorlake.rules import DEVICE_MEASURES, MEASURE_COLUMNS

TOLERANCE_SECONDS = 60
ANCHOR_KIND = "particulate"
PARTNER_KINDS = ("gas", "ozone")


def with_event_time(device_readings: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``time_text`` cannot be parsed."""
    return device_readings.withColumn("event_time", parse_event_time(col("time_text")))


def filter_timestamped_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``event_time``, and add it rounded to the nearest second as ``reading_time``."""
    rounded_df = df.select(
        "*", evaluate_once(round_event_time("event_time").alias("reading_time"))
    )
    return rounded_df.filter(isnotnull("reading_time"))


def prepare_fusion_input(
    df: DataFrame, devices: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return timestamped rows from registered particulate, gas and ozone devices, with their station and kind.

    The ``order_by`` columns break ties between rows in the same second. If there is no ``event_time`` column, it is
    parsed after the device join, so a step that filters on one kind avoids parsing timestamps for the others.
    """
    supported_devices = devices.filter(col("device_kind").isin(list(DEVICE_MEASURES)))
    joined_df = df.join(supported_devices, "device_id")
    timestamped_df = filter_timestamped_rows(
        joined_df if "event_time" in df.columns else with_event_time(joined_df)
    )
    return timestamped_df.select(
        *order_by, "station_id", "device_kind", "reading_time", *MEASURE_COLUMNS
    )


def match_devices(
    df: DataFrame,
    order_by: Sequence[str],
    tolerance_seconds: int = TOLERANCE_SECONDS,
    kinds: Sequence[str] = PARTNER_KINDS,
) -> DataFrame:
    """Match each particulate row from ``prepare_fusion_input`` to the nearest row of each kind in ``kinds``.

    Each match is added as a struct column named after its device kind.
    """
    device_kind = col("device_kind")
    specs = [
        MatchSpec(kind, device_kind == kind, DEVICE_MEASURES[kind]) for kind in kinds
    ]
    filtered_df = df.filter(device_kind.isin(ANCHOR_KIND, *kinds))
    is_anchor = device_kind == ANCHOR_KIND
    return match_nearest(
        filtered_df,
        ["station_id"],
        "reading_time",
        order_by,
        is_anchor,
        specs,
        tolerance_seconds,
    )


def combine_measures(matched_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Select each measure from its source device kind, with no fallback to other devices for missing values."""
    return matched_df.select(
        *order_by, "station_id", "reading_time", *_measure_source_columns()
    )


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Drop readings in which any measure is null or NaN."""
    return readings.dropna(subset=list(MEASURE_COLUMNS))


def fuse_sensors(
    df: DataFrame, order_by: Sequence[str], tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Fuse one reading per particulate row from ``prepare_fusion_input``, keeping those with all eight measures."""
    return filter_complete_readings(
        combine_measures(match_devices(df, order_by, tolerance_seconds), order_by)
    )


def nearest_gas_readings(
    df: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return every particulate row with the measures of its nearest gas row and the time offset in seconds."""
    return match_devices(df, ["row_id"], tolerance_seconds, ["gas"]).select(
        "row_id",
        "station_id",
        "reading_time",
        col("gas.row_id").alias("gas_row_id"),
        _offset_seconds("gas").cast("int").alias("offset_seconds"),
        *(f"gas.{column}" for column in DEVICE_MEASURES["gas"]),
    )


def fusion_yield(
    df: DataFrame, tolerances: Sequence[int] = (15, 30, 60, 120)
) -> DataFrame:
    """Count particulate rows, gas and ozone matches, and complete readings per station and tolerance.

    The nearest row is the same for every tolerance it falls within, so matching runs once at the largest tolerance.
    """
    has_gas, has_ozone = (
        F.abs(_offset_seconds(kind)) <= col("tolerance_seconds")
        for kind in PARTNER_KINDS
    )
    return (
        match_devices(df, ["row_id"], max(tolerances))
        .withColumn("complete", all_of(map(is_present, _measure_source_columns())))
        .withColumn("tolerance_seconds", explode(lit(list(tolerances))))
        .groupBy("station_id", "tolerance_seconds")
        .agg(
            count("*").alias("particulate_rows"),
            count_if(has_gas).alias("gas_matched"),
            count_if(has_ozone).alias("ozone_matched"),
            count_if(has_gas & has_ozone & col("complete")).alias("fused_rows"),
        )
    )


def _measure_source_columns() -> list[str]:
    """Return the column path of each measure in the output of ``match_devices``."""
    nested_columns = (
        f"{kind}.{column}" for kind in PARTNER_KINDS for column in DEVICE_MEASURES[kind]
    )
    return [*DEVICE_MEASURES[ANCHOR_KIND], *nested_columns]


def _offset_seconds(kind: str) -> Column:
    return unix_seconds(f"{kind}.reading_time") - unix_seconds("reading_time")
