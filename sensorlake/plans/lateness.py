"""Estimate how many late messages different watermark delays would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, lit, when

from sensorlake.functions.times import DAY_SECONDS, period_start, plus_seconds
from sensorlake.operators.buckets import with_suffix_min
from sensorlake.operators.reshaping import union_by_name, unpivot_groups
from sensorlake.plans.messages import decode_times
from sensorlake.sources.workspace import materialize

ALLOWED_LATENESS_MINUTES = (0, 1, 5, 15, 60)


def count_late_messages(
    messages: DataFrame,
    delays: Sequence[int] = ALLOWED_LATENESS_MINUTES,
    window_minutes: int = 5,
) -> DataFrame:
    """Count the messages that would be dropped as late, per station and watermark delay in minutes.

    A window closes on the first arrival of any message whose event time reaches the window end plus the delay;
    later arrivals for that window are dropped. Looking up the close time per minute avoids a global sort of the topic.
    """
    decoded = decode_times(messages).filter(isnotnull("event_time"))
    arrivals = materialize(
        decoded.select(
            "station_id", "arrived_at", period_start("event_time", 60).alias("minute")
        )
    )
    late_counts = (
        count_if(col("arrived_at") > col(f"closed_{m}")).alias(f"lost_{m}")
        for m in delays
    )
    totals = (
        arrivals.join(
            materialize(window_close_times(arrivals, delays, window_minutes)), "minute"
        )
        .groupBy("station_id")
        .agg(count("*").alias("messages"), *late_counts)
    )
    column_groups = {minutes: ["messages", f"lost_{minutes}"] for minutes in delays}
    return unpivot_groups(
        totals,
        ["station_id"],
        column_groups,
        "allowance_minutes",
        ["message_count", "lost_count"],
    )


def window_close_times(
    arrivals: DataFrame, delays: Sequence[int], window_minutes: int = 5
) -> DataFrame:
    """Return the window close time for each event-time ``minute``, in a ``closed_<delay>`` column per delay."""
    first_arrivals = arrivals.groupBy("minute").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    deadline = plus_seconds(
        period_start("minute", window_minutes * 60),
        (col("allowance") + window_minutes) * 60,
    )
    timeline = union_by_name(
        first_arrivals.withColumnRenamed("minute", "moment"),
        first_arrivals.select(
            "minute", explode(lit(list(delays))).alias("allowance")
        ).withColumn("moment", deadline),
    )
    close_times = (
        F.min(when(col("allowance") == m, col("reached_at"))).alias(f"closed_{m}")
        for m in delays
    )
    with_reached_at = with_suffix_min(
        timeline, [], "moment", "arrived_at", "reached_at", DAY_SECONDS
    )
    return (
        with_reached_at.filter(isnotnull("minute")).groupBy("minute").agg(*close_times)
    )
