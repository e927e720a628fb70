"""Event-time watermarks for handling late messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from sensorlake.functions.times import DAY_SECONDS, plus_seconds

_TWO_THOUSAND_YEARS_SECONDS = 730_485 * DAY_SECONDS


@dataclass(frozen=True)
class Watermark:
    """Watermark policy that closes windows ``lateness_seconds`` behind the maximum event time across all stations.

    Attributes:
        max_lead_seconds: excludes messages whose event time exceeds their arrival time by more than this. Without
            it, one clock that runs far ahead closes the windows of all stations.
    """

    lateness_seconds: int = 300
    max_lead_seconds: int | None = None

    def is_ahead(self, arrival_column: str) -> Column:
        if self.max_lead_seconds is None:
            return lit(False)
        return col("event_time") > plus_seconds(arrival_column, self.max_lead_seconds)

    def aggregate(
        self,
        decoded: DataFrame,
        aggregation: Callable[[DataFrame], DataFrame],
        window_step_seconds: int = 1,
    ) -> DataFrame:
        """Apply a watermarked aggregation to the decoded messages that have a valid ``event_time``.

        Spark initializes every watermark to 1970 and would drop earlier events even in the first batch. Timestamps
        are therefore shifted forward inside the query, so its progress reports are two thousand years ahead.
        """
        valid_messages = decoded.filter(
            isnotnull("event_time") & ~self.is_ahead("arrived_at")
        )
        offset_seconds = (
            _TWO_THOUSAND_YEARS_SECONDS // window_step_seconds * window_step_seconds
        )
        watermarked = _shift_timestamps(valid_messages, offset_seconds).withWatermark(
            "event_time", f"{self.lateness_seconds} seconds"
        )
        return _shift_timestamps(aggregation(watermarked), -offset_seconds)


STANDARD_WATERMARK = Watermark()
GUARDED_WATERMARK = Watermark(max_lead_seconds=300)


def _shift_timestamps(df: DataFrame, seconds: int) -> DataFrame:
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp"
    ]
    return df.withColumns(
        {name: plus_seconds(name, seconds) for name in timestamp_columns}
    )
