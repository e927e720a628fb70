"""Air-quality and sensor analytics on Spark DataFrames and Structured Streaming."""

from sensorlake.rules import FIVE_MINUTES, ONE_HOUR, STANDARD_RULES, Period, Rules

__all__ = ["FIVE_MINUTES", "ONE_HOUR", "STANDARD_RULES", "Period", "Rules"]
