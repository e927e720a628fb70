"""Validation and conversion of scalar values.

Spark orders NaN above every number, so an inclusive range check never matches it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from sensorlake.functions.expressions import ColumnOrName
from sensorlake.rules import Measure

_DECIMAL_NUMBER = r"^-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Null input yields null, which filters treat as false."""
    return F.abs(value) < math.inf


def is_present(value: ColumnOrName) -> Column:
    """Check that a floating-point value is neither null nor NaN."""
    return isnotnull(value) & ~isnan(value)


def is_valid(measure: Measure) -> Column:
    """Check that the measure's value is within its valid range. Null input yields null."""
    return col(measure.column).between(measure.min_valid, measure.max_valid)


def valid_value(measure: Measure) -> Column:
    """Return the measure's value if it is within its valid range, otherwise null."""
    return when(is_valid(measure), col(measure.column))


def rejection_status(measure: Measure) -> Column:
    """Return ``NULL``, ``NaN`` or ``OUT_OF_RANGE`` for an invalid value, or null for a valid one."""
    return (
        when(isnull(measure.column), "NULL")
        .when(isnan(measure.column), "NaN")
        .when(~is_valid(measure), "OUT_OF_RANGE")
    )


def parse_decimal(text: Column) -> Column:
    """Parse text such as ``-1.5e3`` as a double. Unlike a cast, yields null for ``inf``, ``1f`` and padded input."""
    return when(text.rlike(_DECIMAL_NUMBER), text.cast("double"))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range. Null values are preserved, and null bounds are ignored."""
    return when(isnotnull(value), least(greatest(value, lit(low)), lit(high)))


def bytes_to_megabytes(value: Column) -> Column:
    return value / 1024 / 1024
