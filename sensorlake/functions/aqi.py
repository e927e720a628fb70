"""Air quality index (AQI) calculation, health categories and colours."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, floor, get, rint, when

from sensorlake.functions.expressions import double_array, when_chain
from sensorlake.functions.values import is_finite
from sensorlake.rules import Band, Pollutant

# Compensates for floating-point error, so that 0.29 * 100 truncates to 29 rather than 28.
_TRUNCATION_TOLERANCE = 1e-9
_BREAKPOINT_SCALE = 1e9


class Category(NamedTuple):
    low: int
    high: int
    label: str
    colour: str


# US EPA health categories and their dashboard colours.
CATEGORIES = (
    Category(0, 50, "Good", "green"),
    Category(51, 100, "Moderate", "yellow"),
    Category(101, 150, "Unhealthy for Sensitive Groups", "orange"),
    Category(151, 200, "Unhealthy", "red"),
    Category(201, 300, "Very Unhealthy", "purple"),
    Category(301, 500, "Hazardous", "black"),
)


def interpolate_aqi(concentration: Column, bands: Sequence[Band]) -> Column:
    """Interpolate the unrounded AQI within the concentration's band. Return null if no band matches."""
    c_low, c_high, i_low, i_high = _find_band_fields(concentration, bands)
    return (i_high - i_low) / (c_high - c_low) * when(
        concentration >= c_low, concentration - c_low
    ) + i_low


def snap_to_breakpoints(mean: Column, bands: Sequence[Band]) -> Column:
    """Snap the mean to a band breakpoint if they match to nine decimal places; otherwise return it unchanged.

    Floating-point summation introduces a small, order-dependent error that could otherwise push the mean off a
    breakpoint and into the gap between two bands.
    """
    rounded = rint(mean * _BREAKPOINT_SCALE) / _BREAKPOINT_SCALE
    breakpoints = double_array(
        bound for band in bands for bound in (band.c_low, band.c_high)
    )
    return when(array_contains(breakpoints, rounded), rounded).otherwise(mean)


def truncate_to_band_units(mean: Column, pollutant: Pollutant) -> Column:
    """Truncate a finite, non-negative mean to a fixed-point integer at the precision of the pollutant's bands.

    Truncation closes the gaps between bands: 12.05 ug/m3 of PM2.5 becomes 120 tenths.
    """
    scale = pollutant.band_factor * 10**pollutant.decimals
    return when(
        is_finite(mean) & (mean >= 0), floor(mean * scale + _TRUNCATION_TOLERANCE)
    )


def corrected_aqi(units: Column, pollutant: Pollutant, bands: Sequence[Band]) -> Column:
    """Compute the integer AQI from ``truncate_to_band_units`` output, including values above the top band.

    The only division follows the multiplication and has integer-valued operands, so ties are exact and round up.
    """

    def to_band_units(concentration: float) -> float:
        return float(Decimal(repr(concentration)).scaleb(pollutant.decimals))

    scaled_bands = [
        band._replace(
            c_low=to_band_units(band.c_low), c_high=to_band_units(band.c_high)
        )
        for band in bands
    ]
    c_low, c_high, i_low, i_high = _find_band_fields(units, scaled_bands)
    interpolated_aqi = (i_high - i_low) * when(units >= c_low, units - c_low) / (
        c_high - c_low
    ) + i_low
    above_range_aqi = when(units > max(scaled_bands).c_high, pollutant.beyond_bands)
    return coalesce(floor(interpolated_aqi + 0.5).cast("int"), above_range_aqi)


def health_category(index: Column) -> Column:
    """Return the health category of the index rounded half up. A null index yields null, never Good."""
    *bounded, worst = CATEGORIES
    return when_chain((index < c.high + 0.5, c.label) for c in bounded).when(
        index.isNotNull(), worst.label
    )


def dashboard_category(index: Column) -> Column:
    """Map the index to a category using inclusive ranges, as dashboard tiles do. Gap values such as 50.5 yield null."""
    return when_chain(
        (index.between(category.low, category.high), category.label)
        for category in CATEGORIES
    )


def threshold_band(value: Column, steps: Sequence[tuple[float, str]]) -> Column:
    """Return the label of the highest ``(threshold, label)`` step reached. The lowest step has no lower bound."""
    *higher, (_, lowest) = sorted(steps, reverse=True)
    return when_chain(
        [
            *((value >= threshold, label) for threshold, label in higher),
            (value.isNotNull(), lowest),
        ]
    )


def index_colour(index: Column) -> Column:
    return threshold_band(
        index, [(category.low, category.colour) for category in CATEGORIES]
    )


def _find_band_fields(concentration: Column, bands: Sequence[Band]) -> list[Column]:
    """Return the four fields of the lowest band whose upper bound is at least the concentration.

    A separate formula branch per band would make the generated method too large for the JVM to compile.
    """
    sorted_bands = sorted(bands)
    band_index = when_chain(
        (concentration <= band.c_high, i) for i, band in enumerate(sorted_bands)
    )
    return [get(double_array(field), band_index) for field in zip(*sorted_bands)]
