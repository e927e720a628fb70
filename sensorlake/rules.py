"""Measure definitions, valid ranges and air quality index (AQI) breakpoints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Measure(NamedTuple):
    """A measure column with its source field name, inclusive valid range and published metric name."""

    column: str
    wire_name: str
    min_valid: float
    max_valid: float
    metric: str


class Band(NamedTuple):
    """An inclusive concentration range that maps linearly to an AQI range."""

    c_low: float
    c_high: float
    i_low: float
    i_high: float


@dataclass(frozen=True)
class Pollutant:
    """A measure that has an AQI sub-index.

    Attributes:
        measure: Column name of the raw reading.
        mean: Column name of the window mean.
        metric: Metric name under which the sub-index is published.
        decimals: Number of decimal places in the breakpoints.
        mean_divisor: Divisor that converts the reading's unit to the mean's unit.
        band_factor: Multiplier that converts the mean's unit to the breakpoints' unit.
        beyond_bands: Corrected sub-index for concentrations above the highest band.
    """

    name: str
    measure: str
    mean: str
    metric: str
    decimals: int
    mean_divisor: int = 1
    band_factor: int = 1
    beyond_bands: int = 500

    @property
    def count(self) -> str:
        return f"{self.name}_count"

    @property
    def index(self) -> str:
        return f"aqi_{self.name}"


PM2_5 = Pollutant("pm2_5", "pm2_5_ug_m3", "pm2_5_mean", "aqi_pm25", decimals=1)
PM10 = Pollutant("pm10", "pm10_ug_m3", "pm10_mean", "aqi_pm10", decimals=0)
CO = Pollutant("co", "co_ppm", "co_ppm_mean", "aqi_co", decimals=1)
NO2 = Pollutant(
    "no2", "no2_ppm", "no2_ppm_mean", "aqi_no2", decimals=0, band_factor=1000
)
O3 = Pollutant(
    "o3",
    "o3_ppb",
    "o3_ppm_mean",
    "aqi_o3",
    decimals=3,
    mean_divisor=1000,
    beyond_bands=301,
)

POLLUTANTS = (PM2_5, PM10, CO, NO2, O3)
INDEX_COLUMNS = (*(pollutant.index for pollutant in POLLUTANTS), "aqi_max")
WEATHER_MEANS = {
    "temperature": "temp_mean",
    "humidity": "humidity_mean",
    "bme_pressure": "pressure_mean",
}

# Measures that each device type contributes to a reading.
DEVICE_MEASURES = {
    "particulate": ("pm10_ug_m3", "pm2_5_ug_m3", "bme_pressure"),
    "gas": ("temperature", "humidity", "co_ppm", "no2_ppm"),
    "ozone": ("o3_ppb",),
}
MEASURE_COLUMNS = tuple(
    column for columns in DEVICE_MEASURES.values() for column in columns
)

# "Unhealthy for sensitive groups" thresholds, as an AQI value and a PM2.5 concentration in ug/m3.
UNHEALTHY_INDEX = 101
UNHEALTHY_PM2_5 = 35.5

# Interval for station reports and service scrapes, and the age after which a value is stale.
REPORTING_SECONDS = 15
STALE_SECONDS = 300


@dataclass(frozen=True)
class Period:
    """An averaging period and the minimum fraction of expected values required to compute an AQI."""

    seconds: int
    expected: int
    completeness: float = 0.75

    @property
    def min_count(self) -> int:
        return int(self.expected * self.completeness)

    @property
    def duration(self) -> str:
        return f"{self.seconds} seconds"


FIVE_MINUTES = Period(seconds=300, expected=20)
ONE_HOUR = Period(seconds=3600, expected=240)


@dataclass(frozen=True)
class Rules:
    """Valid ranges for each measure, in ``MEASURE_COLUMNS`` order, and AQI bands keyed by pollutant name."""

    measures: tuple[Measure, ...]
    bands: Mapping[str, tuple[Band, ...]]

    def __post_init__(self) -> None:
        columns = tuple(measure.column for measure in self.measures)
        if columns != MEASURE_COLUMNS:
            raise ValueError(
                f"rules must describe the measures {MEASURE_COLUMNS}, not {columns}"
            )
        missing_pollutants = [
            pollutant.name
            for pollutant in POLLUTANTS
            if not self.bands.get(pollutant.name)
        ]
        if missing_pollutants:
            raise ValueError(f"rules have no bands for {missing_pollutants}")

    @property
    def wire_names(self) -> dict[str, str]:
        """Mapping from each measure column to its field name in messages and files."""
        return {measure.column: measure.wire_name for measure in self.measures}

    def measure(self, column: str) -> Measure:
        return self.measures[MEASURE_COLUMNS.index(column)]


# Source field names, physically plausible ranges and metric names of the eight measures.
_STANDARD_MEASURES = (
    Measure("pm10_ug_m3", "PM10_ug_m3", 0, 1000, "pm10_raw_ug_m3"),
    Measure("pm2_5_ug_m3", "PM2_5_ug_m3", 0, 500, "pm25_raw_ug_m3"),
    Measure("bme_pressure", "bme_pressure", 800, 1100, "pressure_raw_hpa"),
    Measure("temperature", "temperature", -40, 60, "temperature_raw_celsius"),
    Measure("humidity", "humidity", 0, 100, "humidity_raw_percent"),
    Measure("co_ppm", "CO_ppm", 0, 50, "co_raw_ppm"),
    Measure("no2_ppm", "NO2_ppm", 0, 1, "no2_raw_ppm"),
    Measure("o3_ppb", "O3_ppb", 0, 500, "o3_raw_ppb"),
)

# US EPA breakpoints: AQI ranges and their corresponding concentration ranges, matched by position
# (PM in ug/m3, CO and O3 in ppm, NO2 in ppb).
_INDEX_RANGES = (
    (0, 50),
    (51, 100),
    (101, 150),
    (151, 200),
    (201, 300),
    (301, 400),
    (401, 500),
)
_CONCENTRATION_RANGES = {
    "pm2_5": (
        (0, 12),
        (12.1, 35.4),
        (35.5, 55.4),
        (55.5, 150.4),
        (150.5, 250.4),
        (250.5, 350.4),
        (350.5, 500.4),
    ),
    "pm10": (
        (0, 54),
        (55, 154),
        (155, 254),
        (255, 354),
        (355, 424),
        (425, 504),
        (505, 604),
    ),
    "co": (
        (0, 4.4),
        (4.5, 9.4),
        (9.5, 12.4),
        (12.5, 15.4),
        (15.5, 30.4),
        (30.5, 40.4),
        (40.5, 50.4),
    ),
    "no2": (
        (0, 53),
        (54, 100),
        (101, 360),
        (361, 649),
        (650, 1249),
        (1250, 1649),
        (1650, 2049),
    ),
    "o3": ((0, 0.054), (0.055, 0.07), (0.071, 0.085), (0.086, 0.105), (0.106, 0.2)),
}

STANDARD_RULES = Rules(
    measures=_STANDARD_MEASURES,
    bands={
        name: tuple(
            Band(*concentrations, *indices)
            for concentrations, indices in zip(ranges, _INDEX_RANGES)
        )
        for name, ranges in _CONCENTRATION_RANGES.items()
    },
)
