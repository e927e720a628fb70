"""DuckDB reference SQL for the queries in ``devices``."""

from sensorlake.queries.common_sql import (
    ALL_MEASURES,
    DEVICE_ROWS,
    FUSABLE_ROWS,
    FUSED_MEASURES,
    IS_COMPLETE,
    MEASURES,
    UNION,
    expand_template,
    matched,
)
from sensorlake.queries.files_sql import RANKED_PROFILE

_METADATA_COLUMNS = ("device_id", "placement", "application_id", "site_id", "room_id")
_USED_STRING_COLUMNS = ("time_text", "site_id", "room_id")
_USED_NUMERIC_COLUMNS = (*MEASURES, "lat", "lon", "gps_spd")
_UNUSED_NUMERIC_COLUMNS = (
    "dust_2_5",
    "dust_1_0",
    "dust_0_5",
    "dust_0_3",
    "pm1_ug_m3",
    "o3_ug_m3",
    "co2_ppm",
    "ch4",
    "nh3_ppm",
)


def _non_missing_flags(
    non_float_columns: tuple[str, ...], float_columns: tuple[str, ...]
) -> str:
    template = (
        "SELECT device_id, '$' AS column_name, {test} AS filled FROM device_readings"
    )
    subqueries = [
        expand_template(
            template.format(test="$ IS NOT NULL"), non_float_columns, UNION
        ),
        expand_template(
            template.format(test="coalesce(NOT isnan($), false)"), float_columns, UNION
        ),
    ]
    return f"({UNION.join(subqueries)})"


DEVICE_NULL_PROFILE = f"""WITH missing AS (
    SELECT column_name, count(*) AS total_rows, count(*) FILTER (NOT filled) AS missing_count
    FROM {_non_missing_flags(("row_id", "time_text", *_METADATA_COLUMNS), _USED_NUMERIC_COLUMNS + _UNUSED_NUMERIC_COLUMNS)} GROUP BY ALL)
{RANKED_PROFILE}"""

METADATA_DISTINCT_VALUES = expand_template(
    "SELECT '$' AS column_name, $ AS column_value, count(*) AS row_count FROM device_readings GROUP BY ALL",
    _METADATA_COLUMNS,
    UNION,
)

DEVICE_CAPABILITIES = f"""SELECT device_id, column_name, count(*) FILTER (filled) AS filled_rows,
    count(*) AS device_rows
FROM {_non_missing_flags(_USED_STRING_COLUMNS, _USED_NUMERIC_COLUMNS)} WHERE device_id IS NOT NULL GROUP BY ALL HAVING filled_rows > 0"""

SPLIT_BY_DEVICE = f"""WITH {DEVICE_ROWS}, capabilities AS ({DEVICE_CAPABILITIES})
SELECT device_id, count(*) AS row_count,
    (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM capabilities c
        WHERE c.device_id = r.device_id) AS kept_columns,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM device_rows r WHERE device_id IS NOT NULL GROUP BY device_id"""

EARLIEST_DEVICE_ROWS = f"""WITH {DEVICE_ROWS}
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY reading_time, row_id)::INT AS row_rank,
    row_id, reading_time, {ALL_MEASURES}
FROM device_rows WHERE device_id IS NOT NULL AND reading_time IS NOT NULL QUALIFY row_rank <= 5"""

DEVICE_CADENCE = f"""WITH {DEVICE_ROWS},
times AS (SELECT DISTINCT device_id, epoch(reading_time)::BIGINT AS moment FROM device_rows),
gaps AS (
    SELECT device_id, moment - lag(moment) OVER (PARTITION BY device_id ORDER BY moment) AS gap FROM times
    WHERE device_id IS NOT NULL AND moment IS NOT NULL)
SELECT device_id, count(*) AS time_count, median(gap) AS median_gap, max(gap) AS max_gap,
    count(*) FILTER (gap > 120) AS wide_gaps
FROM gaps GROUP BY device_id"""

ASOF_JOIN_NEAREST = f"""WITH {FUSABLE_ROWS}
SELECT row_id, station_id, reading_time, gas.row_id AS gas_row_id,
    (epoch(gas.reading_time) - epoch(reading_time))::INT AS offset_seconds,
    {expand_template("gas.$ AS $", ["temperature", "humidity", "co_ppm", "no2_ppm"])}
FROM ({matched("fusable", "row_id")})"""

FUSE_DEVICE_READINGS = f"""WITH {FUSABLE_ROWS},
combined AS (SELECT row_id, station_id, reading_time, {FUSED_MEASURES} FROM ({matched("fusable", "row_id")}))
SELECT * FROM combined WHERE {IS_COMPLETE}"""

_AT_TOLERANCE = f"""SELECT station_id, $ AS tolerance_seconds, gas.row_id AS gas_id, ozone.row_id AS ozone_id,
    {FUSED_MEASURES} FROM ({matched("fusable", "row_id", "$")})"""

FUSION_YIELD = f"""WITH {FUSABLE_ROWS}
SELECT station_id, tolerance_seconds, count(*) AS particulate_rows, count(gas_id) AS gas_matched,
    count(ozone_id) AS ozone_matched, count(*) FILTER ({IS_COMPLETE}) AS fused_rows
FROM ({expand_template(_AT_TOLERANCE, ["15", "30", "60", "120"], UNION)}) GROUP BY ALL"""
