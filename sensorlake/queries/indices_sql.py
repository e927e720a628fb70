"""DuckDB reference SQL for the queries in ``indices``."""

from sensorlake.queries.common_sql import (
    HOURS,
    INDICES,
    MEANS,
    READINGS,
    UNION,
    category,
    with_corrected_indices,
    window_means,
    per_pollutant,
    scored,
)

WINDOW_AQI_BACKFILL = f"""WITH {READINGS}
SELECT station_id, window_start, window_end, {MEANS}, {INDICES} FROM {scored(window_means("readings"))}"""

WINDOW_AQI_CORRECTED = f"""WITH {READINGS}
SELECT station_id, window_start, {INDICES}, {category("aqi_max")} AS category FROM {with_corrected_indices(window_means("readings"))}"""

NETWORK_WINDOW_AQI = f"""WITH {READINGS}
SELECT window_start, window_end, station_count, {MEANS}, {INDICES}
FROM {scored(window_means("readings", keys="count(DISTINCT station_id) AS station_count"))}"""

HOURLY_AQI = f"""WITH {READINGS}
SELECT station_id, window_start, window_end, {MEANS}, {INDICES} FROM {scored(window_means("readings", 60), 180)}"""

_REASON = """SELECT station_id, '{name}' AS pollutant,
    CASE WHEN reading_count < 15 THEN 1 WHEN {name}_count < 15 THEN 2 WHEN aqi_{name} IS NOT NULL THEN 3
        WHEN {mean} > (SELECT max(c_high) FROM aqi_bands WHERE pollutant = '{name}') THEN 4 ELSE 5 END AS reason
FROM windows"""

AQI_MISSING_REASONS = f"""WITH {READINGS}, windows AS {scored(window_means("readings"))}
SELECT station_id, pollutant, count(*) AS window_count, count(*) FILTER (reason = 1) AS few_readings,
    count(*) FILTER (reason = 2) AS few_valid, count(*) FILTER (reason = 3) AS scored,
    count(*) FILTER (reason = 4) AS above_bands, count(*) FILTER (reason = 5) AS between_bands
FROM ({per_pollutant(_REASON, UNION)}) GROUP BY ALL"""

UPSERT_LATE_WINDOWS = f"""WITH {READINGS},
first_load AS (SELECT * FROM readings WHERE stored_at < TIMESTAMP '2025-03-25')
SELECT station_id, window_start,
    CASE WHEN early.reading_count IS NULL THEN 'inserted' WHEN early.reading_count = final.reading_count THEN 'kept'
        ELSE 'updated' END AS merge_action,
    final.reading_count, early.aqi_max AS previous_aqi_max, final.aqi_max
FROM {scored(window_means("readings"))} final LEFT JOIN {scored(window_means("first_load"))} early USING (station_id, window_start)"""

_OLD_COUNT = "IF(isfinite(stored.{mean}), stored.{name}_count, 0)"
MERGED_MEAN = f"""IF(added.station_id IS NULL, stored.{{mean}},
    (IF({_OLD_COUNT} > 0, stored.{{mean}} * {_OLD_COUNT}, 0) + coalesce(added.{{mean}} * added.{{name}}_count, 0))
        / nullif({_OLD_COUNT} + added.{{name}}_count, 0)) AS {{mean}},
IF(added.station_id IS NULL, stored.{{name}}_count, {_OLD_COUNT} + added.{{name}}_count) AS {{name}}_count"""

MERGE_READINGS_INTO_HISTORY = f"""WITH {READINGS}, {HOURS}
SELECT station_id, window_start,
    CASE WHEN added.station_id IS NULL THEN 'kept' WHEN stored.station_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS merge_action,
    {per_pollutant(MERGED_MEAN)}
FROM hours stored FULL JOIN {window_means("readings", 60)} added USING (station_id, window_start)"""
