"""DuckDB reference SQL for the queries in ``archive``."""

from sensorlake.queries.common_sql import (
    ALL_MEASURES,
    HOURS,
    NOW,
    READINGS,
    cells,
    window_means,
    per_pollutant,
    scored,
)
from sensorlake.queries.indices_sql import MERGED_MEAN

_INDEX_METRICS = """SELECT *, unnest(['aqi_pm25', 'aqi_pm10', 'aqi_co', 'aqi_no2', 'aqi_o3', 'aqi_max']) AS metric,
    unnest([aqi_pm2_5, aqi_pm10, aqi_co, aqi_no2, aqi_o3, aqi_max]) AS value"""
_METRIC_VALUE_COLUMNS = (
    "coalesce(value, 0) AS metric_value, (value IS NOT NULL)::INT AS available"
)

EXPIRE_RAW_READINGS = f"""WITH {READINGS},
judged AS (SELECT *, coalesce(event_time < {NOW} - INTERVAL 30 DAY, false) AS expired FROM readings)
SELECT station_id, count(*) AS rows_before, count(*) FILTER (expired) AS rows_deleted,
    count(*) FILTER (NOT expired) AS rows_kept, min(event_time) FILTER (NOT expired) AS oldest_kept
FROM judged GROUP BY station_id"""

COMPACT_RAW_ARCHIVE = f"""WITH {READINGS}
SELECT *, count(*) OVER copies AS copy_count FROM readings WHERE event_time IS NOT NULL
WINDOW copies AS (PARTITION BY station_id, event_time, {ALL_MEASURES})
QUALIFY reading_id = min(reading_id) OVER copies
UNION ALL SELECT *, 1 FROM readings WHERE event_time IS NULL"""

READ_RECENT_ARCHIVE = f"""WITH {READINGS}
SELECT reading_id, station_id, station_name, city, event_time, {ALL_MEASURES}
FROM readings LEFT JOIN stations USING (station_id) WHERE event_time BETWEEN {NOW} - INTERVAL 1 HOUR AND {NOW}"""

EXPORT_METRIC_SNAPSHOT = f"""WITH {READINGS},
reporters AS (SELECT DISTINCT station_id FROM readings),
newest AS (
    SELECT * FROM readings WHERE event_time >= {NOW} - INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY event_time DESC, reading_id DESC) = 1),
closed AS (
    SELECT * FROM {scored(window_means("readings"))} WHERE window_end <= {NOW} - INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY window_start DESC) = 1),
shown AS (SELECT * FROM reporters LEFT JOIN newest USING (station_id))
SELECT station_id, metric, {_METRIC_VALUE_COLUMNS} FROM {cells("shown")}
UNION ALL
SELECT station_id, metric, {_METRIC_VALUE_COLUMNS} FROM ({_INDEX_METRICS} FROM reporters LEFT JOIN closed USING (station_id))"""

SNAPSHOT_SAMPLES = f"""WITH flags AS (
    SELECT metric, wire_name FROM measure_rules
    UNION ALL VALUES ('aqi_pm25', 'AQI_PM2_5'), ('aqi_pm10', 'AQI_PM10'), ('aqi_co', 'AQI_CO'), ('aqi_no2', 'AQI_NO2'),
        ('aqi_o3', 'AQI_O3'), ('aqi_max', 'AQI_Max'))
SELECT unnest([metric, wire_name || '_available']) || '{{station_id=' || station_id || '}}' AS series, {NOW} AS ts,
    unnest([metric_value, available]) AS sample_value
FROM ({EXPORT_METRIC_SNAPSHOT}) JOIN flags USING (metric)"""

READINGS_TO_METRICS = f"""WITH {READINGS}
SELECT reading_id, metric, station_id, event_time, coalesce(value, 0) AS metric_value,
    wire_name || '_available' AS flag_metric, (value IS NOT NULL)::INT AS available
FROM {cells("readings")} WHERE event_time IS NOT NULL"""

RESAMPLE_READINGS_ON_GRID = f"""WITH {READINGS},
steps AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, event_time) + to_seconds(15 * unnest(range(21))) AS step FROM readings)
SELECT station_id, step, reading_id, event_time, {ALL_MEASURES} FROM steps
WHERE step BETWEEN event_time AND event_time + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (PARTITION BY station_id, step ORDER BY event_time DESC, reading_id DESC) = 1"""

LATEST_STORED_AQI = f"""WITH {HOURS},
latest AS (SELECT * FROM {scored("hours", 180)} QUALIFY window_start = max(window_start) OVER (PARTITION BY station_id))
SELECT station_id, metric, window_start, {_METRIC_VALUE_COLUMNS}
FROM ({_INDEX_METRICS} FROM stations LEFT JOIN latest USING (station_id))"""

NIGHTLY_ARCHIVE_UPKEEP = f"""WITH {READINGS}, {HOURS},
taken AS (SELECT * FROM readings WHERE stored_at <= {NOW}),
archived AS (
    SELECT station_id, date_trunc('hour', event_time) AS window_start, count(*) AS copies
    FROM taken WHERE event_time >= {NOW} - INTERVAL 30 DAY GROUP BY station_id, event_time, {ALL_MEASURES})
SELECT station_id, window_start, {per_pollutant(MERGED_MEAN)},
    coalesce(kept_rows, 0) AS archived_rows, coalesce(kept_readings, 0) AS archived_readings
FROM hours stored FULL JOIN {window_means("taken", 60)} added USING (station_id, window_start)
    LEFT JOIN (
        SELECT station_id, window_start, count(*) AS kept_rows, sum(copies)::BIGINT AS kept_readings
        FROM archived GROUP BY ALL) USING (station_id, window_start)"""
