"""DuckDB reference SQL for the output of the queries in ``streams`` after all input is processed."""

from sensorlake.queries.common_sql import (
    ALL_MEASURES,
    INDICES,
    MEANS,
    MESSAGES,
    READINGS,
    SAMPLES,
    cells,
    window_means,
    scored,
)
from sensorlake.queries.devices_sql import FUSE_DEVICE_READINGS
from sensorlake.queries.quality_sql import VALIDATION_AGGREGATES

_WATERMARK = "(SELECT max(event_time) - INTERVAL 5 MINUTE FROM messages)"
_CLOSED_WINDOWS_CTE = f"{MESSAGES}, closed AS (SELECT * FROM {scored(window_means('messages'))} WHERE window_end <= {_WATERMARK})"

STREAM_AQI_SERVICE = f"WITH {_CLOSED_WINDOWS_CTE} SELECT station_id, window_start, window_end, {MEANS}, {INDICES} FROM closed"

STREAM_RAW_ARCHIVE = f"""WITH {MESSAGES}
SELECT message_id, station_id, event_time::DATE AS event_date, event_time, {ALL_MEASURES} FROM messages"""

STREAM_VALIDATION_REPORT = f"""WITH {MESSAGES}
SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS period_start, measure, {VALIDATION_AGGREGATES}
FROM {cells("messages")} GROUP BY 1, 2"""

STREAM_AQI_ACROSS_RESTARTS = f"""WITH {MESSAGES},
delivered AS (
    SELECT *, CASE WHEN arrived_at < TIMESTAMP '2025-04-05 02:40:00' THEN 1
        WHEN arrived_at < TIMESTAMP '2025-04-05 03:20:00' THEN 2 ELSE 3 END AS delivery
    FROM messages),
watermarks AS (
    SELECT number, (SELECT max(event_time) - INTERVAL 5 MINUTE FROM delivered WHERE delivery <= number) AS watermark
    FROM (VALUES (1), (2), (3)) deliveries(number)),
closings AS (
    SELECT *, (SELECT min(number) FROM watermarks
        WHERE time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE <= watermark) AS closed_after
    FROM delivered),
counted AS (SELECT * FROM closings WHERE delivery <= closed_after)
SELECT station_id, window_start, closed_after, reading_count AS message_count, aqi_max
FROM {scored(window_means("counted", keys="station_id, closed_after"))}"""

STREAM_LATEST_READINGS = f"""WITH {MESSAGES}
SELECT station_id, message_id, event_time, {ALL_MEASURES} FROM messages WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY event_time DESC, message_id DESC) = 1"""

# Deduplication keeps an arbitrary row from each group of duplicates, so ``message_id`` is excluded.
DISTINCT_MESSAGES = f"""WITH {MESSAGES}
SELECT DISTINCT station_id, payload, event_time FROM messages WHERE event_time IS NOT NULL"""

STREAM_SLIDING_HOUR_AQI = f"""WITH {MESSAGES},
spread AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(5 * unnest(range(12))) AS start FROM messages)
SELECT station_id, window_start, window_end, reading_count AS message_count, {INDICES}
FROM {scored(window_means("spread", 60, start="start"), 180)} WHERE window_end <= {_WATERMARK}"""

STREAM_STATION_SESSIONS = f"""WITH {MESSAGES},
breaks AS (
    SELECT station_id, event_time,
        event_time > lag(event_time) OVER (PARTITION BY station_id ORDER BY event_time) + INTERVAL 5 MINUTE AS opens
    FROM messages WHERE event_time IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY event_time) AS spell FROM breaks)
SELECT station_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS message_count
FROM numbered GROUP BY station_id, spell HAVING last_time <= {_WATERMARK} - INTERVAL 5 MINUTE"""

STREAM_AQI_ALERTS = f"""WITH {_CLOSED_WINDOWS_CTE}
SELECT station_id, window_start, IF(aqi_max >= 101, 'raised', 'cleared') AS alert, aqi_max, city
FROM closed LEFT JOIN stations USING (station_id) WHERE aqi_max IS NOT NULL
QUALIFY (aqi_max >= 101) <> lag(aqi_max >= 101, 1, false) OVER (PARTITION BY station_id ORDER BY window_start)"""

STREAM_COUNTER_RESETS = f"""WITH {SAMPLES}
SELECT series, ts, lag(ts) OVER in_order AS previous_ts, lag(value) OVER in_order AS previous_value, value AS new_value
FROM samples WHERE regexp_matches(metric, '_(total|count|sum)$')
WINDOW in_order AS (PARTITION BY series ORDER BY ts) QUALIFY new_value < previous_value"""

STREAM_FUSE_DEVICES = FUSE_DEVICE_READINGS

STREAM_CLOCK_GUARD = f"""WITH {READINGS},
delivered AS (
    SELECT *, 1 + (stored_at >= TIMESTAMP '2025-03-13')::INT + (stored_at >= TIMESTAMP '2025-03-25')::INT AS delivery,
        event_time > stored_at + INTERVAL 5 MINUTE AS ahead,
        time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 10 MINUTE AS closes_at
    FROM readings)
SELECT reading_id, station_id, delivery,
    CASE WHEN event_time IS NULL THEN 'no_time' WHEN ahead THEN 'ahead'
        WHEN closes_at <= (SELECT max(event_time) FROM delivered WHERE delivery < own.delivery AND NOT ahead)
            THEN 'late'
        ELSE 'accepted' END AS verdict,
    coalesce(closes_at <= (SELECT max(event_time) FROM delivered WHERE delivery < own.delivery), false)
        AS late_without_guard
FROM delivered own"""

STREAM_AIR_DASHBOARD_FEED = f"""WITH {MESSAGES},
timed AS (
    SELECT *,
        max(event_time) OVER (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) frontier
    FROM messages WHERE event_time IS NOT NULL),
counted AS (
    SELECT * FROM timed
    WHERE coalesce(time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 10 MINUTE > frontier, true)),
scrapes AS (
    SELECT ts, (SELECT max(event_time) - INTERVAL 5 MINUTE FROM timed WHERE arrived_at <= ts) AS closed_by
    FROM generate_series(TIMESTAMP '2025-04-05 02:00:00', TIMESTAMP '2025-04-05 04:00:00', INTERVAL 15 SECOND) s(ts)),
newest AS (
    SELECT station_id, ts, closed_by, arg_max(timed, (event_time, message_id)) AS message
    FROM scrapes JOIN timed ON arrived_at <= ts GROUP BY ALL)
SELECT newest.station_id, ts, fresh.pm10_ug_m3 AS pm10_raw_ug_m3, fresh.pm2_5_ug_m3 AS pm25_raw_ug_m3,
    fresh.bme_pressure AS pressure_raw_hpa, fresh.temperature AS temperature_raw_celsius,
    fresh.humidity AS humidity_raw_percent, fresh.co_ppm AS co_raw_ppm, fresh.no2_ppm AS no2_raw_ppm,
    fresh.o3_ppb AS o3_raw_ppb, aqi_pm2_5 AS aqi_pm25, aqi_pm10, aqi_co, aqi_no2, aqi_o3, aqi_max
FROM (SELECT *, IF(message.event_time >= ts - INTERVAL 5 MINUTE, message, NULL) AS fresh FROM newest) newest
    ASOF LEFT JOIN {scored(window_means("counted"))} windows
    ON newest.station_id = windows.station_id AND closed_by >= window_end"""
