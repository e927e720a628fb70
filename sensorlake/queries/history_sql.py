"""DuckDB reference SQL for the queries in ``history``."""

from sensorlake.queries.common_sql import (
    HOURS,
    INDICES,
    UNION,
    category,
    with_corrected_indices,
    per_pollutant,
    scored,
)

_SCORED = f"{HOURS}, scored AS {scored('hours', 180)}"
_CATEGORY = f"coalesce({category('aqi_max')}, 'No index')"

AQI_CATEGORY_HOURS = f"""WITH {_SCORED}
SELECT station_id, {_CATEGORY} AS category, count(*) AS hour_count,
    count(*) / (SELECT count(*) FROM hours WHERE hours.station_id = scored.station_id) AS hour_share
FROM scored GROUP BY 1, 2"""

RESCORE_HISTORY = f"""WITH {_SCORED}
SELECT original_category, corrected_category, count(*) AS hour_count, count(DISTINCT station_id) AS station_count
FROM (SELECT station_id, window_start, {_CATEGORY} AS original_category FROM scored)
JOIN (SELECT station_id, window_start, {_CATEGORY} AS corrected_category FROM {with_corrected_indices("hours", 180)})
    USING (station_id, window_start)
GROUP BY ALL"""

_USABLE_MEAN = "CASE WHEN {name}_count >= 180 AND isfinite({mean}) AND {mean} >= 0 THEN {mean} END AS {mean}"

DAILY_AQI = f"""WITH {HOURS},
levels AS (SELECT station_id, window_start, window_start::DATE AS aqi_date, {per_pollutant(_USABLE_MEAN)} FROM hours),
days AS (
    SELECT station_id, aqi_date, IF(count(pm2_5_mean) >= 18, avg(pm2_5_mean), NULL) AS pm2_5_mean,
        IF(count(pm10_mean) >= 18, avg(pm10_mean), NULL) AS pm10_mean, max(no2_ppm_mean) AS no2_ppm_mean
    FROM levels GROUP BY station_id, aqi_date),
starts AS (SELECT station_id, aqi_date, aqi_date + to_hours(unnest(range(24))) AS start FROM days),
eights AS (
    SELECT s.station_id, s.aqi_date, IF(count(co_ppm_mean) >= 6, avg(co_ppm_mean), NULL) AS co,
        IF(count(o3_ppm_mean) >= 6, avg(o3_ppm_mean), NULL) AS o3
    FROM starts s LEFT JOIN levels l
        ON l.station_id = s.station_id AND l.window_start BETWEEN start AND start + INTERVAL 7 HOUR
    GROUP BY s.station_id, s.aqi_date, start),
concentrations AS (
    SELECT *, {per_pollutant("1 AS {name}_count")} FROM days
    JOIN (SELECT station_id, aqi_date, max(co) AS co_ppm_mean, max(o3) AS o3_ppm_mean FROM eights GROUP BY ALL)
        USING (station_id, aqi_date))
SELECT station_id, aqi_date, {INDICES} FROM {with_corrected_indices("concentrations", 1)}"""

NOWCAST_PM2_5 = f"""WITH {HOURS},
pasts AS (
    SELECT h.station_id, h.window_start, date_diff('hour', p.window_start, h.window_start) AS age, p.pm2_5_mean AS level
    FROM hours h LEFT JOIN hours p ON p.station_id = h.station_id
        AND p.window_start BETWEEN h.window_start - INTERVAL 11 HOUR AND h.window_start
        AND p.pm2_5_count >= 180 AND isfinite(p.pm2_5_mean) AND p.pm2_5_mean >= 0),
weights AS (
    SELECT station_id, window_start, count(level)::INT AS hours_used,
        CASE WHEN count(level) FILTER (age < 3) < 2 THEN NULL WHEN max(level) = 0 THEN 1
            ELSE greatest(min(level) / max(level), 0.5) END AS weight_factor
    FROM pasts GROUP BY ALL)
SELECT station_id, window_start, hours_used, weight_factor,
    sum(level * weight_factor ^ age) / sum(weight_factor ^ age) AS nowcast
FROM pasts JOIN weights USING (station_id, window_start) GROUP BY ALL"""

_SUB_INDEX = "SELECT station_id, window_start, aqi_max, '{name}' AS pollutant, aqi_{name} AS sub_index FROM scored"

DOMINANT_POLLUTANT = f"""WITH {_SCORED}
SELECT city, window_start::DATE AS aqi_date, pollutant, count(*) AS dominant_hours, max(sub_index) AS peak_index
FROM ({per_pollutant(_SUB_INDEX, UNION)}) JOIN stations USING (station_id)
WHERE city IS NOT NULL AND abs(sub_index - aqi_max) <= 1e-6 GROUP BY ALL"""

UNHEALTHY_EPISODES = f"""WITH {_SCORED},
bad AS (SELECT station_id, window_start, aqi_max FROM scored WHERE aqi_max >= 101),
starts AS (
    SELECT station_id, window_start AS episode_start FROM bad WHERE NOT EXISTS (
        SELECT 1 FROM bad earlier
        WHERE earlier.station_id = bad.station_id AND earlier.window_start = bad.window_start - INTERVAL 1 HOUR)),
members AS (
    SELECT bad.*, episode_start, max(aqi_max) OVER (PARTITION BY bad.station_id, episode_start) AS peak
    FROM bad ASOF JOIN starts ON bad.station_id = starts.station_id AND window_start >= episode_start)
SELECT station_id, episode_start, max(window_start) + INTERVAL 1 HOUR AS episode_end, count(*) AS hour_count,
    peak AS peak_index, min(window_start) FILTER (peak - aqi_max <= 1e-6) AS peak_hour
FROM members GROUP BY ALL"""

WORST_STATIONS_BY_CITY = f"""WITH {_SCORED},
shares AS (
    SELECT city, station_id, count(*) AS scored_hours, count(*) FILTER (aqi_max >= 101) AS unhealthy_hours,
        unhealthy_hours / scored_hours AS unhealthy_share
    FROM scored JOIN stations USING (station_id) WHERE aqi_max IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY unhealthy_share DESC, station_id)::INT AS city_rank,
    * EXCLUDE (city)
FROM shares QUALIFY city_rank <= 3"""

_AREA_AGGREGATES = """count(DISTINCT station_id) AS station_count, count(*) AS scored_hours,
    count(*) FILTER (aqi_max >= 101) AS unhealthy_hours, avg(aqi_max) AS mean_index, max(aqi_max) AS peak_index
FROM placed GROUP BY ALL"""

AREA_AQI_ROLLUP = f"""WITH {_SCORED},
placed AS (
    SELECT station_id, window_start::DATE AS aqi_date, coalesce(province, 'unknown') AS province,
        coalesce(city, 'unknown') AS city, aqi_max
    FROM scored LEFT JOIN stations USING (station_id) WHERE aqi_max IS NOT NULL)
SELECT aqi_date, 'city' AS area_level, province, city, {_AREA_AGGREGATES}
UNION ALL SELECT aqi_date, 'province', province, '', {_AREA_AGGREGATES}
UNION ALL SELECT aqi_date, 'network', '', '', {_AREA_AGGREGATES}"""

_LEVELS = """SELECT station_id, window_start, '{name}' AS pollutant, {mean} AS level FROM hours
WHERE {name}_count >= 180 AND isfinite({mean})"""

DIURNAL_PROFILE = f"""WITH {HOURS}
SELECT city, pollutant, isodow(window_start) >= 6 AS weekend, hour(window_start)::INT AS hour_of_day,
    count(*) AS hour_count, avg(level) AS mean_value, median(level) AS median_value
FROM ({per_pollutant(_LEVELS, UNION)}) JOIN stations USING (station_id) WHERE city IS NOT NULL GROUP BY ALL"""
