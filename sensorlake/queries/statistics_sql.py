"""DuckDB reference SQL for the exact, closed-form queries in ``statistics``."""

from sensorlake.queries.common_sql import READINGS, USABLE_HOURS, cells

MEASURE_CORRELATIONS = f"""WITH {READINGS},
cells AS (SELECT reading_id, station_id, measure, value, valid FROM {cells("readings")}),
pairs AS (
    SELECT a.station_id, a.measure AS measure_a, b.measure AS measure_b,
        IF(a.valid AND b.valid, a.value, NULL) AS x, IF(a.valid AND b.valid, b.value, NULL) AS y
    FROM cells a JOIN cells b ON a.reading_id = b.reading_id AND a.measure < b.measure)
SELECT station_id, measure_a, measure_b, count(x) AS pair_count,
    IF(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL"""

DETECT_SENSOR_DRIFT = f"""WITH {USABLE_HOURS},
placed AS (SELECT * FROM usable JOIN stations USING (station_id) WHERE city IS NOT NULL),
typical AS (SELECT city, window_start, median(pm2_5_mean) AS middle FROM placed GROUP BY ALL HAVING count(*) >= 3)
SELECT station_id, count(*) AS hour_count, avg(pm2_5_mean / middle) AS mean_ratio,
    regr_slope(pm2_5_mean / middle, epoch(window_start) / 86400) AS drift_per_day
FROM placed JOIN typical USING (city, window_start) WHERE middle > 0 GROUP BY station_id HAVING count(*) >= 72"""
