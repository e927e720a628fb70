"""DuckDB reference SQL for the non-iterative queries in ``spatial``."""

from sensorlake.queries.common_sql import USABLE_HOURS

_LOCATED_STATIONS_CTE = f"{USABLE_HOURS}, placed AS (SELECT * FROM stations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"
_HAVERSINE_KM = """2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))"""

NEIGHBOUR_DEVIATION = f"""WITH {_LOCATED_STATIONS_CTE},
neighbours AS (
    SELECT a.station_id, b.station_id AS neighbour_id FROM placed a JOIN placed b ON abs(a.lat - b.lat) < 0.02
    WHERE a.station_id <> b.station_id AND {_HAVERSINE_KM} <= 2)
SELECT own.station_id, own.window_start, own.pm2_5_mean, count(*) AS neighbour_count,
    median(other.pm2_5_mean) AS neighbour_median, own.pm2_5_mean - median(other.pm2_5_mean) AS deviation
FROM usable own JOIN neighbours USING (station_id)
JOIN usable other ON other.station_id = neighbour_id AND other.window_start = own.window_start
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

# A search range of +/-20 grid points in longitude covers the 2 km radius up to a latitude of 84 degrees.
POLLUTION_MAP_GRID = f"""WITH {_LOCATED_STATIONS_CTE},
days AS (
    SELECT station_id, window_start::DATE AS map_date, avg(pm2_5_mean) AS level FROM usable
    GROUP BY ALL HAVING count(*) >= 18),
parallels AS (SELECT *, (round(lat * 100) + unnest(range(-3, 4)))::INT AS lat_index FROM placed),
points AS (
    SELECT station_id, lat_index,
        ((round(lon * 100) + unnest(range(-20, 21)) + 54000) % 36000 - 18000)::INT AS lon_index
    FROM parallels),
distances AS (
    SELECT station_id, lat_index, lon_index, {_HAVERSINE_KM} AS km
    FROM placed a JOIN (SELECT *, lat_index / 100 AS lat, lon_index / 100 AS lon FROM points) b USING (station_id))
SELECT map_date, lat_index, lon_index, count(*) AS station_count,
    sum(level / greatest(km, 0.05) ^ 2) / sum(1 / greatest(km, 0.05) ^ 2) AS pm2_5_estimate
FROM days JOIN distances USING (station_id) WHERE km <= 2 GROUP BY ALL"""
