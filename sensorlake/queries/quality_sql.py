"""DuckDB reference SQL for the queries in ``quality``."""

from sensorlake.queries.common_sql import (
    ALL_MEASURES,
    NOW,
    READINGS,
    UNION,
    cells,
    mask_out_of_range,
    per_pollutant,
)

_CELLS_CTE = f"{READINGS}, cells AS {cells('readings')}"

VALIDATION_AGGREGATES = """count(*) AS total_records, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (isnan(value)) AS nan_count,
    count(*) FILTER (value < min_valid OR value > max_valid OR isnan(value)) AS out_of_range_count,
    null_count + nan_count + out_of_range_count AS total_invalid, count(*) FILTER (NOT valid) AS invalid_cells"""

MASK_INVALID_READINGS = f"""WITH {READINGS}
SELECT reading_id, station_id, event_time, {ALL_MEASURES} FROM {mask_out_of_range("readings")}"""

REJECTED_VALUES = f"""WITH {_CELLS_CTE}
SELECT reading_id, measure, station_id, event_time, value AS bad_value,
    CASE WHEN value IS NULL THEN 'NULL' WHEN isnan(value) THEN 'NaN' ELSE 'OUT_OF_RANGE' END AS status
FROM cells WHERE NOT valid"""

VALIDATION_COUNTS = f"WITH {_CELLS_CTE} SELECT measure, {VALIDATION_AGGREGATES} FROM cells GROUP BY measure"

VIOLATION_SUMMARY = f"""WITH {_CELLS_CTE}
SELECT station_id, stored_date, measure, total_records, total_invalid, invalid_cells,
    concat_ws(', ', nullif(null_count, 0) || ' missing', nullif(nan_count, 0) || ' NaN',
        nullif(out_of_range_count, 0) || ' out of range') AS issues
FROM (SELECT station_id, stored_at::DATE AS stored_date, measure, {VALIDATION_AGGREGATES} FROM cells GROUP BY 1, 2, 3)
WHERE total_invalid > 0"""

_WINDOW_COUNTS_TEMPLATE = """SELECT station_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS start, '{name}' AS pollutant,
    count({measure}) AS n, count(DISTINCT event_time) FILTER ({measure} IS NOT NULL) AS times
FROM clean WHERE event_time IS NOT NULL GROUP BY ALL"""

STATION_COMPLETENESS = f"""WITH {READINGS}, clean AS {mask_out_of_range("readings")}
SELECT station_id, start::DATE AS event_date, pollutant, count(*) AS seen_windows,
    count(*) FILTER (n >= 15) AS complete_windows, count(*) FILTER (times >= 15) AS complete_without_repeats,
    complete_windows / 288 AS day_coverage
FROM ({per_pollutant(_WINDOW_COUNTS_TEMPLATE, UNION)}) GROUP BY 1, 2, 3"""

REPORTING_GAPS = f"""WITH {READINGS},
times AS (SELECT DISTINCT station_id, event_time FROM readings WHERE event_time <= {NOW}),
pairs AS (
    SELECT station_id, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY station_id ORDER BY event_time) AS gap_end
    FROM times)
SELECT *, (epoch_us(coalesce(gap_end, {NOW})) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM pairs WHERE coalesce(gap_end, {NOW}) > gap_start + INTERVAL 5 MINUTE"""

STUCK_SENSOR_RUNS = f"""WITH {_CELLS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, measure ORDER BY event_time, reading_id)
        - row_number() OVER (PARTITION BY station_id, measure, value ORDER BY event_time, reading_id) AS run
    FROM cells WHERE valid AND event_time IS NOT NULL)
SELECT measure, first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, station_id,
    min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS reading_count, value AS stuck_value
FROM numbered GROUP BY station_id, measure, value, run HAVING count(*) >= 20"""

READING_SPIKES = f"""WITH {_CELLS_CTE},
levels AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS start FROM cells
    WHERE valid AND event_time IS NOT NULL AND measure IN ({per_pollutant("'{measure}'")})),
middles AS (
    SELECT station_id, start, measure, median(value) AS window_median FROM levels GROUP BY ALL HAVING count(*) >= 15),
spreads AS (
    SELECT station_id, start, measure, window_median, median(abs(value - window_median)) AS window_mad
    FROM levels JOIN middles USING (station_id, start, measure) GROUP BY ALL)
SELECT reading_id, measure, station_id, event_time, value AS spike_value, window_median, window_mad
FROM levels JOIN spreads USING (station_id, start, measure)
WHERE window_mad > 0 AND abs(value - window_median) > 10 * window_mad"""
