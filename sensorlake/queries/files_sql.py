"""DuckDB reference SQL for the queries in ``files``."""

from sensorlake.queries.common_sql import (
    CSV_LINES,
    FUSED_MEASURES,
    INDICES,
    IS_COMPLETE,
    MEANS,
    UNION,
    parse_decimal,
    expand_template,
    matched,
    window_means,
    round_to_second,
    parse_timestamp,
    lookup_rule,
    scored,
)

_EXPORTS = """documents AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM export_files),
exports AS (
    SELECT file_id, json_extract_string(document, '$.columns[*]') AS names,
        json_extract(document, '$.values[*]') AS cell_rows
    FROM documents WHERE json_type(document, 'columns') = 'ARRAY' AND json_type(document, 'values') = 'ARRAY'),
export_lines AS (
    SELECT file_id, names, row_no, list_transform(json_extract(line, '$[*]'),
        lambda cell: IF(cell::VARCHAR = 'NaN', NULL, json_extract_string(cell, '$'))) AS cells
    FROM (SELECT file_id, names, unnest(cell_rows) AS line, generate_subscripts(cell_rows, 1)::INT AS row_no
        FROM exports))"""


def _cell(name: str) -> str:
    return f"cells[list_position(names, {name})]"


_LOADED = f"""{_EXPORTS},
loaded AS (
    SELECT file_id, row_no, {parse_timestamp(_cell("'time'"))} AS event_time,
        {expand_template(_cell("'$'") + " AS $", ["device_id", "site_id", "room_id"])},
        {expand_template(parse_decimal(_cell(lookup_rule("wire_name"))) + " AS $")},
        {parse_decimal(_cell("'lat'"))} AS lat, {parse_decimal(_cell("'long'"))} AS lon,
        {parse_decimal(_cell("'gps_spd'"))} AS gps_spd
    FROM export_lines)"""

_FUSED = f"""{_LOADED},
fusable AS MATERIALIZED (
    SELECT *, {round_to_second("event_time")} AS reading_time FROM loaded JOIN devices USING (device_id)
    WHERE event_time IS NOT NULL),
combined AS (SELECT station_id, reading_time, {FUSED_MEASURES} FROM ({matched("fusable", "file_id, row_no")})),
fused AS (SELECT * FROM combined WHERE {IS_COMPLETE})"""

AUDIT_EXPORT_FILES = f"""WITH {_EXPORTS}
SELECT f.file_id, e.file_id IS NOT NULL AS readable, len(names)::INT AS column_count, len(cell_rows) AS row_count,
    len(list_filter(cell_rows, lambda line: json_array_length(line) <> len(names))) AS ragged_rows,
    CASE WHEN readable THEN (SELECT coalesce(string_agg(wire_name, ',' ORDER BY wire_name), '') FROM measure_rules
        WHERE NOT list_contains(names, wire_name)) END AS absent_measures,
    (SELECT min(o.file_id) FROM export_files o WHERE o.body = f.body AND o.file_id < f.file_id) AS duplicate_of
FROM export_files f LEFT JOIN exports e USING (file_id)"""

RANKED_PROFILE = """SELECT *, row_number() OVER (ORDER BY missing_pct DESC, column_name)::INT AS missing_rank
FROM (SELECT *, round_even(10000 * missing_count / nullif(total_rows, 0), 0) / 100 AS missing_pct FROM missing)"""

PROFILE_EXPORT_FILES = f"""WITH {_EXPORTS},
missing AS (
    SELECT column_name, (SELECT count(*) FROM export_lines) AS total_rows,
        (SELECT count(*) FROM export_lines WHERE {_cell("column_name")} IS NULL) AS missing_count
    FROM (SELECT DISTINCT unnest(names) AS column_name FROM exports))
{RANKED_PROFILE}"""

_UNUSED_COLUMNS = (
    "dust_2.5",
    "dust_1.0",
    "dust_0.5",
    "dust_0.3",
    "PM1_ug_m3",
    "O3_ug_m3",
    "CO2_ppm",
    "CH4",
    "NH3_ppm",
)

STACK_EXPORT_FILES = f"""WITH {_LOADED}
SELECT file_id, row_no, {_cell("'time'")} AS time_text, device_id,
    {expand_template(_cell("'$'") + " AS $", ["placement", "application_id"])}, site_id, room_id, {expand_template("$")},
    {", ".join(f"{parse_decimal(_cell(repr(name)))} AS {name.lower().replace('.', '_')}" for name in _UNUSED_COLUMNS)},
    lat, lon, gps_spd
FROM loaded JOIN export_lines USING (file_id, row_no)"""

LOAD_EXPORT_FILES = f"WITH {_LOADED} SELECT * FROM loaded"

FUSE_EXPORTS_TO_CSV = f"WITH {_FUSED} SELECT * FROM fused"


def _stage_profile(stage: str, source: str) -> str:
    counts = f"""SELECT '{stage}' AS stage, '$' AS column_name, count(*) AS total_rows,
        count(*) FILTER ($ IS NULL OR isnan($)) AS missing_count FROM {source}"""
    return f"(WITH missing AS ({expand_template(counts, separator=UNION)}) {RANKED_PROFILE})"


FUSION_MISSING_REPORT = f"""WITH {_FUSED}
{_stage_profile("exported", "loaded")}
UNION ALL {_stage_profile("matched", "combined")}
UNION ALL {_stage_profile("fused", "fused")}"""

EXPORTS_TO_AQI = f"""WITH {_FUSED}, readings AS (SELECT *, reading_time AS event_time FROM fused)
SELECT station_id, window_start, window_end, {MEANS}, {INDICES} FROM {scored(window_means("readings"))}"""

LOAD_CSV_FILES = f"""WITH {CSV_LINES}
SELECT file_id, line_no, station_id, {parse_timestamp("time_text")} AS event_time,
    {expand_template(f"IF($ = 'NaN', 'NaN'::DOUBLE, {parse_decimal('$')}) AS $")}
FROM csv_lines"""

_HISTOGRAM_MEASURES = (
    "humidity",
    "temperature",
    "bme_pressure",
    "co_ppm",
    "no2_ppm",
    "o3_ppb",
)

FUSED_HISTOGRAMS = f"""WITH {CSV_LINES},
numbers AS (
    SELECT * FROM ({expand_template(f"SELECT '$' AS measure, {parse_decimal('$')} AS value FROM csv_lines", _HISTOGRAM_MEASURES, UNION)})
    WHERE isfinite(value)),
spans AS (
    SELECT measure, min(value) - IF(min(value) = max(value), 0.5, 0) AS low,
        max(value) + IF(min(value) = max(value), 0.5, 0) AS high
    FROM numbers GROUP BY measure),
bins AS (SELECT *, unnest(range(30))::INT AS bin_no FROM spans)
SELECT measure, bin_no, low + bin_no * (high - low) / 30 AS bin_low, low + (bin_no + 1) * (high - low) / 30 AS bin_high,
    (SELECT count(*) FROM numbers n
        WHERE n.measure = bins.measure AND least(floor(30 * (value - low) / (high - low)), 29) = bin_no) AS value_count
FROM bins"""
