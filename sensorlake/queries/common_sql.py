"""Shared fragments of the DuckDB reference SQL that the tests compare the Spark queries against.

The statements favour clarity over performance, using joins and subqueries that would not scale. They
read the rule tables directly, share no code with the Spark jobs, and return timezone-naive UTC timestamps.
"""

from __future__ import annotations

from collections.abc import Iterable

MEASURES = (
    "pm10_ug_m3",
    "pm2_5_ug_m3",
    "bme_pressure",
    "temperature",
    "humidity",
    "co_ppm",
    "no2_ppm",
    "o3_ppb",
)
POLLUTANT_MEASURES = {
    "pm2_5": "pm2_5_ug_m3",
    "pm10": "pm10_ug_m3",
    "co": "co_ppm",
    "no2": "no2_ppm",
    "o3": "o3_ppb",
}
POLLUTANT_MEANS = {
    "pm2_5": "pm2_5_mean",
    "pm10": "pm10_mean",
    "co": "co_ppm_mean",
    "no2": "no2_ppm_mean",
    "o3": "o3_ppm_mean",
}
NOW = "TIMESTAMP '2025-04-05 02:00:00'"


def expand_template(
    template: str, names: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Render the template once per name, replacing ``$`` with the name, and join the results."""
    return separator.join(template.replace("$", name) for name in names)


def per_pollutant(template: str, separator: str = ", ") -> str:
    """Render the template once per pollutant, filling in ``{name}``, ``{measure}`` and ``{mean}``."""
    return separator.join(
        template.format(name=name, measure=measure, mean=POLLUTANT_MEANS[name])
        for name, measure in POLLUTANT_MEASURES.items()
    )


UNION = " UNION ALL "
ALL_MEASURES = expand_template("$")
INDICES = per_pollutant("aqi_{name}") + ", aqi_max"
MEANS = (
    per_pollutant("{mean}, {name}_count") + ", temp_mean, humidity_mean, pressure_mean"
)


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    with_timezone = rf"CASE WHEN regexp_matches({expr}, '(Z|[+-]\d\d:\d\d)$') THEN {expr} ELSE {expr} || 'Z' END"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {to_utc(f'TRY_CAST({with_timezone} AS TIMESTAMPTZ)')} END"


def round_to_second(timestamp: str) -> str:
    micros = f"epoch_us({timestamp}) % 1000000"
    round_up = (
        f"{micros} > 500000 OR ({micros} = 500000 AND second({timestamp}) % 2 = 1)"
    )
    return f"date_trunc('second', {timestamp}) + to_seconds(({round_up})::INT)"


def parse_decimal(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN TRY_CAST({expr} AS DOUBLE) END"


def lookup_rule(column: str, measure: str = "$") -> str:
    return f"(SELECT {column} FROM measure_rules WHERE measure = '{measure}')"


def mask_out_of_range(source: str) -> str:
    mask_template = f"CASE WHEN $ BETWEEN {lookup_rule('min_valid')} AND {lookup_rule('max_valid')} THEN $ END AS $"
    return f"(SELECT * REPLACE ({expand_template(mask_template)}) FROM {source})"


def cells(source: str) -> str:
    """Build SQL that unpivots to one row per reading and measure, with its rule, ``value`` and ``valid`` flag."""
    unpivoted = expand_template(
        f"SELECT *, '$' AS measure, $ AS value FROM {source}", separator=UNION
    )
    return f"""(SELECT *, coalesce(value BETWEEN min_valid AND max_valid, false) AS valid
        FROM ({unpivoted}) JOIN measure_rules USING (measure))"""


def window_means(
    source: str, minutes: int = 5, keys: str = "station_id", start: str | None = None
) -> str:
    """Build SQL for the means and counts of valid values per window, epoch-aligned unless ``start`` is given."""
    start = start or f"time_bucket(INTERVAL {minutes} MINUTE, event_time)"
    pollutant_aggs = per_pollutant(
        "avg({measure}) AS {mean}, count({measure}) AS {name}_count"
    )
    return f"""(SELECT * REPLACE (o3_ppm_mean / 1000 AS o3_ppm_mean),
            window_start + INTERVAL {minutes} MINUTE AS window_end
        FROM (SELECT {keys}, {start} AS window_start, count(*) AS reading_count, {pollutant_aggs},
                avg(temperature) AS temp_mean, avg(humidity) AS humidity_mean, avg(bme_pressure) AS pressure_mean
            FROM {mask_out_of_range(source)} WHERE event_time IS NOT NULL GROUP BY ALL))"""


def scored(source: str, min_count: int = 15) -> str:
    sub_index = f"""(SELECT (i_high - i_low) / (c_high - c_low) * ({{mean}} - c_low) + i_low FROM aqi_bands
        WHERE pollutant = '{{name}}' AND round({{mean}}, 9) BETWEEN c_low AND c_high
            AND {{name}}_count >= {min_count})"""
    return f"""(SELECT *, greatest({per_pollutant("aqi_{name}")}) AS aqi_max
        FROM (SELECT *, {per_pollutant(sub_index + " AS aqi_{name}")} FROM {source}))"""


def with_corrected_indices(source: str, min_count: int = 15) -> str:
    """Build SQL that adds corrected indices, using integer millionths of each band's unit for exact arithmetic."""
    steps = {
        "pm2_5": 100_000,
        "pm10": 1_000_000,
        "co": 100_000,
        "no2": 1_000_000,
        "o3": 1000,
    }
    truncated_exprs, index_exprs = [], []
    for name, mean in POLLUTANT_MEANS.items():
        millionths = f"floor(least({mean}, 1e6)::DECIMAL(24, 12) * {1000 if name == 'no2' else 1} * 1000000)::BIGINT"
        is_valid = f"isfinite({mean}) AND {mean} >= 0 AND {name}_count >= {min_count}"
        truncated_exprs.append(
            f"CASE WHEN {is_valid} THEN {millionths} // {steps[name]} * {steps[name]} END AS {name}_cut"
        )
        bands = f"""(SELECT round(c_low * 1e6)::BIGINT AS low, round(c_high * 1e6)::BIGINT AS high,
            i_low::BIGINT AS base, (i_high - i_low)::BIGINT AS rise FROM aqi_bands WHERE pollutant = '{name}')"""
        index_exprs.append(
            f"""CASE WHEN {name}_cut > (SELECT max(high) FROM {bands}) THEN {301 if name == "o3" else 500}
            ELSE (SELECT base + (2 * rise * ({name}_cut - low) + high - low) // (2 * (high - low))
                FROM {bands} WHERE {name}_cut BETWEEN low AND high) END::INT AS aqi_{name}"""
        )
    return f"""(SELECT *, greatest({per_pollutant("aqi_{name}")}) AS aqi_max
        FROM (SELECT *, {", ".join(index_exprs)} FROM (SELECT *, {", ".join(truncated_exprs)} FROM {source})))"""


def category(aqi: str) -> str:
    return f"""CASE WHEN round({aqi}) <= 50 THEN 'Good' WHEN round({aqi}) <= 100 THEN 'Moderate'
        WHEN round({aqi}) <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN round({aqi}) <= 200 THEN 'Unhealthy'
        WHEN round({aqi}) <= 300 THEN 'Very Unhealthy' WHEN round({aqi}) > 300 THEN 'Hazardous' END"""


def matched(source: str, tiebreakers: str, tolerance: str = "60") -> str:
    """Build an as-of join that adds the nearest ``gas`` and ``ozone`` rows to each particulate row as structs."""

    def select_nearest(kind: str) -> str:
        sort_keys = ", ".join(
            f"IF(r.reading_time > p.reading_time, r.{key}, -r.{key})"
            for key in tiebreakers.split(", ")
        )
        return f"""(SELECT r FROM {source} r WHERE r.device_kind = '{kind}' AND r.station_id = p.station_id
            AND r.reading_time BETWEEN p.reading_time - to_seconds({tolerance})
                AND p.reading_time + to_seconds({tolerance})
            ORDER BY abs(epoch(r.reading_time) - epoch(p.reading_time)), r.reading_time, {sort_keys} LIMIT 1) AS {kind}"""

    return f"SELECT p.*, {select_nearest('gas')}, {select_nearest('ozone')} FROM {source} p WHERE p.device_kind = 'particulate'"


FUSED_MEASURES = """pm10_ug_m3, pm2_5_ug_m3, bme_pressure, gas.temperature AS temperature, gas.humidity AS humidity,
    gas.co_ppm AS co_ppm, gas.no2_ppm AS no2_ppm, ozone.o3_ppb AS o3_ppb"""
IS_COMPLETE = expand_template("NOT isnan($)", separator=" AND ")

READINGS = f"""readings AS (
    SELECT * REPLACE ({to_utc("event_time")} AS event_time, {to_utc("stored_at")} AS stored_at) FROM raw_readings)"""

HOURS = f"hours AS (SELECT DISTINCT * REPLACE ({to_utc('window_start')} AS window_start) FROM hourly_history)"
USABLE_HOURS = f"{HOURS}, usable AS (SELECT * FROM hours WHERE pm2_5_count >= 180 AND isfinite(pm2_5_mean))"

_JSON_POINTER = f"""'/' || {lookup_rule("wire_name")}"""
_JSON_NUMBER = f"""CASE WHEN json_type(object, {_JSON_POINTER}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    THEN json_extract_string(object, {_JSON_POINTER})::DOUBLE END AS $"""
MESSAGES = f"""objects AS (
    SELECT message_id, station_id, {to_utc("arrived_at")} AS arrived_at, payload,
        CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END AS object
    FROM sensor_messages),
messages AS (
    SELECT * EXCLUDE (object), {parse_timestamp("json_extract_string(object, 'event_time')")} AS event_time,
        {expand_template(_JSON_NUMBER)}
    FROM objects)"""

DEVICE_ROWS = f"""device_rows AS (
    SELECT *, {round_to_second("event_time")} AS reading_time
    FROM (SELECT *, {parse_timestamp("time_text")} AS event_time FROM device_readings))"""
FUSABLE_ROWS = f"""{DEVICE_ROWS},
fusable AS (SELECT * FROM device_rows JOIN devices USING (device_id) WHERE reading_time IS NOT NULL)"""

_CSV_CELL = (
    f"string_split(line, ',')[list_position(header, {lookup_rule('wire_name')})] AS $"
)
CSV_LINES = rf"""csv_texts AS (
    SELECT file_id, station_id, regexp_split_to_array(body, '\r?\n') AS lines FROM csv_files),
csv_lines AS (
    SELECT *, string_split(line, ',')[list_position(header, 'time')] AS time_text, {expand_template(_CSV_CELL)}
    FROM (SELECT file_id, station_id, header, unnest(data) AS line, generate_subscripts(data, 1)::INT AS line_no
        FROM (SELECT *, string_split(lines[1], ',') AS header, list_filter(lines[2:], lambda l: l <> '') AS data
            FROM csv_texts)))"""

SERIES_NAME = """metric || '{' || array_to_string(list_transform(
    list_sort(list_filter(map_entries(labels), lambda e: e.value <> '')),
    lambda e: e.key || '=' || e.value), ',') || '}'"""
SAMPLES = f"""samples AS (
    SELECT metric, {SERIES_NAME} AS series, {to_utc("ts")} AS ts, max(sample_value) AS value,
        any_value(labels['instance']) AS instance, any_value(labels['area']) AS area
    FROM metric_samples WHERE isfinite(sample_value) GROUP BY ALL)"""
