"""DuckDB reference SQL for the queries in ``metrics``."""

from sensorlake.queries.common_sql import NOW, SAMPLES, SERIES_NAME, to_utc

_PROCESS_COUNTERS = """'process_cpu_seconds_total', 'process_network_receive_bytes_total',
    'process_network_transmit_bytes_total'"""
_GO_GAUGES = """'go_goroutines', 'go_threads', 'go_memstats_alloc_bytes', 'go_memstats_heap_inuse_bytes',
    'go_memstats_sys_bytes', 'process_open_fds', 'process_max_fds'"""
_LAST_HOUR_FILTER = f"step BETWEEN {NOW} - INTERVAL 1 HOUR AND {NOW}"

_STEPS_CTE = f"""{SAMPLES},
steps AS (SELECT *, time_bucket(INTERVAL 15 SECOND, ts) + to_seconds(15 * unnest(range(21))) AS step FROM samples),
latest AS (
    SELECT * FROM steps WHERE ts BETWEEN step - INTERVAL 5 MINUTE AND step
    QUALIFY ts = max(ts) OVER (PARTITION BY series, step))"""


def _counter_increase_sql(metrics: str, seconds: int) -> str:
    """Build SQL for the given counters' extrapolated increase over a trailing window, using microseconds internally."""
    return f"""(WITH inside AS (
        SELECT *, epoch_us(ts) AS micros, lag(value) OVER (PARTITION BY series, step ORDER BY ts) AS before FROM steps
        WHERE metric IN ({metrics}) AND ts > step - INTERVAL {seconds} SECOND AND ts <= step),
    ranges AS (
        SELECT series, instance, step, max(micros) - min(micros) AS span, count(*) - 1 AS spacings,
            sum(IF(value < before, value, value - before)) AS delta, arg_min(value, ts) AS first_value,
            min(micros) - epoch_us(step) + {seconds * 1_000_000} AS head, epoch_us(step) - max(micros) AS tail
        FROM inside GROUP BY series, instance, step HAVING count(*) >= 2),
    gaps AS (
        SELECT *, IF(head * spacings >= 1.1 * span, span / spacings / 2, head) AS start_gap,
            IF(tail * spacings >= 1.1 * span, span / spacings / 2, tail) AS end_gap
        FROM ranges)
    SELECT series, instance, step, delta * (span + end_gap
        + IF(delta > 0 AND first_value >= 0, least(start_gap, span * first_value / delta), start_gap)
    ) / span AS increase
    FROM gaps)"""


def _latest_values_sql(metrics: str, minutes: int) -> str:
    return f"""(SELECT metric, series, max(ts) AS last_ts, arg_max(value, ts) AS shown_value FROM samples
    WHERE metric IN ({metrics}) AND ts BETWEEN {NOW} - INTERVAL {minutes} MINUTE AND {NOW} GROUP BY ALL)"""


_BROKER_INCREASE = _counter_increase_sql(
    f"'kafka_topic_partition_current_offset', {_PROCESS_COUNTERS}", 60
)
_PROCESSOR_INCREASE = f"""(
    SELECT * FROM {_counter_increase_sql("'jvm_gc_collection_seconds_sum', 'jvm_gc_collection_seconds_count'", 300)}
    UNION ALL SELECT * FROM {_counter_increase_sql("'process_cpu_seconds_total'", 60)})"""

SELECT_SERIES = f"""SELECT {SERIES_NAME} AS series, {to_utc("ts")} AS ts, sample_value FROM metric_samples
WHERE (metric = 'jvm_memory_bytes_used' AND labels['area'] = 'heap' AND labels['instance'] LIKE 'processor-%')
    OR metric = 'jvm_memory_pool_bytes_used'
    OR (metric = 'kafka_topic_partition_current_offset' AND labels['topic'] IN ('readings', 'notices'))"""

LABEL_VALUES = """SELECT DISTINCT metric, label_name, labels[label_name] AS label_value
FROM metric_samples JOIN (VALUES ('kafka_topic_partitions', 'topic'), ('mongodb_up', 'instance'),
    ('jvm_memory_bytes_used', 'instance')) wanted(metric, label_name) USING (metric)
WHERE label_value <> ''"""

SUM_SERIES = f"WITH {_STEPS_CTE} SELECT metric, step, count(*) AS live_series, sum(value) AS total FROM latest GROUP BY ALL"

COUNTER_RATE = f"WITH {_STEPS_CTE} SELECT series, step, increase / 60 AS rate_per_second FROM {_BROKER_INCREASE}"

COUNTER_INCREASE = (
    f"WITH {_STEPS_CTE} SELECT series, step, increase FROM {_PROCESSOR_INCREASE}"
)

TARGET_OUTAGES = f"""WITH {SAMPLES},
failures AS (
    SELECT series, ts, (SELECT min(ts) FROM samples later
        WHERE later.series = failed.series AND later.ts > failed.ts AND later.value <> 0) AS recovered_at
    FROM samples failed WHERE metric = 'up' AND value = 0)
SELECT series, min(ts) AS down_from, count(*) AS failed_scrapes, recovered_at,
    (epoch_us(recovered_at) - epoch_us(min(ts))) / 1e6 AS down_seconds
FROM failures GROUP BY series, recovered_at"""

RESOURCE_SATURATION = f"""WITH {SAMPLES}
SELECT used.series, date_trunc('hour', used.ts) AS hour_start, count(*) AS pair_count,
    avg(used.value / allowed.value) AS mean_ratio, max(used.value / allowed.value) AS peak_ratio
FROM samples used JOIN samples allowed ON used.ts = allowed.ts AND allowed.series =
    CASE used.metric WHEN 'jvm_memory_bytes_used' THEN 'jvm_memory_bytes_max'
        WHEN 'process_open_fds' THEN 'process_max_fds' END || used.series[length(used.metric) + 1:]
WHERE allowed.value > 0 GROUP BY ALL"""

SERVICE_STATUS_LIGHTS = f"""WITH {SAMPLES}
SELECT series, last_ts, shown_value,
    IF(IF(metric = 'kafka_broker_info', shown_value < 80, shown_value >= 1), 'green', 'red') AS colour
FROM {_latest_values_sql("'kafka_brokers', 'mongodb_up', 'kafka_broker_info'", 60)}"""

_TILE_METRICS = """'aqi_max', 'aqi_pm25', 'aqi_pm10', 'aqi_co', 'aqi_no2', 'aqi_o3', 'temperature_raw_celsius',
    'humidity_raw_percent', 'pressure_raw_hpa'"""

DASHBOARD_AIR_STATUS = f"""WITH {SAMPLES}
SELECT series, last_ts, shown_value,
    CASE WHEN metric <> 'aqi_max' THEN NULL WHEN shown_value BETWEEN 0 AND 50 THEN 'Good'
        WHEN shown_value BETWEEN 51 AND 100 THEN 'Moderate'
        WHEN shown_value BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups'
        WHEN shown_value BETWEEN 151 AND 200 THEN 'Unhealthy' WHEN shown_value BETWEEN 201 AND 300 THEN 'Very Unhealthy'
        WHEN shown_value BETWEEN 301 AND 500 THEN 'Hazardous' END AS category,
    CASE WHEN metric <> 'aqi_max' THEN IF(shown_value < 80, 'green', 'red') WHEN shown_value < 51 THEN 'green'
        WHEN shown_value < 101 THEN 'yellow' WHEN shown_value < 151 THEN 'orange' WHEN shown_value < 201 THEN 'red'
        WHEN shown_value < 301 THEN 'purple' ELSE 'black' END AS colour
FROM {_latest_values_sql(_TILE_METRICS, 30)}"""

DASHBOARD_AIR_TRENDS = f"""WITH {_STEPS_CTE}
SELECT series, step, value / IF(metric = 'process_resident_memory_bytes', 1048576, 1) AS panel_value FROM latest
WHERE step BETWEEN {NOW} - INTERVAL 30 MINUTE AND {NOW} AND metric IN (
    'pm25_raw_ug_m3', 'pm10_raw_ug_m3', 'co_raw_ppm', 'no2_raw_ppm', 'o3_raw_ppb', 'process_resident_memory_bytes',
    'process_cpu_seconds_total', 'python_gc_objects_collected_total', 'python_gc_objects_uncollectable_total',
    'python_gc_collections_total')"""

_BROKER_PANELS_SQL = f"""SELECT * FROM (
    SELECT 'value' AS calc, series, step, value AS panel_value FROM latest
    WHERE metric IN ('kafka_topic_partitions', 'kafka_topic_partition_current_offset',
        'kafka_topic_partition_oldest_offset', 'kafka_topic_partition_in_sync_replica', {_GO_GAUGES})
    UNION ALL SELECT 'rate', series, step, increase / 60 FROM {_BROKER_INCREASE}
    UNION ALL SELECT 'sum', metric, step, sum(value) FROM latest
    WHERE metric = 'kafka_topic_partition_under_replicated_partition' GROUP BY metric, step)"""

DASHBOARD_BROKER = f"WITH {_STEPS_CTE} {_BROKER_PANELS_SQL} WHERE {_LAST_HOUR_FILTER}"

DASHBOARD_DATABASE = f"""WITH {_STEPS_CTE}
SELECT * FROM (
    SELECT 'value' AS calc, series, step, value AS panel_value FROM latest
    WHERE metric IN ('go_gc_duration_seconds', {_GO_GAUGES})
    UNION ALL SELECT 'rate', series, step, increase / 60 FROM {_counter_increase_sql(_PROCESS_COUNTERS, 60)})
WHERE {_LAST_HOUR_FILTER}"""

_PROCESSOR_PANELS_SQL = f"""SELECT * EXCLUDE (instance) FROM (
    SELECT 'value' AS calc, series, instance, step, value AS panel_value FROM latest
    WHERE (metric IN ('jvm_memory_bytes_used', 'jvm_memory_bytes_committed') AND area IN ('heap', 'nonheap'))
        OR (metric = 'jvm_memory_bytes_max' AND area = 'heap')
        OR metric IN ('jvm_memory_pool_bytes_used', 'jvm_memory_pool_bytes_committed', 'jvm_threads_current',
            'jvm_threads_peak', 'process_resident_memory_bytes', 'process_open_fds', 'process_max_fds')
    UNION ALL SELECT 'increase', * FROM {_PROCESSOR_INCREASE})
WHERE instance <> ''
    AND instance IN (SELECT labels['instance'] FROM metric_samples WHERE metric = 'jvm_memory_bytes_used')"""

DASHBOARD_PROCESSOR = (
    f"WITH {_STEPS_CTE} {_PROCESSOR_PANELS_SQL} AND {_LAST_HOUR_FILTER}"
)

DASHBOARD_SELECTED_VIEWS = f"""WITH {_STEPS_CTE}
SELECT * FROM (
    SELECT 'broker' AS dashboard, * FROM ({_BROKER_PANELS_SQL})
    WHERE NOT regexp_matches(series, '^kafka_topic_partition_(current_offset|oldest_offset|in_sync_replica)')
        OR series IN (SELECT {SERIES_NAME} FROM metric_samples WHERE labels['topic'] IN ('readings', 'notices-1'))
    UNION ALL SELECT 'processor', *
    FROM ({_PROCESSOR_PANELS_SQL} AND instance IN ('processor-0.invalid:7101', 'processor-3.invalid:7101')))
WHERE step BETWEEN TIMESTAMP '2025-04-04 22:58:00' AND TIMESTAMP '2025-04-05 01:58:00'"""

DOWNSAMPLE_METRIC_HISTORY = f"""WITH {SAMPLES},
paired AS (SELECT *, lag(value, 1, value) OVER (PARTITION BY series ORDER BY ts) AS before FROM samples)
SELECT series, period_seconds, time_bucket(to_seconds(period_seconds), ts) AS period_start, count(*) AS sample_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS end_value,
    sum(IF(value < before, value, value - before))
        FILTER (regexp_matches(metric, '_(total|count|sum)$|^kafka_topic_partition_current_offset$')) AS growth
FROM (SELECT *, unnest([300, 3600]) AS period_seconds FROM paired) GROUP BY ALL"""
