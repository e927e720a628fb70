"""DuckDB reference SQL for the queries in ``messages``. Publishing is covered by round-trip tests instead."""

from sensorlake.queries.common_sql import MESSAGES, expand_template, lookup_rule

DECODE_MESSAGES = f"WITH {MESSAGES} SELECT * EXCLUDE (payload) FROM messages"

_NOT_A_NUMBER = f"json_type(object, '/' || {lookup_rule('wire_name')}) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')"

ENFORCE_MESSAGE_CONTRACT = f"""WITH {MESSAGES}
SELECT message_id, station_id,
    CASE WHEN object IS NULL THEN 'not_object'
        WHEN NOT list_contains(json_keys(object), 'event_time') THEN 'missing_time'
        WHEN NOT list_has_all((SELECT list(wire_name) || ['event_time'] FROM measure_rules), json_keys(object))
            THEN 'unknown_key'
        WHEN json_type(object, 'event_time') <> 'VARCHAR' OR {expand_template(_NOT_A_NUMBER, separator=" OR ")} THEN 'wrong_type'
        ELSE 'accepted' END AS verdict
FROM objects"""

LATE_MESSAGE_AUDIT = f"""WITH {MESSAGES},
timed AS (
    SELECT station_id, time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
        max(event_time) OVER (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) frontier
    FROM messages WHERE event_time IS NOT NULL)
SELECT station_id, allowance_minutes, count(*) AS message_count,
    count(*) FILTER (window_end <= frontier - to_minutes(allowance_minutes)) AS lost_count
FROM (SELECT *, unnest([0, 1, 5, 15, 60]) AS allowance_minutes FROM timed) GROUP BY ALL"""
