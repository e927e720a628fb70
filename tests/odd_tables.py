"""Small synthetic test tables with many ties, boundary cases and invalid values.

Values are sampled from short lists and timestamps use coarse steps, so duplicate values, duplicate timestamps and
exact window, band and tolerance boundaries are common. The data is skewed: one station has a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import product

from sensorlake.plans import dashboards
from sensorlake.rules import DEVICE_MEASURES, POLLUTANTS, STANDARD_RULES
from sensorlake.sources.catalog import SCHEMAS
from tests.support import INF, NAN, write_table

NOW = datetime(2025, 4, 5, 2)
HISTORY_START = datetime(2025, 2, 20)
BAD_VALUES = (None, NAN, INF, -INF, -999.0, 1e300)
SENTINEL_TIMESTAMPS = (
    "0001-01-01T00:00:00Z",
    "1970-01-01 00:00:00",
    "9999-12-31 23:50:00",
)
MEASURE_VALUES = {
    "pm10_ug_m3": (0.0, 54.0, 54.5, 155.0, 604.0, 700.0, 1000.0),
    "pm2_5_ug_m3": (0.0, 12.0, 12.0625, 35.5, 55.4375, 150.5, 500.0),
    "bme_pressure": (800.0, 1000.25, 1100.0),
    "temperature": (-40.0, 0.0, 12.5, 60.0),
    "humidity": (0.0, 55.5, 100.0),
    "co_ppm": (0.0, 4.4375, 4.5, 12.5, 50.0),
    "no2_ppm": (0.0, 0.0625, 0.125, 1.0),
    "o3_ppb": (0.0, 54.0, 54.5, 71.0, 200.0, 250.0),
}
STATIONS = [
    (1, "busy", "north", "Aa", 52.0, 4.0),
    (2, "same place", "north", "Aa", 52.0, 4.0),
    (3, None, "north", "Aa", 52.01, 4.01),
    (4, "further out", None, "Aa", 52.025, 4.01),
    (5, "east of the date line", "south", "aa ", -10.0, -179.995),
    (6, "west of the date line", "south", "aa ", -10.0, 179.995),
    (7, "on the date line", "south", "aa ", -10.005, 180.0),
    (8, "nowhere", "unknown", None, NAN, 4.0),
    (9, "off the globe", None, None, 91.0, 4.0),
    (10, "silent", "south", "Åa", 0.0, -0.0),
]
REPORTING_STATION_IDS = (1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 99)


def write_empty_tables(folder):
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, _RULE_TABLES.get(name, []))
    return str(folder)


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    devices = [
        (f"{kind}/{station}.{n}", station, kind)
        for station, kind, n in product((1, 2), DEVICE_MEASURES, "01")
    ]
    devices += [
        ("lonely", 3, "particulate"),
        ("other", 1, "other"),
        ("kindless", 1, None),
    ]
    tables = {
        **_RULE_TABLES,
        "stations": STATIONS,
        "devices": devices,
        "raw_readings": raw_readings(rng),
        "sensor_messages": sensor_messages(rng),
        "hourly_history": hourly_history(rng),
        "monitor_hours": monitor_hours(rng),
        "device_readings": [
            {"row_id": n, **_random_device_row(rng, devices)}
            for n in rng.sample(range(-50, 5000), 1500)
        ],
        "export_files": export_files(rng, devices),
        "csv_files": csv_files(rng),
        "metric_samples": metric_samples(rng),
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rng.sample(rows, len(rows)))
    return str(folder)


def raw_readings(rng):
    start_times = [NOW + timedelta(minutes=n) for n in (-70, -15, -5, 5)]
    start_times += [
        NOW - timedelta(days=30, minutes=2),
        datetime(2000, 1, 1),
        HISTORY_START,
        datetime(2025, 3, 24, 23, 55),
    ]
    rows = []
    for _ in range(60):
        station = rng.choice(REPORTING_STATION_IDS)
        start = rng.choice(start_times)
        base_values = _random_measures(rng)
        for _ in range(rng.choice((1, 14, 15, 40, 200))):
            event_time = start + timedelta(
                seconds=rng.choice((7.5, 15)) * rng.randrange(41)
            )
            stored_at = rng.choice((event_time, event_time, datetime(2025, 3, 25)))
            event_time = None if rng.random() < 0.02 else event_time
            rows.append(
                {
                    "station_id": station,
                    "stored_at": stored_at,
                    "event_time": event_time,
                    **_values(rng, base_values),
                }
            )
    rows += rng.choices(rows, k=300)
    return [
        {"reading_id": i - 100, **row}
        for i, row in enumerate(rng.sample(rows, len(rows)))
    ]


def sensor_messages(rng):
    malformed_payloads = (
        None,
        "",
        "[1]",
        "null",
        "{}",
        '{"event_time": "2025-',
        '{"event_time": null}',
        '{"event_time": 5}',
    )
    rows = []
    for _ in range(45):
        station, start, base_values = (
            rng.choice(REPORTING_STATION_IDS),
            NOW + timedelta(minutes=5 * rng.randrange(24)),
            _random_measures(rng),
        )
        for _ in range(rng.choice((1, 15, 40, 200))):
            event_time = start + timedelta(seconds=15 * rng.randrange(21))
            fields = {
                STANDARD_RULES.wire_names[column]: value
                for column, value in _values(rng, base_values).items()
            }
            fields |= rng.choice(
                [{}] * 30
                + [
                    {"humidity": "5"},
                    {"CO_ppm": True},
                    {"Humidity": 1},
                    {"note": "NaN"},
                ]
            )
            payload = json.dumps(
                {**fields, "event_time": _random_timestamp_string(rng, event_time)}
            )
            arrived_at = event_time + timedelta(
                minutes=rng.choice((0, 0, 0, 1, 5, 10, 61))
            )
            rows.append(
                (
                    station,
                    arrived_at,
                    rng.choice(malformed_payloads) if rng.random() < 0.02 else payload,
                )
            )
    rows += rng.choices(rows, k=200)
    return [(message_id, *row) for message_id, row in enumerate(rows)]


def hourly_history(rng):
    rows = []
    for station in set(REPORTING_STATION_IDS):
        for hour in range(130):
            if rng.random() < 0.08 or (station != 4 and 40 <= hour < 44):
                continue
            row = {
                "station_id": station,
                "window_start": HISTORY_START + timedelta(hours=hour),
            }
            for p in POLLUTANTS:
                mean = (
                    rng.choice(
                        MEASURE_VALUES[p.measure][: 2 if hour % 50 < 20 else None]
                    )
                    / p.mean_divisor
                )
                row[p.mean] = (
                    rng.choice((None, NAN, INF, -1.0)) if rng.random() < 0.03 else mean
                )
                row[p.count] = (
                    rng.choice((0, 179))
                    if rng.random() < 0.03
                    else rng.choice((180, 240))
                )
            rows.append(
                row
                | {
                    "temp_mean": rng.choice((1.0, 9.0, NAN)),
                    "humidity_mean": rng.choice((50.0, 90.0)),
                }
            )
    return rows + rng.choices(rows, k=100)


def monitor_hours(rng):
    return [
        (1, HISTORY_START + timedelta(hours=hour), rng.choice((5.0, 9.0, *BAD_VALUES)))
        for hour in range(99)
    ]


def export_files(rng, devices):
    column_mapping = {"time_text": "time", "lon": "long"} | STANDARD_RULES.wire_names
    bodies = [
        None,
        "",
        '{"error": "timed out"}',
        '{"columns": ["time"], "values": [["2025',
    ]
    bodies.append('{"columns": [], "values": []}')
    for i in range(12):
        rows = [
            _random_device_row(rng, devices) | {"dust_2.5": None, "Humidity": "NaN"}
            for _ in range(100)
        ]
        columns = rng.sample(
            sorted({column for row in rows for column in row}),
            k=len(rows[0]) - (i % 4 == 0),
        )
        values = [
            [_export_cell(rng, row.get(column)) for column in columns] for row in rows
        ]
        values = [
            rng.choice([cells] * 20 + [cells[:3], cells + [1], []]) for cells in values
        ]
        bodies.append(
            json.dumps(
                {
                    "columns": [
                        column_mapping.get(column, column) for column in columns
                    ],
                    "values": values,
                }
            )
        )
    return [
        (file_id, f"export-{file_id % 9}.json", body)
        for file_id, body in enumerate(bodies + bodies[:7])
    ]


def csv_files(rng):
    edge_case_cells = (
        "",
        "NaN",
        "ERR",
        "1e999",
        "-1.5E+1",
        "007",
        " 1",
        "1.",
        "Infinity",
        "+1",
    )
    bodies = [
        None,
        "",
        "time,humidity",
        "time,humidity\r\n\r\n",
        "humidity,humidity\n1,2\n\n3",
    ]
    for i in range(8):
        header = ["time", *(measure.wire_name for measure in STANDARD_RULES.measures)]
        header = rng.sample(header, len(header))[i % 2 :] + (
            ["battery"] if i == 3 else []
        )
        lines = [",".join(header)]
        for _ in range(40):
            cells = [
                (
                    rng.choice(edge_case_cells)
                    if rng.random() < 0.05
                    else str(rng.randrange(31))
                )
                for _ in header
            ]
            cells = [
                _random_timestamp_string(rng, NOW) if name == "time" else cell
                for name, cell in zip(header, cells)
            ]
            lines.append(
                ",".join(rng.choice([cells] * 10 + [cells[:2], [*cells, "x"], []]))
            )
        bodies.append(rng.choice(("\n", "\r\n")).join(lines))
    return [(file_id, file_id % 3, body) for file_id, body in enumerate(bodies)]


def metric_samples(rng):
    processor_metrics = (
        getattr(selector, "metric", selector)
        for selector in dashboards.PROCESSOR_VALUES
    )
    metrics = {
        "up",
        *processor_metrics,
        *dashboards.PROCESSOR_INCREASES,
        *dashboards.STATUS_LIGHTS,
        *dashboards.BROKER_RATES,
    }
    metrics |= {
        "aqi_max",
        "aqi_co",
        "co_raw_ppm",
        "go_threads",
        "kafka_topic_partitions",
        "odd_TOTAL",
    }
    metrics |= set(dashboards.BROKER_SUMS)
    label_sets = [
        {"instance": "processor-1", "area": "heap", "topic": "readings"},
        {
            "instance": "processor-1",
            "area": "Heap",
            "topic": "readings-old",
            "a1": "x",
            "a": "é",
        },
        {"instance": "broker", "area": "nonheap", "topic": "notices"},
        {},
    ]
    rows = []
    for labels in label_sets:
        gaps = [
            rng.choice((0, 0.001, 7.5, 15, 15, 15, 15, 16.5, 60, 300, 315))
            for _ in range(120)
        ]
        for metric in sorted(metrics):
            timestamp = NOW - timedelta(minutes=80)
            for gap in gaps:
                timestamp += timedelta(seconds=gap)
                entries = list(
                    (
                        labels | rng.choice(({}, {}, {"pool": ""}, {"pool": None}))
                    ).items()
                )
                value = rng.choice(
                    (
                        0.0,
                        0.0,
                        1.0,
                        -1.0,
                        50.0,
                        50.5,
                        80.0,
                        101.0,
                        501.0,
                        None,
                        NAN,
                        INF,
                    )
                )
                rows.append(
                    (metric, rng.sample(entries, len(entries)), timestamp, value)
                )
    return rows


def _random_measures(rng):
    return {
        column: rng.choice(candidates) for column, candidates in MEASURE_VALUES.items()
    }


def _values(rng, base_values):
    """Return the base values with occasional invalid ones injected. PM10 gets noise and spikes to give it variance."""
    values = base_values | {
        "pm10_ug_m3": base_values["pm10_ug_m3"]
        + rng.choice((0, 0.25, 0.5, 1) * 9 + (90,))
    }
    return {
        column: rng.choice(BAD_VALUES) if rng.random() < 0.02 else value
        for column, value in values.items()
    }


def _random_timestamp_string(rng, timestamp):
    if rng.random() < 0.03:
        return rng.choice(
            (
                "",
                "no fix",
                "2025-02-30 00:00:00",
                "2025-04-05",
                "2025-04-05 24:00:00",
                f"{timestamp} ",
            )
        )
    return rng.choice(
        (
            f"{timestamp}",
            f"{timestamp.isoformat()}Z",
            f"{(timestamp - timedelta(hours=3.5)).isoformat()}-03:30",
        )
    )


def _random_device_row(rng, devices):
    """Generate a device reading near midnight or the top of an hour, to exercise date and bucket boundaries."""
    device_id = rng.choice(
        [*(device_id for device_id, _, _ in devices), "unlisted", "Lonely", "", None]
    )
    event_time = datetime(2025, 1, 2, rng.choice((0, 5))) + timedelta(
        seconds=rng.randrange(-40, 40) * rng.choice((0.5, 30))
    )
    time_text = (
        rng.choice(SENTINEL_TIMESTAMPS)
        if rng.random() < 0.01
        else _random_timestamp_string(rng, event_time)
    )
    row = _values(rng, _random_measures(rng)) | {
        "time_text": time_text,
        "device_id": device_id,
    }
    return row | {
        "site_id": rng.choice(("a", "A ", "", None)),
        "lon": NAN if device_id == "lonely" else 4.5,
    }


def _export_cell(rng, value):
    if isinstance(value, float) and rng.random() < 0.05:
        return rng.choice((str(value), "ERR", True))
    return value


_RULE_TABLES = {
    "measure_rules": [tuple(measure) for measure in STANDARD_RULES.measures],
    "aqi_bands": [
        (name, *band) for name, bands in STANDARD_RULES.bands.items() for band in bands
    ],
}
