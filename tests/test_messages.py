"""Test decoding and validation against Python's JSON parser, and publishing with round trips."""

import json
import random
import re
from datetime import datetime, timedelta

import pytest

from sensorlake.plans.messages import (
    decode_readings,
    decode_times,
    enforce_contract,
    publish_csv,
    republish,
)
from sensorlake.queries.messages import republish_archive
from sensorlake.rules import MEASURE_COLUMNS, STANDARD_RULES
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.store import StoredTable
from sensorlake.sources.topics import FolderTopic, KafkaTopic
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_records,
    read_table_records,
    collect_sorted_tuples,
)

WIRE_NAMES = list(STANDARD_RULES.wire_names.values())
EVENT_TIME_FIELD = '"event_time": "2025-03-01 00:00:00"'

# Synthetic test data: JSON fields for building payloads, and templates for corrupting a whole payload.
JSON_FIELDS = [
    *(
        f'"humidity": {value}'
        for value in (
            "1",
            "-2.5e1",
            "NaN",
            "-Infinity",
            "1e999",
            "null",
            "true",
            "[1]",
            "{}",
        )
    ),
    *(
        f'"CO_ppm":{value}'
        for value in ("0.25", '"1"', '"NaN"', '"Infinity"', '""', r'"\"1\""', "9" * 45)
    ),
    *(
        f'"NO2_ppm": {value}'
        for value in ("0.5", '"-INF"', '"+Infinity"', r'"Na\u004e"')
    ),
    *(
        f'"O3_ppb": {value}'
        for value in ("7", "01", "1.", "+1", "'1'", r'"\q"', '"a\nb"')
    ),
    *(
        f'"temperature": {value}'
        for value in ("+INF", "-INF", "+Infinity", "[+INF]", "1e+2", r'"\"+INF"')
    ),
    *(
        f'"event_time": {value}'
        for value in ('""', '"soon"', "20250301", "null", r'"2025-03-01\u002000:00:00"')
    ),
    *(
        '"Humidity": 1',
        '" humidity": 1',
        r'"\u0068umidity": 3',
        '"end": "reached"',
        '"note": "} NaN é"',
        '"": 0',
    ),
]
CORRUPTION_TEMPLATES = ["%s"] * 12 + [
    " %s\n",
    "%s x",
    "%s}",
    "%s{}",
    "%s,{}",
    "[%s]",
    '%s,{"end":"reached"}]}',
    "\ufeff%s",
]
CORRUPTION_TEMPLATES += ['%s,{"end":"reached"}']


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "{",
        f"{{{EVENT_TIME_FIELD},}}",
        f'{{{EVENT_TIME_FIELD}, "humidity": 1',
    ]
    for _ in range(1500):
        fields = rng.choices(JSON_FIELDS, k=rng.randrange(4)) + [EVENT_TIME_FIELD] * (
            rng.random() < 0.9
        )
        content = rng.choice((",", ", ", " ,\n")).join(rng.sample(fields, len(fields)))
        texts.append(rng.choice(CORRUPTION_TEMPLATES) % f"{{{content}}}")
    return texts


@pytest.fixture(scope="module")
def messages(spark, payloads):
    return make_df(
        spark,
        "sensor_messages",
        [(message_id, 1, at(), payload) for message_id, payload in enumerate(payloads)],
    )


def parse_json_object(payload):
    try:
        parsed = json.loads(payload or "")
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def as_number(value):
    return float(value) if type(value) in (int, float) else None


def parse_measures(payload):
    return [
        as_number((parse_json_object(payload) or {}).get(name)) for name in WIRE_NAMES
    ]


def verdict_of(payload):
    fields = parse_json_object(payload)
    if fields is None:
        return "not_object"
    if "event_time" not in fields:
        return "missing_time"
    if fields.keys() - {"event_time", *WIRE_NAMES}:
        return "unknown_key"
    has_valid_types = isinstance(fields.pop("event_time"), str) and None not in map(
        as_number, fields.values()
    )
    return "accepted" if has_valid_types else "wrong_type"


def test_decoding_matches_python_json_parser(messages, payloads):
    expected = []
    for message_id, payload in enumerate(payloads):
        has_time = (parse_json_object(payload) or {}).get("event_time") == str(at())
        expected.append(
            (message_id, at() if has_time else None, *parse_measures(payload))
        )
    decoded = decode_readings(messages, STANDARD_RULES)
    assert_same_rows(
        collect_sorted_tuples(decoded, "message_id", "event_time", *MEASURE_COLUMNS),
        expected,
    )
    assert collect_sorted_tuples(
        decode_times(messages), "message_id", "event_time"
    ) == [row[:2] for row in expected]


def test_contract_routes_messages_unchanged_by_verdict(
    spark, messages, payloads, tmp_path
):
    verdicts = [
        (message_id, payload, verdict_of(payload))
        for message_id, payload in enumerate(payloads)
    ]
    assert len({verdict for *_, verdict in verdicts}) == 5

    enforce_contract(messages, STANDARD_RULES, f"{tmp_path}/checked")
    accepted = FolderTopic(f"{tmp_path}/checked/outcome=accepted").read(spark)
    quarantined = spark.read.parquet(f"{tmp_path}/checked/outcome=quarantined")
    assert collect_sorted_tuples(accepted, "message_id", "payload") == [
        row[:2] for row in verdicts if row[2] == "accepted"
    ]
    assert collect_sorted_tuples(quarantined, "message_id", "payload", "verdict") == [
        row for row in verdicts if row[2] != "accepted"
    ]


def test_republished_payloads_decode_to_original_readings(spark, folder):
    expected = [
        (
            row["reading_id"],
            row["station_id"],
            f"{row['event_time']:%F %T}",
            *(row[c] for c in MEASURE_COLUMNS),
        )
        for row in read_table_records(folder, "raw_readings")
        if row["event_time"]
    ]
    published = []
    for (
        reading_id,
        station_id,
        time_text,
        measure_count,
        payload,
    ) in collect_sorted_tuples(republish_archive(spark, folder)):
        assert verdict_of(payload) == "accepted"
        assert (
            parse_json_object(payload)["event_time"],
            len(parse_json_object(payload)) - 1,
        ) == (time_text, measure_count)
        published.append((reading_id, station_id, time_text, *parse_measures(payload)))
    assert repr(published) == repr(sorted(expected))


def test_republish_counts_readings_with_null_event_time(spark, tmp_path):
    rows = [
        {"reading_id": reading_id, "event_time": time}
        for reading_id, time in enumerate([at(), None, None])
    ]
    assert (
        republish(
            make_df(spark, "raw_readings", rows),
            STANDARD_RULES,
            FolderTopic(f"{tmp_path}/topic"),
        )
        == 2
    )


def validate_csv_lines(file, send_time):
    """Yield the file ID, line number, status, send time and measures for each data line of a CSV file."""
    header, *lines = (file["body"] or "").replace("\r\n", "\n").split("\n")
    columns = header.split(",")
    for line_no, line in enumerate(filter(None, lines), start=1):
        cells = line.split(",") + [""] * len(columns)
        raw_values = [
            cells[columns.index(name)] or "NaN" if name in columns else None
            for name in WIRE_NAMES
        ]
        if set(columns) - {"time", *WIRE_NAMES}:
            yield (file["file_id"], line_no, "unknown_key", *[None] * 9)
        elif not all(
            re.fullmatch(r"NaN|-?\d+(\.\d+)?([eE][+-]?\d+)?", text)
            for text in raw_values
            if text
        ):
            yield (file["file_id"], line_no, "wrong_type", *[None] * 9)
        else:
            yield (
                file["file_id"],
                line_no,
                "sent",
                str(send_time),
                *(text and float(text) for text in raw_values),
            )
            send_time += timedelta(seconds=15)


def test_csv_lines_are_published_or_recorded_as_skipped(spark, folder, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    skipped = StoredTable(spark, tmp_path / "skipped")
    lines = publish_csv(
        Catalog(spark, folder).files("csv_files"), STANDARD_RULES, at(), topic, skipped
    )

    expected = [
        line
        for file in read_table_records(folder, "csv_files")
        for line in validate_csv_lines(file, at())
    ]
    assert_same_rows(
        collect_sorted_tuples(
            lines, "file_id", "line_no", "status", "event_time_text", *MEASURE_COLUMNS
        ),
        expected,
    )
    rejected = [line[:3] for line in expected if line[2] != "sent"]
    assert_same_rows(
        collect_sorted_tuples(skipped.read(), "file_id", "line_no", "status"), rejected
    )
    payloads = [message["payload"] for message in collect_records(topic.read(spark))]
    assert set(map(verdict_of, payloads)) == {"accepted"}
    sent = [
        (parse_json_object(payload)["event_time"], *parse_measures(payload))
        for payload in payloads
    ]
    assert_same_rows(sent, [line[3:] for line in expected if line[2] == "sent"])


def test_kafka_records_store_station_id_in_header(spark):
    topic = KafkaTopic("unused:9092", "readings", default_station=5)
    (record,) = collect_records(
        topic.to_records(make_df(spark, "sensor_messages", [(1, 42, at(), '{"é":1}')]))
    )
    schema = """partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY,
        headers ARRAY<STRUCT<key: STRING, value: BINARY>>"""
    received = [
        record | {"partition": 0, "offset": 7, "timestamp": datetime(2025, 1, 1)},
        {
            "partition": 1,
            "offset": 7,
            "timestamp": datetime(2025, 1, 2),
            "value": b"{}",
        },
    ]
    assert collect_sorted_tuples(
        topic.to_messages(make_df(spark, schema, received))
    ) == [
        (7, 42, datetime(2025, 1, 1), '{"é":1}'),
        (2**48 + 7, 5, datetime(2025, 1, 2), "{}"),
    ]
