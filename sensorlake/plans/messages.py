"""Decode, validate and publish readings as JSON messages.

The message contract is strict: a single object with a string ``event_time``, optional numeric measures, and no
additional keys. Unquoted ``NaN`` and ``Infinity`` count as numbers. Value ranges are not part of the contract.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sensorlake.functions.expressions import any_of, evaluate_once
from sensorlake.functions.json_text import (
    is_plain_object,
    get_member,
    build_message_payload,
    parse_fields,
    parse_members,
    parse_string,
)
from sensorlake.functions.times import (
    as_utc,
    format_event_time,
    parse_event_time,
    plus_seconds,
)
from sensorlake.rules import MEASURE_COLUMNS, REPORTING_SECONDS, Rules
from sensorlake.sources.catalog import SCHEMAS
from sensorlake.sources.csv_files import TIME_HEADER, parse_csv_number, parse_csv_files
from sensorlake.sources.files import (
    get_cell,
    drop_skipped_files,
    with_file_order,
    with_column_positions,
)
from sensorlake.sources.store import StoredTable
from sensorlake.sources.topics import Topic
from sensorlake.sources.workspace import materialize

logger = logging.getLogger(__name__)


def decode_readings(messages: DataFrame, rules: Rules) -> DataFrame:
    """Add ``event_time`` and the eight measures to each message of a batch or streaming DataFrame.

    A field is null unless it has the expected JSON type, and all are null if the payload is not a JSON object.
    Unknown keys are ignored. For duplicate keys, the last value is used.
    """
    fields = col("fields")
    wire_names = rules.wire_names
    event_time = parse_event_time(fields["event_time"]).alias("event_time")
    measures = (fields[name].alias(column) for column, name in wire_names.items())
    parsed = messages.withColumn(
        "fields", parse_fields(col("payload"), "event_time", list(wire_names.values()))
    )
    return parsed.select(*messages.columns, evaluate_once(event_time, *measures))


def decode_times(messages: DataFrame) -> DataFrame:
    """Like ``decode_readings``, but parse only ``event_time``."""
    parsed = messages.withColumn(
        "time_text", parse_string(col("payload"), "event_time")
    )
    return parsed.select(
        *messages.columns,
        evaluate_once(parse_event_time(col("time_text")).alias("event_time")),
    )


def with_validation_result(messages: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``verdict`` column with each payload's first contract violation, or ``accepted`` if there is none."""
    payload = col("payload")
    members = col("members")
    wire_names = list(rules.wire_names.values())
    event_time = get_member(members, "event_time")
    unknown_keys = array_except(members["key"], lit(["event_time", *wire_names]))
    non_numeric_members = F.filter(
        members, lambda m: m["number"].isNull() & (m["key"] != "event_time")
    )
    has_non_numeric_measure = exists(
        non_numeric_members, lambda m: get_member(members, m["key"])["number"].isNull()
    )
    validation_result = (
        when(col("is_plain"), "accepted")
        .when(members.isNull(), "not_object")
        .when(event_time.isNull(), "missing_time")
        .when(size(unknown_keys) > 0, "unknown_key")
        .when(event_time["string"].isNull() | has_non_numeric_measure, "wrong_type")
        .otherwise("accepted")
    )
    return (
        messages.withColumn(
            "is_plain", is_plain_object(payload, "event_time", wire_names)
        )
        .withColumn("members", when(~col("is_plain"), parse_members(payload)))
        .select(*messages.columns, evaluate_once(validation_result.alias("verdict")))
    )


def enforce_contract(messages: DataFrame, rules: Rules, path: str) -> DataFrame:
    """Sort messages, unchanged, into ``outcome=accepted`` and ``outcome=quarantined`` of a new folder.

    Both come from one write, so each message lands in exactly one. The first can be read as a ``FolderTopic``.
    Returns what was written.
    """
    outcome = when(col("verdict") == "accepted", "accepted").otherwise("quarantined")
    with_validation_result(messages, rules).withColumn(
        "outcome", outcome
    ).write.partitionBy("outcome").parquet(path)
    schema = f"{SCHEMAS['sensor_messages']}, verdict STRING, outcome STRING"
    return messages.sparkSession.read.schema(schema).parquet(path)


def encode_readings(
    readings: DataFrame, rules: Rules, time: str = "event_time"
) -> DataFrame:
    """Serialize each reading to a JSON ``payload``, which is null if the time is null. Null measures are omitted."""
    measures = {name: col(column) for column, name in rules.wire_names.items()}
    return readings.withColumn(
        "payload", build_message_payload(format_event_time(time), measures)
    )


def republish(readings: DataFrame, rules: Rules, topic: Topic) -> int:
    """Republish archived readings and return the number skipped because ``event_time`` is null."""
    observation = Observation()
    observed = readings.observe(
        observation, count_if(isnull("event_time")).alias("skipped")
    )
    encoded = encode_readings(observed.filter(isnotnull("event_time")), rules)
    topic.publish(encoded.withColumnRenamed("reading_id", "message_id"))
    skipped_count = observation.get["skipped"]
    logger.info("skipped %d readings without a time", skipped_count)
    return skipped_count


def csv_lines_to_messages(
    files: DataFrame,
    rules: Rules,
    start: datetime,
    interval: int = REPORTING_SECONDS,
    per_station: bool = False,
) -> DataFrame:
    """Validate each CSV line against the contract, and add a send time and payload to the valid ones.

    ``status`` is ``sent`` or the rejection reason. Timestamps in the file are discarded: valid lines are spaced
    ``interval`` seconds apart from ``start``. With ``per_station``, timestamps continue across a station's files,
    so they do not depend on file boundaries. An empty cell is sent as NaN.
    """
    is_sent = isnull("line.fault")
    cells = col("line.cells")

    def parse_measure(column: str) -> Column:
        in_header = col("positions")[column] >= 0
        return when(
            is_sent & in_header,
            coalesce(parse_csv_number(get_cell(cells, column)), lit(float("nan"))),
        )

    validated = _validate_csv_lines(files, rules)
    lines = (_offset_ranks_per_station(validated) if per_station else validated).select(
        "file_id",
        "line.line_no",
        "station_id",
        coalesce("line.fault", lit("sent")).alias("status"),
        when(~is_sent, array_join(cells, ",")).alias("skipped_line"),
        when(is_sent, plus_seconds(lit(as_utc(start)), col("rank") * interval)).alias(
            "event_time"
        ),
        *(parse_measure(column).alias(column) for column in MEASURE_COLUMNS),
    )
    return encode_readings(lines, rules).withColumn(
        "event_time_text", format_event_time("event_time")
    )


def publish_csv(
    files: DataFrame,
    rules: Rules,
    start: datetime,
    topic: Topic,
    skipped_table: StoredTable,
    per_station: bool = False,
) -> DataFrame:
    """Publish valid lines and upsert rejected ones into ``skipped_table``. Returns all lines with their status."""
    lines = materialize(
        csv_lines_to_messages(files, rules, start, per_station=per_station)
    )
    is_sent = col("status") == "sent"
    id_keys = ("station_id", "payload") if per_station else ("file_id", "payload")
    rejected = lines.filter(~is_sent).select(
        "file_id", "line_no", "station_id", "status", "skipped_line"
    )
    skipped_table.upsert(rejected, ["file_id"], replacing=drop_skipped_files(files))
    envelope = {"message_id": xxhash64(*id_keys), "sent_at": col("event_time")}
    topic.publish(lines.filter(is_sent).withColumns(envelope))
    return lines


def _offset_ranks_per_station(lines: DataFrame) -> DataFrame:
    """Offset ``rank`` by the number of valid lines in the station's earlier files. Only one row per file is sorted."""
    lines = materialize(lines)
    counts = lines.groupBy("station_id", "file_order", "file_id").agg(
        count_if(isnull("line.fault")).alias("sent")
    )
    offset = F.sum("sent").over(
        Window.partitionBy("station_id").orderBy("file_order")
    ) - col("sent")
    joined = lines.join(counts.select("file_id", offset.alias("earlier")), "file_id")
    return joined.withColumn("rank", col("rank") + col("earlier"))


def _validate_csv_lines(files: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per data line, with a ``line`` struct of ``fault`` (null if valid), ``line_no`` and ``cells``.

    Lines are validated and sorted, valid ones first, before each file's array is exploded. This gives valid lines
    a consecutive ``rank`` without a shuffle.
    """

    def validate_line(cells: Column, index: Column) -> Column:
        raw_values = (get_cell(cells, column) for column in MEASURE_COLUMNS)
        has_non_numeric_value = any_of(
            (value != "") & parse_csv_number(value).isNull() for value in raw_values
        )
        error = when(col("has_unknown_name"), "unknown_key").when(
            has_non_numeric_value, "wrong_type"
        )
        return struct(
            error.alias("fault"), (index + 1).alias("line_no"), cells.alias("cells")
        )

    unknown_headers = array_except(
        "names", lit([TIME_HEADER, *rules.wire_names.values()])
    )
    lines = posexplode(sort_array(transform("cell_rows", validate_line))).alias(
        "rank", "line"
    )
    return (
        with_column_positions(parse_csv_files(with_file_order(files)), rules.wire_names)
        .withColumn("has_unknown_name", size(unknown_headers) > 0)
        .select("file_id", "file_order", "station_id", "positions", lines)
    )
