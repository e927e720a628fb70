"""Read and write fused readings as unquoted CSV with a header of ``time`` and the source field names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    get,
    lit,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from sensorlake.functions.expressions import evaluate_once
from sensorlake.functions.times import format_event_time, parse_event_time
from sensorlake.functions.values import parse_decimal
from sensorlake.operators.groups import split_skewed_groups
from sensorlake.rules import MEASURE_COLUMNS, Rules
from sensorlake.sources.files import drop_skipped_files, explode_rows
from sensorlake.sources.store import StoredTable

TIME_HEADER = "time"
# Each file is read back as a single column value, so limit its size to about 20 MB.
LINES_PER_FILE = 250_000


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each file's header into a ``names`` column and its non-empty data lines into ``cell_rows``.

    Spark's CSV reader is not used because it matches columns by position rather than by each file's header.
    """
    lines = col("lines")
    column_names = split(get(lines, 0), ",")
    cell_rows = transform(
        array_remove(F.slice(lines, 2, array_size(lines)), ""),
        lambda line: split(line, ","),
    )
    lines_df = files.withColumn(
        "lines", split(replace("body", lit("\r\n"), lit("\n")), "\n")
    )
    return lines_df.select(
        *files.columns,
        evaluate_once(column_names.alias("names"), cell_rows.alias("cell_rows")),
    )


def parse_csv_number(cell: Column) -> Column:
    """Parse a cell as a decimal number, returning NaN for the string ``NaN`` and null for invalid input."""
    return when(cell == "NaN", float("nan")).otherwise(parse_decimal(cell))


def extract_csv_readings(files: DataFrame, rules: Rules) -> DataFrame:
    """Convert each data line to a typed reading with its original event time. No data lines are dropped."""
    lines = explode_rows(
        parse_csv_files(files),
        {"time_text": TIME_HEADER} | rules.wire_names,
        ["file_id", "station_id"],
    )
    return lines.select(
        "file_id",
        col("row_no").alias("line_no"),
        "station_id",
        parse_event_time(col("time_text")).alias("event_time"),
        *(parse_csv_number(col(column)).alias(column) for column in MEASURE_COLUMNS),
    )


def load_csv(files: DataFrame, rules: Rules, table: StoredTable) -> None:
    """Upsert CSV readings by ``file_id``. Reloading a file replaces its existing rows, even if it now has no rows."""
    table.upsert(
        extract_csv_readings(files, rules),
        ["file_id"],
        replacing=drop_skipped_files(files),
    )


def write_station_csv(
    fused_readings: DataFrame,
    rules: Rules,
    folder: str,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write fused readings to a new folder, partitioned as ``station_id=<n>/period=<date>`` and sorted by time.

    A station-day that exceeds ``lines_per_file`` is partitioned by minute and written in parallel. The output is
    deterministic for the given readings, and file paths sort chronologically.
    """
    time_text = format_event_time("reading_time")
    partition_keys = ["station_id", "period"]
    measures = (
        col(column).alias(wire_name) for column, wire_name in rules.wire_names.items()
    )
    day = substring_index(time_text, " ", 1)
    lines = fused_readings.select(
        "station_id", day.alias("period"), time_text.alias(TIME_HEADER), *measures
    )
    lines, skewed_lines, _ = split_skewed_groups(lines, partition_keys, lines_per_file)
    if skewed_lines is not None:
        minute = translate(substring_index(TIME_HEADER, ":", 2), " :", "T")
        lines = lines.unionByName(skewed_lines.withColumn("period", minute))
    # Opening files dominates the write cost, so set the partition count to stop AQE from coalescing small partitions.
    num_partitions = int(
        fused_readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    writer = (
        lines.repartition(num_partitions, *partition_keys)
        .sortWithinPartitions(*lines.columns)
        .write.partitionBy(*partition_keys)
    )
    writer.option("maxRecordsPerFile", lines_per_file).csv(folder, header=True)


def read_station_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files written by ``write_station_csv``."""
    measures_ddl = ", ".join(f"{column} DOUBLE" for column in MEASURE_COLUMNS)
    schema = f"{TIME_HEADER} STRING, {measures_ddl}, station_id BIGINT, period STRING"
    lines = spark.read.schema(schema).csv(
        folder, header=True, positiveInf="Infinity", negativeInf="-Infinity"
    )
    return lines.select(
        "station_id",
        parse_event_time(col(TIME_HEADER)).alias("reading_time"),
        *MEASURE_COLUMNS,
    )
