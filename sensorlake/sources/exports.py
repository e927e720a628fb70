"""Parse device export files, each a JSON object with ``columns`` (column names) and ``values`` (row arrays)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    exists,
    forall,
    isnotnull,
    lit,
    ltrim,
    schema_of_variant,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from sensorlake.functions.expressions import evaluate_once
from sensorlake.functions.json_text import (
    NUMBER_MARKER,
    bare_nan_to_null,
    parse_object,
    protect_numbers,
    restore_numbers,
)
from sensorlake.functions.times import parse_event_time
from sensorlake.functions.values import parse_decimal
from sensorlake.rules import MEASURE_COLUMNS, Rules
from sensorlake.sources.files import explode_rows

TEXT_COLUMNS = ("device_id", "placement", "application_id", "site_id", "room_id")
# Numeric columns other than the eight measures, mapped to their source field names.
EXTRA_NUMERIC_COLUMNS = {
    "dust_2_5": "dust_2.5",
    "dust_1_0": "dust_1.0",
    "dust_0_5": "dust_0.5",
    "dust_0_3": "dust_0.3",
    "pm1_ug_m3": "PM1_ug_m3",
    "o3_ug_m3": "O3_ug_m3",
    "co2_ppm": "CO2_ppm",
    "ch4": "CH4",
    "nh3_ppm": "NH3_ppm",
    "lat": "lat",
    "lon": "long",
    "gps_spd": "gps_spd",
}

_EXPORT_SCHEMA = (
    StructType()
    .add("columns", ArrayType(VariantType()))
    .add("values", ArrayType(ArrayType(StringType())))
)


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse each file and add ``names`` and ``cell_rows`` columns; both are null if the file is malformed.

    A valid file has unique string column names and rows that are arrays. Cells are parsed as strings, with ``null`` and
    unquoted ``NaN`` mapped to null. Use ``restore_numbers`` to recover the original text of numeric cells.
    """
    columns = col("export.columns")
    cell_rows = col("export.values")
    column_names = columns.cast("array<string>")
    is_valid = (
        forall(columns, lambda name: schema_of_variant(name) == "STRING")
        & ~exists(column_names, lambda name: name.startswith(NUMBER_MARKER))
        & (size(array_distinct(column_names)) == size(columns))
        & forall(cell_rows, isnotnull)
    )
    parsed_fields = evaluate_once(
        when(is_valid, column_names).alias("names"),
        when(is_valid, cell_rows).alias("cell_rows"),
    )
    parsed_df = files.withColumn(
        "export",
        parse_object(protect_numbers(bare_nan_to_null(col("body"))), _EXPORT_SCHEMA),
    )
    return parsed_df.select(*files.columns, parsed_fields)


def explode_exports(
    exports: DataFrame, rules: Rules, keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Explode parsed exports into rows with the file keys, ``row_no`` and the ``device_readings`` columns."""
    text_columns = {"time_text": "time"} | {column: column for column in TEXT_COLUMNS}
    numeric_columns = rules.wire_names | EXTRA_NUMERIC_COLUMNS
    typed_columns = {name: restore_numbers(col(name)) for name in text_columns}
    typed_columns |= {
        name: parse_decimal(ltrim(name, lit(NUMBER_MARKER))) for name in numeric_columns
    }
    return explode_rows(exports, text_columns | numeric_columns, keys).withColumns(
        typed_columns
    )


def extract_export_rows(
    exports: DataFrame, rules: Rules, keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Extract typed event time, device, location and measure columns from parsed exports. No rows are dropped."""
    event_time = parse_event_time(col("time_text")).alias("event_time")
    return explode_exports(exports, rules, keys).select(
        *keys,
        "row_no",
        event_time,
        "device_id",
        "site_id",
        "room_id",
        *MEASURE_COLUMNS,
        "lat",
        "lon",
        "gps_spd",
    )
