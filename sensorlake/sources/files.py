"""Read text files into DataFrames of ``(file_id, file_name, body)``.

Export and CSV files each declare their own columns, so they are parsed per file. The input is either a folder or a
table with one file per row; a table is better for large numbers of small files, which are slow to list. In both
formats, a parsed file has ``names`` (its column names) and ``cell_rows`` (its rows of string values).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    input_file_name,
    isnull,
    lit,
    parse_url,
    posexplode,
    regexp_extract,
    replace,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
)

from sensorlake.sources.folders import Folder

EXPORT_PATTERN = "*.json"
CSV_PATTERN = "*.csv"

_MARKER_FILE_PATTERN = re.compile(r"(^|/)(_SUCCESS|\..*\.crc)$")


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read a folder recursively into one row per file.

    ``file_name`` is the relative path and ``file_id`` is its hash, so ids and order are stable if the folder is moved.
    ``pattern`` is case-insensitive. Files that do not match it, or that Spark ignores because of a leading ``_`` or
    ``.``, are flagged as ``skipped``: their ``body`` is null, so they count as unreadable.
    """
    root = Folder(spark, folder)
    reader = spark.read.option("recursiveFileLookup", True)
    prefix = f"{root.absolute_path()}/"

    def to_relative_path(uri: Column) -> Column:
        path = url_decode(replace(parse_url(uri, lit("PATH")), lit("+"), lit("%2B")))
        return substr(
            path, when(path.startswith(prefix), len(prefix) + 1).otherwise(1)
        ).alias("file_name")

    # A scan skips empty files, but they still appear in Spark's input file listing.
    visible_df = _list_input_files(reader.text(folder)).select(
        to_relative_path(col("value"))
    )
    reader = reader.option("pathGlobFilter", _to_case_insensitive_glob(pattern))
    text_df = reader.text(folder, wholetext=True)
    matching_df = _list_input_files(text_df).select(
        to_relative_path(col("value")), lit("").alias("body")
    )
    scanned_df = (
        reader.format("binaryFile")
        .load(folder)
        .select(to_relative_path(input_file_name()))
    )
    hidden_names = pa.array(
        [name for name in root.hidden_names() if not _MARKER_FILE_PATTERN.search(name)],
        pa.string(),
    )
    unread_df = visible_df.join(scanned_df, "file_name", "left_anti").union(
        spark.createDataFrame(pa.table({"name": hidden_names}))
    )
    files_df = text_df.select(
        to_relative_path(input_file_name()),
        col("value").alias("body"),
        lit(False).alias("skipped"),
    )
    files_df = files_df.unionByName(
        unread_df.join(matching_df, "file_name", "left").withColumn(
            "skipped", isnull("body")
        )
    )
    return files_df.select(
        xxhash64("file_name").alias("file_id"),
        "*",
        col("file_name").alias("file_order"),
    )


def read_export_folder(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    return read_folder(spark, folder, pattern or EXPORT_PATTERN)


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    default_station: int = 0,
    pattern: str | None = None,
) -> DataFrame:
    """Read CSV files, taking the station from a ``station_id=<n>`` path segment or ``default_station``."""
    path = concat(lit(f"/{folder}/"), "file_name")
    path_station_id = regexp_extract(path, r".*/station_id=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    station_id = coalesce(path_station_id, lit(default_station))
    files_df = read_folder(spark, folder, pattern or CSV_PATTERN).withColumn(
        "station_id", station_id
    )
    return files_df.withColumn("file_id", xxhash64("station_id", "file_name"))


def drop_skipped_files(files_df: DataFrame) -> DataFrame:
    """Filter out ``skipped`` files, which must not overwrite data from an earlier load."""
    return (
        files_df.filter(~col("skipped")) if "skipped" in files_df.columns else files_df
    )


def with_file_order(files_df: DataFrame) -> DataFrame:
    """Add the ``file_order`` tie-breaker if missing. Folder sources use the file name; table sources use the id."""
    return (
        files_df
        if "file_order" in files_df.columns
        else files_df.withColumn("file_order", col("file_id"))
    )


def with_column_positions(
    parsed_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add a ``positions`` struct with each target column's zero-based index in the file, or -1 if it is missing.

    ``column_mapping`` maps target columns to their names in the source files.
    """
    positions = (
        (array_position("names", name) - 1).cast("int").alias(column)
        for column, name in column_mapping.items()
    )
    return parsed_df.withColumn("positions", struct(*positions))


def get_cell(cells: Column, column: str) -> Column:
    """Return a column's string value, or null if the file or row lacks it. Requires ``with_column_positions``."""
    return get(cells, col("positions")[column])


def explode_rows(
    parsed_df: DataFrame,
    column_mapping: Mapping[str, str],
    keys: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Explode parsed files into rows with a common set of string columns and a one-based ``row_no`` per file."""
    exploded_df = with_column_positions(parsed_df, column_mapping).select(
        *keys, "positions", posexplode("cell_rows").alias("index", "cells")
    )
    value_columns = (
        get_cell(col("cells"), column).alias(column) for column in column_mapping
    )
    return exploded_df.select(*keys, (col("index") + 1).alias("row_no"), *value_columns)


def _to_case_insensitive_glob(pattern: str) -> str:
    return re.sub(
        r"(\[.*?\])|[a-zA-Z]",
        lambda match: match[1] or f"[{match[0].lower()}{match[0].upper()}]",
        pattern,
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the input files of ``df`` as a DataFrame. The paths stay in the JVM, which already holds them."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, spark._jvm.Encoders.STRING()).toDF(),
        spark,
    )
