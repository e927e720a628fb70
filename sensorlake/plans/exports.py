"""Batch jobs for device export files. See ``sources.files`` for the input schema."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from sensorlake.functions.expressions import all_of
from sensorlake.functions.values import is_present
from sensorlake.operators.profiling import rank_missing_columns
from sensorlake.plans import fusion
from sensorlake.plans.archive import to_archive_rows
from sensorlake.plans.messages import decode_readings, encode_readings
from sensorlake.plans.stores import backfill_windows
from sensorlake.rules import MEASURE_COLUMNS, Rules
from sensorlake.sources.csv_files import write_station_csv
from sensorlake.sources.exports import extract_export_rows, parse_exports
from sensorlake.sources.files import drop_skipped_files, with_file_order
from sensorlake.sources.store import StoredTable
from sensorlake.sources.workspace import materialize, materialize_with_aggregate

ROW_ORDER = ("file_order", "row_no")


def audit_files(files: DataFrame, rules: Rules) -> DataFrame:
    """Report each file's readability, row and column counts, missing measures and any earlier upload it duplicates.

    Duplicates are detected by SHA-256 to avoid shuffling file contents, and only repeated digests are joined back.
    """
    ragged_rows = F.filter("cell_rows", lambda cells: size(cells) != size("names"))
    missing_measures = array_except(lit(sorted(rules.wire_names.values())), "names")
    audit_df = materialize(
        parse_exports(with_file_order(files)).select(
            "file_id",
            "file_name",
            "file_order",
            isnotnull("names").alias("readable"),
            array_size("names").alias("column_count"),
            array_size("cell_rows").cast("bigint").alias("row_count"),
            array_size(ragged_rows).cast("bigint").alias("ragged_rows"),
            array_join(missing_measures, ",").alias("absent_measures"),
            coalesce(sha2("body", 256), col("file_id").cast("string")).alias("digest"),
        )
    )
    original_file_id = min_by("file_id", "file_order").alias("original")
    upload_counts = audit_df.groupBy("digest").agg(
        original_file_id, F.count("*").alias("uploads")
    )
    return (
        audit_df.join(
            materialize(upload_counts.filter(col("uploads") > 1)), "digest", "left"
        )
        .withColumn("duplicate_of", nullif("original", "file_id"))
        .drop("digest", "file_order", "original", "uploads")
    )


def profile_files(files: DataFrame, unreadable_table: StoredTable) -> DataFrame:
    """Rank columns by missing values across all files, and list unreadable files in ``unreadable_table``.

    Values are counted within each file before exploding, so only one row is generated per file and column.
    """

    def count_non_null(name: Column, index: Column) -> Column:
        non_null_rows = F.filter(
            "cell_rows", lambda cells: get(cells, index).isNotNull()
        )
        return struct(
            name.alias("column_name"), size(non_null_rows).alias("filled_rows")
        )

    file_stats = parse_exports(files).select(
        "file_id",
        "file_name",
        array_size("cell_rows").alias("row_count"),
        transform("names", count_non_null).alias("counts"),
    )
    summaries, total_rows = materialize_with_aggregate(file_stats, F.sum("row_count"))
    unreadable_table.replace(
        summaries.filter(isnull("row_count")).select("file_id", "file_name")
    )
    counts = (
        summaries.select(inline("counts"))
        .groupBy("column_name")
        .agg(F.sum("filled_rows").alias("filled_rows"))
    )
    return rank_missing_columns(
        counts.withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def load_files(
    files: DataFrame, rules: Rules, table: StoredTable, quarantine: StoredTable
) -> None:
    """Upsert typed rows from readable files into ``table``, and the raw unreadable files into ``quarantine``.

    Each file is parsed once. Reloading a file replaces its existing rows in both tables.
    """
    is_unreadable = isnull("names")
    parsed_df = materialize(
        parse_exports(files).withColumn("body", when(is_unreadable, col("body")))
    )
    table.upsert(
        extract_export_rows(parsed_df, rules),
        ["file_id"],
        drop_skipped_files(parsed_df),
    )
    rejected_df = parsed_df.filter(is_unreadable).join(
        table.read().select("file_id").distinct(), "file_id", "left_anti"
    )
    quarantine.upsert(
        rejected_df.select("file_id", "file_name", "body"), ["file_id"], parsed_df
    )


def fuse_files(
    files: DataFrame,
    devices: DataFrame,
    rules: Rules,
    tolerance_seconds: int = fusion.TOLERANCE_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """Return the complete readings fused from the files, and a missing-value report per measure and ``stage``.

    The stages are ``exported`` (input rows), ``matched`` (particulate rows after matching) and ``fused`` (complete
    readings). Counts are collected during materialization, so the report needs no extra pass over the data.
    """
    exported_df, input_counts = materialize_with_aggregate(
        _ordered_rows(files, rules), _non_missing_counts_agg("exported")
    )
    matched_df = fusion.match_devices(
        fusion.prepare_fusion_input(exported_df, devices, ROW_ORDER),
        ROW_ORDER,
        tolerance_seconds,
    )
    counts_agg = concat(
        _non_missing_counts_agg("matched"),
        _non_missing_counts_agg("fused", all_of(map(is_present, MEASURE_COLUMNS))),
    )
    matched_df, output_counts = materialize_with_aggregate(
        fusion.combine_measures(matched_df, ROW_ORDER), counts_agg
    )
    counts_df = files.sparkSession.createDataFrame(
        pa.Table.from_pylist([row.asDict() for row in (*input_counts, *output_counts)])
    )
    return fusion.filter_complete_readings(matched_df), rank_missing_columns(
        counts_df.coalesce(1), ["stage"]
    )


def fuse_to_csv(
    files: DataFrame,
    devices: DataFrame,
    rules: Rules,
    output_dir: str,
    report: StoredTable,
) -> None:
    """Fuse the files' rows, write per-station CSV to a new directory and store the missing-value report."""
    fused_df, report_df = fuse_files(files, devices, rules)
    write_station_csv(fused_df, rules, output_dir)
    report.replace(report_df)


def backfill_indices_from_exports(
    files: DataFrame,
    devices: DataFrame,
    rules: Rules,
    messages: StoredTable,
    archive: StoredTable,
    windows: StoredTable,
) -> None:
    """Backfill historical exports through the same steps as live data: fuse, encode, decode, archive and score.

    Messages keep their original reading time. Message ids are derived from the file, row and time, so reruns are
    idempotent.
    """
    input_df = materialize(
        fusion.prepare_fusion_input(_ordered_rows(files, rules), devices, ROW_ORDER)
    )
    encoded_df = encode_readings(
        fusion.fuse_sensors(input_df, ROW_ORDER), rules, time="reading_time"
    )
    message_id = xxhash64(*ROW_ORDER, "reading_time").alias("message_id")
    messages.replace(encoded_df.select(message_id, "station_id", "payload"))
    readings = materialize(to_archive_rows(decode_readings(messages.read(), rules)))
    archive.upsert(readings, ["station_id", "event_time", "reading_id"])
    backfill_windows(windows, readings, rules)


def _ordered_rows(files: DataFrame, rules: Rules) -> DataFrame:
    df = extract_export_rows(
        parse_exports(with_file_order(files)), rules, ["file_order"]
    )
    return df.select(*ROW_ORDER, "event_time", "device_id", *MEASURE_COLUMNS)


def _non_missing_counts_agg(stage: str, condition: Column | bool = True) -> Column:
    """Build an array of total and non-missing counts per measure, aggregated over rows matching ``condition``."""
    total_rows = count_if(lit(condition)).alias("total_rows")
    stage_label = lit(stage).alias("stage")
    counts = {
        column: count_if(is_present(column) & condition).alias("filled_rows")
        for column in MEASURE_COLUMNS
    }
    entries = (
        struct(stage_label, lit(column).alias("column_name"), total_rows, count)
        for column, count in counts.items()
    )
    return array(*entries)
