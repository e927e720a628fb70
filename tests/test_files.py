"""File ingestion tests: reading a folder must return the same rows as reading a table of the file contents."""

import pytest

from sensorlake.plans.exports import audit_files, load_files
from sensorlake.plans.messages import csv_lines_to_messages
from sensorlake.queries import files, files_sql
from sensorlake.rules import STANDARD_RULES
from sensorlake.sources.csv_files import write_station_csv
from sensorlake.sources.exports import extract_export_rows, parse_exports
from sensorlake.sources.files import read_csv_folder, read_export_folder
from sensorlake.sources.store import StoredTable
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    read_table_records,
    collect_sorted_tuples,
)


@pytest.fixture
def unpacked(folder, tmp_path):
    """Unpack ``export_files`` and ``csv_files`` into folders, and symlink the rule and device tables next to them."""
    path_templates = {
        "export_files": "{file_id:09}.json",
        "csv_files": "station_id={station_id}/{file_id}.csv",
    }
    for table, template in path_templates.items():
        for record in read_table_records(folder, table):
            path = tmp_path / table / template.format(**record)
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes((record["body"] or "").encode())
    for table in ("measure_rules", "aqi_bands", "devices"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{folder}/{table}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (files.profile_export_files, files_sql.PROFILE_EXPORT_FILES),
        (
            files.audit_export_files,
            f"SELECT * EXCLUDE (file_id, duplicate_of) FROM ({files_sql.AUDIT_EXPORT_FILES})",
        ),
        (
            files.load_export_files,
            f"SELECT * EXCLUDE (file_id) FROM ({files_sql.LOAD_EXPORT_FILES})",
        ),
        (
            files.load_csv_files,
            f"SELECT * EXCLUDE (file_id) FROM ({files_sql.LOAD_CSV_FILES})",
        ),
        (files.fuse_exports_to_csv, files_sql.FUSE_EXPORTS_TO_CSV),
    ],
    ids=["profile", "audit", "exports", "csv", "fusion"],
)
def test_folder_source_matches_table_source(spark, folder, unpacked, query, statement):
    assert_matches_sql(query(spark, unpacked), folder, statement)


def test_only_well_formed_exports_are_readable(spark):
    # Synthetic input: one valid file, then one malformed file per failure mode.
    valid = '{"values": [[NaN], [], [1, {"a": 2}]], "columns": ["a"], "note": 1}'
    malformed = [
        f"{valid} x",
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
        '{"columns": ["a"]}',
        '{"values": []}',
    ]
    malformed += [
        valid.replace('["a"]', columns)
        for columns in ('["a", "a"]', "[1]", "[null]", '"a"')
    ]
    malformed += [valid.replace("[]", row) for row in ("null", "1", '""', "{}")]
    malformed += [
        valid + suffix
        for suffix in (
            ',{"end":"reached"}',
            ',{"end":"reached"}]}',
            f'],"items":[{valid}',
        )
    ]
    malformed += [
        valid.replace("NaN", cell)
        for cell in ("+INF", "-INF", "+Infinity", "01.50", "{1.50: 2}")
    ]
    malformed += [valid.replace('["a"]', "[1.50]")]
    files_df = make_df(
        spark,
        "export_files",
        [(file_id, "name", body) for file_id, body in enumerate([valid, *malformed])],
    )
    audit_rows = collect_sorted_tuples(
        audit_files(files_df, STANDARD_RULES), "file_id", "readable", "ragged_rows"
    )
    assert audit_rows == [
        (0, True, 2),
        *((i + 1, False, None) for i in range(len(malformed))),
    ]


def test_numbers_in_string_columns_preserve_original_formatting(spark):
    numbers = [
        "2.10",
        "1e2",
        "12345678.5",
        "0.0001",
        "-0",
        "-0.0",
        "1.5",
        "0.001",
        "0.1234567890123456789",
        "9" * 30,
    ]
    cells = [*numbers, '{"a":[1.50,"2.10"]}', "true"]
    body = '{"columns": ["device_id", "humidity"], "values": [%s]}' % ", ".join(
        f"[{cell}, {cell}]" for cell in cells
    )
    rows_df = extract_export_rows(
        parse_exports(make_df(spark, "export_files", [(1, "name", body)])),
        STANDARD_RULES,
    )
    assert collect_sorted_tuples(rows_df, "row_no", "device_id", "humidity") == [
        (row_no, cell, float(cell) if cell in numbers else None)
        for row_no, cell in enumerate(cells, 1)
    ]


def test_read_and_skipped_files_are_listed_by_relative_path(spark, tmp_path):
    read_names = ["B.JSON", "a+b %20é.json", "sub/x.Json"]
    skipped_names = [".d.json", "_c.json", "notes.txt", "sub/_e.json"]
    listings = []
    for folder in (tmp_path / "one", tmp_path / "an other+é"):
        (folder / "sub").mkdir(parents=True)
        for name in (*read_names, *skipped_names, "_SUCCESS"):
            (folder / name).write_text("{}")
        (folder / "empty.json").touch()
        listings.append(
            collect_sorted_tuples(
                read_export_folder(spark, str(folder)),
                "file_name",
                "body",
                "skipped",
                "file_id",
            )
        )
    expected = [(name, "{}", False) for name in read_names] + [
        (name, None, True) for name in skipped_names
    ]
    expected += [("empty.json", "", False)]
    assert listings[0] == listings[1] and [row[:3] for row in listings[0]] == sorted(
        expected
    )


def test_reloaded_file_is_in_exactly_one_table(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "rows")
    quarantine = StoredTable(spark, tmp_path / "quarantine")
    # The second body is deliberately truncated.
    bodies = ['{"columns": ["time"], "values": [[1]]}', '{"colu']
    for first, second in (bodies, reversed(bodies)):
        load_files(
            make_df(spark, "export_files", [(1, "a", first), (2, "b", second)]),
            STANDARD_RULES,
            table,
            quarantine,
        )
    assert (
        collect_sorted_tuples(quarantine.read(), "file_id"),
        collect_sorted_tuples(table.read(), "file_id"),
    ) == ([(1,)], [(2,)])


def test_narrower_pattern_preserves_previously_loaded_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "rows")
    quarantine = StoredTable(spark, tmp_path / "quarantine")
    (tmp_path / "in").mkdir()
    for name in ("old.json", "new.json", "notes.txt"):
        (tmp_path / "in" / name).write_text('{"columns": ["time"], "values": [[1]]}')
    for pattern in ("old.*", "new.*"):
        load_files(
            read_export_folder(spark, f"{tmp_path}/in", pattern),
            STANDARD_RULES,
            table,
            quarantine,
        )
    assert (
        table.read().count(),
        collect_sorted_tuples(quarantine.read(), "file_name"),
    ) == (2, [("notes.txt",)])


def test_station_event_times_are_continuous_across_split_daily_files(spark, tmp_path):
    rows = [
        {"station_id": 1, "event_time": at(4 * (i - 5)), "humidity": float(i)}
        for i in range(40)
    ]
    fused_df = make_df(spark, "raw_readings", rows).withColumnRenamed(
        "event_time", "reading_time"
    )
    write_station_csv(
        fused_df.repartition(3), STANDARD_RULES, f"{tmp_path}/csv", lines_per_file=10
    )
    assert len(list(tmp_path.glob("csv/*/*/*.csv"))) == 6
    messages_df = csv_lines_to_messages(
        read_csv_folder(spark, f"{tmp_path}/csv"),
        STANDARD_RULES,
        at(),
        per_station=True,
    )
    assert collect_sorted_tuples(messages_df, "event_time", "humidity") == [
        (at(15 * i), i) for i in range(40)
    ]
