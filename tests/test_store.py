"""StoredTable commits are atomic, and intermediate results are written to the shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, upper, when

from sensorlake.session import temporary_settings
from sensorlake.sources import store
from sensorlake.sources.folders import Folder
from sensorlake.sources.store import (
    ConcurrentModificationError,
    WriterProgress,
    StoredTable,
)
from sensorlake.sources.workspace import materialize_with_count, get_shared_folder
from tests.support import make_df, collect_sorted_tuples

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
FIRST_ROWS = [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")]


@pytest.fixture
def rows(spark):
    return lambda *rows: make_df(spark, "id BIGINT, day DATE, text STRING", rows)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path / "with space", "day")
    table.append(rows(*FIRST_ROWS))
    return table


def test_read_raises_until_table_is_created(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(rows().schema)
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)


def test_upsert_rewrites_only_affected_partitions(spark, table, rows):
    unaffected_folders = table.version().folders_of({TUESDAY, None})
    StoredTable(spark, table.path).upsert(
        rows((1, MONDAY, "new"), (4, MONDAY, "d")), ["id"]
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, MONDAY, "new"),
        *FIRST_ROWS[1:],
        (4, MONDAY, "d"),
    ]
    assert table.version().folders_of({TUESDAY, None}) == unaffected_folders
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        f"day={MONDAY}"
    ]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "text", when(col("id") == 3, raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == FIRST_ROWS


def test_append_with_writer_progress_is_idempotent(table, rows):
    attempts = [
        WriterProgress("stream", 0),
        WriterProgress("stream", 0),
        WriterProgress("other", 0),
        WriterProgress("stream", 1),
    ]
    assert [
        table.append(rows((9, MONDAY, "z")), progress) for progress in attempts
    ] == [True, False, True, True]
    assert (table.version().number, table.read().count()) == (4, 6)


def test_replace_preserves_concurrent_appends(table, rows):
    base_version = table.version()
    table.append(rows((4, MONDAY, "meanwhile")))
    table.replace(
        table.read(base_version).withColumn("text", upper("text")),
        based_on=base_version,
    )
    assert collect_sorted_tuples(table.read(), "text") == [
        ("A",),
        ("B",),
        ("C",),
        ("meanwhile",),
    ]
    with pytest.raises(ConcurrentModificationError):
        table.replace(table.read(base_version), based_on=base_version)


def test_compaction_leaves_one_folder_per_partition(table, rows):
    table.append(rows((4, MONDAY, "d")))
    table.merge_writes()
    assert (len(table.version().folders), len(table.obsolete_folders())) == (3, 2)
    assert collect_sorted_tuples(table.read()) == [*FIRST_ROWS, (4, MONDAY, "d")]


def test_auto_compaction_bounds_folder_count_in_table_and_on_disk(spark, table, rows):
    with temporary_settings(spark, {store.PURGE_SETTING: "0"}):
        for batch_id in range(50):
            table.append(
                rows((10 + batch_id, MONDAY, "z")), WriterProgress("stream", batch_id)
            )
    assert len(table.version().folders_of({MONDAY})) < store.MERGE_FAN_IN
    assert (
        len([*Path(table.path).glob("data/*"), *Path(table.path).glob("retired/*")])
        <= store.MERGE_FAN_IN
    )
    assert collect_sorted_tuples(table.read(), "id") == [
        (row_id,) for row_id in (1, 2, 3, *range(10, 60))
    ]


def test_auto_compaction_skips_large_folders(spark, table, rows, monkeypatch):
    monkeypatch.setattr(store, "SIZE_CLASSES", (20_000,))
    table.replace(rows(*((row_id, MONDAY, str(row_id)) for row_id in range(9000))))
    (large_folder,) = table.version().folders
    for _ in range(store.MERGE_FAN_IN):
        table.append(rows((0, MONDAY, "z")))
    assert (
        table.version().folders[0] == large_folder and len(table.version().folders) == 2
    )


def test_upsert_of_new_keys_rewrites_nothing(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    for row_id in (1, 2, 3):
        table.upsert(rows((row_id, MONDAY, "old")), ["id"])
    assert not table.obsolete_folders()
    table.upsert(rows(), ["id"], replacing=rows((2, None, None)))
    assert (
        collect_sorted_tuples(table.read(), "id"),
        len(table.obsolete_folders()),
    ) == ([(1,), (3,)], 1)


def test_purge_deletes_only_own_obsolete_folders_after_grace_period(spark, table, rows):
    uncommitted_folder = Path(table.path) / "data" / "write=0wbusy" / f"day={MONDAY}"
    uncommitted_folder.mkdir(parents=True)
    other_writer = StoredTable(spark, table.path)
    other_writer.replace(rows((4, MONDAY, "d")), {MONDAY})
    assert (
        table.obsolete_folders(grace_seconds=3600),
        len(table.obsolete_folders()),
    ) == ([], 1)
    assert [
        other_writer.purge(),
        table.purge(grace_seconds=3600),
        table.purge(),
        table.purge(),
    ] == [0, 0, 1, 0]
    assert uncommitted_folder.exists() and collect_sorted_tuples(
        table.read(), "id"
    ) == [(2,), (3,), (4,)]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    assert [folder.publish_text("note", text) for text in ("première", "second")] == [
        True,
        False,
    ]
    assert (folder.names_in("."), folder.read_text("note")) == (["note"], "première")


def test_intermediate_results_are_written_to_shared_folder(spark):
    materialized_df, count = materialize_with_count(spark.range(5))
    assert count == materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
