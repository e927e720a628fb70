"""Nightly maintenance jobs are idempotent and recover from interruptions."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from sensorlake.plans import archive, dashboards, quality, snapshot, stores
from sensorlake.plans.devices import DeviceStore
from sensorlake.plans.upkeep import run_nightly_maintenance
from sensorlake.rules import MEASURE_COLUMNS, STANDARD_RULES
from sensorlake.sources.folders import Folder
from sensorlake.sources.store import StoredTable
from tests.support import NAN, at, make_df, physical_plan, collect_sorted_tuples


def readings(spark, *rows):
    """Build a readings DataFrame for one station from ``(event_time, stored_at, PM2.5)`` tuples."""
    columns = ("event_time", "stored_at", "pm2_5_ug_m3")
    rows = [
        {"reading_id": reading_id, "station_id": 1, **dict(zip(columns, row))}
        for reading_id, row in enumerate(rows)
    ]
    return archive.with_event_date(make_df(spark, "raw_readings", rows))


@pytest.fixture
def stored(spark, tmp_path):
    return archive.raw_archive(spark, tmp_path / "archive")


@pytest.fixture
def windows(spark, tmp_path):
    return stores.window_store(spark, tmp_path / "windows")


def test_retention_keeps_rows_at_cutoff_and_recovers_from_failure(
    spark, stored, monkeypatch
):
    retained = [None, at(hours=2), at(days=1), at(days=400)]
    expired = [at(hours=2, seconds=-0.000001), at(days=-9000)]
    stored.append(readings(spark, *((time, at(), 1.0) for time in retained + expired)))
    as_of = at(days=30, hours=2)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "publish_text", None)
        archive.apply_retention(stored, as_of)
    assert stored.read().count() == 6
    assert [archive.apply_retention(stored, as_of) for _ in range(2)] == [2, 0]
    assert collect_sorted_tuples(stored.read(), "reading_id", "event_time") == list(
        enumerate(retained)
    )


def test_compaction_accumulates_copy_counts_across_runs(spark, stored):
    rows = [(at(), at(), value) for value in (NAN, NAN, None, 0.0, -0.0)] + [
        (None, at(), 1.0)
    ] * 2
    stored.append(readings(spark, *rows))
    archive.compact_archive(stored)
    stored.append(
        readings(spark, rows[0]).withColumn("reading_id", lit(99).cast("bigint"))
    )
    archive.compact_archive(stored, since=at())
    assert collect_sorted_tuples(stored.read(), "reading_id", "copy_count") == [
        (0, 3),
        (2, 1),
        (3, 2),
        (5, 1),
        (6, 1),
    ]


def test_write_conflict_on_one_partition_does_not_block_compacting_others(
    spark, stored, monkeypatch
):
    def deduplicate_with_concurrent_write(df):
        stored.replace(stored.read(dates={today}), {today})
        return original_deduplicate(df)

    today = at(days=1).date()
    original_deduplicate = archive.without_copies
    stored.append(readings(spark, *[(at(), at(), 1.0), (at(days=1), at(), 1.0)] * 2))
    with monkeypatch.context() as patch:
        patch.setattr(archive, "without_copies", deduplicate_with_concurrent_write)
        assert archive.compact_archive(stored) == 1
    assert [archive.compact_archive(stored) for _ in range(2)] == [1, 0]


def test_second_backfill_overwrites_only_matching_windows(spark, windows):
    stores.backfill_windows(
        windows,
        readings(spark, (at(), at(), 1.0), (at(300), at(), 1.0)),
        STANDARD_RULES,
    )
    stores.backfill_windows(
        windows, readings(spark, (at(299), at(), 2.0)), STANDARD_RULES
    )
    assert collect_sorted_tuples(
        windows.read(dates={at().date()}), "window_start", "pm2_5_mean"
    ) == [(at(), 2), (at(300), 1)]


def test_range_filter_excludes_partial_windows(spark):
    df = readings(
        spark, *((at(minutes=minute), at(), 1.0) for minute in (4, 5, 14, 15))
    )
    for since, until in (
        (at(minutes=1), at(minutes=19)),
        (at(minutes=5), at(minutes=15)),
    ):
        assert collect_sorted_tuples(
            stores.filter_to_full_windows(df, since, until), "reading_id"
        ) == [(1,), (2,)]


def test_upsert_of_late_readings_is_idempotent(spark, windows):
    on_time = [
        (at(minutes=minute), at(), 6.0) for minute in (0, 5, 10) for _ in range(15)
    ]
    late = [
        (at(minutes=minute), at(days=2), 6.0 + 96 * (minute == 0))
        for minute in (0, 10, 15)
    ]
    stores.backfill_windows(windows, readings(spark, *on_time), STANDARD_RULES)
    retained_df = readings(spark, *on_time[:30], *late)
    for _ in range(2):
        stores.upsert_windows(windows, retained_df, at(days=1), STANDARD_RULES)
        columns = (
            "window_start",
            "merge_action",
            "reading_count",
            "previous_aqi_max",
            "aqi_max",
        )
        assert collect_sorted_tuples(windows.read(), *columns) == [
            (at(minutes=0), "updated", 16, 25, 50),
            (at(minutes=5), "kept", 15, 25, 25),
            (at(minutes=10), "kept", 15, 25, 25),
            (at(minutes=15), "inserted", 1, None, None),
        ]


def test_history_merge_is_idempotent(spark, windows):
    first_batch = [(at(), at(days=1), 10.0)]
    second_batch = [
        *first_batch,
        *[(at(60), at(days=2), 40.0)] * 2,
        (at(days=1), at(days=2), NAN),
    ]
    batches = (
        readings(spark, *rows)
        for rows in (first_batch, first_batch, second_batch, second_batch)
    )
    assert [
        stores.merge_into_history(windows, df, STANDARD_RULES) for df in batches
    ] == [True, False, True, False]
    assert collect_sorted_tuples(
        windows.read(), "window_start", "merge_action", "pm2_5_mean", "pm2_5_count"
    ) == [
        (at(), "updated", 30, 3),
        (at(days=1), "inserted", None, 0),
    ]


def test_history_merge_identifies_readings_regardless_of_stored_at(spark, windows):
    original = (at(), at(days=5), 10.0)
    rearchived = (at(), at(days=9), 10.0)
    backdated = (at(1), at(days=1), 40.0)
    for rows in ([original], [rearchived], [original, backdated]):
        stores.merge_into_history(windows, readings(spark, *rows), STANDARD_RULES)
    assert collect_sorted_tuples(windows.read(), "pm2_5_mean", "pm2_5_count") == [
        (25, 2)
    ]


def test_each_duplicate_counts_once_whether_compacted_before_or_after_merge(
    spark, stored, windows
):
    for reading_ids in ([5, 6], [1], [9]):
        for reading_id in reading_ids:
            duplicate_df = readings(spark, (at(), at(), 10.0))
            stored.append(
                duplicate_df.withColumn("reading_id", lit(reading_id).cast("bigint"))
            )
        if reading_ids != [9]:
            archive.compact_archive(stored)
        stores.merge_into_history(windows, stored.read(), STANDARD_RULES)
    archive.compact_archive(stored)
    assert not stores.merge_into_history(windows, stored.read(), STANDARD_RULES)
    assert collect_sorted_tuples(windows.read(), "pm2_5_count") == [(4,)]


def test_late_reading_updates_compacted_window_but_not_expired_window(
    spark, stored, windows
):
    with_duplicates = [
        (at(days=40, seconds=second % 15), at(), 6.0) for second in range(17)
    ]
    stored.append(readings(spark, (at(), at(), 6.0), *with_duplicates))
    stores.backfill_windows(windows, stored.read(), STANDARD_RULES)
    assert (
        archive.compact_archive(stored),
        archive.apply_retention(stored, at(days=41)),
    ) == (2, 1)
    stored.append(
        readings(
            spark, *((time, at(days=42), 402.0) for time in (at(1), at(2), at(days=40)))
        )
    )
    cutoff = archive.get_retention_cutoff(stored)
    stores.upsert_windows(
        windows, stored.read(), at(days=42), STANDARD_RULES, complete_from=cutoff
    )
    actual = collect_sorted_tuples(
        windows.read(), "merge_action", "reading_count", "pm2_5_mean"
    )
    assert actual == [("kept", 1, 6), ("updated", 18, 28)]


@pytest.mark.parametrize("writes_before_the_stop", [1, 2, 3, 4])
def test_nightly_run_recovers_after_any_commit_and_frees_space(
    spark, stored, windows, monkeypatch, writes_before_the_stop
):
    rows = [(at(), at(), 1.0), *[(at(days=40), at(days=40), 3.0)] * 2]
    rows += [(None, at(), 5.0), (at(days=40), at(days=50), 9.0)]
    incoming = readings(spark, *rows).drop("event_date")
    original_commit = StoredTable._commit
    allowed_commits = iter(range(writes_before_the_stop))

    def run_maintenance():
        return run_nightly_maintenance(
            stored,
            windows,
            STANDARD_RULES,
            at(days=41),
            incoming=incoming,
            free_space=True,
        )

    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            StoredTable,
            "_commit",
            lambda *args, **kwargs: (
                next(allowed_commits),
                original_commit(*args, **kwargs),
            )[1],
        )
        run_maintenance()
    assert run_maintenance().expired == 1
    assert run_maintenance() == (0, 0, 0)
    assert collect_sorted_tuples(windows.read(), "pm2_5_mean", "pm2_5_count") == [
        (1, 1),
        (3, 2),
    ]
    on_disk = spark.read.option("recursiveFileLookup", True).parquet(
        f"{stored.path}/data"
    )
    assert collect_sorted_tuples(on_disk, "reading_id", "copy_count") == [
        (1, 2),
        (3, 1),
    ]


def test_nightly_run_writes_new_readings_twice_with_one_shuffle_each(
    spark, stored, windows, monkeypatch
):
    def write_and_count_shuffles(writer, path, **options):
        original_write(writer, path, **options)
        if (
            "pm2_5_ug_m3" in writer._df.columns
            and not spark.read.parquet(path).isEmpty()
        ):
            shuffle_counts.append(physical_plan(writer._df, "simple").count("Exchange"))

    original_write = DataFrameWriter.parquet
    shuffle_counts = []
    incoming = readings(
        spark, *[(at(), at(), 1.0), (at(days=2), at(days=2), 3.0)] * 2
    ).drop("event_date")
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_shuffles)
    for day in (1, 3):
        assert (
            run_nightly_maintenance(
                stored, windows, STANDARD_RULES, at(days=day), incoming=incoming
            ).copies
            == 1
        )
    assert shuffle_counts == [1, 1, 1, 1]
    assert collect_sorted_tuples(windows.read(), "pm2_5_mean", "pm2_5_count") == [
        (1, 2),
        (3, 2),
    ]


def test_nightly_run_ingests_readings_with_out_of_order_stored_at(
    spark, stored, windows
):
    incoming = readings(
        spark,
        *(
            (at(i), at(stored_offset), 1.0)
            for i, stored_offset in enumerate([0, 1, 2, 3, 3, 4])
        ),
    )
    for batch_df in (incoming.filter("reading_id IN (1, 3)"), incoming):
        run_nightly_maintenance(
            stored, windows, STANDARD_RULES, at(days=1), incoming=batch_df
        )
    assert collect_sorted_tuples(stored.read(), "reading_id", "copy_count") == [
        (reading_id, 1) for reading_id in range(6)
    ]
    assert collect_sorted_tuples(windows.read(), "pm2_5_count") == [(6,)]


def test_compacts_skewed_and_regular_partitions_together(spark, stored, monkeypatch):
    monkeypatch.setattr(archive, "FLOOD_ROWS", 100)
    stored.append(
        readings(
            spark,
            *[(at(), at(), 1.0)] * 2,
            *[(at(days=1), at(), 1.0)] * 150,
            (None, at(), 1.0),
        )
    )
    assert archive.compact_archive(stored) == 150
    assert collect_sorted_tuples(stored.read(), "reading_id", "copy_count") == [
        (0, 2),
        (2, 150),
        (152, 1),
    ]


def test_incremental_snapshot_skips_old_partitions(spark, stored, windows, tmp_path):
    def add_readings(station, time, value):
        df = readings(spark, *[(time, time, value)] * 15).withColumn(
            "station_id", lit(station).cast("bigint")
        )
        stored.append(df)
        stores.backfill_windows(windows, df, STANDARD_RULES)

    def take_aqi_snapshot(as_of):
        snapshots.take(stored, windows, STANDARD_RULES, as_of)
        return collect_sorted_tuples(
            snapshots.current.read().filter("metric = 'aqi_max'"),
            "station_id",
            "metric_value",
        )

    snapshots = snapshot.LakeSnapshots(spark, tmp_path)
    add_readings(1, at(), 6.0)
    add_readings(2, at(days=9), 12.0)
    assert take_aqi_snapshot(at(days=9, minutes=9)) == [(1, 25), (2, 0)]
    for old_file in tmp_path.glob(f"*/data/*/*={at().date()}/*.parquet"):
        old_file.write_text("spoilt for the test")
    add_readings(3, at(days=5), 35.5)
    assert take_aqi_snapshot(at(days=9, minutes=10)) == [(1, 25), (2, 50), (3, 101)]
    add_readings(3, at(days=5), 0.0)
    assert take_aqi_snapshot(at(days=9, minutes=10)) == [(1, 25), (2, 50), (3, 0)]
    assert snapshots.samples.read().count() == 28 * 5


def test_snapshot_populates_air_dashboard(spark):
    df = readings(spark, *[(at(), at(), 35.5)] * 15)
    snapshot_df = snapshot.metric_snapshot(df, STANDARD_RULES, at(600))
    tiles = collect_sorted_tuples(
        dashboards.air_status(
            snapshot.to_samples(snapshot_df, at(600)), dashboards.View(at(), at(600))
        )
    )
    assert (
        "aqi_max{station_id=1}",
        at(600),
        101,
        "Unhealthy for Sensitive Groups",
        "orange",
    ) in tiles
    assert len(tiles) == len(dashboards.AIR_TILES)


def test_first_measure_only_reports_first_invalid_measure(spark):
    valid_row = {"reading_id": 1} | {
        column: STANDARD_RULES.measure(column).max_valid for column in MEASURE_COLUMNS
    }
    df = make_df(
        spark,
        "raw_readings",
        [valid_row | {"bme_pressure": NAN}, valid_row | {"o3_ppb": -1.0}],
    )
    rejected_df = quality.rejected_values(
        df, STANDARD_RULES, ["reading_id"], first_measure_only=True
    )
    assert collect_sorted_tuples(rejected_df) == [(1, "o3_ppb", -1.0, "OUT_OF_RANGE")]


def test_device_store_returns_only_populated_columns_per_device(spark, tmp_path):
    column_by_device = {"../a=b%2F": "humidity", "": "o3_ppb", "É ": "lat", "é ": "lon"}
    rows = [
        {"row_id": 1, "device_id": device, "co_ppm": NAN, column: 5.0}
        for device, column in column_by_device.items()
    ]
    store = DeviceStore(spark, tmp_path)
    store.write(make_df(spark, "device_readings", rows))
    for device, column in column_by_device.items():
        assert store.read(device).toArrow().to_pylist() == [{column: 5.0}]
