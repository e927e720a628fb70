"""Versioned Parquet tables with atomic commits.

A plain Parquet overwrite that fails midway has already deleted the old files. Here, every write goes to a new
folder and is committed by a small numbered manifest that lists the table's folders::

    data/write=<id>/event_date=2025-03-01/part-....parquet
    versions/0000000007.json

Readers see either the old version or the new one, never a mixture. Obsolete folders stay on disk until they are
deleted by ``purge`` or by an external cleanup based on ``obsolete_folders``. Concurrent writes are safe on file
systems where a rename never overwrites, such as HDFS; elsewhere a table should have one writer at a time.
"""

from __future__ import annotations

import json
import time
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from sensorlake.sources.folders import Folder
from sensorlake.sources.workspace import materialize

Dates = Collection[date | None]

# Compact once this many folders share a date and size class. Folders above the largest class are not compacted.
MERGE_FAN_IN = 8
SIZE_CLASSES = (1 << 22, 1 << 25, 1 << 28)
# Session config that enables an automatic ``purge`` on write. The value is the grace period in seconds.
PURGE_SETTING = "spark.sensorlake.purgeAfterSeconds"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentModificationError(RuntimeError):
    """A concurrent writer changed the data this operation read. Nothing was committed; retry the operation."""


class WriterProgress(NamedTuple):
    """A named writer's position, committed together with the data to make retries idempotent."""

    writer: str
    position: int


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 means that the table does not exist yet."""

    number: int = 0
    schema: dict | None = None
    date_column: str | None = None
    folders: list[str] = field(default_factory=list)
    progress: Mapping[str, int] = field(default_factory=dict)
    sizes: Mapping[str, int] = field(default_factory=dict)

    def covers(self, progress: WriterProgress | None) -> bool:
        if progress is None or progress.writer not in self.progress:
            return False
        return self.progress[progress.writer] >= progress.position

    def dates(self) -> set[date | None]:
        return {_parse_partition_date(folder) for folder in self.folders}

    def dates_changed_since(self, earlier: TableVersion) -> set[date | None]:
        return {
            _parse_partition_date(folder)
            for folder in set(self.folders) - set(earlier.folders)
        }

    def piled_up(self) -> list[str]:
        """Return compaction candidates: small folders, at least ``MERGE_FAN_IN`` per partition and size class."""
        groups = {
            folder: (folder.partition("/")[2], bisect(SIZE_CLASSES, size))
            for folder, size in self.sizes.items()
        }
        folder_counts = Counter(
            group for group in groups.values() if group[1] < len(SIZE_CLASSES)
        )
        return [
            folder
            for folder, group in groups.items()
            if folder_counts[group] >= MERGE_FAN_IN
        ]

    def folders_of(self, dates: Dates | None) -> list[str]:
        """Return the folders for the given dates, or all folders if ``dates`` is None."""
        if dates is None:
            return self.folders
        return (
            [
                folder
                for folder in self.folders
                if _parse_partition_date(folder) in dates
            ]
            if dates
            else []
        )


class StoredTable:
    """A versioned table. New tables are partitioned by ``date_column``, if given; existing ones keep their layout."""

    def __init__(
        self, spark: SparkSession, path: str, date_column: str | None = None
    ) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self._purged_at = time.time()
        self.path = self._root.path
        existing = self.version()
        self.date_column = existing.date_column if existing.number else date_column

    def version(self, number: int | None = None) -> TableVersion:
        """Load a version, by default the latest.

        Version numbers are contiguous, so a binary search finds the latest without a directory listing.
        """
        current, step = (0, 1) if number is None else (number, 0)
        while step:
            if self._root.exists(_version_file(current + step)):
                current, step = current + step, step * 2
            else:
                step //= 2
        return (
            TableVersion(**json.loads(self._root.read_text(_version_file(current))))
            if current
            else TableVersion()
        )

    def read(
        self, version: TableVersion | None = None, dates: Dates | None = None
    ) -> DataFrame:
        """Read a version, by default the latest. If ``dates`` is given, only those partitions are listed."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._scan(version, version.folders_of(dates)).drop("write")

    def read_between(self, first: date, last: date = date.max) -> DataFrame:
        """Read the partitions from ``first`` to ``last``, inclusive."""
        version = self.version()
        return self.read(
            version, {day for day in version.dates() if day and first <= day <= last}
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before the first write."""
        if self.version().number == 0:
            self._publish(
                TableVersion(), schema, added=[], removed=set(), progress=None
            )

    def append(
        self,
        rows: DataFrame,
        progress: WriterProgress | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Append rows. Return False without evaluating them if ``progress`` is already committed.

        Small writes are compacted as they accumulate, applying ``compact_fn`` if given. This limits both the number
        of small folders per partition and the number of times a row is rewritten.
        """
        committed = self._commit(rows, self.version(), removed=[], progress=progress)
        self._merge_piles(compact_fn)
        return committed

    def replace(
        self,
        rows: DataFrame,
        dates: Dates | None = None,
        based_on: TableVersion | None = None,
        progress: WriterProgress | None = None,
        arranged: bool = False,
    ) -> bool:
        """Overwrite the given date partitions, or the whole table.

        If ``rows`` is derived from this table, ``based_on`` must be the version that was read. Later appends are
        preserved, so maintenance can run concurrently with a stream. Set ``arranged`` to skip the shuffle when each
        Spark partition already holds only a few dates.
        """
        base = based_on or self.version()
        return self._commit(rows, base, base.folders_of(dates), progress, arranged)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Upsert rows by ``keys``. If ``replacing`` is given, its keys determine which existing rows are deleted.

        Only folders that contain matching keys are rewritten; rows with new keys are simply appended.
        """
        base, affected_folders = self.version(), []
        if base.folders:
            dates = None
            if replacing is None:
                rows = replacing = materialize(rows)
                dates = self.dates_in(rows) if self.date_column else None
            keys_df = replacing.select(*keys).distinct()
            existing_df = self._scan(base, base.folders_of(dates))
            affected_folders = self._folders_holding(
                existing_df.join(keys_df, [*keys], "left_semi")
            )
        if affected_folders:
            unmatched_df = (
                self._scan(base, affected_folders)
                .drop("write")
                .join(keys_df, [*keys], "left_anti")
            )
            rows = rows.unionByName(unmatched_df, allowMissingColumns=True)
        self._commit(rows, base, affected_folders, progress=None)
        self._merge_piles(None)

    def merge_writes(self) -> None:
        """Compact each date partition, or the whole unpartitioned table, if it spans multiple writes."""
        base, dates = self.version(), None
        if self.date_column:
            dates = {
                day
                for day, count in Counter(
                    map(_parse_partition_date, base.folders)
                ).items()
                if count > 1
            }
        if len(base.folders_of(dates)) > 1:
            self.replace(self.read(base, dates), dates, base)

    def dates_in(self, rows: DataFrame) -> set[date | None]:
        """Collect the distinct partition dates in ``rows``: at most one value per calendar day."""
        return {row[0] for row in rows.select(self.date_column).distinct().collect()}

    def obsolete_folders(self, grace_seconds: float = 0) -> list[str]:
        """List folders on disk that have been obsolete for at least ``grace_seconds``. Excludes in-progress writes."""
        obsolete = {
            f"data/{folder}"
            for folders in self._retirements(grace_seconds).values()
            for folder in folders
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(obsolete)
            if self._root.exists(folder)
        ]

    def purge(self, grace_seconds: float = 0) -> int:
        """Delete the ``obsolete_folders`` written by this instance and return how many were deleted."""
        self._purged_at, deleted_count = time.time(), 0
        for tombstone_name, folders in self._retirements(grace_seconds).items():
            deleted_count += sum(
                self._root.remove_own(f"data/{folder}") for folder in folders
            )
            for write_folder in {folder.partition("/")[0] for folder in folders}:
                if not self._folders_in(write_folder):
                    self._root.remove_own(f"data/{write_folder}")
            if not any(self._root.exists(f"data/{folder}") for folder in folders):
                self._root.remove_own(tombstone_name)
        return deleted_count

    def _retirements(self, grace_seconds: float) -> dict[str, list[str]]:
        """Map each tombstone file that is at least ``grace_seconds`` old to the folders it marks as obsolete."""
        names = (
            f"retired/{name}"
            for name in self._root.names_in("retired")
            if "." not in name
        )
        tombstones = {name: json.loads(self._root.read_text(name)) for name in names}
        return {
            name: tombstone["folders"]
            for name, tombstone in tombstones.items()
            if tombstone["at"] <= time.time() - grace_seconds
        }

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, including the ``write`` partition column."""
        schema = StructType.fromJson(version.schema).add("write", "string")
        if not folders:
            return (
                self.spark.range(0)
                .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(*schema.names)

    def _folders_holding(self, scanned_df: DataFrame) -> list[str]:
        parts = [concat(lit("write="), "write")]
        if self.date_column:
            partition_value = coalesce(
                col(self.date_column).cast("string"), lit(_NULL_PARTITION)
            )
            parts.append(concat(lit(f"{self.date_column}="), partition_value))
        return [
            folder
            for (folder,) in scanned_df.select(concat_ws("/", *parts))
            .distinct()
            .collect()
        ]

    def _merge_piles(self, compact_fn: Callable[[DataFrame], DataFrame] | None) -> None:
        base = self.version()
        if folders := base.piled_up():
            rows = self._scan(base, folders).drop("write")
            # If concurrent maintenance has already rewritten these folders, there is nothing left to compact.
            with suppress(ConcurrentModificationError):
                self._commit(
                    (compact_fn(rows) if compact_fn else rows).hint("rebalance"),
                    base,
                    folders,
                    progress=None,
                )

    def _commit(
        self,
        rows: DataFrame,
        base: TableVersion,
        removed: list[str],
        progress: WriterProgress | None,
        arranged: bool = False,
    ) -> bool:
        if base.covers(progress):
            return False
        if self.date_column and not arranged:
            # Rebalance so that small date partitions get one file and skewed ones are split across tasks.
            rows = rows.hint("rebalance", self.date_column)
        write_folder = self._root.new_name("data/write=w")
        rows.write.parquet(f"{self.path}/{write_folder}", partitionBy=self.date_column)
        self._publish(
            base,
            rows.schema,
            self._folders_in(write_folder.removeprefix("data/")),
            set(removed),
            progress,
        )
        if removed:
            tombstone = {"at": time.time(), "folders": removed}
            self._root.publish_text(
                self._root.new_name("retired/"), json.dumps(tombstone)
            )
        if time.time() - self._purged_at >= (
            grace_seconds := float(self.spark.conf.get(PURGE_SETTING, "inf"))
        ):
            self.purge(grace_seconds)
        return True

    def _folders_in(self, write_folder: str) -> list[str]:
        if not self.date_column:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in self._root.names_in(f"data/{write_folder}")
            if name.startswith(self.date_column)
        ]

    def _publish(
        self,
        base: TableVersion,
        schema: StructType,
        added: list[str],
        removed: set[str],
        progress: WriterProgress | None,
    ) -> None:
        sizes = {folder: self._root.size_of(f"data/{folder}") for folder in added}
        while True:
            latest = self.version()
            progress_changed = progress and latest.progress.get(
                progress.writer
            ) != base.progress.get(progress.writer)
            if progress_changed or not removed <= set(latest.folders):
                raise ConcurrentModificationError(
                    f"{self.path} changed after version {base.number}"
                )
            retained_folders = [
                folder for folder in latest.folders if folder not in removed
            ]
            next_version = TableVersion(
                number=latest.number + 1,
                schema=(
                    _merge_schemas(latest.schema, schema)
                    if retained_folders
                    else schema.jsonValue()
                ),
                date_column=self.date_column,
                folders=retained_folders + added,
                progress={**latest.progress, **dict([progress] if progress else [])},
                sizes={
                    folder: size
                    for folder, size in latest.sizes.items()
                    if folder not in removed
                }
                | sizes,
            )
            if self._root.publish_text(
                _version_file(next_version.number), json.dumps(asdict(next_version))
            ):
                return


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _merge_schemas(existing_json: dict, incoming_schema: StructType) -> dict:
    """Append any new columns to the existing schema. Columns missing from a file are read as null."""
    existing_schema = StructType.fromJson(existing_json)
    return StructType(
        [
            *existing_schema,
            *(f for f in incoming_schema if f.name not in existing_schema.names),
        ]
    ).jsonValue()
