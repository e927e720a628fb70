"""Connectors for stores accessed through Spark's data source API."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.types import StructType

from sensorlake.sources.folders import Folder
from sensorlake.sources.store import WriterProgress, StoredTable

# Preserve microseconds; text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Connector:
    """A data source format and its options, e.g. ``Connector("mongodb", {"database": ..., "collection": ...})``.

    Whether micro-batch retries are idempotent depends on the data source; Spark's file sinks guarantee it.
    """

    format: str
    options: Mapping[str, str]

    @classmethod
    def parquet(cls, folder: str) -> Connector:
        return cls("parquet", {"path": folder})

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        return spark.read.load(format=self.format, schema=schema, **self.options)


@dataclass(frozen=True)
class DocumentCollection:
    """A named collection in a document store that supports appends and reads like a ``StoredTable``.

    For databases, ``_id`` is derived from ``keys``, so a retried batch upserts the same documents. If the connector has
    a ``path`` option, the collection is stored as files instead, with one atomically committed folder per batch.
    """

    spark: SparkSession
    store: Connector
    name: str
    schema: StructType
    keys: Sequence[str]
    date_column: str

    def create(self, _: StructType) -> None:
        if self._has_files():
            self._folder().create()

    def append(self, df: DataFrame, progress: WriterProgress) -> bool:
        document_id = to_json(struct(*self.keys), _TIMESTAMP_OPTIONS)
        writer = df.withColumn("_id", document_id).write.format(self.store.format)
        if not self._has_files():
            writer.mode("append").options(
                **self.store.options, collection=self.name
            ).save()
            return True
        folder = self._folder()
        batch_name = f"batch={progress.writer}-{progress.position}"
        if folder.exists(batch_name):
            return False
        staging_name = folder.new_name("_draft")
        writer.options(**self._file_options(f"{folder.path}/{staging_name}")).save()
        folder.rename(staging_name, batch_name)
        return True

    def read(self) -> DataFrame:
        database_options = {**self.store.options, "collection": self.name}
        options = (
            self._file_options(self._folder().path)
            if self._has_files()
            else database_options
        )
        return (
            Connector(self.store.format, options)
            .read(self.spark, self.schema)
            .select(*self.schema.names)
        )

    def read_between(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read documents in an inclusive date range, pushing the filter down to the store."""
        return self.read().filter(
            col(self.date_column).between(start_date.isoformat(), end_date.isoformat())
        )

    def _has_files(self) -> bool:
        return "path" in self.store.options

    def _folder(self) -> Folder:
        return Folder(self.spark, f"{self.store.options['path']}/{self.name}")

    def _file_options(self, path: str) -> dict[str, str]:
        return {**_TIMESTAMP_OPTIONS, **self.store.options, "path": path}


Store = StoredTable | DocumentCollection
