"""Message topics with the schema ``(message_id, station_id, arrived_at, payload)``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    shiftleft,
    struct,
)

from sensorlake.sources.catalog import SCHEMAS
from sensorlake.sources.folders import Folder

# A message id packs the Kafka offset into the low bits and the partition into the high bits.
_OFFSET_BITS = 48


class Topic(Protocol):
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish rows of ``(message_id, station_id, payload)``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files; ``options`` are passed to the file stream source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        # The service may be started before anything is published.
        Folder(spark, self.path).create()
        return (
            spark.readStream.schema(SCHEMAS["sensor_messages"])
            .options(**self.options)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SCHEMAS["sensor_messages"]).parquet(self.path)

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages with ``arrived_at`` set to the current time, or to ``sent_at`` for a paced replay."""
        arrived_at = (
            col("sent_at") if "sent_at" in messages_df.columns else current_timestamp()
        )
        timestamped_df = messages_df.select(
            "message_id", "station_id", arrived_at.alias("arrived_at"), "payload"
        )
        timestamped_df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with UTF-8 payloads. Requires the ``spark-sql-kafka`` package.

    The station id is sent in a header and records have no key, so a high-volume station does not cause
    partition skew. Messages without the header are assigned to ``default_station``.
    """

    servers: str
    name: str
    default_station: int = 0
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Decode on all cores, even if the topic has few partitions.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        return self.to_messages(
            spark.readStream.format("kafka").options(**self._with(options)).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        self.to_records(messages_df).write.format("kafka").options(
            **self._with({"topic": self.name})
        ).save()

    def to_messages(self, records_df: DataFrame) -> DataFrame:
        station_header = get(
            F.filter("headers", lambda header: header["key"] == "station_id"), 0
        )
        station_id = station_header["value"].cast("string").try_cast("bigint")
        return records_df.select(
            (
                shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
            ).alias("message_id"),
            coalesce(station_id, lit(self.default_station)).alias("station_id"),
            col("timestamp").alias("arrived_at"),
            col("value").cast("string").alias("payload"),
        )

    @staticmethod
    def to_records(messages_df: DataFrame) -> DataFrame:
        station_id = col("station_id").cast("string").cast("binary")
        station_header = struct(
            lit("station_id").alias("key"), station_id.alias("value")
        )
        return messages_df.select(
            col("payload").cast("binary").alias("value"),
            array(station_header).alias("headers"),
        )

    def _with(self, options: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}
