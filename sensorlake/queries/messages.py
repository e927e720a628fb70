"""Queries that validate, decode and publish messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, split

from sensorlake.plans import messages
from sensorlake.plans.lateness import count_late_messages
from sensorlake.queries.defaults import AS_OF
from sensorlake.rules import MEASURE_COLUMNS
from sensorlake.sources.catalog import Catalog
from sensorlake.sources.store import StoredTable
from sensorlake.sources.topics import FolderTopic
from sensorlake.sources.workspace import new_run_folder


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the topic's messages into typed, unvalidated readings in batch mode.

    Returns one row per message. Values of the wrong JSON type become null, as do all fields of a malformed payload.
    """
    catalog = Catalog(spark, folder)
    return messages.decode_readings(
        catalog.table("sensor_messages"), catalog.rules()
    ).drop("payload")


def enforce_message_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Split the topic into accepted and quarantined messages, and return each message's validation result.

    ``verdict`` is the first failed check (``not_object``, ``missing_time``, ``unknown_key``, ``wrong_type``), or
    ``accepted`` if all pass. Only the schema is validated, not the values.
    """
    catalog = Catalog(spark, folder)
    output_path = new_run_folder(spark, "checked_messages")
    validated_df = messages.enforce_contract(
        catalog.table("sensor_messages"), catalog.rules(), output_path
    )
    return validated_df.select("message_id", "station_id", "verdict")


def republish_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw archive to a topic and return the topic's contents.

    This lets the streaming service reprocess historical data. Each reading with an event time produces one message,
    which decodes to exactly the original values.
    """
    catalog = Catalog(spark, folder)
    topic = FolderTopic(new_run_folder(spark, "republished_topic"))
    messages.republish(catalog.table("raw_readings"), catalog.rules(), topic)
    return topic.read(spark).select(
        col("message_id").alias("reading_id"),
        "station_id",
        split("payload", '"', 5)[3].alias("event_time_text"),
        (size(split("payload", ",")) - 1).alias("measure_keys"),
        "payload",
    )


def publish_csv_readings(
    spark: SparkSession, folder: str, start: datetime = AS_OF
) -> DataFrame:
    """Publish the lines of the fused CSV files as messages, and return each line with its publish status.

    Lines get new event times at 15-second intervals from ``start``, so recorded data can simulate live sensors. Lines
    that violate the message contract are written to the skipped table instead of being published.
    """
    catalog = Catalog(spark, folder)
    run_folder = new_run_folder(spark, "published_csv")
    topic = FolderTopic(f"{run_folder}/topic")
    skipped_table = StoredTable(spark, f"{run_folder}/skipped")
    lines_df = messages.publish_csv(
        catalog.files("csv_files"), catalog.rules(), start, topic, skipped_table
    )
    return lines_df.select(
        "file_id",
        "line_no",
        "station_id",
        "status",
        "event_time_text",
        "payload",
        *MEASURE_COLUMNS,
    )


def late_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late messages that would be dropped per station under different watermark delays.

    Returns one row per station and delay (0, 1, 5, 15 and 60 minutes). A longer delay drops fewer messages but adds
    latency to every AQI result.
    """
    return count_late_messages(Catalog(spark, folder).table("sensor_messages"))
