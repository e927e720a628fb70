"""Catalog of the input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorlake.rules import MEASURE_COLUMNS, STANDARD_RULES, Band, Measure, Rules
from sensorlake.sources.files import read_csv_folder, read_export_folder
from sensorlake.sources.folders import Folder
from sensorlake.sources.store import StoredTable

MAX_RULE_ROWS = 1000
LAKE_TABLES = {
    "raw_readings": "raw_archive",
    "hourly_history": "hourly_means",
    "metric_samples": "metric_store",
}

_FOLDER_READERS = {"export_files": read_export_folder, "csv_files": read_csv_folder}
_MEASURES_DDL = ", ".join(f"{column} DOUBLE" for column in MEASURE_COLUMNS)

SCHEMAS = {
    "raw_readings": f"reading_id BIGINT, station_id BIGINT, stored_at TIMESTAMP, event_time TIMESTAMP, {_MEASURES_DDL}",
    "sensor_messages": "message_id BIGINT, station_id BIGINT, arrived_at TIMESTAMP, payload STRING",
    "hourly_history": """station_id BIGINT, window_start TIMESTAMP,
        pm2_5_mean DOUBLE, pm2_5_count BIGINT, pm10_mean DOUBLE, pm10_count BIGINT,
        co_ppm_mean DOUBLE, co_count BIGINT, no2_ppm_mean DOUBLE, no2_count BIGINT,
        o3_ppm_mean DOUBLE, o3_count BIGINT, temp_mean DOUBLE, humidity_mean DOUBLE, pressure_mean DOUBLE""",
    "monitor_hours": "station_id BIGINT, window_start TIMESTAMP, monitor_pm2_5 DOUBLE",
    "export_files": "file_id BIGINT, file_name STRING, body STRING",
    "csv_files": "file_id BIGINT, station_id BIGINT, body STRING",
    "device_readings": f"""row_id BIGINT, time_text STRING, device_id STRING, placement STRING,
        application_id STRING, site_id STRING, room_id STRING, {_MEASURES_DDL},
        dust_2_5 DOUBLE, dust_1_0 DOUBLE, dust_0_5 DOUBLE, dust_0_3 DOUBLE, pm1_ug_m3 DOUBLE, o3_ug_m3 DOUBLE,
        co2_ppm DOUBLE, ch4 DOUBLE, nh3_ppm DOUBLE, lat DOUBLE, lon DOUBLE, gps_spd DOUBLE""",
    "metric_samples": "metric STRING, labels MAP<STRING, STRING>, ts TIMESTAMP, sample_value DOUBLE",
    "stations": "station_id BIGINT, station_name STRING, province STRING, city STRING, lat DOUBLE, lon DOUBLE",
    "devices": "device_id STRING, station_id BIGINT, device_kind STRING",
    "measure_rules": "measure STRING, wire_name STRING, min_valid DOUBLE, max_valid DOUBLE, metric STRING",
    "aqi_bands": "pollutant STRING, c_low DOUBLE, c_high DOUBLE, i_low DOUBLE, i_high DOUBLE",
}


@dataclass(frozen=True)
class Catalog:
    """Reads tables with explicit schemas to avoid the cost of schema inference."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, preferring the job-maintained table in ``LAKE_TABLES`` if it exists."""
        if name in LAKE_TABLES and self._has(LAKE_TABLES[name]):
            return StoredTable(self.spark, f"{self.folder}/{LAKE_TABLES[name]}").read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def files(self, name: str) -> DataFrame:
        """Read text files from the named subfolder, falling back to the table of the same name.

        Text compresses well in Parquet, so a few input splits can require a lot of parsing. If the table has no more
        partitions than there are cores, it is repartitioned across all cores.
        """
        if self._has(name):
            return _FOLDER_READERS[name](self.spark, f"{self.folder}/{name}")
        files = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            files.repartition(parallelism, "file_id")
            if files.rdd.getNumPartitions() <= parallelism
            else files
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream. The glob allows the source to be a single file or a folder."""
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def rules(self) -> Rules:
        """Return the folder's custom rules, or the standard rules if neither rule table exists."""
        has_custom_rules = self._has("measure_rules.parquet") or self._has(
            "aqi_bands.parquet"
        )
        return self.read_rules() if has_custom_rules else STANDARD_RULES

    def read_rules(self) -> Rules:
        """Collect the two small rule tables to the driver so jobs can inline them as literals instead of joining."""
        reader = self.spark.read.schema(
            f"{SCHEMAS['measure_rules']}, {SCHEMAS['aqi_bands']}"
        )
        rows = (
            reader.parquet(self._path("measure_rules"), self._path("aqi_bands"))
            .coalesce(1)
            .take(MAX_RULE_ROWS + 1)
        )
        if len(rows) > MAX_RULE_ROWS:
            raise ValueError(
                f"the rule tables in {self.folder} have more than {MAX_RULE_ROWS} rows"
            )
        measures, bands = {}, defaultdict(list)
        for row in rows:
            if row.measure:
                measures[row.measure] = Measure(
                    row.measure, row.wire_name, row.min_valid, row.max_valid, row.metric
                )
            else:
                bands[row.pollutant].append(
                    Band(row.c_low, row.c_high, row.i_low, row.i_high)
                )
        return Rules(
            measures=tuple(
                measures[column] for column in MEASURE_COLUMNS if column in measures
            ),
            bands={
                pollutant: tuple(sorted(pollutant_bands))
                for pollutant, pollutant_bands in bands.items()
            },
        )

    def _has(self, relative_path: str) -> bool:
        return Folder(self.spark, self.folder).exists(relative_path)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
