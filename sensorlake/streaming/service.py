"""Streaming service that fans one topic out to the raw archive, the validation report and the index store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import period_start
from sensorlake.plans.archive import to_archive_rows, raw_archive, with_event_date
from sensorlake.plans.indices import (
    sum_totals_aggs,
    window_indices,
    window_means,
    window_totals,
    with_indices,
)
from sensorlake.plans.messages import decode_readings
from sensorlake.plans.quality import rejected_values, validation_counts
from sensorlake.plans.stores import WINDOW_KEYS, to_window_store_rows, window_store
from sensorlake.rules import FIVE_MINUTES, STANDARD_RULES, Period, Rules
from sensorlake.sources.catalog import SCHEMAS
from sensorlake.sources.connectors import Connector, DocumentCollection, Store
from sensorlake.sources.store import WriterProgress, StoredTable
from sensorlake.streaming.clocks import ACCEPTED, classify_event_time, is_window_closed
from sensorlake.streaming.runner import (
    BatchHandler,
    Sink,
    StreamRunner,
    make_parallel_handler,
)
from sensorlake.streaming.watermark import STANDARD_WATERMARK, Watermark

_COUNT_COLUMNS = (
    "total_records",
    "null_count",
    "nan_count",
    "out_of_range_count",
    "total_invalid",
    "invalid_cells",
)


@dataclass(frozen=True)
class ServiceTables:
    """The output tables of the streaming service, and its state table ``open_windows``.

    ``set_aside`` quarantines messages that were archived but not scored because they were ``ahead`` or ``late``.
    """

    archive: Store
    windows: Store
    validation: StoredTable
    rejected: StoredTable
    set_aside: StoredTable
    open_windows: StoredTable

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str, documents: Connector | None = None
    ) -> ServiceTables:
        """Open the tables under ``folder``. If given, ``documents`` hosts the archive and index store as collections."""
        archive = raw_archive(spark, f"{folder}/raw_archive")
        windows = window_store(spark, f"{folder}/window_indices")
        if documents:
            readings = with_event_date(
                spark.createDataFrame([], SCHEMAS["raw_readings"])
            )
            scored_windows = to_window_store_rows(
                window_indices(readings, STANDARD_RULES)
            )
            archive = DocumentCollection(
                spark,
                documents,
                "raw_archive",
                readings.schema,
                ["reading_id"],
                "event_date",
            )
            windows = DocumentCollection(
                spark,
                documents,
                "window_indices",
                scored_windows.schema,
                WINDOW_KEYS,
                "window_date",
            )
        table_names = (
            "validation_counts",
            "rejected_values",
            "set_aside",
            "open_windows",
        )
        return cls(
            archive,
            windows,
            *(StoredTable(spark, f"{folder}/{name}") for name in table_names),
        )


def start_service(
    messages: DataFrame,
    rules: Rules,
    tables: ServiceTables,
    runner: StreamRunner,
    period: Period = FIVE_MINUTES,
    watermark: Watermark = STANDARD_WATERMARK,
) -> StreamingQuery:
    """Read and decode each micro-batch once, then write all outputs in parallel.

    Each table tracks its last committed batch, so a retry performs only the missing writes.
    """
    readings = decode_readings(messages, rules).drop("payload")
    handler = make_parallel_handler(
        make_archive_handler(readings, tables.archive),
        _make_validation_handler(
            readings, rules, tables.validation, tables.rejected, period
        ),
        _make_scoring_handler(readings, rules, tables, period, watermark),
    )
    return runner.each_cached_batch("service", readings, handler)


def score_closed_windows(
    messages: DataFrame,
    rules: Rules,
    period: Period = FIVE_MINUTES,
    watermark: Watermark = STANDARD_WATERMARK,
) -> DataFrame:
    """Emit each station's indices as its windows close. Late messages are dropped once their window has closed."""
    readings = decode_readings(messages, rules)
    return watermark.aggregate(
        readings, lambda df: window_indices(df, rules, period), period.seconds
    )


def start_indices(
    messages: DataFrame,
    rules: Rules,
    sink: Sink,
    runner: StreamRunner,
    period: Period = FIVE_MINUTES,
    watermark: Watermark = STANDARD_WATERMARK,
) -> StreamingQuery:
    """Start a standalone query that appends the output of ``score_closed_windows`` to the index store."""
    return runner.append(
        "indices",
        to_window_store_rows(score_closed_windows(messages, rules, period, watermark)),
        sink,
    )


def start_archive(
    messages: DataFrame, rules: Rules, archive: Sink, runner: StreamRunner
) -> StreamingQuery:
    """Start a standalone query that archives every message, without validation and regardless of lateness."""
    return runner.append(
        "archive", to_archive_rows(decode_readings(messages, rules)), archive
    )


def start_validation(
    messages: DataFrame,
    rules: Rules,
    counts_table: StoredTable,
    rejected_table: StoredTable,
    runner: StreamRunner,
    period: Period = FIVE_MINUTES,
) -> StreamingQuery:
    """Start a standalone query that stores each batch's rejected values and validation counts per arrival period."""
    readings = decode_readings(messages, rules).drop("payload")
    return runner.each_cached_batch(
        "validation",
        readings,
        _make_validation_handler(readings, rules, counts_table, rejected_table, period),
    )


def build_validation_report(counts_table: StoredTable) -> DataFrame:
    """Sum the stored validation counts across batches, per period and measure."""
    return (
        counts_table.read()
        .groupBy("period_start", "measure")
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
    )


def make_archive_handler(readings: DataFrame, archive: Store) -> BatchHandler:
    """Create the archive and return a handler that appends each batch of decoded messages to it."""
    archive.create(to_archive_rows(readings).schema)
    return lambda batch, progress: archive.append(to_archive_rows(batch), progress)


def score_window_totals(totals: DataFrame, rules: Rules, period: Period) -> DataFrame:
    """Compute indices from the totals of closed windows and return them as index store rows."""
    return to_window_store_rows(
        with_indices(window_means(totals), rules, period.min_count)
    )


def _make_validation_handler(
    readings: DataFrame,
    rules: Rules,
    counts_table: StoredTable,
    rejected_table: StoredTable,
    period: Period,
) -> BatchHandler:
    def compute_counts(batch: DataFrame, batch_id: int) -> DataFrame:
        bucketed = batch.withColumn(
            "period_start", period_start("arrived_at", period.seconds)
        )
        return validation_counts(bucketed, rules, ["period_start"]).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )

    def select_rejected(batch: DataFrame) -> DataFrame:
        return rejected_values(batch, rules, ["message_id", "station_id", "event_time"])

    counts_table.create(compute_counts(readings, 0).schema)
    rejected_table.create(select_rejected(readings).schema)
    return make_parallel_handler(
        lambda batch, progress: counts_table.append(
            compute_counts(batch, progress.position), progress
        ),
        lambda batch, progress: rejected_table.append(select_rejected(batch), progress),
    )


def _make_scoring_handler(
    readings: DataFrame,
    rules: Rules,
    tables: ServiceTables,
    period: Period,
    watermark: Watermark,
) -> BatchHandler:
    """Return a handler that closes windows like ``score_closed_windows``, but keeps open totals in a state table.

    A streaming aggregation cannot also emit its input rows. The maximum accepted event time lies in an open window,
    so the state table provides that too. The table is committed last, so a retried batch sees the previous state.
    """
    max_event_agg = F.max("newest").alias("newest")
    verdict = col("verdict")

    def classify_batch(batch: DataFrame, max_event_micros: int | None) -> DataFrame:
        verdict_expr = classify_event_time(
            "arrived_at", max_event_micros, watermark, period
        )
        return batch.withColumns(
            {"verdict": verdict_expr, "newest": unix_micros("event_time")}
        )

    def select_quarantined(df: DataFrame) -> DataFrame:
        return df.filter(verdict.isin("ahead", "late")).select(
            "message_id", "station_id", "event_time", verdict
        )

    def score_batch(batch: DataFrame, progress: WriterProgress) -> None:
        base_version = tables.open_windows.version()
        open_totals = tables.open_windows.read(base_version)
        classified = classify_batch(
            batch,
            open_totals.agg(max_event_agg).first()[0] if base_version.folders else None,
        )
        tables.set_aside.append(select_quarantined(classified), progress)
        batch_totals = window_totals(
            classified.filter(verdict == ACCEPTED),
            rules,
            period,
            others=[max_event_agg],
        )
        totals = (
            batch_totals.unionByName(open_totals)
            .groupBy("station_id", "window")
            .agg(*sum_totals_aggs(), max_event_agg)
            .persist()
        )
        try:
            is_closed = is_window_closed(
                "window.start", totals.agg(max_event_agg).first()[0], watermark, period
            )
            tables.windows.append(
                score_window_totals(totals.filter(is_closed), rules, period), progress
            )
            tables.open_windows.replace(
                totals.filter(~is_closed), based_on=base_version, progress=progress
            )
        finally:
            totals.unpersist()

    classified_template = classify_batch(readings, None)
    totals_template = window_totals(
        classified_template, rules, period, others=[max_event_agg]
    )
    tables.set_aside.create(select_quarantined(classified_template).schema)
    tables.open_windows.create(totals_template.schema)
    tables.windows.create(score_window_totals(totals_template, rules, period).schema)
    return score_batch
