"""Convert the message stream into metric samples for the air quality dashboards.

Every 15 seconds a scrape records each station's latest reading and latest closed window, based on the messages that
had arrived by then. A scrape is written once a later message shows that it is complete. Windows close in arrival
order rather than per micro-batch, so the samples do not depend on batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    period_start,
    plus_seconds,
)
from sensorlake.operators.grid import UNBOUNDED_GRID, Grid
from sensorlake.operators.reshaping import union_by_name
from sensorlake.plans.indices import sum_totals_aggs, window_totals
from sensorlake.plans.lateness import window_close_times
from sensorlake.plans.messages import decode_readings
from sensorlake.plans.snapshot import (
    to_samples,
    gauges,
    metric_store,
    to_metric_rows,
    with_sample_date,
)
from sensorlake.rules import (
    FIVE_MINUTES,
    INDEX_COLUMNS,
    MEASURE_COLUMNS,
    STALE_SECONDS,
    Rules,
)
from sensorlake.sources.connectors import Connector, Store
from sensorlake.sources.store import WriterProgress, StoredTable
from sensorlake.sources.workspace import materialize, temporary_folder
from sensorlake.streaming.clocks import is_window_closed
from sensorlake.streaming.runner import StreamRunner, make_parallel_handler
from sensorlake.streaming.service import (
    ServiceTables,
    make_archive_handler,
    score_window_totals,
)
from sensorlake.streaming.watermark import STANDARD_WATERMARK, Watermark


@dataclass(frozen=True)
class DashboardFeed:
    """Streaming job that writes a scrape at each step of ``grid``.

    Messages are expected in arrival order; out-of-order messages take effect from the next scrape.

    Each ``state`` row holds a pending ``message``, the ``totals`` of an open window, or a station's ``reading`` and
    ``scored`` window at the last ``step``. State is committed last, so a retried batch repeats the same work.
    """

    archive: Store
    windows: Store
    samples: StoredTable
    state: StoredTable
    rules: Rules
    grid: Grid
    watermark: Watermark

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        folder: str,
        rules: Rules,
        grid: Grid = UNBOUNDED_GRID,
        watermark: Watermark = STANDARD_WATERMARK,
        documents: Connector | None = None,
    ) -> DashboardFeed:
        """Build the feed under ``folder``. If given, ``documents`` hosts the archive and index store as collections."""
        if watermark.lateness_seconds % 60:
            raise ValueError("the feed needs a lateness of whole minutes")
        tables = ServiceTables.under(spark, folder, documents)
        state = StoredTable(spark, f"{folder}/feed_state")
        return cls(
            tables.archive,
            tables.windows,
            metric_store(spark, folder),
            state,
            rules,
            grid,
            watermark,
        )

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        readings = decode_readings(messages, self.rules).drop("payload")
        empty_df = readings.sparkSession.createDataFrame([], readings.schema)
        totals = window_totals(empty_df, self.rules)
        closed_windows = score_window_totals(totals, self.rules, FIVE_MINUTES)
        scrapes = self._scrapes(
            _build_update_events(
                empty_df, closed_windows.withColumn("closed_at", col("window_end"))
            ),
            None,
            0,
        )
        self.windows.create(closed_windows.schema)
        self.samples.create(self._as_samples(scrapes).schema)
        self.state.create(_build_state_rows(empty_df, totals, scrapes).schema)
        handler = make_parallel_handler(
            make_archive_handler(readings, self.archive), self._advance
        )
        return runner.each_cached_batch("feed", readings, handler)

    def scrape_until(self, end: datetime) -> None:
        """Write the scrapes up to ``end``. The stream must be stopped and have received all messages up to then."""
        self._advance(
            _part(self.state.read(), "message").limit(0),
            WriterProgress("scraped_until", epoch_micros(end)),
            end,
        )

    def _advance(
        self, batch: DataFrame, progress: WriterProgress, end: datetime | None = None
    ) -> None:
        base_version = self.state.version()
        if base_version.covers(progress):
            return
        state = self.state.read(base_version)
        arrival_micros = unix_micros("arrived_at")
        previous_scrape = state.filter(isnotnull("step")).drop("message", "totals")
        open_totals = _part(state, "totals")
        valid_messages = batch.filter(
            isnotnull("event_time") & ~self.watermark.is_ahead("arrived_at")
        )
        pending = _part(state, "message").unionByName(valid_messages)
        previous_step, max_event_micros = previous_scrape.agg(
            F.max("step"), F.max(unix_micros("reading.event_time"))
        ).first()
        end_step = self._last_step(
            epoch_micros(end)
            if end
            else pending.agg(F.max(arrival_micros) - 1).first()[0]
        )
        if end_step is None or (
            previous_step is not None and end_step <= previous_step
        ):
            self.state.replace(
                _build_state_rows(pending, open_totals, previous_scrape),
                based_on=base_version,
                progress=progress,
            )
            return

        with temporary_folder(batch.sparkSession) as temp_folder:
            readings = pending.filter(arrival_micros <= end_step)
            totals = self._totals(readings, open_totals, max_event_micros, temp_folder)
            closed_windows = score_window_totals(
                totals.filter(isnotnull("closed_at")), self.rules, FIVE_MINUTES
            )
            close_times = totals.select(
                col("window.start").alias("window_start"), "closed_at"
            ).distinct()
            updates = union_by_name(
                _build_update_events(
                    readings, closed_windows.join(close_times, "window_start")
                ),
                previous_scrape.drop("step"),
            )
            scrapes = materialize(
                self._scrapes(updates, previous_step, end_step), temp_folder
            )
            self.windows.append(closed_windows, progress)
            self.samples.append(self._as_samples(scrapes), progress)
            next_open_totals = totals.filter(isnull("closed_at")).drop("closed_at")
            latest_scrape = scrapes.filter(col("step") == end_step)
            self.state.replace(
                _build_state_rows(
                    pending.filter(arrival_micros > end_step),
                    next_open_totals,
                    latest_scrape,
                ),
                None,
                base_version,
                progress,
            )

    def _last_step(self, cutoff_micros: int | None) -> int | None:
        """Return the last grid step at or before the cutoff, or None if there is no such step."""
        if cutoff_micros is None:
            return None
        upper_bound = (
            min(cutoff_micros, epoch_micros(self.grid.end))
            if self.grid.end
            else cutoff_micros
        )
        step = upper_bound - upper_bound % self.grid.step_micros
        return (
            None if self.grid.start and step < epoch_micros(self.grid.start) else step
        )

    def _totals(
        self,
        readings: DataFrame,
        open_totals: DataFrame,
        max_event_micros: int | None,
        temp_folder: str,
    ) -> DataFrame:
        """Merge on-time readings into the open window totals and add ``closed_at``, which is null if still open."""
        lateness_minutes = self.watermark.lateness_seconds // 60
        minute = period_start("event_time", 60).alias("minute")
        window_start = period_start("event_time", FIVE_MINUTES.seconds).alias("minute")
        timeline = union_by_name(
            readings.select(minute, "arrived_at"),
            readings.select(window_start),
            open_totals.select(col("window.start").alias("minute")),
        )
        close_times = materialize(
            window_close_times(timeline, [lateness_minutes]).toDF(
                "minute", "closed_at"
            ),
            temp_folder,
        )
        on_time_readings = (
            readings.filter(
                ~is_window_closed(
                    "event_time", max_event_micros, self.watermark, FIVE_MINUTES
                )
            )
            .select("*", window_start)
            .join(close_times, "minute")
            .filter(isnull("closed_at") | (col("arrived_at") <= col("closed_at")))
        )
        partial_totals = window_totals(on_time_readings, self.rules).unionByName(
            open_totals
        )
        totals = partial_totals.groupBy("station_id", "window").agg(*sum_totals_aggs())
        return materialize(
            totals.join(close_times, col("window.start") == col("minute")).drop(
                "minute"
            ),
            temp_folder,
        )

    def _scrapes(
        self, updates: DataFrame, previous_step: int | None, end_step: int
    ) -> DataFrame:
        """Forward-fill each station's latest ``reading`` and ``scored`` window per ``step``, from its first update."""
        start = (
            self.grid.start and epoch_micros(self.grid.start)
            if previous_step is None
            else previous_step + 1
        )
        step = self.grid.first_step_from(
            greatest(unix_micros("known_at"), lit(start))
        ).alias("step")
        window_spec = Window.partitionBy("station_id").orderBy("step")
        step_micros = self.grid.step_seconds * MICROS_PER_SECOND
        fill_until = coalesce(
            lead("step").over(window_spec) - step_micros, lit(end_step)
        )
        return (
            updates.groupBy("station_id", step)
            .agg(*(F.max(name).alias(name) for name in ("reading", "scored")))
            .withColumns(
                {"until": fill_until}
                | {
                    name: F.max(name).over(window_spec)
                    for name in ("reading", "scored")
                }
            )
            .withColumn("step", explode(sequence("step", "until", lit(step_micros))))
            .drop("until")
        )

    def _as_samples(self, scrapes: DataFrame) -> DataFrame:
        ts = timestamp_micros("step")
        fresh_reading = when(
            plus_seconds("reading.event_time", STALE_SECONDS) >= ts, col("reading")
        )
        values = scrapes.withColumn("fresh", fresh_reading).select(
            "station_id", ts.alias("ts"), "fresh.*", "scored.*"
        )
        return with_sample_date(
            to_samples(to_metric_rows(values, ["station_id", "ts"], gauges(self.rules)))
        )


def _build_update_events(readings: DataFrame, closed_windows: DataFrame) -> DataFrame:
    """Union readings and closed windows as events with a ``known_at`` time. The greatest struct is the latest."""
    reading = struct("event_time", "message_id", *MEASURE_COLUMNS)
    scored = struct("window_start", *INDEX_COLUMNS)
    return union_by_name(
        readings.select(
            "station_id", col("arrived_at").alias("known_at"), reading.alias("reading")
        ),
        closed_windows.select(
            "station_id", col("closed_at").alias("known_at"), scored.alias("scored")
        ),
    )


def _build_state_rows(
    messages: DataFrame, totals: DataFrame, latest_scrape: DataFrame
) -> DataFrame:
    row_struct = struct("*")
    return union_by_name(
        messages.select(row_struct.alias("message")),
        totals.select(row_struct.alias("totals")),
        latest_scrape,
    )


def _part(state: DataFrame, struct_column: str) -> DataFrame:
    return state.filter(isnotnull(struct_column)).select(f"{struct_column}.*")
