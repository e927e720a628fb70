"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorlake.sources.connectors import Connector, Store
from sensorlake.sources.store import WriterProgress

BatchHandler = Callable[[DataFrame, WriterProgress], None]
Sink = Store | Connector


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a shared checkpoint root and trigger interval.

    Without an interval, a query processes all available data and stops.
    """

    checkpoints: str
    interval_seconds: int | None = None

    def append(self, name: str, df: DataFrame, sink: Sink) -> StreamingQuery:
        """Append through a connector, or to a stored table that batch jobs may expire or compact concurrently."""
        if isinstance(sink, Connector):
            return (
                self._writer(name, df)
                .format(sink.format)
                .options(**sink.options)
                .start()
            )

        def append_idempotently(batch: DataFrame, progress: WriterProgress) -> None:
            if not sink.append(batch, progress):
                # Stateful operators commit their state only when the batch is fully consumed.
                batch.write.format("noop").mode("append").save()

        sink.create(df.schema)
        return self.each_batch(name, df, append_idempotently)

    def each_batch(
        self, name: str, df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and the writer progress to commit with its results."""

        def handle_with_progress(batch: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs but also changes the query ID, so include that in the writer ID.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(
                batch,
                WriterProgress(f"{name}-{query_id or self.checkpoints}", batch_id),
            )

        return self._writer(name, df).foreachBatch(handle_with_progress).start()

    def each_cached_batch(
        self, name: str, df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like ``each_batch``, but cache the batch for handlers that read it repeatedly. Empty batches are skipped."""

        def handle_with_cache(batch: DataFrame, progress: WriterProgress) -> None:
            try:
                if batch.persist().count():
                    handler(batch, progress)
            finally:
                batch.unpersist()

        return self.each_batch(name, df, handle_with_cache)

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.outputMode("append").option(
            "checkpointLocation", f"{self.checkpoints}/{name}"
        )
        if self.interval_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.interval_seconds} seconds")


def make_parallel_handler(*handlers: BatchHandler) -> BatchHandler:
    """Return a handler that runs ``handlers`` concurrently and waits for all of them before raising any error."""

    def handle_batch(batch: DataFrame, progress: WriterProgress) -> None:
        inherit_properties = inheritable_thread_target(batch.sparkSession)
        with ThreadPoolExecutor(len(handlers)) as pool:
            futures = [
                pool.submit(inherit_properties(handler), batch, progress)
                for handler in handlers
            ]
        for future in futures:
            future.result()

    return handle_batch


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
