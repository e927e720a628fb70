"""Interleave sources in target proportions by proportionate-fair scheduling (Baruah et al., 1996).

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``.
Assigning each slot to the released block with the earliest deadline keeps every source less than one block from its
target share of every prefix. The slots are split into bounded ranges that are scheduled in parallel. Each range
starts from the remainders left by the previous ones, so the result equals a sequential run on the exact weights.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import count, islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from sensorlake.llm.arrays import ranges
from sensorlake.llm.frames import (
    enrich_from_lookup,
    unique_column_name,
    with_row_number,
)

MAX_SOURCES = 200_000
_PARTITIONS_PER_SOURCE = 256
_ROWS_PER_PARTITION = 50_000
_RANGE_SLOTS = 1 << 16
# Initialising a range costs one step per source, so the range length grows with the number of sources.
_RANGE_SLOTS_PER_SOURCE = 8
_SCHEDULE_BATCH_SIZE = 10_000

Weights = Mapping[str | None, float]


class ScheduleEntry(NamedTuple):
    """A block with its scheduling window and assigned slot. ``number`` is the index of its source."""

    number: int
    block: int
    release: int
    deadline: int
    slot: int


def count_rows_by_source(
    docs: DataFrame, source_column: str = "source"
) -> dict[str | None, int]:
    """Return the row count of each source. Null counts as a separate source."""
    row_counts = (
        docs.groupBy(col(source_column).cast("string")).count().take(MAX_SOURCES + 1)
    )
    if len(row_counts) > MAX_SOURCES:
        raise ValueError(
            f"{source_column} has more than {MAX_SOURCES} values; group them before mixing"
        )
    return {source: num_rows for source, num_rows in row_counts}


def damped_weights(
    sizes: Mapping[str | None, int], temperature: float = 2.0
) -> dict[str | None, int]:
    """Return weights that keep sources up to the mean size in full and downsample larger ones by temperature.

    Unlike plain temperature sampling, this never oversamples a small source.
    """
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {
        source: min(size, round(mean * (size / mean) ** (1 / temperature)))
        for source, size in sizes.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 1,
    epochs: int = 1,
    seed: int = 0,
    source_column: str = "source",
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return the longest mixture in the target proportions that uses no row more than ``epochs`` times.

    Each source is shuffled by a hash of ``key_columns`` and split into blocks of ``block_rows`` rows; the last block
    may be partial. Adds or replaces these columns: ``epoch``, the row's ``block`` within its source, the block's
    ``release``, ``deadline`` and ``slot``, and ``position``, the sort key of the mixture.

    Weights are relative and are never rounded. Sources with no weight are dropped, and weights with no rows are
    ignored. Null is a valid source; null texts, null ids and duplicate rows get no special handling. Empty input
    produces an empty mixture.
    """
    if (
        block_rows < 1
        or epochs < 1
        or not all(0 <= weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            "block_rows and epochs must be positive, and weights finite and not negative"
        )
    sizes = count_rows_by_source(docs, source_column)
    shares = to_integer_shares(
        {source: weights.get(source, 0) for source in sorted(sizes, key=repr)}
    )
    lookup_columns = {
        "key": pa.array(
            [(source,) for source in shares], pa.struct({"source": pa.string()})
        ),
        "number": np.arange(len(shares)),
        "rows": np.array([sizes[source] for source in shares], np.int64),
    }
    source_lookup = broadcast(
        docs.sparkSession.createDataFrame(pa.table(lookup_columns))
    )
    block_limits = [-(-sizes[source] * epochs // block_rows) for source in shares]
    # Force a sort-merge join: the schedule has a row per block, but Spark would estimate its size from the few
    # input ranges and broadcast it.
    schedule = _build_schedule(
        docs.sparkSession, [*shares.values()], block_limits
    ).hint("merge")

    index_column = unique_column_name(docs, "index")
    source_info_column = unique_column_name(docs, "source")
    source = col(source_column).cast("string")
    row_hash = xxhash64(*key_columns, lit(seed))
    partition_bits = max(
        _PARTITIONS_PER_SOURCE - 1,
        max(sizes.values(), default=0) // _ROWS_PER_PARTITION,
    ).bit_length()
    ranked = with_row_number(
        docs,
        index_column,
        source,
        shiftright(row_hash, 64 - partition_bits),
        [row_hash, *key_columns],
    )

    def build_block_columns(_: Column, match: Column) -> dict[str, Column]:
        row_index = col("epoch") * match["rows"] + col(index_column)
        return {
            index_column: row_index,
            source_info_column: match,
            "block": _integer_divide(row_index, lit(block_rows)),
        }

    def build_schedule_columns(_: Column, match: Column) -> dict[str, Column]:
        return {name: match[name] for name in ("release", "deadline", "slot")}

    repeated = ranked.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    blocks = enrich_from_lookup(
        repeated, struct(source.alias("source")), source_lookup, build_block_columns
    )
    return (
        enrich_from_lookup(
            blocks,
            struct(col(source_info_column)["number"].alias("number"), "block"),
            schedule,
            build_schedule_columns,
        )
        .filter(col("slot").isNotNull())
        .withColumn(
            "position", col("slot") * block_rows + col(index_column) % block_rows
        )
        .drop(index_column, source_info_column)
    )


def to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """Convert the positive weights to the smallest integers with exactly the same proportions."""
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in weights.items()
        if weight > 0
    }
    total = sum(exact_weights.values())
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    return {
        source: weight * period // total for source, weight in exact_weights.items()
    }


def earliest_deadline_first(
    shares: Sequence[int], served_counts: Sequence[int]
) -> Iterator[ScheduleEntry]:
    """Yield entries indefinitely, resuming after ``served_counts`` blocks per source. Ties go to the earlier source."""
    period = sum(shares)
    block_counts = list(served_counts)
    ready = []
    pending = [
        (*_scheduling_window(block_counts[source_id], share, period), source_id)
        for source_id, share in enumerate(shares)
    ]
    heapq.heapify(pending)
    for slot in count(sum(served_counts)):
        while pending and pending[0][0] <= slot:
            release, deadline, source_id = heapq.heappop(pending)
            heapq.heappush(ready, (deadline, source_id, release))
        deadline, source_id, release = heapq.heappop(ready)
        yield ScheduleEntry(source_id, block_counts[source_id], release, deadline, slot)
        block_counts[source_id] += 1
        heapq.heappush(
            pending,
            (
                *_scheduling_window(block_counts[source_id], shares[source_id], period),
                source_id,
            ),
        )


def count_served_after(
    shares: Sequence[int], served_counts: Sequence[int], num_slots: int
) -> list[int]:
    """Return each source's block count after ``earliest_deadline_first`` has filled ``num_slots`` more slots.

    Blocks that are due by then take priority, and their release times alone determine which slots remain free.
    Only those slots, fewer than the number of sources, have to be assigned individually.
    """
    period, start = sum(shares), sum(served_counts)
    block_counts = [
        max(served, share * (start + num_slots) // period)
        for share, served in zip(shares, served_counts)
    ]
    dtype = np.int64 if (start + num_slots) * period < 1 << 63 else object
    due_counts = np.subtract(block_counts, served_counts)
    releases = (
        ranges(np.array(served_counts), due_counts).astype(dtype)
        * period
        // np.array(shares, dtype).repeat(due_counts)
    )
    cumulative_released = np.bincount(
        (releases.astype(np.int64) - start).clip(0), minlength=num_slots
    ).cumsum()
    cumulative_free = np.maximum.accumulate(
        (np.arange(1, num_slots + 1) - cumulative_released).clip(0)
    )
    pending = [
        (*_scheduling_window(block_counts[source_id], share, period), source_id)
        for source_id, share in enumerate(shares)
    ]
    ready = []
    pending.sort(reverse=True)
    for slot in (start + np.flatnonzero(np.diff(cumulative_free, prepend=0))).tolist():
        while pending and pending[-1][0] <= slot:
            heapq.heappush(ready, pending.pop()[1:])
        block_counts[heapq.heappop(ready)[1]] += 1
    return block_counts


def _build_schedule(
    spark: SparkSession, shares: list[int], block_limits: list[int]
) -> DataFrame:
    """Build the schedule up to the first slot whose source is exhausted. ``key`` holds the source number and block."""
    period = sum(shares)
    range_slots = max(_RANGE_SLOTS, _RANGE_SLOTS_PER_SOURCE * len(shares))

    def count_due_blocks(slot: int) -> np.ndarray:
        return np.array([share * slot // period for share in shares])

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            initial_counts = count_due_blocks(row["start"]) + np.unpackbits(
                np.frombuffer(row["ahead"], np.uint8), count=len(shares)
            )
            entries = islice(
                earliest_deadline_first(shares, initial_counts.tolist()), range_slots
            )
            valid_entries = takewhile(
                lambda entry: entry.block < block_limits[entry.number], entries
            )
            while chunk := list(islice(valid_entries, _SCHEDULE_BATCH_SIZE)):
                yield pa.record_batch(
                    [pa.array(values, pa.int64()) for values in zip(*chunk)],
                    [*ScheduleEntry._fields],
                )

    # A source's served count is its due count or one more, so one bit per source encodes a range's initial state.
    starts, ahead_bitmaps, served_counts = [], [], [0] * len(shares)
    while shares and all(
        served <= limit for served, limit in zip(served_counts, block_limits)
    ):
        starts.append(sum(served_counts))
        ahead_bitmaps.append(
            np.packbits(count_due_blocks(starts[-1]) < served_counts).tobytes()
        )
        served_counts = count_served_after(shares, served_counts, range_slots)
    return (
        spark.createDataFrame(
            pa.table(
                {
                    "start": pa.array(starts, pa.int64()),
                    "ahead": pa.array(ahead_bitmaps, pa.binary()),
                }
            )
        )
        .repartition(max(len(starts), 1))
        .mapInArrow(
            schedule_ranges,
            ", ".join(f"{name} BIGINT" for name in ScheduleEntry._fields),
        )
        .select(struct("number", "block").alias("key"), "release", "deadline", "slot")
    )


def _scheduling_window(block: int, share: int, period: int) -> tuple[int, int]:
    """Return a block's release time and deadline."""
    return block * period // share, -(-(block + 1) * period // share)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
