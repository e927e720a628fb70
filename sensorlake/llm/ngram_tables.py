"""Hash-partitioned n-gram tables and the token blocks that look up values in them.

One Spark row per token would shuffle many times the size of the corpus. Instead, a block of about a million tokens
requests each of its distinct n-grams once, regardless of frequency, and all data between one block and one shard is
sent as a single row of packed columns. Responses are returned in request order, without the keys. Keys are
sorted, so they are stored and sent delta-encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from sensorlake.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    distinct,
    pack_binary,
    ranges,
    run_offsets,
    iter_slices,
    unpack_binary,
)
from sensorlake.llm.frames import StagedPartitions, stage
from sensorlake.llm.words import split_words

# The low bits of a key hold the n-gram order. Order 0 marks an n-gram that would begin before the start of its text.
MAX_ORDER = 7
NO_NGRAM = 0
COUNTS_TYPE = "STRUCT<small: BINARY, large: BINARY>"
# A context's slot holds its shard in the high bits and its rank within that shard in the low RANK_BITS bits.
RANK_BITS = 32

_BOUNDARY_TOKEN = np.uint64(1 << 63)
_BLOCK_BYTES = 8 << 20
# Must be a power of two.
_NUM_WAVES = 4
_WAVE_SHARD_THRESHOLD = 16
_LARGE_COUNT = 255
_TOKENS_PER_CHUNK = 1 << 15
_CELL_TYPES = {"key": np.uint64, "slot": np.uint64, "elected": np.bool_}


@dataclass(frozen=True)
class Sharding:
    """Partitioning of n-grams of up to ``order`` words into ``shards`` key ranges.

    Large exchanges run in a few waves, each written before the next starts, so that only some of their shuffle
    files exist at any one time.
    """

    order: int
    shards: int

    @property
    def waves(self) -> int:
        return _NUM_WAVES if self.shards >= _WAVE_SHARD_THRESHOLD else 1

    def wave_of(self, shard_ids: np.ndarray) -> np.ndarray:
        return shard_ids & (self.waves - 1)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * self.shards >> 32).view(np.int64)


def group_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row per shard. The input must be sorted by shard."""
    offsets = run_offsets(shard_ids)
    cells = {name: pack_cells(values, offsets) for name, values in columns.items()}
    return pa.record_batch({"shard": shard_ids[offsets[:-1]].astype(np.int64), **cells})


def block_partition_id() -> Column:
    """Assign each task's blocks to partitions round-robin. The high bits of a block id hold the task index."""
    return ((shiftright("block", 33) + col("block")) % _NUM_WAVES).cast("int")


def partitions_by_round(num_rounds: int) -> list[range]:
    return [range(first, _NUM_WAVES, num_rounds) for first in range(num_rounds)]


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def signed(batch: pa.RecordBatch, block: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("block", pa.repeat(block["block"][0], len(batch)))


def run_in_waves(
    sharding: Sharding,
    build_wave: Callable[[int], DataFrame],
    staging_dir: str | None = None,
) -> DataFrame:
    staged_waves = [
        stage(build_wave(wave).withColumn("wave", lit(wave)), staging_dir)
        for wave in range(sharding.waves)
    ]
    return reduce(DataFrame.union, staged_waves)


def build_shard_requests(sharding: Sharding, blocks: DataFrame, wave: int) -> DataFrame:
    """Return one row per block and shard in the wave, with the block's distinct keys in that shard and their counts."""

    def is_in_wave(keys: np.ndarray) -> np.ndarray:
        return sharding.wave_of(sharding.shard_of(keys)) == wave

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words, codes = _unpack_words_and_codes(block)
            word_indices = np.flatnonzero(
                is_in_wave(word_keys := _hashes_to_keys(words, 1))
            )
            word_indices = word_indices[np.argsort(word_keys[word_indices])]
            key_chunks = (
                keys.ravel()
                for keys in _iter_higher_order_keys(
                    words, codes, text_offsets(block), sharding.order
                )
            )
            wave_keys = [keys.compress(is_in_wave(keys)) for keys in key_chunks]
            keys, counts = np.unique(
                np.concatenate([word_keys[word_indices], *wave_keys]),
                return_counts=True,
            )
            np.add.at(
                counts,
                np.searchsorted(keys, word_keys[word_indices]),
                np.bincount(codes)[word_indices] - 1,
            )
            yield signed(
                group_by_shard(sharding.shard_of(keys), key=keys, uses=counts), block
            )

    return blocks.drop("ids").mapInArrow(
        build_requests, f"shard BIGINT, key BINARY, uses {COUNTS_TYPE}, block BIGINT"
    )


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its responses, which are passed in request order."""

    def apply(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(block, block_responses.sort_by("shard"))

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply, schema)
    )


def stage_token_blocks(
    docs: DataFrame, id_column: str, text_column: str, staging_dir: str
) -> tuple[StagedPartitions, int]:
    """Stage the texts as token blocks, and return the blocks and the total token count.

    A text's tokens are its ASCII-lowercased words followed by a boundary token.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], _BLOCK_BYTES)
        ):
            token_chunks = [
                _tokenize(rows["text"][row_slice])
                for row_slice in iter_slices(rows["text"])
            ]
            tokens, lengths = map(np.concatenate, zip(*token_chunks))
            encoded = pa.array(tokens).dictionary_encode()
            # Most dictionary codes are small, so they compress far better with their bytes grouped by significance.
            planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
            cells = {
                "lengths": lengths,
                "words": encoded.dictionary.to_numpy(),
                "codes": planes,
            }
            ids = pa.ListArray.from_arrays([0, len(rows)], rows["id"])
            yield pa.record_batch(
                {"ids": ids, "size": [len(tokens)]}
                | {n: [v.tobytes()] for n, v in cells.items()}
            )

    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    blocks = texts.mapInArrow(
        build_blocks,
        f"ids ARRAY<{id_type}>, size BIGINT, lengths BINARY, words BINARY, codes BINARY",
    )
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    observation = Observation()
    observed = blocks_with_ids.observe(
        observation, coalesce(F.sum("size"), lit(0)).alias("tokens")
    )
    return (
        StagedPartitions(
            observed.withColumn("part", block_partition_id()), staging_dir
        ),
        observation.get["tokens"],
    )


def index_distinct_ngrams(
    block: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign ids to a block's distinct n-grams in key order, and return ``(ngram_ids, orders, positions)``.

    Row ``n - 1`` of ``ngram_ids`` holds the n-gram ending at each token. The end of a text also marks the start of the
    next, so a token's context is the n-gram ending at the previous token. Each distinct n-gram has an order and, unless
    it is a unigram, the position of one occurrence in the flattened ``ngram_ids[1:]``.
    """
    words, codes = _unpack_words_and_codes(block)
    higher_order_keys = np.concatenate(
        list(_iter_higher_order_keys(words, codes, text_offsets(block), order)), axis=1
    )
    keys = np.concatenate((_hashes_to_keys(words, 1), higher_order_keys.ravel()))
    del higher_order_keys
    positions, ngram_ids = distinct(keys)
    ngram_ids = np.concatenate(
        (ngram_ids.take(codes), ngram_ids[len(words) :])
    ).reshape(order, -1)
    return (
        ngram_ids,
        (keys.astype(np.uint8) & MAX_ORDER)[positions],
        positions - len(words),
    )


def text_offsets(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return sizes_to_offsets(unpack_binary(block["lengths"], np.int64)[0])


def ngram_orders(keys: np.ndarray) -> np.ndarray:
    return (keys & MAX_ORDER).view(np.int64)


def pack_cells(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack each run of values into a cell, or all values into one cell if ``offsets`` is omitted.

    Counts use ``COUNTS_TYPE``: one byte each, plus eight more for the few large ones.
    """
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    if values.dtype == np.uint64:
        return _pack_deltas(values, offsets)
    if values.dtype != np.int64:
        return pack_binary(values, offsets)
    capped_counts = np.minimum(values, _LARGE_COUNT).astype(np.uint8)
    large_indices = np.flatnonzero(values >= _LARGE_COUNT)
    fields = [
        pack_binary(capped_counts, offsets),
        _pack_byte_planes(
            values[large_indices], np.searchsorted(large_indices, offsets)
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["small", "large"])


def column(table: pa.Table, name: str) -> np.ndarray:
    """Unpack a column of packed cells into a flat array, in row order."""
    if not pa.types.is_struct(table[name].type):
        dtype = _CELL_TYPES.get(name, np.float64)
        return (
            unpack_deltas(table[name])[0]
            if dtype == np.uint64
            else unpack_binary(table[name], dtype)[0]
        )
    small, large = table[name].flatten()
    counts = unpack_binary(small)[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = _unpack_byte_planes(large)[0]
    return counts


def unpack_deltas(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded keys or slots, and return the values and each cell's offsets into them."""
    deltas, offsets = _unpack_byte_planes(cells)
    starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return np.cumsum(deltas, out=deltas), offsets


def _pack_deltas(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    deltas = np.empty_like(values)
    starts = offsets[:-1][np.diff(offsets) > 0]
    np.subtract(values[1:], values[:-1], out=deltas[1:])
    deltas[starts] = values[starts]
    return _pack_byte_planes(deltas, offsets)


def _pack_byte_planes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack 64-bit values into cells with bytes grouped by significance, so that unused high bytes compress well."""
    return pc.binary_join_element_wise(
        *(
            pack_binary(plane, offsets)
            for plane in values.view(np.uint8).reshape(-1, 8).T
        ),
        b"",
    )


def _unpack_byte_planes(
    cells: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary(cells)
    cell_planes = pack_binary(
        data, sizes_to_offsets(np.repeat(np.diff(offsets) // 8, 8))
    )
    planes = unpack_binary(
        cell_planes.take(np.arange(len(cell_planes)).reshape(-1, 8).T.ravel())
    )[0]
    return _interleave_byte_planes(planes, np.uint64), offsets // 8


def _interleave_byte_planes(planes: np.ndarray, dtype: type) -> np.ndarray:
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).ravel().view(dtype)
    )


def _unpack_words_and_codes(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return unpack_binary(block["words"], np.uint64)[0], _interleave_byte_planes(
        unpack_binary(block["codes"])[0], np.int32
    )


def _hashes_to_keys(hashes: np.ndarray, order: int) -> np.ndarray:
    return (hashes & ~np.uint64(MAX_ORDER)) | order


def _iter_higher_order_keys(
    words: np.ndarray, codes: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield keys in chunks that fit the CPU cache. Row ``n - 2`` holds the key of the n-gram ending at each token."""
    codes = np.concatenate((codes.take(np.arange(-order, 0), mode="wrap"), codes))
    invalid_positions = [
        ranges(offsets[:-1], np.diff(offsets).clip(max=row)) for row in range(order - 1)
    ]
    for start in range(0, offsets[-1], _TOKENS_PER_CHUNK):
        tokens = words.take(codes[start : start + order + _TOKENS_PER_CHUNK])
        current_keys = _hashes_to_keys(tokens, 1)
        keys = np.empty((order - 1, len(tokens) - order), np.uint64)
        for row, positions in enumerate(invalid_positions):
            current_keys = _hashes_to_keys(
                combine_hashes(current_keys[:-1], tokens[row + 1 :]), row + 2
            )
            keys[row] = current_keys[order - row - 1 :]
            keys[
                row,
                positions[
                    slice(
                        *np.searchsorted(positions, [start, start + _TOKENS_PER_CHUNK])
                    )
                ]
                - start,
            ] = NO_NGRAM
        yield keys


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes(), words.bounds[1:], _BOUNDARY_TOKEN),
        np.diff(words.bounds) + 1,
    )
