"""Pack tokenised documents into fixed-length training sequences with little padding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from sensorlake.llm.arrays import (
    ROW_BYTES,
    sizes_to_offsets,
    group_batches_by_key,
    offsets_to_run_ids,
    pack_binary,
    release_memory,
    run_offsets,
)
from sensorlake.llm.differencing import Piece, fill_windows
from sensorlake.llm.frames import unique_column_name, stage, with_row_number
from sensorlake.llm.tokens import Vocabulary, encode, load_vocabulary

_PIECE_SCHEMA = "start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, token_ids BINARY"
_SEQUENCE_BITS = 32
_CHUNK_BYTES = 8 << 20
_ROWS_PER_PARTITION = 50_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 2048,
    max_padding: float | None = 0.005,
    group_rows: int = 2048,
    position_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    special_tokens_as_text: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, and return one row per document piece.

    Each document is tokenised and terminated with ``eos_token_id``. A piece has the ``doc_id``, its ``start`` and
    ``length`` within the document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and
    its ``token_ids`` as little-endian uint32 values. Groups of about ``group_rows`` documents are packed independently
    by ``fill_windows``, which documents ``max_padding``. Documents are grouped by hash, or by consecutive values of
    ``position_column``, in which case sequence ids follow that order across groups. Sequence ids are not contiguous
    and do not depend on the partitioning.

    A null or empty text produces only the EOS token. Duplicate rows and null ids get no special handling, and other
    columns are ignored. A group is read a few megabytes at a time, so only a single text must fit in memory.
    """
    if capacity < 1 or group_rows < 1:
        raise ValueError("capacity and group_rows must be positive")
    vocabulary = load_vocabulary(tokenizer_path, special_tokens_as_text)
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    if position_column is None:
        position = xxhash64(id_column, text_column)
        group = pmod(position, lit(docs.count() // group_rows + 1))
    else:
        position = coalesce(col(position_column).cast("bigint"), lit(0))
        group = call_function("div", position, lit(group_rows))

    def pack_chunk(chunk: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        token_ids, offsets = encode(
            Vocabulary(*vocabulary_broadcast.value), chunk["text"]
        )
        tokens = [
            np.append(token_ids[start:stop], np.uint32(eos_token_id))
            for start, stop in pairwise(offsets)
        ]
        windows = fill_windows(
            [len(document) for document in tokens], capacity, max_padding
        )
        return _pieces(chunk["doc_id"], tokens, windows, first_sequence_id)

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, group_batches in group_batches_by_key(batches, "group"):
            sequence_id = group_id << _SEQUENCE_BITS
            for chunk in _rechunk_batches(group_batches):
                pieces = pack_chunk(chunk, sequence_id)
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                release_memory()
                yield pieces

    keyed_docs = docs.select(
        group.alias("group"),
        position.alias("position"),
        col(id_column).alias("doc_id"),
        coalesce(text_column, lit("")).alias("text"),
    )
    return (
        keyed_docs.repartition("group")
        .sortWithinPartitions(*keyed_docs.columns)
        .mapInArrow(
            pack_groups,
            f"doc_id {keyed_docs.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}",
        )
    )


def with_stored_position(docs: DataFrame, output_column: str) -> DataFrame:
    """Add row numbers in Parquet write order. Input without file metadata is staged first."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_position(stage(docs), output_column)
    metadata_column = unique_column_name(docs, "place")
    path = col(metadata_column)["file_path"]
    row_index = col(metadata_column)["row_index"]
    partition_key = struct(F.length(path), path, floor(row_index / _ROWS_PER_PARTITION))
    return with_row_number(
        docs.withColumn(metadata_column, metadata),
        output_column,
        lit(0),
        partition_key,
        [row_index],
    ).drop(metadata_column)


def _rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks of bounded size whose boundaries do not depend on the input batch boundaries."""

    def assign_chunk_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for batch in batches:
            offsets = bytes_read + sizes_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )
            chunk_ids, bytes_read = offsets[:-1] // _CHUNK_BYTES, offsets[-1]
            yield from (
                (chunk_ids[start], batch[start:stop])
                for start, stop in pairwise(run_offsets(chunk_ids).tolist())
            )

    for _, chunk_slices in groupby(assign_chunk_ids(), lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in chunk_slices])


def _pieces(
    doc_ids: pa.Array,
    tokens: list[np.ndarray],
    windows: list[list[Piece]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    pieces = [piece for window in windows for piece in window]
    doc_indices, starts, lengths = np.array(pieces, np.int64).T
    window_offsets = sizes_to_offsets([len(window) for window in windows])
    token_offsets = sizes_to_offsets(lengths)
    sequence_indices = offsets_to_run_ids(window_offsets)
    packed_tokens = np.concatenate(
        [
            tokens[doc_index][start : start + length]
            for doc_index, start, length in pieces
        ]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": np.array([len(document) for document in tokens], np.int64)[
                doc_indices
            ],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": token_offsets[:-1]
            - token_offsets[window_offsets[sequence_indices]],
            "token_ids": pack_binary(packed_tokens, token_offsets),
        }
    )
