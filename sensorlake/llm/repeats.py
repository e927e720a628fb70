"""Remove all occurrences of long duplicate substrings from a corpus using partitioned suffix arrays.

Suffixes are partitioned by an anchor (minimizer) within their first ``length`` bytes, so identical windows land in
the same suffix array. Anchors are counted before any text is shuffled, since an anchor selected only once cannot
belong to a duplicate. Identical segments are deduplicated before sorting. A hot anchor with too many distinct
segments is salted across several arrays, and one copy of each distinct window in them is searched again with a
longer anchor, up to the whole window. Hashes only partition the work; matches are verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from sensorlake.llm.arrays import (
    offsets_to_run_ids,
    run_offsets,
    iter_slices,
    unpack_binary,
)
from sensorlake.llm.frames import enrich_from_lookup, stage, stage_with_aggregate
from sensorlake.llm.suffixes import split_by_anchor, classify_windows
from sensorlake.sources.workspace import temporary_folder

_WINDOWS_PER_PIECE = 1 << 14
_ANCHOR_BATCH_BYTES = 1 << 17
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    array_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove duplicate substrings, adding or replacing the ``removed_spans`` and ``kept_bytes`` columns.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs elsewhere, in
    the same text or another. All occurrences are removed. Spans are the sorted, merged ``[start, end)`` byte ranges.
    They may split a character, so ``kept_bytes`` is binary. Each suffix array covers about ``array_bytes`` bytes.

    Null text is treated as empty. Each row is a separate text regardless of its id, so duplicate rows match each
    other. Long texts are searched in overlapping chunks. Empty input returns an empty DataFrame.
    """
    if length < 1:
        raise ValueError("length must be positive")
    text_bytes = coalesce(text_column, lit("")).cast("binary")
    join_key = struct(col(id_column).alias("id"), xxhash64(text_column).alias("hash"))
    chunks = (
        docs.select(join_key.alias("key"), text_bytes.alias("bytes"))
        .where(F.length("bytes") >= length)
        .withColumn(
            "offset",
            explode(
                sequence(lit(0), F.length("bytes") - length, lit(_WINDOWS_PER_PIECE))
            ),
        )
        .select(
            "key",
            col("offset").cast("bigint"),
            _cut("offset", lit(_WINDOWS_PER_PIECE + length - 1)),
        )
    )
    with temporary_folder(docs.sparkSession) as staging_dir:
        ngram_sizes = sorted({max(1, length // 6), length - length // 6, length})
        repeated_ranges = _find_repeated_ranges(
            chunks, ngram_sizes, array_bytes, staging_dir
        )
        ranges_by_doc = stage(
            repeated_ranges.groupBy("key").agg(
                sort_array(collect_set(array("start", "end"))).alias("ranges")
            )
        )

    def build_output_columns(_: Column, match: Column) -> dict[str, Column]:
        result = arrow_udf(_remove_ranges, from_arrow_type(_REMOVAL_RESULT_TYPE))(
            when(match.isNotNull(), text_bytes), match["ranges"]
        )
        return {
            "removed_spans": coalesce(result["spans"], array()),
            "kept_bytes": coalesce(result["kept"], text_bytes),
        }

    # Force a sort-merge join: the ranges grow with the corpus and compress so well that file size understates broadcast size.
    return enrich_from_lookup(
        docs, join_key, ranges_by_doc.hint("merge"), build_output_columns
    )


def _find_repeated_ranges(
    chunks: DataFrame, ngram_sizes: Sequence[int], array_bytes: int, staging_dir: str
) -> DataFrame:
    """Return the ``(key, start, end)`` ranges covered by repeated windows in ``(key, offset, bytes)`` chunks."""
    length = ngram_sizes[-1]
    segments, total_bytes = _find_shared_segments(
        chunks, length, ngram_sizes[0], staging_dir
    )
    hot_anchors, num_hot_anchors = (
        _find_hot_anchors(segments, 2 * array_bytes, staging_dir)
        if ngram_sizes[1:]
        else (None, 0)
    )
    flagged_segments = (
        segments.join(hot_anchors, "anchor", "left")
        if num_hot_anchors
        else segments.withColumn("crowded", lit(False))
    )
    array_id = pmod(
        xxhash64("anchor", when(col("crowded"), col("digest"))),
        lit(total_bytes // array_bytes + 1),
    )
    matches = (
        flagged_segments.groupBy(array_id.alias("array"), "crowded", "digest", "bytes")
        .count()
        .groupBy("array")
        .applyInArrow(
            lambda rows: _search_suffix_array(rows, length),
            "digest BINARY, start BIGINT, end BIGINT, bytes BINARY",
        )
    )
    if num_hot_anchors:
        matches = stage(matches, staging_dir)
        candidates = matches.dropna().drop("end").toDF("key", "offset", "bytes")
        cross_array_matches = _find_repeated_ranges(
            candidates, ngram_sizes[1:], array_bytes, staging_dir
        )
        matches = (
            matches.where(isnull("bytes")).drop("bytes").union(cross_array_matches)
        )
    segment_matches = segments.select("key", "offset", "digest").join(matches, "digest")
    return segment_matches.select(
        "key",
        *((col("offset") + col(column)).alias(column) for column in ("start", "end")),
    )


def _find_shared_segments(
    chunks: DataFrame, length: int, ngram_size: int, staging_dir: str
) -> tuple[DataFrame, int]:
    """Return the segments whose anchor was selected more than once, including their bytes, and their total size."""

    def assign_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["bytes"], _ANCHOR_BATCH_BYTES)
        ):
            segment_columns = split_by_anchor(
                *unpack_binary(rows["bytes"]), length, ngram_size
            )._asdict()
            chunk_ids = segment_columns.pop("piece")
            yield pa.record_batch(
                {
                    "key": rows["key"].take(chunk_ids),
                    "offset": rows["offset"].take(chunk_ids),
                    **segment_columns,
                }
            )

    bigint_fields = ", ".join(
        f"{name} BIGINT" for name in ("offset", "start", "size", "anchor", "picks")
    )
    key_type = chunks.schema["key"].dataType.simpleString()
    segment_anchors = stage(
        chunks.mapInArrow(assign_anchors, f"key {key_type}, {bigint_fields}"),
        staging_dir,
    )
    # Materialize both sides so that adaptive query execution can split join partitions skewed by a hot anchor.
    shared_anchors = stage(
        segment_anchors.groupBy("anchor")
        .agg(F.sum("picks").alias("picks"))
        .where(col("picks") > 1),
        staging_dir,
    )
    spans_by_chunk = (
        segment_anchors.join(shared_anchors, "anchor", "left_semi")
        .groupBy("key", "offset")
        .agg(collect_set(struct("start", "size", "anchor")).alias("wanted"))
    )
    segments = (
        chunks.join(spans_by_chunk, ["key", "offset"])
        .select("key", "offset", "bytes", inline("wanted"))
        .select(
            "key",
            (col("offset") + col("start")).alias("offset"),
            "anchor",
            "size",
            _cut("start", "size"),
        )
        .withColumn("digest", unhex(sha2("bytes", 256)))
    )
    return stage_with_aggregate(segments, coalesce(F.sum("size"), lit(0)), staging_dir)


def _find_hot_anchors(
    segments: DataFrame, max_bytes: int, staging_dir: str
) -> tuple[DataFrame, int]:
    anchor_sizes = (
        segments.select("anchor", "digest", "size")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("size").alias("size"))
    )
    hot_anchors = anchor_sizes.where(col("size") > max_bytes).select(
        "anchor", lit(True).alias("crowded")
    )
    return stage_with_aggregate(hot_anchors, count("*"), staging_dir)


def _search_suffix_array(segments: pa.Table, length: int) -> pa.Table:
    """Return ranges repeated within this suffix array, plus candidates (with their bytes) that may repeat in another."""
    data, offsets = unpack_binary(segments["bytes"])
    segment_ids = offsets_to_run_ids(offsets)

    def mask_to_ranges(is_window_start: np.ndarray, with_bytes: bool) -> pa.Table:
        runs = run_offsets(is_window_start, segment_ids)
        selected = np.flatnonzero(is_window_start[runs[:-1]])
        starts = runs[selected]
        ends = runs[selected + 1] + length - 1
        row_indices = segment_ids[runs[selected]]
        payloads = [
            data[start:end].tobytes() if with_bytes else None
            for start, end in zip(starts, ends)
        ]
        span_columns = {
            "start": starts - offsets[row_indices],
            "end": ends - offsets[row_indices],
        }
        return pa.table(
            {
                "digest": segments["digest"].take(row_indices),
                **span_columns,
                "bytes": pa.array(payloads, pa.binary()),
            }
        )

    is_repeated, is_first = classify_windows(
        data, offsets, segments["count"].to_numpy(), length
    )
    is_candidate = (
        is_first & segments["crowded"].fill_null(False).to_numpy()[segment_ids]
    )
    return pa.concat_tables(
        [
            mask_to_ranges(is_repeated, with_bytes=False),
            mask_to_ranges(is_candidate, with_bytes=True),
        ]
    )


def _cut(start_column: str, size: Column | str) -> Column:
    return substring("bytes", col(start_column) + 1, size).alias("bytes")


def _remove_ranges(texts: pa.Array, sorted_ranges: pa.Array) -> pa.Array:
    def merge_and_remove(
        text: bytes, ranges: list[list[int]]
    ) -> tuple[list[tuple[int, int]], bytes]:
        boundaries = []
        for start, end in ranges:
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, end]
        remaining_slices = (
            text[start:end] for start, end in batched([0, *boundaries, len(text)], 2)
        )
        return list(batched(boundaries, 2)), b"".join(remaining_slices)

    return pa.array(
        [
            text and merge_and_remove(text, ranges)
            for text, ranges in zip(texts.tolist(), sorted_ranges.tolist())
        ],
        _REMOVAL_RESULT_TYPE,
    )
