"""Language identification with bit-sliced Bloom filters of each language's n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, desc

from sensorlake.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    mix,
    sliding_uint64,
    ranges,
    run_sums,
    iter_slices,
    sum_by_key,
)
from sensorlake.llm.frames import map_texts, unique_column_name, stage
from sensorlake.llm.words import pad_with_spaces

UNDETERMINED = "und"
NGRAM_BYTES = (3, 5)
MAX_LANGUAGES = 512
_NUM_PROBES = 3
_BITS_PER_NGRAM = 8
_MIN_FILTER_BITS = 20
# All probes for an n-gram fall in the same filter segment, so segments can be built independently.
_SEGMENT_BITS = 14
_MAX_FILTER_BITS = 64 - (_NUM_PROBES - 1) * _SEGMENT_BITS


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language: row ``i`` of ``masks`` holds bit ``i`` of every filter.

    The bitwise AND of an n-gram's rows gives the mask of all languages that contain it. Languages are sorted by
    training data size, largest first.
    """

    languages: tuple[str, ...]
    masks: np.ndarray

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

        Each row is classified independently on its full text. Ties go to the language with more training data. Null
        texts and texts without letters get ``und`` with score 0, as does every text if the model has no languages.
        """
        broadcast_masks = docs.sparkSession.sparkContext.broadcast(self.masks)
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates()

        def predict(texts: pa.Array) -> pa.Array:
            hit_rates = np.column_stack(
                (
                    corrected_hit_rates(texts, broadcast_masks.value, fp_rates),
                    np.full(len(texts), -np.inf),
                )
            )
            has_letters = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            best_indices = np.where(
                has_letters, hit_rates.argmax(axis=1), len(fp_rates)
            )
            scores = hit_rates[np.arange(len(texts)), best_indices].clip(0, 1)
            return pa.StructArray.from_arrays(
                [labels.take(best_indices), pa.array(scores)], ["lang_pred", "score"]
            )

        temp_column = unique_column_name(docs, "language")
        predictions = docs.withColumn(
            temp_column,
            map_texts(text_column, predict, "lang_pred STRING, score DOUBLE"),
        )
        return predictions.withColumns(
            {name: col(temp_column)[name] for name in ("lang_pred", "score")}
        ).drop(temp_column)

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        return np.array(
            [
                _language_bit(self.masks, language_index).mean() ** _NUM_PROBES
                for language_index in range(len(self.languages))
            ]
        )


def train_language_filters(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    filter_bits: int | None = None,
    min_relative_share: float = 0.2,
) -> LanguageFilters:
    """Count the n-grams in all labelled texts and build a Bloom filter of each language's characteristic n-grams.

    An n-gram is included, however rare, if its relative frequency in the language is at least ``min_relative_share``
    times its highest in any language. This filters out quotations and mislabelled texts. Each filter has
    ``2 ** filter_bits`` bits, sized by default for the language with the most distinct n-grams; the filters must fit
    in memory. Rows with a null language or text are ignored, and duplicate rows are counted each time.
    """
    if filter_bits is not None and not 3 <= filter_bits <= _MAX_FILTER_BITS:
        raise ValueError(f"filter_bits must be from 3 to {_MAX_FILTER_BITS}")
    labelled_docs = docs.select(
        col(language_column).cast("string").alias("language"),
        col(text_column).alias("text"),
    )
    counts = stage(
        labelled_docs.dropna()
        .mapInArrow(_count_ngrams, "language STRING, ngram BIGINT, count BIGINT")
        .groupBy("language", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("language").agg(
        F.sum("count").alias("total"), count("*").alias("distinct")
    )
    language_stats = (
        totals.orderBy(desc("total"), "language").limit(MAX_LANGUAGES + 1).toArrow()
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    languages = tuple(language_stats["language"].to_pylist())
    if filter_bits is None:
        required_bits = _BITS_PER_NGRAM * max(
            language_stats["distinct"].to_pylist(), default=1
        )
        filter_bits = max(_MIN_FILTER_BITS, (required_bits - 1).bit_length())
    segment_rows = 1 << min(filter_bits, _SEGMENT_BITS)
    mask_bytes = (len(languages) + 7) // 8

    def assign_segments(ngrams: pa.Array) -> pa.Array:
        return pa.array(
            _segment_indices(mix(ngrams.to_numpy().view(np.uint64)), filter_bits)
        )

    def build_segment(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros((segment_rows, 8 * mask_bytes), bool)
        for rows in _iter_probe_indices(
            ngrams["ngram"].to_numpy().view(np.uint64), filter_bits
        ):
            bits[rows % segment_rows, ngrams["number"].to_numpy()] = True
        return pa.table(
            {
                "segment": ngrams["segment"][:1],
                "bits": [np.packbits(bits, bitorder="little").tobytes()],
            }
        )

    indexed_languages = docs.sparkSession.createDataFrame(
        language_stats.append_column("number", pa.array(np.arange(len(language_stats))))
    )
    segments = (
        counts.join(broadcast(indexed_languages), "language")
        .withColumn("share", col("count") / col("total"))
        .withColumn("greatest", F.max("share").over(Window.partitionBy("ngram")))
        .filter(col("share") >= min_relative_share * col("greatest"))
        .select(
            arrow_udf(assign_segments, "bigint")("ngram").alias("segment"),
            "number",
            "ngram",
        )
        .groupBy("segment")
        .applyInArrow(build_segment, "segment BIGINT, bits BINARY")
    )
    masks = np.zeros(
        ((1 << filter_bits) // segment_rows, segment_rows * mask_bytes), np.uint8
    )
    for segment, bits in segments.collect():
        masks[segment] = np.frombuffer(bits, np.uint8)
    return LanguageFilters(languages, masks.reshape(1 << filter_bits, mask_bytes))


def corrected_hit_rates(
    texts: pa.Array, masks: np.ndarray, false_positive_rates: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's n-grams found in each language's filter, corrected for false positives."""
    hits = np.zeros((len(texts), len(false_positive_rates)))
    totals = np.zeros((len(texts), 1))
    for ngrams, offsets in iter_ngram_chunks(texts):
        probe_masks = [
            masks.take(rows, axis=0)
            for rows in _iter_probe_indices(ngrams, len(masks).bit_length() - 1)
        ]
        match_masks = np.bitwise_and.reduce(probe_masks)
        totals[:, 0] += np.diff(offsets)
        for language_index in range(hits.shape[1]):
            hits[:, language_index] += run_sums(
                _language_bit(match_masks, language_index), offsets, np.int32
            )
    return (
        (hits / np.maximum(totals, 1) - false_positive_rates)
        / np.maximum(1 - false_positive_rates, 1e-9)
    ).clip(0)


def iter_ngram_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-encoded byte n-grams in chunks of bounded size, each with its per-text offsets.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
    """
    data, offsets = pad_with_spaces(pc.utf8_lower(texts))
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[
        [byte for byte in range(128) if chr(byte) not in string.ascii_lowercase]
    ] = ord(" ")
    data = translation_table.take(data)
    is_extra_space = np.concatenate(
        ([False], (data[1:] == ord(" ")) & (data[:-1] == ord(" ")))
    )
    is_extra_space[offsets[:-1]] = False
    windows = sliding_uint64(data[~is_extra_space])
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    for chunk_start in range(0, len(windows), 2 * SLICE_BYTES):
        chunk = windows[chunk_start : chunk_start + 2 * SLICE_BYTES].copy()
        starts = (offsets[:-1] - chunk_start).clip(0, len(chunk))
        for size in NGRAM_BYTES:
            counts = (offsets[1:] - chunk_start - size + 1).clip(
                starts, len(chunk)
            ) - starts
            yield chunk.take(ranges(starts, counts)) & (
                (1 << 8 * size) - 1
            ), sizes_to_offsets(counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            partial_counts = [
                np.unique(ngrams, return_counts=True)
                for text_slice in iter_slices(texts)
                for ngrams, _ in iter_ngram_chunks(texts[text_slice])
            ]
            ngrams, counts = sum_by_key(*map(np.concatenate, zip(*partial_counts)))
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(ngrams)),
                    "ngram": ngrams.view(np.int64),
                    "count": counts,
                }
            )


def _iter_probe_indices(ngrams: np.ndarray, filter_bits: int) -> Iterator[np.ndarray]:
    hashes = mix(ngrams)
    segment_bits = min(filter_bits, _SEGMENT_BITS)
    segment_starts = _segment_indices(hashes, filter_bits) << segment_bits
    for probe in range(_NUM_PROBES):
        yield segment_starts | (hashes.view(np.int64) >> probe * segment_bits) & (
            (1 << segment_bits) - 1
        )


def _segment_indices(hashes: np.ndarray, filter_bits: int) -> np.ndarray:
    return (hashes >> _NUM_PROBES * _SEGMENT_BITS).view(np.int64) & (
        (1 << max(filter_bits - _SEGMENT_BITS, 0)) - 1
    )


def _language_bit(masks: np.ndarray, language_index: int) -> np.ndarray:
    return (masks[:, language_index // 8] >> language_index % 8) & 1
