"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) and partitioning by anchor (minimizer)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sensorlake.llm.arrays import GOLDEN_GAMMA, mix, sliding_uint64, ranges, run_offsets

_Q = 8
_NUM_WAVES = 12
_COMPARED_BYTES = 1 << 21


class Segments(NamedTuple):
    """Runs of windows sharing an anchor: chunk index, start offset, byte size, anchor and anchor selection count."""

    piece: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    picks: np.ndarray


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``. Ordering is only guaranteed on the first ``depth`` bytes of each suffix.

    Suffixes are initially bucketed by their first eight bytes, and each holds a pointer to its bucket. A bucket
    with a common prefix of ``d`` bytes is sorted by the pointers at offset ``d``, and its sub-buckets are refined
    in turn. Buckets are processed in batches and pointers are updated immediately, so later batches reuse the
    full sort depth of earlier ones in a single step.
    """
    size = len(data)
    prefixes = sliding_uint64(data).copy().byteswap()
    suffix_array = np.argsort(prefixes)
    bucket_offsets = run_offsets(prefixes[suffix_array])
    pointers = np.full(size + 1, -1)
    prefix_lengths = np.full(size + 1, _Q, np.int32)
    pointers[suffix_array], prefix_lengths[size] = (
        np.repeat(bucket_offsets[:-1], np.diff(bucket_offsets)),
        depth,
    )
    for batch in np.array_split(
        np.flatnonzero(np.diff(bucket_offsets) > 1), _NUM_WAVES
    ):
        ranks = ranges(
            bucket_offsets[batch], bucket_offsets[batch + 1] - bucket_offsets[batch]
        )
        while len(ranks):
            suffixes = suffix_array[ranks]
            shifted_suffixes = np.minimum(suffixes + prefix_lengths[suffixes], size)
            sort_keys = pointers[suffixes] * (size + 1) + pointers[shifted_suffixes]
            sort_order = np.argsort(sort_keys)
            depths = np.minimum(
                prefix_lengths[suffixes] + prefix_lengths[shifted_suffixes], depth
            )[sort_order]
            runs = run_offsets(sort_keys[sort_order])
            suffix_array[ranks] = suffixes = suffixes[sort_order]
            pointers[suffixes], prefix_lengths[suffixes] = (
                np.repeat(ranks[runs[:-1]], np.diff(runs)),
                depths,
            )
            ranks = ranks[
                np.repeat(np.diff(runs) > 1, np.diff(runs)) & (depths < depth)
            ]
    return suffix_array


def classify_windows(
    data: np.ndarray, offsets: np.ndarray, text_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of start positions: repeated windows, and the first occurrence of each distinct window.

    ``text_counts`` holds the number of occurrences of each text.
    """
    is_window_start = np.zeros(len(data), bool)
    is_window_start[ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    suffix_array = sort_suffixes(data, length)
    suffix_array = suffix_array[is_window_start[suffix_array]]
    last_bytes = data[suffix_array + length - 1]
    windows = sliding_window_view(data, length)
    equals_next = last_bytes[:-1] == last_bytes[1:]
    candidates = np.flatnonzero(equals_next)
    for ranks in np.array_split(
        candidates, len(candidates) * length // _COMPARED_BYTES + 1
    ):
        equals_next[ranks] = (
            windows[suffix_array[ranks]] == windows[suffix_array[ranks + 1]]
        ).all(axis=1)
    is_repeated = is_window_start & np.repeat(text_counts > 1, np.diff(offsets))
    is_first = np.zeros(len(data), bool)
    is_repeated[suffix_array[:-1][equals_next]] = is_repeated[
        suffix_array[1:][equals_next]
    ] = True
    is_first[
        np.minimum.reduceat(suffix_array, np.flatnonzero(np.append(True, ~equals_next)))
    ] = True
    return is_repeated, is_first


def split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int, ngram_size: int
) -> Segments:
    """Split chunks of at least ``length`` bytes into overlapping segments, with each window in exactly one segment.

    A window's anchor is its minimizer: the minimum hash over its ``ngram_size``-byte substrings. Identical windows
    therefore have the same anchor, selected at different positions.
    """
    hashes = _gram_hashes(data, ngram_size)
    minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, length - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    boundaries = np.union1d(
        run_offsets(minimizers),
        np.concatenate((offsets[:-1], offsets[1:] - length + 1)),
    )
    chunk_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_indices = np.flatnonzero(boundaries[:-1] + length <= offsets[chunk_ids + 1])
    chunk_ids = chunk_ids[valid_indices]
    starts = boundaries[valid_indices]
    stops = boundaries[valid_indices + 1]
    anchors = hashes[minimizers[starts].astype(np.uint32)].view(np.int64)
    runs = run_offsets(chunk_ids, anchors)
    first, last = runs[:-1], runs[1:] - 1
    sizes = stops[last] - starts[first] + length - 1
    return Segments(
        chunk_ids[first],
        starts[first] - offsets[chunk_ids[first]],
        sizes,
        anchors[first],
        np.diff(runs),
    )


def _gram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    initial_width = min(ngram_size, _Q)
    hashes = mix(
        sliding_uint64(data)[: len(data) - initial_width + 1]
        & ((1 << 8 * initial_width) - 1)
    )
    for level, step in enumerate(_doubling_steps(initial_width, ngram_size)):
        hashes = hashes[:-step] * (GOLDEN_GAMMA >> level | 1) + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from ``width`` to ``target_width`` by doubling."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
