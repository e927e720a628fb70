"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element has a weight-by-rank plane, on which hashing generates points (darts) at a Poisson rate of one per unit
cell. A dart hits a set if it falls below the element's weight in that set. Each dart maps to a signature coordinate,
which stores its lowest-ranked hit. Two sets match in a coordinate with probability equal to their weighted Jaccard
similarity.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    combine_hashes,
    mix,
    offsets_to_run_ids,
    ranges,
    run_offsets,
    run_sums,
)
from sensorlake.llm.words import split_words

# CDF of the Poisson distribution with mean 1, scaled to 32 bits.
_POISSON_CDF = (
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]) * 2**32
).astype(np.uint32)
_NO_DART = np.iinfo(np.uint64).max


class WeightedSets(NamedTuple):
    """A batch of non-empty sets with positive weights. Set ``s`` spans ``bounds[s]`` to ``bounds[s + 1]``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def strips(self) -> WeightedSets:
        """Split each element into unit-weight sub-elements (strips), the last of which may weigh less.

        For integer weights, the weighted Jaccard similarity of two sets equals the unweighted one of their strips.
        """
        counts = np.ceil(self.weights).astype(np.int64)
        levels = ranges(0, counts)
        strip_hashes = combine_hashes(
            np.repeat(self.elements, counts), levels.view(np.uint64)
        )
        strip_weights = np.minimum(np.repeat(self.weights, counts) - levels, 1)
        return WeightedSets(
            strip_hashes, strip_weights, sizes_to_offsets(counts)[self.bounds]
        )


def weighted_shingles(texts: pa.Array, size: int) -> WeightedSets:
    """Hash each ASCII-lowercased text into ``size``-word shingles weighted by count. Shorter texts yield one shingle."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.maximum(np.diff(words.bounds), size)
    starts = sizes_to_offsets(lengths)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[ranges(starts[:-1], np.diff(words.bounds))] = words.hashes()
    rolling_hash = padded[:-size]
    for shift in range(1, size):
        rolling_hash = rolling_hash * GOLDEN_GAMMA + padded[shift : shift - size]
    shingles = mix(rolling_hash[ranges(starts[:-1], lengths - size + 1)])
    offsets = sizes_to_offsets(lengths - size + 1)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    runs = run_offsets(shingles, offsets_to_run_ids(offsets))
    return WeightedSets(
        shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)
    )


def dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute each set's signature of ``num_hashes`` minimum dart ranks. A rank also identifies its dart.

    The first pass searches only the ranks expected to fill every coordinate, and further passes run for incomplete
    signatures. The cost is therefore about a set's weight plus ``num_hashes * log(num_hashes)``, not their product.
    """
    strips = sets.strips()
    set_ids = offsets_to_run_ids(strips.bounds)
    strides = np.ceil(
        num_hashes * (math.log(num_hashes) + 1.5) / run_sums(sets.weights, sets.bounds)
    ).astype(np.int64)
    signatures = np.full((len(strides), num_hashes), _NO_DART)
    pending, iteration = np.arange(len(set_ids)), 0
    while len(pending):
        steps = strides[set_ids[pending]]
        strip_ids = np.repeat(pending, steps)
        ranks = ranges(iteration * steps, steps).view(np.uint64)
        cell_hashes = combine_hashes(strips.elements[strip_ids], ranks)
        draws = cell_hashes.astype(np.uint32)
        active = np.arange(len(cell_hashes))
        for dart_index, cdf_threshold in enumerate(_POISSON_CDF):
            active = active[draws[active] > cdf_threshold]
            darts = combine_hashes(cell_hashes[active], dart_index)
            active_strip_ids = strip_ids[active]
            is_hit = darts.astype(np.uint16) < strips.weights[active_strip_ids] * 2**16
            coordinates = set_ids[active_strip_ids] * num_hashes + (
                (darts >> 16 & 0xFFFF) * num_hashes >> 16
            ).view(np.int64)
            np.minimum.at(
                signatures.ravel(),
                coordinates,
                np.where(is_hit, ranks[active] << 32 | darts >> 32, _NO_DART),
            )
        pending = pending[(signatures == _NO_DART).any(axis=1)[set_ids[pending]]]
        iteration = iteration + 1
    return signatures


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band together with its index into an LSH bucket key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinates in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = combine_hashes(keys, coordinates)
    return keys.view(np.int64)
