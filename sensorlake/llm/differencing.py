"""Balanced packing of fixed-capacity windows by multiway differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple


class Piece(NamedTuple):
    """A contiguous segment of an item: ``length`` units starting at offset ``start``."""

    item: int
    start: int
    length: int


def balanced_partition(sizes: Sequence[int], max_subsets: int) -> list[list[int]]:
    """Partition items with positive ``sizes`` into at most ``max_subsets`` subsets of nearly equal sum.

    Each item starts as its own partial partition. The two with the largest imbalance are merged, pairing the
    heaviest subset of one with the lightest of the other, until one remains. A partial partition stores only its
    non-empty subsets in a heap, so the cost of a merge scales with the number of subsets on the smaller side.
    """
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        (_, partial_id, max_load, subsets), (_, _, other_max_load, other_subsets) = (
            heapq.heappop(partials),
            heapq.heappop(partials),
        )
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        max_load = max(max_load, other_max_load)
        lightest = [
            heapq.heappop(subsets)
            for _ in range(len(subsets) + len(other_subsets) - max_subsets)
        ]
        for load, items in sorted(other_subsets):
            if lightest:
                paired_load, paired_items = lightest.pop()
                paired_items += items
                load, items = load + paired_load, paired_items
            heapq.heappush(subsets, (load, items))
            max_load = max(max_load, load)
        imbalance = max_load - (subsets[0][0] if len(subsets) == max_subsets else 0)
        heapq.heappush(partials, (-imbalance, partial_id, max_load, subsets))
    return [sorted(items) for _, items in partials[0][3]] if partials else []


def fill_windows(
    sizes: Sequence[int], capacity: int, max_padding: float | None
) -> list[list[Piece]]:
    """Pack every unit of every item exactly once into windows of at most ``capacity``, sorted by first piece.

    Long items fill dedicated windows, and the remainders are balanced across the fewest windows that could hold
    them. Windows are added while any of them overflows. If that would exceed the padding ratio ``max_padding``,
    the overflow is split off and moved to windows with free space instead. With None, remainders are never split.
    """
    full_windows = [
        [Piece(item, start, capacity)]
        for item, size in enumerate(sizes)
        for start in range(0, size - capacity + 1, capacity)
    ]
    remainders = [
        Piece(item, size - remainder, remainder)
        for item, size in enumerate(sizes)
        if (remainder := size % capacity)
    ]
    lengths = [piece.length for piece in remainders]
    num_windows = math.ceil(sum(lengths) / capacity)
    max_windows = (
        len(remainders)
        if max_padding is None
        else max(num_windows, int(sum(lengths) * (1 + max_padding) / capacity))
    )
    while True:
        windows = [
            [remainders[index] for index in subset]
            for subset in balanced_partition(lengths, num_windows)
        ]
        overflow = sum(max(0, _window_length(window) - capacity) for window in windows)
        if not overflow or num_windows >= max_windows:
            _redistribute_overflow(windows, capacity)
            return sorted(full_windows + windows)
        num_windows = min(max_windows, num_windows + math.ceil(overflow / capacity))


def _redistribute_overflow(windows: list[list[Piece]], capacity: int) -> None:
    overflow_pieces = []
    for window in windows:
        overflow = _window_length(window) - capacity
        if overflow > 0:
            _move_units(window, overflow_pieces, overflow)
    for window in sorted(windows, key=_window_length):
        _move_units(overflow_pieces, window, capacity - _window_length(window))


def _move_units(source: list[Piece], target: list[Piece], units: int) -> None:
    """Move up to ``units`` units from the end of ``source`` to the end of ``target``, splitting a piece if needed."""
    while units and source:
        item, start, length = source.pop()
        retained = max(0, length - units)
        if retained:
            source.append(Piece(item, start, retained))
        target.append(Piece(item, start + retained, length - retained))
        units -= length - retained


def _window_length(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)
