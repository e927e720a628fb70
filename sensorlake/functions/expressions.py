"""Helpers for composing column expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    map_from_arrays,
    split,
    struct,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, lit(False))


def when_chain(cases: Iterable[tuple[Column, Column | str | float]]) -> Column:
    """Build a ``when`` chain from ``(condition, result)`` pairs. Callers can append ``when`` and ``otherwise``."""
    first, *rest = cases
    return functools.reduce(lambda chain, case: chain.when(*case), rest, when(*first))


def lookup(mapping: Mapping[str, str | int], key: ColumnOrName) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def double_array(values: Iterable[float]) -> Column:
    """Build a constant double array, sending the values in one JVM call. ``lit`` makes several calls per element."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def evaluate_once(*columns: Column) -> Column:
    """Wrap expensive named columns so that a ``select`` evaluates them once per row.

    Catalyst inlines a column's expression into every downstream filter on it, so a parse would run once for the
    filter and once for the projection. This single-row generator blocks that predicate pushdown.
    """
    return inline(array(struct(*columns)))
