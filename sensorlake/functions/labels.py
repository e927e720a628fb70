"""Helpers for the ``labels`` map of metric samples. Null and empty labels are treated as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    lit,
    map_entries,
    sort_array,
    transform,
    try_element_at,
    xxhash64,
)

from sensorlake.functions.expressions import ColumnOrName


def label(name: str) -> Column:
    """Return the label's value, or an empty string if it is missing."""
    return coalesce(try_element_at("labels", lit(name)), lit(""))


def label_matches(name: str, pattern: str) -> Column:
    """Check whether the regex matches the entire label value."""
    return label(name).rlike(rf"(?s)\A(?:{pattern})\z")


def series_name(metric: ColumnOrName = "metric") -> Column:
    """Format the series name as ``metric{a=x,b=y}``, with label names in code point order and no escaping."""
    pairs = transform(
        _non_empty_labels(), lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    return concat_ws("", metric, lit("{"), array_join(pairs, ","), lit("}"))


def label_set() -> Column:
    """Hash the labels to distinguish series whose names collide because a label contains a comma."""
    return xxhash64(_non_empty_labels())


def _non_empty_labels() -> Column:
    return sort_array(
        F.filter(map_entries("labels"), lambda entry: entry["value"] != "")
    )
