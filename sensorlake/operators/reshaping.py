"""DataFrame union and unpivot helpers."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stack

from sensorlake.functions.expressions import ColumnOrName


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def unpivot_groups(
    df: DataFrame,
    ids: Sequence[ColumnOrName],
    groups: Mapping[str | int, Sequence[ColumnOrName]],
    variable_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Unpivot like ``DataFrame.unpivot``, but into multiple value columns.

    Each input row produces one row per entry of ``groups``, containing the id columns, the entry's key in
    ``variable_column`` and its values in ``value_columns``.
    """
    stack_args = (
        expr for key, values in groups.items() for expr in (lit(key), *values)
    )
    return df.select(
        *ids,
        stack(lit(len(groups)), *stack_args).alias(variable_column, *value_columns),
    )
