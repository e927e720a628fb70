"""Per-group row selection and skewed group detection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from sensorlake.functions.expressions import ColumnOrName
from sensorlake.sources.workspace import materialize

# Maximum number of rows from one group that a task should hold in memory.
MAX_GROUP_ROWS = 200_000


class GroupSplit(NamedTuple):
    """Rows split by group size. ``crowded`` holds the skewed groups, or is None if no group exceeds the limit."""

    ordinary: DataFrame
    crowded: DataFrame | None
    largest: int


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], limit: int = MAX_GROUP_ROWS
) -> GroupSplit:
    """Split out groups with more than ``limit`` rows for separate handling. Keys must not be null."""
    group_sizes = df.groupBy(*keys).count()
    max_group_size = group_sizes.agg(F.max("count")).first()[0] or 0
    if max_group_size <= limit:
        return GroupSplit(df, None, max_group_size)
    skewed_keys = materialize(group_sizes.filter(col("count") > limit).select(*keys))
    return GroupSplit(
        df.join(skewed_keys, list(keys), "left_anti"),
        df.join(skewed_keys, list(keys), "left_semi"),
        max_group_size,
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's top ``n`` rows, numbered from 1 in ``rank_col``. Spark limits groups before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def last_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the keys, ``order_by`` and ``columns`` of each group's last row. Nulls are not filled from earlier rows."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by, *columns)).alias("last"))
        .select(*keys, "last.*")
    )
