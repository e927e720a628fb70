"""Mahalanobis distance of each row from its group mean, accounting for correlations between columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_samp, lit, try_divide, when

from sensorlake.functions.expressions import all_of, evaluate_once
from sensorlake.functions.values import is_finite


def with_squared_distance(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    min_rows: int,
    min_determinant: float,
) -> DataFrame:
    """Add each row's Mahalanobis ``squared_distance``, using its group's mean and sample covariance.

    The result is null if the group has too few rows, a constant column, or a correlation matrix determinant below
    ``min_determinant``. Each group is processed by one task, so the keys must bound its size.

    Gaussian elimination replaces matrix inversion: each column in turn is regressed out of the remaining ones. The
    distance is then a sum of squared, scaled residuals, and the determinant is the product of the unexplained
    variance fractions.
    """
    group_window = Window.partitionBy(*keys)
    all_non_constant = all_of(
        F.min(name).over(group_window) < F.max(name).over(group_window)
        for name in columns
    )
    initial_cols = {
        "can_fit": (count("*").over(group_window) >= min_rows) & all_non_constant
    }
    for a, b in combinations_with_replacement(columns, 2):
        initial_cols[f"{a}_with_{b}"] = covar_samp(a, b).over(group_window)
    for name in columns:
        initial_cols[f"{name}_residual"] = col(name) - avg(name).over(group_window)
        initial_cols[f"{name}_variance"] = initial_cols[f"{name}_with_{name}"]

    state = df.withColumns(
        initial_cols | {"distance": lit(0.0), "determinant": lit(1.0)}
    )
    for index, pivot in enumerate(columns):
        state = _regress_out(state, pivot, columns[index + 1 :])

    is_fitted = (
        col("can_fit")
        & is_finite("determinant")
        & (col("determinant") >= min_determinant)
    )
    return state.select(
        *df.columns,
        evaluate_once(when(is_fitted, col("distance")).alias("squared_distance")),
    )


def _regress_out(
    state: DataFrame, pivot: str, remaining_cols: Sequence[str]
) -> DataFrame:
    residual = col(f"{pivot}_residual")
    variance = col(f"{pivot}_with_{pivot}")
    slopes = {
        name: try_divide(f"{pivot}_with_{name}", variance) for name in remaining_cols
    }
    updates = {
        "distance": col("distance") + try_divide(residual * residual, variance),
        "determinant": col("determinant") * try_divide(variance, f"{pivot}_variance"),
    }
    for name in remaining_cols:
        updates[f"{name}_residual"] = col(f"{name}_residual") - slopes[name] * residual
    for a, b in combinations_with_replacement(remaining_cols, 2):
        updates[f"{a}_with_{b}"] = col(f"{a}_with_{b}") - slopes[a] * col(
            f"{pivot}_with_{b}"
        )
    return state.withColumns(updates)
